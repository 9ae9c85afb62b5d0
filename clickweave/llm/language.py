"""The language of a text, from a convolutional network over its bytes.

A text is cut into windows of a fixed number of bytes, all of it. Each byte has
a small learned vector; filters of several widths run over a window, the
greatest answer of each filter is kept, and a softmax layer turns these into
language probabilities. A text's probabilities are the means of its windows'.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField

from clickweave.llm.labelled import sample_texts, score_texts

WINDOW = 128
BYTE_SIZE = 8
WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 10
FILTERS = FILTERS_PER_WIDTH * len(WIDTHS)
EXAMPLES_PER_LANGUAGE = 400
# Windows of a text that each round learns from; the next round takes others.
WINDOWS_PER_EXAMPLE = 6
ROUNDS, TOGETHER = 6, 64
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    bytes: np.ndarray  # a vector for each byte
    filters: np.ndarray  # the widest patch of byte vectors by filter; narrower filters end in zeros
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def cut_windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' windows, lower case and filled up with zeros, a row each, and
    how many each text has."""
    rows = [(text or "").lower().encode() for text in texts]
    counts = np.array([-(-len(row) // WINDOW) for row in rows], dtype=np.int64)
    filled = b"".join(row.ljust(count * WINDOW, b"\0") for row, count in zip(rows, counts.tolist()))
    return np.frombuffer(filled, dtype=np.uint8).reshape(-1, WINDOW), counts


def _patches(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """The byte vectors under the widest filter at each place of each window."""
    vectors = model.bytes[windows].reshape(len(windows), WINDOW * BYTE_SIZE)
    return np.lib.stride_tricks.sliding_window_view(vectors, max(WIDTHS) * BYTE_SIZE, axis=1)[:, ::BYTE_SIZE]


def _answers(model: LanguageModel, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities of each window, and its strongest filter answers."""
    patches = _patches(model, windows)
    answers = (np.ascontiguousarray(patches).reshape(-1, patches.shape[2]) @ model.filters).reshape(*patches.shape[:2], FILTERS)
    strongest = np.maximum(answers.max(axis=1) + model.filter_bias, 0)
    odds = strongest @ model.output + model.output_bias
    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True), answers


def fit_language(texts: list[str], languages: np.ndarray) -> LanguageModel:
    """Learn from texts and their languages by gradient descent."""
    names, label = np.unique(languages.astype(str), return_inverse=True) if len(languages) else (np.array([UNKNOWN]), np.zeros(0, int))
    chooser = np.random.default_rng(5)
    taps = np.repeat(np.arange(max(WIDTHS)), BYTE_SIZE)
    used = taps[:, None] < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[None]
    model = LanguageModel(
        names.tolist(),
        chooser.normal(0, 0.5, (256, BYTE_SIZE)).astype(np.float32),
        (chooser.normal(0, 0.3, used.shape) * used).astype(np.float32),
        np.zeros(FILTERS, dtype=np.float32),
        chooser.normal(0, 0.1, (FILTERS, len(names))).astype(np.float32),
        np.zeros(len(names), dtype=np.float32),
    )
    windows, counts = cut_windows(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    # Each text's windows in random order, and the place of each in it.
    shuffled = np.lexsort((chooser.random(len(owner)), owner))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    weights = [model.bytes, model.filters, model.filter_bias, model.output, model.output_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for turn in range(ROUNDS):
        order = chooser.permutation(shuffled[(place - turn * WINDOWS_PER_EXAMPLE) % counts[owner] < WINDOWS_PER_EXAMPLE])
        for start in range(0, len(order), TOGETHER):
            batch = order[start : start + TOGETHER]
            own = windows[batch]
            chances, answers = _answers(model, own)
            at = answers.argmax(axis=1)
            best = np.take_along_axis(answers, at[:, None], axis=1)[:, 0] + model.filter_bias
            strongest = np.maximum(best, 0)
            wrong = -chances
            wrong[np.arange(len(batch)), label[owner[batch]]] += 1
            wrong /= len(batch)
            back = (wrong @ model.output.T) * (best > 0)
            under = own[np.arange(len(batch))[:, None, None], at[:, :, None] + np.arange(max(WIDTHS))]
            patch = model.bytes[under].reshape(len(batch), FILTERS, -1)
            to_bytes = np.zeros_like(model.bytes)
            np.add.at(to_bytes, under, (back[:, :, None] * model.filters.T[None]).reshape(*under.shape, BYTE_SIZE))
            rises = [to_bytes, np.einsum("nf,nfk->kf", back, patch) * used, back.sum(axis=0), strongest.T @ wrong, wrong.sum(axis=0)]
            step += 1
            for weight, rise, (first, second) in zip(weights, rises, moments):
                first += 0.1 * (rise - first)
                second += 0.01 * (rise**2 - second)
                weight += (0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return model


def name_languages(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Each text's likeliest language and its probability; ``und`` and 0 for a
    text that is null or has no letter."""
    windows, counts = cut_windows(texts)
    chances = np.concatenate([_answers(model, windows[at : at + 256])[0] for at in range(0, len(windows), 256)] or [np.zeros((0, len(model.languages)))])
    known = np.array([bool(text) and any(map(str.isalpha, text)) for text in texts], dtype=bool)
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if known.any():
        sums = np.add.reduceat(chances, (np.cumsum(counts) - counts)[counts > 0], axis=0) / counts[counts > 0, None]
        best, score = sums.argmax(axis=1), sums.max(axis=1)
        for text, language, chance in zip(np.flatnonzero(counts > 0), best, score):
            if known[text]:
                names[text], scores[text] = model.languages[language], min(float(chance), 1.0)
    return names, scores


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Fit a model on a bounded sample of each language named in ``lang``."""
    return fit_language(*sample_texts(docs, docs, "lang", EXAMPLES_PER_LANGUAGE))


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id") -> DataFrame:
    """The id column, ``lang_pred`` and ``score`` of every row; other columns are left out."""

    def columns(model: LanguageModel, texts: list[str | None]) -> list[pa.Array]:
        names, scores = name_languages(model, texts)
        return [pa.array(names), pa.array(scores)]

    return score_texts(docs, model, columns, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], [id_column])
