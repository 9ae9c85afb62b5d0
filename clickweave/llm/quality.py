"""Text quality from random-indexing word vectors and a small neural network.

A text is a row of units: words and runs of other characters, with one unit
for all words in capitals and one for any unit that repeats the last or the
last but one. Each unit has a fixed sparse random vector; a unit's context
vector sums those of its neighbours over a sample of texts. A document is the
mean of its units' vectors, and a network of two layers turns that into a
probability, whose temperature is set on texts that it didn't learn from.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from clickweave.llm.labelled import keep_texts, sample_texts, score_texts
from clickweave.llm.words import code_points, in_parts, mix, range_sums

UNITS = 1 << 15
DIMENSIONS = 48
HIDDEN = 24
NEIGHBOURS = (1, 2)
CAPITALS, REPEATED = 0, 1
EXAMPLES_PER_LABEL = 1000
USUAL_UNITS = 30
STEPS = 300


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point: 0 space, 1 word character, 2 other, 3 capital letter."""
    kinds = np.full(0x110000, 2, dtype=np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isspace():
            kinds[code] = 0
        elif char.isupper():
            kinds[code] = 3
        elif char.isalnum():
            kinds[code] = 1
    return kinds


def text_units(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Unit numbers of all texts in a row, and how many each text has."""
    codes, text_ends = code_points([text or "" for text in texts])
    kinds = _kinds()[codes]
    capital = kinds == 3
    kinds = np.where(capital, 1, kinds)
    change = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
    change = change[change < len(kinds)] if not len(kinds) or kinds[-1] == 0 else change
    starts, ends = change, np.append(change[1:], len(kinds))
    real = kinds[starts] != 0
    starts, ends = starts[real], ends[real]
    hashes = mix(range_sums(codes, starts, ends))
    units = (hashes % np.uint64(UNITS - 2)).astype(np.int64) + 2
    capitals = np.concatenate([[0], np.cumsum(capital)])
    lengths = ends - starts
    units[(lengths > 1) & (capitals[ends] - capitals[starts] == lengths)] = CAPITALS
    again = np.zeros(len(units), dtype=bool)
    for back in (1, 2):
        again[back:] |= hashes[back:] == hashes[:-back]
    units[again] = REPEATED
    return units, np.diff(np.searchsorted(starts, text_ends), prepend=0)


@dataclass
class QualityModel:
    vectors: np.ndarray
    usual: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float
    empty_score: float


def random_vectors() -> np.ndarray:
    """A sparse vector of ones and minus ones for each unit number."""
    chooser = np.random.default_rng(7)
    vectors = np.zeros((UNITS, DIMENSIONS), dtype=np.float32)
    for sign in (1, -1):
        for _ in range(3):
            vectors[np.arange(UNITS), chooser.integers(0, DIMENSIONS, UNITS)] += sign
    return vectors


def context_vectors(parts: list[np.ndarray]) -> np.ndarray:
    """Each unit's own random vector and the direction of its contexts in all parts of the sample."""
    own = random_vectors()
    sums = np.zeros((UNITS, DIMENSIONS))
    for units in parts:
        for apart in NEIGHBOURS:
            pairs, times = np.unique(units[apart:] * UNITS + units[:-apart], return_counts=True)
            later, earlier = pairs // UNITS, pairs % UNITS
            for here, there in ((later, earlier), (earlier, later)):
                for dimension in range(DIMENSIONS):
                    sums[:, dimension] += np.bincount(here, times * own[there, dimension], UNITS)
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return (own / np.linalg.norm(own, axis=1, keepdims=True).clip(1) + sums).astype(np.float32)


def pool(vectors: np.ndarray, usual: np.ndarray, units: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The mean vector of each text, as if it had ``USUAL_UNITS`` more units
    with the vector ``usual``: a few words alone show little."""
    out = np.zeros((len(counts), DIMENSIONS))
    has = counts > 0
    if has.any():
        out[has] = np.add.reduceat(vectors[units], (np.cumsum(counts) - counts)[has], axis=0)
    return (out + USUAL_UNITS * usual) / (counts + USUAL_UNITS)[:, None]


def _forward(layers, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, first_bias, second, second_bias = layers
    hidden = np.tanh(inputs @ first + first_bias)
    return hidden, hidden @ second + second_bias


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def fit_quality(texts: list[str], good: np.ndarray) -> QualityModel:
    """Learn from texts labelled 1 (good) or 0. Every fifth text only sets the
    temperature. If all labels are equal, every text scores that label."""
    parts = [text_units(part) for part in in_parts(texts)] or [text_units([])]
    units, counts = (np.concatenate(arrays) for arrays in zip(*parts))
    vectors = context_vectors([part for part, _ in parts])
    good = good.astype(np.float64)
    of_good = units[np.repeat(good == 1, counts)]
    usual = np.bincount(of_good, minlength=UNITS) @ vectors / max(len(of_good), 1)
    pooled = np.concatenate([pool(vectors, usual, *part) for part in parts])
    share = float(good.mean()) if len(good) else 1.0
    mean, scale = (pooled.mean(axis=0), pooled.std(axis=0) + 1e-3) if len(good) else (np.zeros(DIMENSIONS), np.ones(DIMENSIONS))
    chooser = np.random.default_rng(11)
    weights = [chooser.normal(0, 0.2, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), chooser.normal(0, 0.2, HIDDEN), np.zeros(1)]
    if share in (0.0, 1.0):
        return QualityModel(vectors, usual, mean, scale, (weights[0], weights[1], weights[2] * 0, 40.0 * (2 * share - 1)), 1.0, share)
    inputs = (pooled - mean) / scale
    order = chooser.permutation(len(good))
    held, used = order[::5], np.setdiff1d(order, order[::5]) if len(order) >= 20 else order
    # Both labels weigh as their share in the sample.
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, STEPS + 1):
        hidden, odds = _forward(weights, inputs[used])
        wrong = (good[used] - _chance(odds)) / len(used)
        back = np.outer(wrong, weights[2]) * (1 - hidden**2)
        rises = [inputs[used].T @ back, back.sum(axis=0), hidden.T @ wrong, np.array([wrong.sum()])]
        for weight, rise, (first, second) in zip(weights, rises, moments):
            rise = rise - 1e-4 * weight
            first += 0.1 * (rise - first)
            second += 0.01 * (rise**2 - second)
            weight += 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    _, odds = _forward(weights, inputs[held])
    choices = np.geomspace(0.25, 8, 41)
    losses = [-np.log(np.where(good[held] == 1, _chance(odds / t), 1 - _chance(odds / t)) + 1e-12).mean() for t in choices]
    return QualityModel(vectors, usual, mean, scale, (weights[0], weights[1], weights[2], float(weights[3][0])), float(choices[int(np.argmin(losses))]), share)


def rate_texts(model: QualityModel, texts: list[str | None]) -> np.ndarray:
    """The probability that each text is good. One without any characters but
    white space, or null, scores the share of good texts in the sample."""
    units, counts = text_units(texts)
    _, odds = _forward(model.layers, (pool(model.vectors, model.usual, units, counts) - model.mean) / model.scale)
    return np.where(counts > 0, _chance(odds / model.temperature), model.empty_score)


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on a bounded sample of the labelled documents."""
    return fit_quality(*sample_texts(docs, labels, "quality", EXAMPLES_PER_LABEL))


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id") -> DataFrame:
    """The id column and ``score`` (0 to 1) of every row; other columns are left out."""
    return score_texts(docs, model, lambda m, texts: [pa.array(rate_texts(m, texts))], [StructField("score", DoubleType())], [id_column])


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The rows that score ``least`` or more, with all their columns."""
    return keep_texts(docs, model, lambda m, texts: rate_texts(m, texts) >= least)
