"""Toxic passages and documents, tagged by a linear-chain conditional random field.

Each word is clean or toxic. A word's own evidence is the weight of its
spelling and its first letters, which carries over to forms not seen before;
two more weights say how toxicity continues from word to word. The marginal
probability of each word comes from the forward-backward recursions, run over
many texts at once. A document scores as its most toxic word does, so that
length alone makes no text toxic.

Only documents are labelled. Words to learn from are labelled by association:
in a toxic document, those whose spelling or beginning turns up in toxic
documents significantly more often than in others; failing that, the word with
the strongest such link. All other words are clean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from clickweave.llm.labelled import keep_texts, sample_texts, score_texts
from clickweave.llm.words import Words, find_words, in_parts, mix, range_sums

PREFIXES = (3, 4, 5, 6)
EXAMPLES_PER_LABEL = 1000
# The share of toxic documents among those with a word or beginning that marks toxicity.
PURITY = 0.95
# Documents are independent of each other where neighbouring words are not: each counts as much as two words.
DOCUMENT_WEIGHT = 2.0
# Words, about, that one step of learning works on at once; all are used in each step.
TOGETHER = 300_000
STEPS = 30
# Words of a stretch that is worked off side by side with others, and words before it that let its start forget its guess.
STRETCH, LEAD = 512, 128
STRONGEST_CHAIN = 3.0


def features(words: Words) -> np.ndarray:
    """Hashes of each word's spelling and of its beginnings, a row per word."""
    spans = [(words.starts, words.ends, 0)]
    spans += [(words.starts, np.minimum(words.starts + size, words.ends), size) for size in PREFIXES]
    return np.stack([mix(range_sums(words.codes, a, b) + np.uint64(k)) for a, b, k in spans], axis=1)


@dataclass
class ToxicityModel:
    known: np.ndarray  # hashes of the spellings and beginnings that have a weight, in order
    weights: np.ndarray  # their weights for toxic; the last is 0 and stands for all others
    bias: float
    to_toxic: float  # from a clean word to a toxic one, against clean to clean
    to_clean: float
    stay_toxic: float

    def evidence(self, found: np.ndarray) -> np.ndarray:
        return self.weights[self.places(found)].sum(axis=1) + self.bias

    def places(self, found: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, found)
        return np.where(np.append(self.known, np.uint64(0))[at] == found, at, len(self.known))


def _recursion(evidence: np.ndarray, first: np.ndarray, model: ToxicityModel, backward: bool) -> np.ndarray:
    """Log odds passed on to each word from the words before it, or after it."""
    into_toxic, into_clean = (model.to_clean, model.to_toxic) if backward else (model.to_toxic, model.to_clean)
    stretches = -(-len(evidence) // STRETCH)
    at = np.arange(stretches) * STRETCH - LEAD
    padded = np.zeros(stretches * STRETCH + LEAD)
    padded[LEAD : LEAD + len(evidence)] = evidence
    alone = np.ones(len(padded), dtype=bool)
    alone[LEAD : LEAD + len(evidence)] = first
    out = np.zeros(len(padded))
    carried = np.zeros(stretches)
    for step in range(STRETCH + LEAD):
        here = at + step + LEAD
        odds = np.exp(np.clip(carried, -40, 40))
        passed = np.log((np.exp(into_toxic) + np.exp(model.stay_toxic) * odds) / (1 + np.exp(into_clean) * odds))
        passed = np.where(alone[here], 0.0, passed)
        if step >= LEAD:
            out[here] = passed
        carried = passed + padded[here]
    return out[LEAD : LEAD + len(evidence)]


def marginals(evidence: np.ndarray, first: np.ndarray, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's log odds of being toxic, and its forward and backward parts.
    ``first`` marks the first word of each text."""
    forward = _recursion(evidence, first, model, backward=False)
    last = np.append(first[1:], True)[: len(first)]
    backward = _recursion(evidence[::-1], last[::-1], model, backward=True)[::-1]
    return forward + evidence + backward, forward, backward


def _first_words(counts: np.ndarray) -> np.ndarray:
    first = np.zeros(int(counts.sum()), dtype=bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    return first


def _link(kind: np.ndarray, unit: np.ndarray, bad: np.ndarray, share: float) -> np.ndarray:
    """How much more often than by ``share`` each kind of word is in toxic
    documents, as a gain in log likelihood, if it counts once for each unit."""
    pairs, at = np.unique(kind * (int(unit.max()) + 1) + unit, return_index=True)
    seen, hits = np.bincount(kind[at]), np.bincount(kind[at], bad[at])
    rate = np.clip(hits / seen, 1e-9, 1 - 1e-9)
    gain = hits * np.log(rate / share) + (seen - hits) * np.log((1 - rate) / (1 - share))
    return np.where(rate >= PURITY, gain, 0)


def label_words(found: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label the words of labelled documents by association; also return the
    hashes of the spellings and beginnings that show toxicity."""
    doc = np.repeat(np.arange(len(toxic)), counts)
    bad = toxic[doc] == 1
    # The weaker of two links counts. In one, a word counts once for each word that it follows, so that copies of a
    # passage add no evidence; in the other, once for each document, so that one document's habits add none.
    previous = np.append(np.uint64(0), found[:-1, 0])
    _, follows = np.unique(previous, return_inverse=True)
    strength = np.zeros(found.shape)
    for column in range(found.shape[1]):
        _, kind = np.unique(found[:, column], return_inverse=True)
        strength[:, column] = np.minimum(_link(kind, follows, bad, bad.mean()), DOCUMENT_WEIGHT * _link(kind, doc, bad, toxic.mean()))[kind]
    strength[~bad] = 0
    # A link counts if chance gives less than one such among all spellings.
    chance = np.log(max(found.shape[0], 2))
    strong = strength > chance
    labels = strong.any(axis=1)
    has = np.bincount(doc, labels, len(toxic)) > 0
    best = np.zeros(len(toxic))
    np.maximum.at(best, doc, strength.max(axis=1))
    strong |= (~has[doc] & (best[doc] > 0.75 * chance))[:, None] & (strength == best[doc][:, None])
    return strong.any(axis=1), np.unique(found[strong])


@dataclass
class Examples:
    """Labelled words of some whole texts. Word ``word[i]`` has the weight number ``mark[i]``."""

    labels: np.ndarray
    first: np.ndarray
    word: np.ndarray
    mark: np.ndarray


def _examples(model: ToxicityModel, found: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> list[Examples]:
    """All words, in parts of about ``TOGETHER``."""
    ends = np.cumsum(counts)
    cuts = np.unique(np.concatenate([[0], ends[np.flatnonzero(np.diff(ends // TOGETHER, append=-1))]]))
    first = _first_words(counts)
    out = []
    for start, end in zip(cuts[:-1], cuts[1:]):
        places = model.places(found[start:end])
        word, column = np.nonzero(places < len(model.known))
        out.append(Examples(labels[start:end].astype(np.float64), first[start:end], word, places[word, column]))
    return out


def _rises(model: ToxicityModel, weights: np.ndarray, these: Examples) -> tuple[np.ndarray, np.ndarray]:
    """How the likelihood of the words' labels rises with each weight, and with
    the bias and the three weights between words."""
    labels, inner = these.labels, ~these.first
    evidence = np.bincount(these.word, weights[these.mark], len(labels)) + model.bias
    odds, forward, backward = marginals(evidence, these.first, model)
    wrong = labels - 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
    # Chances of each pair of neighbouring labels: clean-toxic, toxic-clean, toxic-toxic.
    left = np.append(0.0, (forward + evidence)[:-1])[inner]
    right = (evidence + backward)[inner]
    pairs = np.exp(np.clip(np.stack([model.to_toxic + right, model.to_clean + left, model.stay_toxic + left + right]), -40, 40))
    pairs /= 1 + pairs.sum(axis=0)
    a, b = np.append(0.0, labels[:-1])[inner], labels[inner]
    seen = np.array([((1 - a) * b).sum(), (a * (1 - b)).sum(), (a * b).sum()])
    return np.bincount(these.mark, wrong[these.word], len(weights)), np.append(wrong.sum(), seen - pairs.sum(axis=1))


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0 by gradient ascent on the
    likelihood of the word labels. Without both labels, nothing is toxic."""
    model = ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(1), -6.0, -2.0, 0.0, 0.0)
    if len(set(toxic.tolist())) < 2:
        return model
    parts = [(features(words), words.counts) for words in map(find_words, in_parts(texts))]
    found, counts = (np.concatenate(arrays) for arrays in zip(*parts))
    labels, model.known = label_words(found, counts, toxic.astype(np.float64))
    chain = np.array([model.bias, model.to_toxic, model.to_clean, model.stay_toxic])
    weights = np.zeros(len(model.known) + 1)
    mean = [np.zeros(len(weights)), np.zeros(4)]
    square = [np.zeros(len(weights)), np.zeros(4)]
    examples = _examples(model, found, labels, counts)
    for step in range(1, STEPS + 1):
        model.bias, model.to_toxic, model.to_clean, model.stay_toxic = chain.tolist()
        rise = [-0.02 * weights, -0.02 * chain]
        for example in examples:
            for total, part in zip(rise, _rises(model, weights, example)):
                total += part
        for k, (target, rate) in enumerate(((weights, 0.3), (chain, 0.1))):
            mean[k] = 0.9 * mean[k] + 0.1 * rise[k]
            square[k] = 0.99 * square[k] + 0.01 * rise[k] ** 2
            target += rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-3)
        weights[-1] = 0
        # The recursions start each stretch afresh, which is exact only while the chain forgets.
        chain[1:] = np.clip(chain[1:], -STRONGEST_CHAIN, STRONGEST_CHAIN)
    model.bias, model.to_toxic, model.to_clean, model.stay_toxic = chain.tolist()
    model.weights = weights
    return model


def tag_texts(model: ToxicityModel, texts: list[str | None]) -> tuple[np.ndarray, list[list[dict]]]:
    """Each text's score, and the offsets of its toxic words. A text without
    words, or null, scores 0."""
    words = find_words(texts)
    scores = np.zeros(len(texts))
    spans: list[list[dict]] = [[] for _ in texts]
    if not len(words.starts):
        return scores, spans
    odds, _, _ = marginals(model.evidence(features(words)), _first_words(words.counts), model)
    chance = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
    has = words.counts > 0
    scores[has] = np.maximum.reduceat(chance, words.first[:-1][has])
    begins = np.concatenate([[0], np.cumsum([len(text or "") + 1 for text in texts])])
    toxic = np.flatnonzero(chance >= 0.5)
    for text, start, end in zip(np.searchsorted(words.first, toxic, "right") - 1, words.starts[toxic], words.ends[toxic]):
        spans[text].append({"start": int(start - begins[text]), "end": int(end - begins[text])})
    return scores, spans


SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


def _columns(model: ToxicityModel, texts: list[str | None]) -> list[pa.Array]:
    scores, spans = tag_texts(model, texts)
    return [pa.array(scores), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on a bounded sample of the labelled documents."""
    return fit_toxicity(*sample_texts(docs, labels, "toxic", EXAMPLES_PER_LABEL))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id") -> DataFrame:
    """The id column, ``score`` (0 to 1) and ``spans``, the offsets of toxic
    words, for every row; other columns are left out."""
    return score_texts(docs, model, _columns, [StructField("score", DoubleType()), StructField("spans", SPANS)], [id_column])


def keep_clean(docs: DataFrame, model: ToxicityModel, below: float = 0.5) -> DataFrame:
    """The rows that score under ``below``, with all their columns."""
    return keep_texts(docs, model, lambda model, texts: tag_texts(model, texts)[0] < below)
