"""Words of many texts at once, as arrays of positions and hashes.

A word is a run of letters, marks and digits, lower case; all else separates
words. Text is laid out as one array of code points, so that finding and
hashing words costs a few vector operations and no Python step per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    return np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)])


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 2**64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, dtype=np.uint64)])) for b in (BASE, inverse))


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent polynomial hash of each range of ``values``."""
    size = 1 << max(10, int(len(values)).bit_length())
    powers, inverses = _powers(size)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values.astype(np.uint64) * powers[: len(values)])])
    return (sums[ends] - sums[starts]) * inverses[starts]


@dataclass
class Words:
    """Words of some texts: ``codes[starts[i]:ends[i]]`` spells word ``i``;
    text ``t`` has the words from ``first[t]`` up to ``first[t + 1]``."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return mix(range_sums(self.codes, self.starts, self.ends))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' code points, a line break after each, and where each ends."""
    codes = np.frombuffer("".join(f"{text}\n" for text in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return codes, np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)


def in_parts(texts: list[str | None], most: int = 1_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``most`` characters at most."""
    start = chars = 0
    for at, text in enumerate(texts):
        if chars and chars + len(text or "") > most:
            yield texts[start:at]
            start, chars = at, 0
        chars += len(text or "")
    if start < len(texts):
        yield texts[start:]


def lower_case(text: str) -> str:
    """Lower case with each character kept in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def find_words(texts: list[str | None]) -> Words:
    """The words of each text; a null text has none."""
    codes, text_ends = code_points([lower_case(text) if text else "" for text in texts])
    inside = _word_characters()[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    return Words(codes, starts, ends, np.concatenate([[0], np.searchsorted(starts, text_ends)]))
