"""Token counts of texts by byte-pair merging, without making ids.

A word's symbols form a linked list, and a heap gives the adjacent pair with
the lowest rank. Each merge takes one symbol away, so a word has as many
tokens as it had symbols, less its merges. Equal words are merged once per
slice of texts; their counts stay in a bounded cache.

The vocabulary is a ``tokenizers`` JSON file of a lower-casing BPE model whose
words carry an end mark. Strings of special tokens inside a text count as one
token each, as that library counts them by default.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from clickweave.llm.batches import text_slices
from clickweave.llm.byte_bpe import CACHED_BYTES, ENTRY_BYTES, SPACE

WORD = re.compile(f"[^{SPACE}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if it is printable, else the next unused one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class WordVocabulary:
    """What counting needs of a tokenizer file; a few megabytes."""

    ranks: dict[tuple[str, str], int]
    end_mark: str
    split_pattern: str
    special_tokens: tuple[str, ...]


def read_vocabulary(path: str) -> WordVocabulary:
    """Read the vocabulary; fails if the file asks for steps not done here."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
    split, to_bytes = spec["pre_tokenizer"]["pretokenizers"]
    if steps != ["NFC", "Replace", "Lowercase"] or (split["behavior"], split["invert"], to_bytes["type"]) != ("Removed", True, "ByteLevel"):
        raise ValueError(f"{path}: not a lower-casing BPE vocabulary of whole words")
    merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
    return WordVocabulary(
        ranks={pair: rank for rank, pair in enumerate(merges)},
        end_mark=model["end_of_word_suffix"] or "",
        split_pattern=split["pattern"]["Regex"],
        special_tokens=tuple(token["content"] for token in spec["added_tokens"]),
    )


def count_tokens(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once no adjacent pair can merge."""
    last = len(symbols) - 1
    pairs = [(rank, at) for at in range(last) if (rank := ranks.get((symbols[at], symbols[at + 1]))) is not None]
    if not pairs:
        return last + 1
    heapq.heapify(pairs)
    after = list(range(1, last + 2))
    before = list(range(-1, last))
    merges = 0
    while pairs:
        rank, at = heapq.heappop(pairs)
        gone = after[at]
        if gone > last or ranks.get((symbols[at], symbols[gone])) != rank:
            continue  # one of the two has merged with another since
        symbols[at] += symbols[gone]
        symbols[gone] = ""
        after[at] = following = after[gone]
        merges += 1
        if following <= last:
            before[following] = at
            if (rank := ranks.get((symbols[at], symbols[following]))) is not None:
                heapq.heappush(pairs, (rank, at))
        if (preceding := before[at]) >= 0 and (rank := ranks.get((symbols[preceding], symbols[at]))) is not None:
            heapq.heappush(pairs, (rank, preceding))
    return last + 1 - merges


class TokenCounter:
    """Counts the tokens of texts, keeping the counts of recent words."""

    def __init__(self, vocabulary: WordVocabulary):
        self.ranks = vocabulary.ranks
        self.end_mark = vocabulary.end_mark
        self.symbols = byte_symbols()
        self.split = regex.compile(vocabulary.split_pattern.replace(r"[^\s", f"[^{SPACE}"))
        self.special = re.compile("|".join(map(re.escape, vocabulary.special_tokens)) or "(?!)")
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}
        self.held = 0

    def count_piece(self, piece: str) -> int:
        symbols = [self.symbols[b] for b in piece.encode()]
        symbols[-1] += self.end_mark
        return count_tokens(symbols, self.ranks)

    def count_word(self, word: str) -> int:
        word = unicodedata.normalize("NFC", word)
        # Letter by letter: as a whole, Python would lower a sigma at the end of a word differently.
        word = "".join(map(str.lower, word)) if "Σ" in word else word.lower()
        total = 0
        for piece in self.split.findall(word):
            if piece not in self.pieces:
                self.pieces[piece] = self.count_piece(piece)
                self.held += ENTRY_BYTES + 4 * len(piece)
            total += self.pieces[piece]
        return total

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null or empty text has none."""
        special = [len(self.special.findall(text)) if text and "<|" in text else 0 for text in texts]
        found = [WORD.findall(self.special.sub(" ", text) if some else text) if text else [] for text, some in zip(texts, special)]
        if self.held > CACHED_BYTES:
            self.words.clear()
            self.pieces.clear()
            self.held = 0
        for word in set().union(*found) - self.words.keys():
            self.words[word] = self.count_word(word)
            self.held += ENTRY_BYTES + 4 * len(word)
        look_up = self.words.__getitem__
        return [some + sum(map(look_up, words)) for some, words in zip(special, found)]


def _counting(shared, schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch, texts in text_slices(batches, 1):
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0)
            columns = [batch.column(0), size, pa.array(np.array(counter.count(texts), dtype=np.int64))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return run


def count_text_tokens(docs: DataFrame, vocabulary: WordVocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    Every row gives one row, also rows that repeat or have no id; a null or
    empty text counts 0 and 0. Other columns of ``docs`` are left out,
    whatever their names.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = docs.select(id_column, text_column)
    schema = StructType([rows.schema[0], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return rows.mapInArrow(_counting(shared, to_arrow_schema(schema)), schema)
