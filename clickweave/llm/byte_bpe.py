"""Byte-level BPE: texts to token ids and back, by replaying merges.

Each Spark task gathers the distinct words of a slice of texts and merges them
all together: an inverted index leads from the rank of a token pair to the
positions where the pair stands, ranks are taken in order, and a merge looks
again only at its two neighbours. Texts are then put together from the ids of
their words, which stay in a bounded cache between slices.

The vocabulary is a rank file (one base64 token and its rank per line). It is
read where the job is planned and sent to the executors as a broadcast; such a
file is a few megabytes and doesn't grow with the data.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from clickweave.llm.batches import list_array, text_slices

# The characters of Unicode's White_Space property, as rank files' split patterns mean by \s.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split pattern that the rank files were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A word with the space before it, or white space. No match of SPLIT_PATTERN crosses from one of these into the next,
# so each is split on its own, and only once however often it occurs.
WORD = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

# Bytes of words and ids to keep, about, and what one word takes beside its characters and ids.
CACHED_BYTES, ENTRY_BYTES = 150_000_000, 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_word(symbols: list[int], ranks: dict[bytes, int], token_bytes: list[bytes]) -> list[int]:
    """One word's ids by the definition: merge the lowest pair until none is left."""
    symbols = list(symbols)
    while True:
        pairs = [(ranks.get(token_bytes[a] + token_bytes[b], -1), at) for at, (a, b) in enumerate(zip(symbols, symbols[1:]))]
        rank, at = min((pair for pair in pairs if pair[0] >= 0), default=(-1, 0))
        if rank < 0:
            return symbols
        symbols[at : at + 2] = [rank]


def alternate(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of positions where pairs of equal symbols stand, those that merge from
    the left: in a run of overlapping pairs, every second one."""
    order = np.arange(len(at))
    starts = np.ones(len(at), dtype=bool)
    starts[1:] = after[at[:-1]] != at[1:]
    return at[(order - np.maximum.accumulate(np.where(starts, order, 0))) % 2 == 0]


class MergeReplay:
    """Applies a vocabulary's merges to many words at once, in order of rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        # Every pair of tokens whose bytes together are a token, in order, with the rank of that token.
        merges = [
            (left << 32 | right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        self.pairs, self.pair_ranks = np.array(sorted(merges), dtype=np.int64).reshape(-1, 2).T.copy()

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, -1 if no merge joins them."""
        pairs = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in a row, and how many each word has."""
        sizes = np.array([len(word) for word in words], dtype=np.int64)
        # All words in one row, with -1 before, between and after them; a symbol merged into the one before it becomes -2.
        ends = np.cumsum(sizes + 1)
        symbols = np.full(int(sizes.sum()) + len(words) + 1, -1, dtype=np.int64)
        inside = np.ones(len(symbols), dtype=bool)
        inside[0] = inside[ends] = False
        symbols[inside] = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        first_symbols = symbols.copy()
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)
        pair_rank = np.full(len(symbols), -1, dtype=np.int64)
        positions: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []
        unusual: list[np.ndarray] = []

        def note(at: np.ndarray) -> None:
            """Rank the pairs that now stand at these positions and index them."""
            at = at[(symbols[at] >= 0) & (symbols[after[at]] >= 0)]
            if not len(at):
                return
            pair_rank[at] = found = self.rank_pairs(symbols[at], symbols[after[at]])
            at, found = at[found >= 0], found[found >= 0]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.diff(found, prepend=-1))
            for rank, some in zip(found[cuts].tolist(), np.split(at, cuts[1:])):
                if rank in positions:
                    positions[rank].append(some)
                else:
                    positions[rank] = [some]
                    heapq.heappush(queue, rank)

        note(np.arange(len(symbols) - 1))
        while queue:
            rank = heapq.heappop(queue)
            at = np.concatenate(positions.pop(rank))
            at = np.sort(at[pair_rank[at] == rank])
            at = at[np.diff(at, prepend=-1) > 0]
            if len(at) > 1 and (after[at[:-1]] == at[1:]).any():
                at = alternate(at, after)
            gone = after[at]
            following = after[gone]
            symbols[at], symbols[gone] = rank, -2
            pair_rank[gone] = pair_rank[at] = -1
            after[at], before[following] = following, at
            touched = np.concatenate([before[at], at])
            pair_rank[touched] = -1
            note(touched)
            if queue and queue[0] < rank:  # a merge made a pair that goes before the others of this rank in its word
                unusual.append(touched[(pair_rank[touched] >= 0) & (pair_rank[touched] < rank)])
        left = symbols >= 0
        counts = np.diff(np.cumsum(left)[np.concatenate([[0], ends])])
        ids = symbols[left]
        if unusual:
            starts = np.concatenate([[0], np.cumsum(counts)])
            parts = np.split(ids, starts[1:-1])
            for word in np.unique(np.searchsorted(ends, np.concatenate(unusual))).tolist():
                one = merge_word(first_symbols[ends[word] - sizes[word] : ends[word]].tolist(), self.ranks, self.token_bytes)
                parts[word], counts[word] = np.array(one, dtype=np.int64), len(one)
            ids = np.concatenate(parts)
        return ids, counts


class Encoder:
    """Encodes texts with one vocabulary, keeping the ids of recent words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.replay = MergeReplay(ranks)
        self.split = regex.compile(pattern.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]"))
        self.words: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as 32-bit integers in a row."""
        found = [WORD.findall(text) if text else [] for text in texts]
        if self.held > CACHED_BYTES:
            self.words.clear()
            self.held = 0
        new = list(set().union(*found) - self.words.keys())
        pieces = [self.split.findall(word) for word in new]
        ids, counts = self.replay.encode([piece.encode() for parts in pieces for piece in parts])
        ends = np.cumsum(counts)[np.cumsum([len(parts) for parts in pieces]) - 1] * 4 if new else []
        flat, ends = ids.astype(np.int32).tobytes(), list(ends)
        self.held += ENTRY_BYTES * len(new) + 4 * sum(map(len, new)) + len(flat)
        self.words.update((word, flat[start:end]) for word, start, end in zip(new, [0, *ends], ends))
        look_up = self.words.__getitem__
        return [b"".join(map(look_up, words)) for words in found]


def _encoding(shared, id_at: int, text_at: int, decoded: bool, schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        encoder = Encoder(ranks)
        token_bytes = encoder.replay.token_bytes
        for batch, texts in text_slices(batches, text_at, 12_000_000):
            rows = encoder.encode(texts)
            ids = np.frombuffer(b"".join(rows), dtype=np.int32)
            columns = [batch.column(id_at), list_array(ids, np.array([len(row) // 4 for row in rows]), pa.int32())]
            if decoded:
                columns.append(pa.array([b"".join(map(token_bytes.__getitem__, np.frombuffer(row, dtype=np.int32).tolist())) for row in rows], pa.binary()))
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return run


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text", decoded: bool = False
) -> DataFrame:
    """Token ids of every text: the id column, ``token_ids`` and, if asked for,
    ``decoded``, the bytes that the ids decode to.

    Every row gives one row, also rows that repeat or have no id. A null or
    empty text has no tokens. Special tokens' strings are ordinary text. Other
    columns of ``docs`` are left out, whatever their names.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = docs.select(id_column, text_column)
    fields = [rows.schema[0], StructField("token_ids", ArrayType(IntegerType()))]
    if decoded:
        fields.append(StructField("decoded", BinaryType()))
    schema = StructType(fields)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return rows.mapInArrow(_encoding(shared, 0, 1, decoded, to_arrow_schema(schema)), schema)
