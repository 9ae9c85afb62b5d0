"""Byte-pair encoding and decoding with a segment tree over pair ranks.

The leaves of a word's tree hold the ranks of its adjacent symbol pairs, and
every node above them holds the least of the two below, so the root names the
next merge: the lowest rank, the leftmost pair of it. A merge changes the
pairs beside it, which costs three updates of logarithmic length. When the
root holds no rank, the word is done. A word of n bytes thus takes n log n
steps however it merges, also a run of a million equal characters.

Texts are cut into words first, and each Spark task keeps the ids of recent
words, up to a bound in bytes. The trees of many short words are worked off
side by side: one numpy step takes the roots of all of them and does their
merges and updates; only long words are merged one by one. The vocabulary is a ``tokenizers`` JSON file of
a byte-level BPE model. It is read where the job is planned and broadcast; such
a file is a few megabytes and doesn't grow with the data.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from clickweave.llm.batches import list_array, text_slices
from clickweave.llm.byte_bpe import SPACE, SPLIT_PATTERN, WORD
from clickweave.llm.token_counts import byte_symbols

# Words and ids that a task keeps between slices of texts, and what Python adds to each entry.
CACHED_BYTES, ENTRY_BYTES = 150_000_000, 200
NO_MERGE = 1 << 62
# Words of up to this many adjacent pairs are merged side by side, this many at once.
SHORT_PAIRS, WORDS_AT_ONCE = 64, 16_384
SLICE_BYTES = 8_000_000


@dataclass(frozen=True)
class MergeVocabulary:
    """What encoding and decoding need of a tokenizer file.

    ``merges`` maps a pair of ids, ``left << 32 | right``, to its rank;
    ``merged_ids`` gives the id that the merge of each rank makes.
    """

    merges: dict[int, int]
    merged_ids: list[int]
    byte_ids: list[int]
    token_bytes: list[bytes]
    special_ids: dict[str, int]


def read_merges(path: str) -> MergeVocabulary:
    """Read a tokenizer file; fails if it asks for steps not done here."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, splitter = spec["model"], spec["pre_tokenizer"]
    plain = not any(model.get(key) for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
    added = spec["added_tokens"]
    if (
        spec["normalizer"] is not None
        or (splitter["type"], splitter["add_prefix_space"], splitter["use_regex"]) != ("ByteLevel", False, True)
        or not plain
        or any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in added)
    ):
        raise ValueError(f"{path}: not a plain byte-level BPE vocabulary")
    ids = model["vocab"]
    symbols = byte_symbols()
    byte_of = {symbol: value for value, symbol in enumerate(symbols)}
    pairs = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
    special = {token["content"]: token["id"] for token in added}
    token_bytes = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, number in ids.items():
        token_bytes[number] = bytes(byte_of[symbol] for symbol in token)
    for token, number in special.items():
        token_bytes[number] = token.encode()
    return MergeVocabulary(
        merges={ids[left] << 32 | ids[right]: rank for rank, (left, right) in enumerate(pairs)},
        merged_ids=[ids[left + right] for left, right in pairs],
        byte_ids=[ids[symbol] for symbol in symbols],
        token_bytes=token_bytes,
        special_ids=special,
    )


def merge_symbols(symbols: list[int], merges: dict[int, int], merged_ids: list[int]) -> list[int]:
    """One word's ids: merge the leftmost pair of the lowest rank until no
    adjacent pair has one."""
    pairs = len(symbols) - 1
    if pairs < 1:
        return symbols
    # A pair's value is its rank, then its place, so that the lesser of two equal ranks is the one further left.
    width = 1 << (pairs - 1).bit_length()
    found = [merges.get(left << 32 | right, -1) for left, right in zip(symbols, symbols[1:])]
    tree = [NO_MERGE] * width + [rank << 32 | at if rank >= 0 else NO_MERGE for at, rank in enumerate(found)] + [NO_MERGE] * (width - pairs)
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    symbols = [*symbols, -1]
    after = list(range(1, pairs + 2))
    before = list(range(-1, pairs))

    def put(at: int, value: int) -> None:
        node = at + width
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            if other < value:
                value = other
            node >>= 1
            if tree[node] == value:
                return
            tree[node] = value

    while (lowest := tree[1]) != NO_MERGE:
        at = lowest & 0xFFFFFFFF
        gone = after[at]
        symbols[at] = made = merged_ids[lowest >> 32]
        symbols[gone] = -1
        after[at] = following = after[gone]
        if gone < pairs:
            put(gone, NO_MERGE)
        if following <= pairs:
            before[following] = at
            rank = merges.get(made << 32 | symbols[following], -1)
            put(at, rank << 32 | at if rank >= 0 else NO_MERGE)
        else:
            put(at, NO_MERGE)
        if (preceding := before[at]) >= 0:
            rank = merges.get(symbols[preceding] << 32 | made, -1)
            put(preceding, rank << 32 | preceding if rank >= 0 else NO_MERGE)
    return [symbol for symbol in symbols if symbol >= 0]


class MergeForest:
    """Merges many short words at once, each with a segment tree of its own."""

    def __init__(self, vocabulary: MergeVocabulary):
        pairs = np.array(sorted(vocabulary.merges.items()), dtype=np.int64).reshape(-1, 2)
        self.pairs, self.ranks = pairs.T.copy()
        self.merged_ids = np.array(vocabulary.merged_ids, dtype=np.int64)
        self.byte_ids = np.array(vocabulary.byte_ids, dtype=np.int64)

    def pair_values(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the leaf ``at`` holds for a pair of symbols: its rank and place."""
        if not len(self.pairs):
            return np.full(left.shape, NO_MERGE)
        wanted = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        known = (self.pairs[found] == wanted) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[found] << 32 | at, NO_MERGE)

    def merge(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words with at most ``width`` pairs, a power of two: all
        in a row, and how many each word has. Words are ranges of ``data``."""
        count, places = len(starts), np.arange(width + 1)
        # Column width + 1 stands for what comes before the first symbol and after the last.
        symbols = np.full((count, width + 2), -1, dtype=np.int64)
        inside = places < sizes[:, None]
        symbols[:, :-1][inside] = self.byte_ids[data[(starts[:, None] + places)[inside]]]
        after = np.tile(np.append(places + 1, 0), (count, 1))
        before = np.tile(np.append(places - 1, 0), (count, 1))
        before[:, 0] = width + 1
        tree = np.empty((2 * width, count), dtype=np.int64)
        tree[width:] = self.pair_values(symbols[:, :width], symbols[:, 1 : width + 1], places[:width]).T
        level = width
        while level > 1:
            tree[level // 2 : level] = np.minimum(tree[level : 2 * level : 2], tree[level + 1 : 2 * level : 2])
            level //= 2
        while len(active := np.flatnonzero(tree[1] != NO_MERGE)):
            lowest = tree[1, active]
            at = lowest & 0xFFFFFFFF
            gone = after[active, at]
            symbols[active, at] = made = self.merged_ids[lowest >> 32]
            symbols[active, gone] = -1
            after[active, at] = following = after[active, gone]
            before[active, following] = at
            preceding = before[active, at]
            first = preceding == width + 1
            leaves = np.stack([np.minimum(gone, width - 1), np.minimum(at, width - 1), np.where(first, at, preceding)])
            tree[width + gone[gone < width], active[gone < width]] = NO_MERGE
            tree[width + at, active] = self.pair_values(made, symbols[active, following], at)
            some = np.flatnonzero(~first)
            tree[width + preceding[some], active[some]] = self.pair_values(symbols[active[some], preceding[some]], made[some], preceding[some])
            nodes = (leaves + width) >> 1
            while nodes[0, 0] >= 1:
                tree[nodes, active] = np.minimum(tree[2 * nodes, active], tree[2 * nodes + 1, active])
                nodes >>= 1
        left = symbols >= 0
        return symbols[left], left.sum(axis=1)


class TreeEncoder:
    """Encodes and decodes texts, keeping the ids of recent words."""

    def __init__(self, vocabulary: MergeVocabulary):
        self.vocabulary = vocabulary
        self.forest = MergeForest(vocabulary)
        self.split = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]"))
        special = sorted(vocabulary.special_ids, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")" if special else "((?!))")
        self.words: dict[str, bytes] = {}
        self.held = 0

    def encode_pieces(self, pieces: list[str]) -> tuple[bytes, np.ndarray]:
        """The ids of all pieces, matches of the split pattern, in a row, and
        how many each has."""
        encoded = [piece.encode() for piece in pieces]
        sizes = np.array(list(map(len, encoded)), dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        counts = np.zeros(len(pieces), dtype=np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        known, low, width = self.vocabulary, 0, 1
        while width <= SHORT_PAIRS:
            members = np.flatnonzero((sizes > low) & (sizes <= width + 1))
            for some in np.split(members, range(WORDS_AT_ONCE, len(members), WORDS_AT_ONCE)):
                ids, counts[some] = self.forest.merge(data, starts[some], sizes[some], width)
                done.append((some, ids))
            low, width = width + 1, 2 * width
        for at in np.flatnonzero(sizes > low).tolist():
            ids = merge_symbols([known.byte_ids[value] for value in encoded[at]], known.merges, known.merged_ids)
            counts[at] = len(ids)
            done.append((np.array([at]), np.array(ids)))
        # Back into the order of the pieces.
        row = np.empty(int(counts.sum()), dtype="<u4")
        firsts = np.cumsum(counts) - counts
        for some, ids in done:
            own = counts[some]
            row[np.repeat(firsts[some] - (np.cumsum(own) - own), own) + np.arange(len(ids))] = ids
        return row.tobytes(), counts

    def learn_words(self, words: list[str]) -> None:
        if not words:
            return
        pieces = list(map(self.split.findall, words))
        data, counts = self.encode_pieces([piece for own in pieces for piece in own])
        ends = 4 * np.cumsum(counts)[np.cumsum(list(map(len, pieces))) - 1]
        self.held += ENTRY_BYTES * len(words) + 4 * sum(map(len, words)) + len(data)
        ends = ends.tolist()
        self.words.update((word, data[start:end]) for word, start, end in zip(words, [0, *ends], ends))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers in a row."""
        if self.held > CACHED_BYTES:
            self.words.clear()
            self.held = 0
        # Every second part is a special token.
        parts = [self.special.split(text) if text else [] for text in texts]
        found = [[WORD.findall(part) for part in own[::2]] for own in parts]
        self.learn_words(list(set().union(*(words for own in found for words in own)).difference(self.words)))
        look_up, special = self.words.__getitem__, self.vocabulary.special_ids
        rows = []
        for own, plain in zip(parts, found):
            ids = [b"".join(map(look_up, words)) for words in plain]
            for at, token in enumerate(own[1::2]):
                ids[at] += special[token].to_bytes(4, "little")
            rows.append(b"".join(ids))
        return rows

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for, special tokens included."""
        tokens = map(self.vocabulary.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        return b"".join(tokens).decode("utf-8", "replace")


def _encoding(shared, packed: bool, decoded: bool, schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(shared.value)
        for batch, texts in text_slices(batches, 1, SLICE_BYTES):
            rows = encoder.encode(texts)
            if packed:
                columns = [batch.column(0), pa.array(rows, pa.binary())]
            else:
                lengths = np.array([len(row) // 4 for row in rows])
                columns = [batch.column(0), list_array(np.frombuffer(b"".join(rows), dtype="<i4"), lengths, pa.int32())]
            if decoded:
                columns.append(pa.array([encoder.decode(row) for row in rows], pa.string()))
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return run


def encode_with_merges(
    docs: DataFrame, vocabulary: MergeVocabulary, id_column: str = "doc_id", text_column: str = "text", packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Token ids of every text: the id column, ``token_ids`` and, if asked for,
    ``decoded``, the text that the ids decode to.

    ``token_ids`` is an array or, if ``packed``, little-endian unsigned 32-bit
    integers in a row, as files of training tokens hold them. Every row gives
    one row, also rows that repeat or have no id. A null or empty text has no
    tokens. The string of a special token inside a text becomes that token.
    Other columns of ``docs`` are left out, whatever their names.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = docs.select(id_column, text_column)
    fields = [rows.schema[0], StructField("token_ids", BinaryType() if packed else ArrayType(IntegerType()))]
    if decoded:
        fields.append(StructField("decoded", StringType()))
    schema = StructType(fields)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return rows.mapInArrow(_encoding(shared, packed, decoded, to_arrow_schema(schema)), schema)
