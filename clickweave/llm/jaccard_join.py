"""Near-duplicate texts: a join on the Jaccard similarity of word n-grams.

1. Every text gets a key of its words; texts with equal words are one class,
   and only one text of each class goes on.
2. MinHash values of its n-grams, four to a band, give candidates: texts that
   agree in a band meet in that band's bucket. Buckets with the same members
   are compared once, and a bucket of any size is cut into blocks, each pair
   of blocks a task of bounded size.
3. In a task, a pair's MinHash values are compared a few at a time. It is
   dropped once the posterior probability that its similarity reaches the
   threshold falls below a tolerance. Similarities of the remaining pairs are
   computed exactly from all n-grams.
4. Tasks return one row per text with the links they found and one link that
   keeps the group together, never the pairs; connected components of these
   links are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.batches import list_array, text_slices
from clickweave.llm.words import BASE, Words, find_words, mix, range_sums
from clickweave.operators.graphs import connected_components
from clickweave.session import checkpoint_root

BANDS, BAND_ROWS = 25, 4
HASHES = BANDS * BAND_ROWS
COMPARED_AT_ONCE = 20
TOLERANCE = 1e-6
# Texts and characters in one block of a bucket.
BLOCK_ROWS, BLOCK_CHARS = 512, 8_000_000
SLICE_BYTES = 2_000_000
SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * BASE)


def word_ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and how many it has. A
    shorter text is one run of all its words; one without words has none."""
    counts = words.counts
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(runs)), runs)
    starts = words.first[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    ends = np.minimum(starts + size, words.first[1:][text])
    return mix(range_sums(words.hashes(), starts, ends)), runs


def min_hashes(ngrams: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """MinHash values, a row for each text that has n-grams."""
    starts = (np.cumsum(runs) - runs)[runs > 0]
    out = np.empty((len(starts), HASHES), dtype=np.uint32)
    if len(starts):
        for k, seed in enumerate(SEEDS):
            out[:, k] = np.minimum.reduceat((ngrams ^ seed) * (seed | np.uint64(1)), starts) >> np.uint64(32)
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One hash for each band of each row of MinHash values."""
    keys = np.zeros((len(values), BANDS), dtype=np.uint64)
    for row in range(BAND_ROWS):
        keys = mix(keys * BASE + values[:, row::BAND_ROWS].astype(np.uint64) + np.uint64(1))
    return mix(keys + np.arange(BANDS, dtype=np.uint64))


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After each step of comparison, the fewest equal MinHash values with
    which a pair may still reach the threshold, from a uniform prior."""
    least = []
    for n in range(COMPARED_AT_ONCE, HASHES + 1, COMPARED_AT_ONCE):
        # The posterior of the similarity is Beta(m + 1, n - m + 1); its upper tail is a binomial sum.
        total = 0.0
        for m in range(n + 1):
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if total >= tolerance:
                break
        least.append(m)
    return least


def _signatures(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, 1, SLICE_BYTES):
            words = find_words(texts)
            ngrams, runs = word_ngrams(words, size)
            whole = range_sums(words.hashes(), words.first[:-1], words.first[1:])
            second = range_sums(mix(words.hashes() + BASE), words.first[:-1], words.first[1:])
            none = words.counts == 0
            keys = band_keys(min_hashes(ngrams, runs))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(mix(whole).view(np.int64), mask=none),
                    pa.array(mix(second).view(np.int64), mask=none),
                    pa.array([len(text or "") for text in texts], pa.int64()),
                    list_array(keys.ravel().view(np.int64), np.where(none, 0, BANDS), pa.int64()),
                ],
                names=["id", "key1", "key2", "chars", "bands"],
            )

    return run


def exact_links(ngrams: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the pairs have a Jaccard similarity of ``threshold`` or more."""
    sizes = np.array([len(own) for own in ngrams])
    owner = np.repeat(np.arange(len(ngrams)), sizes)
    _, column, seen = np.unique(np.concatenate(ngrams), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    common = np.zeros((len(ngrams), len(ngrams)), dtype=np.float64)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(ngrams), 4096), dtype=np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        common += has @ has.T
    both = common[left, right]
    return both >= threshold * (sizes[left] + sizes[right] - both) - 1e-9


def compare_bucket(values, bands, band, ngrams, side, one_block, threshold, least) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs that this bucket, or pair of its blocks, answers for:
    those that didn't meet in an earlier band."""
    left, right = np.triu_indices(len(side), 1)
    if not one_block:
        across = side[left] != side[right]
        left, right = left[across], right[across]
    for earlier in range(band):
        if not len(left):
            return left, right
        apart = bands[left, earlier] != bands[right, earlier]
        left, right = left[apart], right[apart]
    matches = np.zeros(len(left), dtype=np.int64)
    for step, fewest in enumerate(least):
        some = slice(step * COMPARED_AT_ONCE, (step + 1) * COMPARED_AT_ONCE)
        matches += (values[left, some] == values[right, some]).sum(axis=1)
        alive = matches >= fewest
        left, right, matches = left[alive], right[alive], matches[alive]
    if not len(left):
        return left, right
    used, where = np.unique(np.concatenate([left, right]), return_inverse=True)
    linked = exact_links([ngrams[at] for at in used], where[: len(left)], where[len(left) :], threshold)
    return left[linked], right[linked]


def smallest_linked(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` members, the first member of its linked group."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, left, label[right])
        np.minimum.at(new, right, label[left])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches as tables that hold whole groups, with each group's start."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        columns = [table.column(key).to_numpy() for key in keys]
        starts = np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
        rest = table.slice(starts[-1])
    if rest is not None and rest.num_rows:
        yield rest, np.array([0])


def _comparison(size: int, threshold: float) -> Callable:
    least = least_matches(threshold, TOLERANCE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["bucket", "low", "high"]):
            column = {name: table.column(name).to_numpy() for name in ("id", "copies", "band", "low", "high", "block")}
            texts = table.column("text").combine_chunks()
            text_list = texts if isinstance(texts, pa.Array) else texts.chunk(0)
            ends = np.append(starts[1:], table.num_rows)
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            at = 0
            while at < len(starts):
                # As many groups at a time as have a few thousand texts.
                upto = max(at + 1, int(np.searchsorted(ends, starts[at] + 2 * BLOCK_ROWS, "right")))
                begin, end = starts[at], ends[upto - 1]
                values, bands, ngrams = _sketch(text_list.slice(begin, end - begin).to_pylist(), size)
                for start, stop in zip(starts[at:upto], ends[at:upto]):
                    own, here = slice(start, stop), slice(start - begin, stop - begin)
                    left, right = compare_bucket(
                        values[here], bands[here], int(column["band"][start]), ngrams[here], column["block"][own],
                        column["low"][start] == column["high"][start], threshold, least,
                    )
                    if len(left):
                        ids, copies = column["id"][own], column["copies"][own]
                        links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
                        found = links > 0
                        out.append((ids[found], links[found], ids[smallest_linked(len(ids), left, right)][found]))
                at = upto
            if out:
                ids, links, roots = (np.concatenate(parts).astype(np.int64) for parts in zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(roots)], names=["id", "links", "root"])

    return run


def _sketch(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    values, ngrams = [], []
    start = 0
    while start < len(texts):
        chars, end = 0, start
        while end < len(texts) and (end == start or chars + len(texts[end]) <= SLICE_BYTES):
            chars += len(texts[end])
            end += 1
        hashes, runs = word_ngrams(find_words(texts[start:end]), size)
        values.append(min_hashes(hashes, runs))
        ngrams += [np.unique(own) for own in np.split(hashes, np.cumsum(runs)[:-1])]
        start = end
    values = np.concatenate(values)
    return values, band_keys(values), ngrams


def join_similar_texts(
    docs: DataFrame, threshold: float = 0.8, words: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups of texts linked by similar word n-grams.

    Returns the id column, ``class_id`` (the smallest id of the group) and
    ``n_links`` (how many other rows are similar to this one directly), a row
    for each row of ``docs``. Texts with the same words are similar; one
    without words, or null, is similar to none and is a group of its own. Rows
    that repeat an id are texts of their own, which may be in different groups.
    Ids are whole numbers; a row without an id stands alone. Other columns are
    left out.

    A pair at exactly the threshold of 0.8 shares no band, and so is missed,
    once in about 500,000 cases; pairs above it far less often.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    if _repeats(rows):
        numbered = _numbered(rows)
        found = _number_groups(numbered, threshold, words).drop("row", "first_row")
    else:
        found = _join_texts(rows, threshold, words)
    return found.withColumnRenamed("id", id_column)


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows with a number each, fixed by writing them down."""
    checkpoint_root(rows.sparkSession)
    return rows.withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)


def _number_groups(numbered: DataFrame, threshold: float, words: int) -> DataFrame:
    """The groups of rows whose ids repeat: ``id, class_id, n_links``, the
    row's number and that of the group's first row, by id and then number."""
    texts = numbered.select(F.when(F.col("id").isNotNull(), F.col("row")).alias("id"), "text").where("id IS NOT NULL")
    groups = _join_texts(texts, threshold, words).select(F.col("id").alias("row"), F.col("class_id").alias("group"), "n_links")
    placed = numbered.select("id", "row").join(groups, "row", "left")
    firsts = placed.where("group IS NOT NULL").groupBy("group").agg(F.min(F.struct("id", "row")).alias("first"))
    return placed.join(firsts, "group", "left").select(
        "id", F.col("first.id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "row", F.col("first.row").alias("first_row")
    )


def _join_texts(rows: DataFrame, threshold: float, words: int) -> DataFrame:
    """The groups of ``rows`` of ``id, text`` without repeated ids."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    signatures = rows.mapInArrow(
        _signatures(words), "id long, key1 long, key2 long, chars long, bands array<long>"
    ).checkpoint(eager=True)
    classes = (
        signatures.where("id IS NOT NULL AND key1 IS NOT NULL")
        .groupBy("key1", "key2")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    firsts = signatures.join(classes, (F.col("id") == F.col("first_id")) & (signatures.key1 == classes.key1) & (signatures.key2 == classes.key2))
    members = (
        firsts.select("id", "copies", "chars", F.posexplode("bands").alias("band", "bucket"))
        .dropDuplicates(["bucket", "id"])
        .checkpoint(eager=True)
    )
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("members"), F.sum("chars").alias("all_chars"), F.min("band").alias("band"),
            F.bit_xor(F.xxhash64("id")).alias("own1"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("own2"),
        )
        .where("members > 1")
        # Buckets with the same members: the one of the first band stands for all.
        .groupBy("members", "all_chars", "own1", "own2")
        .agg(F.min(F.struct("band", "bucket")).alias("first"))
        .select(
            "first.bucket",
            F.ceil(F.greatest(F.col("members") / BLOCK_ROWS, F.col("all_chars") / BLOCK_CHARS)).cast("int").alias("blocks"),
        )
    )
    block = F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        members.join(buckets, "bucket")
        .select("id", "copies", "band", "bucket", block.alias("block"), other.alias("other"))
        .select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .drop("other")
    )
    compared = (
        placed.join(rows, "id")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .select("id", "copies", "band", "bucket", "block", "low", "high", "text")
        .mapInArrow(_comparison(words, threshold), "id long, links long, root long")
        .checkpoint(eager=True)
    )
    groups = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        classes.join(links, F.col("first_id") == F.col("id"), "left")
        .drop("id")
        .join(groups, F.col("first_id") == F.col("vertex"), "left")
        .where("copies > 1 OR links > 0")
        .select(
            "key1", "key2",
            F.coalesce("component", "first_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return (
        signatures.select("id", F.when(F.col("id").isNotNull(), F.col("key1")).alias("key1"), "key2")
        .join(found, ["key1", "key2"], "left")
        .select("id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of similar texts, the one with
    the smallest ``doc_id``, and all columns. Different texts all stay, also
    under the same ``doc_id``; so do rows without one."""
    if _repeats(docs.select(F.col("doc_id").alias("id"))):
        numbered = _numbered(docs.withColumnRenamed("row", "__row"))
        groups = _number_groups(numbered.select(F.col("doc_id").cast("long").alias("id"), "text", "row"), threshold, words)
        others = groups.where("row <> first_row").select("row")
        return numbered.join(others, "row", "left_anti").drop("row").select(*["__row" if name == "row" else name for name in docs.columns]).toDF(*docs.columns)
    groups = join_similar_texts(docs, threshold, words)
    others = groups.where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def _repeats(rows: DataFrame) -> bool:
    """Whether any id occurs more than once."""
    return bool(rows.where("id IS NOT NULL").groupBy("id").count().where("count > 1").limit(1).count())
