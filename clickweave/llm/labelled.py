"""Bounded samples of labelled texts, and scoring of all texts by a model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clickweave.llm.batches import text_slices

# Characters of text to learn from for each label. Where texts are long, fewer of them reach it.
SAMPLE_CHARACTERS = 10_000_000


def fold(id_column: str = "doc_id", folds: int = 5):
    """A row's fold by its id; fold 0 is held out from learning."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int, characters: int = SAMPLE_CHARACTERS) -> tuple[list[str], np.ndarray]:
    """Texts and labels to learn from: of each value of ``label``, at most
    ``per_label`` rows of ``labels`` (``doc_id`` and the label) outside fold 0,
    in an order given by their ids, until their texts have ``characters``
    characters. Texts are taken whole, so the last one may go beyond that. The
    sample is small enough for the driver."""
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labels.select("doc_id", F.col(label).alias("label"))
        .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & (fold() != 0))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_label)
    )
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    before = F.sum(F.length("text")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("text")
    rows = texts.withColumn("before", before).where(F.col("before") < characters).select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    return rows.column("text").to_pylist(), np.array(rows.column("label").to_pylist())


def score_texts(
    docs: DataFrame, model, score: Callable, fields: list[StructField], columns: list[str], text_column: str = "text", max_bytes: int = 2_000_000
) -> DataFrame:
    """The named columns of every row, followed by what ``score(model, texts)``
    returns: a list of Arrow arrays for ``fields``. The model is broadcast."""
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = docs.select(*columns, F.col(text_column).alias("__text"))
    schema = StructType([*rows.schema.fields[:-1], *fields])
    arrow = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, len(columns), max_bytes):
            found = [*batch.columns[: len(columns)], *score(shared.value, texts)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(found, arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def keep_texts(docs: DataFrame, model, accept: Callable, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts
    ``accept(model, texts)`` marks true."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, at, 2_000_000):
            yield batch.filter(pa.array(accept(shared.value, texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
