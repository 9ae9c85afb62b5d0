"""Turns a document table into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the
stage before it kept, and returns a DataFrame; ``run`` writes each result as
Parquet and reads it again for the next. Classifiers learn from the labelled
documents of ``sf_dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickweave.llm.byte_bpe import read_ranks
from clickweave.llm.jaccard_join import keep_one_of_each
from clickweave.llm.packing import pack_documents, token_lengths
from clickweave.llm.quality import keep_good, learn_quality
from clickweave.llm.queries import GOOD_FROM, TOXIC_FROM, table, tokenizer_file
from clickweave.llm.toxicity import keep_clean, learn_toxicity
from clickweave.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic passages."""
    model = learn_toxicity(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return keep_clean(docs, model, TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of acceptable quality."""
    model = learn_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return keep_good(docs, model, GOOD_FROM)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: which tokens of which documents each one holds."""
    return pack_documents(token_lengths(docs, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_similar),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``. The stages' results
    stay in a folder of this run under ``spark.checkpoint.dir``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
