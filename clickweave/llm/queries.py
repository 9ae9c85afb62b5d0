"""Reports that apply this package's operators to a data folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.byte_bpe import encode_texts, read_ranks
from clickweave.llm.grid_join import join_close_vectors
from clickweave.llm.html_text import extract_main_text
from clickweave.llm.jaccard_join import join_similar_texts
from clickweave.llm.labelled import fold
from clickweave.llm.language import identify_languages, learn_languages
from clickweave.llm.merge_tree import encode_with_merges, read_merges
from clickweave.llm.metric_search import search_greatest_products
from clickweave.llm.packing import pack_documents, token_lengths
from clickweave.llm.quality import learn_quality, score_quality
from clickweave.llm.token_counts import count_text_tokens, read_vocabulary
from clickweave.llm.toxicity import learn_toxicity, score_toxicity

# The context length that longer documents are reported against.
CONTEXT_TOKENS = 2048
# The scores from which a document counts as toxic, and as good.
TOXIC_FROM, GOOD_FROM = 0.5, 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder of tokenizer vocabularies, ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of tokens and digests of its ids and of the
    text they decode to, to compare tokenized copies of a corpus."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = encode_texts(table(spark, data_dir, "documents"), ranks, decoded=True)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of tokens and digests of its packed ids and of
    the text they decode to."""
    vocabulary = read_merges(tokenizer_file("byte_bpe_50k.json"))
    encoded = encode_with_merges(table(spark, data_dir, "documents"), vocabulary, packed=True, decoded=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its bytes and tokens, and whether it exceeds the context."""
    vocabulary = read_vocabulary(tokenizer_file("word_bpe_49k.json"))
    counts = count_text_tokens(table(spark, data_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of permitted lengths."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return pack_documents(token_lengths(table(spark, data_dir, "documents"), ranks))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group of near duplicates and how many it links with."""
    return join_similar_texts(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely it is toxic, with the offsets of toxic words."""
    docs = table(spark, data_dir, "documents")
    scored = score_toxicity(docs, learn_toxicity(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely it is of good quality."""
    docs = table(spark, data_dir, "documents")
    scored = score_quality(docs, learn_quality(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the language of its text."""
    docs = table(spark, data_dir, "documents")
    named = identify_languages(docs, learn_languages(docs))
    return named.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page, its main text and that text's length."""
    return extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the greatest inner product."""
    return search_greatest_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, its links with others of its label, and its group."""
    return join_close_vectors(table(spark, data_dir, "embeddings"))
