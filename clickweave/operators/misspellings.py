"""Search phrases that look like typing errors of common ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.operators.traffic import search_keyword_counts

SHORTEST_MISSPELT = 5
TIMES_AS_COMMON = 5


def _without_one(phrase: str) -> Column:
    """Hashes of the phrase and of all that is left of it when one character
    is taken away."""
    places = F.sequence(F.lit(0), F.char_length(phrase))
    return F.array_distinct(F.transform(places, lambda at: F.xxhash64(F.concat(F.substring(phrase, F.lit(1), at - 1), F.substring(phrase, at + 1, F.char_length(phrase))))))


def _swapped(one: str, other: str) -> Column:
    """Whether the phrases, which have the same length, differ in two
    neighbouring characters that changed places."""
    places = F.sequence(F.lit(1), F.char_length(one) - 1)
    return F.exists(
        places,
        lambda at: F.concat(F.substring(one, F.lit(1), at - 1), F.substring(one, at + 1, F.lit(1)), F.substring(one, at, F.lit(1)), F.substring(one, at + 2, F.char_length(one)))
        == F.col(other),
    )


def misspelt_search_phrases(actions: DataFrame, shortest: int = SHORTEST_MISSPELT, times: int = TIMES_AS_COMMON) -> DataFrame:
    """Phrases of ``shortest`` characters or more with a phrase one edit away
    that is searched ``times`` as often, and the most searched such phrase.

    An edit inserts, deletes or replaces one character or swaps two
    neighbours. Phrases one edit apart have something in common once one
    character at most is taken from each, so an equi-join on the hashes of what
    is left finds all pairs; each is then checked exactly.
    """
    phrases = search_keyword_counts(actions).select("keyword", "searches")
    rare = phrases.where(F.char_length("keyword") >= shortest).select("keyword", "searches", F.explode(_without_one("keyword")).alias("rest"))
    common = phrases.where((F.char_length("keyword") >= shortest - 1) & (F.col("searches") >= times)).select(
        F.col("keyword").alias("original"), F.col("searches").alias("original_searches"), F.explode(_without_one("keyword")).alias("rest")
    )
    pairs = rare.join(common, "rest").where(F.col("original_searches") >= times * F.col("searches")).select("keyword", "searches", "original", "original_searches").distinct()
    distance = F.levenshtein("keyword", "original", 2)
    same_length = F.char_length("keyword") == F.char_length("original")
    near = pairs.where((distance == 1) | ((distance == 2) & same_length & _swapped("keyword", "original")))
    best = F.min(F.struct((-F.col("original_searches")).alias("order"), "original")).alias("best")
    return near.groupBy("keyword", "searches").agg(best).select("keyword", "searches", "best.original", (-F.col("best.order")).alias("original_searches"))
