"""A copy of the action log that can be shared outside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.functions.actions import is_action
from clickweave.operators.traffic import normalized_keyword
from clickweave.schema import ACTION_COLUMNS


def keyed_code(secret: str, column: str) -> Column:
    """The SHA-256 digest of the secret, a colon and the value; null for null."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), F.col(column).cast("string")), 256)


def released_actions(actions: DataFrame, secret: str, min_users: int = 5) -> DataFrame:
    """Every row of the log with codes in place of user and session ids, and
    search phrases only where at least ``min_users`` users searched for them.

    Only searches take part in the join with the frequent phrases; all other
    rows, which have no phrase to release, bypass it.
    """
    phrase = normalized_keyword()
    is_search = F.coalesce(is_action("searchkeys") & (phrase != F.lit("")), F.lit(False))
    searches = actions.where(is_search).withColumn("search_keyword", phrase)
    frequent = (
        searches.groupBy("search_keyword")
        .agg(F.count_distinct("user_id").alias("searchers"))
        .where(F.col("searchers") >= min_users)
        .select("search_keyword", F.col("search_keyword").alias("released"))
    )
    columns = [c for c in ACTION_COLUMNS if c != "arrival_ts"]
    released = searches.join(frequent, "search_keyword", "left").withColumn("search_keyword", F.col("released")).select(*columns)
    others = actions.where(~is_search).withColumn("search_keyword", F.lit(None).cast("string")).select(*columns)
    codes = {"user_id": "user_key", "session_id": "session_key"}
    return released.union(others).select(*[keyed_code(secret, c).alias(codes[c]) if c in codes else F.col(c) for c in columns])
