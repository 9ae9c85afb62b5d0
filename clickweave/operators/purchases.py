"""What leads to payments, and which orders still wait for one.

A payment or order that the log repeats counts once, so rows are reduced to
distinct actions before they are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.actions import is_action
from clickweave.functions.times import epoch_micros
from clickweave.operators.traffic import normalized_keyword, timed_rows
from clickweave.schema import ACTION_IDENTITY


def payments_by_search_phrase(actions: DataFrame) -> DataFrame:
    """Per search phrase, the payments that followed it.

    A payment is credited to the latest search strictly before it in its
    session, to the first phrase in code point order where several share that
    time, and to the null phrase if there was none. Sessions reach the window as
    one row per moment at which they searched or paid.
    """
    rows = actions.where(F.col("session_id").isNotNull() & F.col("action").isin("pay", "searchkeys"))
    phrase = F.when(is_action("searchkeys"), F.nullif(normalized_keyword(), F.lit("")))
    moments = (
        timed_rows(rows.select(*ACTION_IDENTITY).distinct())
        .groupBy("session_id", epoch_micros(F.col("ts")).alias("at"))
        .agg(F.count_if(is_action("pay")).alias("paid"), F.min(phrase).alias("phrase"))
    )
    earlier = Window.partitionBy("session_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    search = F.max(F.when(F.col("phrase").isNotNull(), F.struct("at", "phrase"))).over(earlier)
    credited = moments.withColumn("search", search).where(F.col("paid") > 0)
    lag_s = (F.col("at") - F.col("search.at")) / F.lit(1_000_000)
    return credited.groupBy(F.col("search.phrase").alias("keyword")).agg(
        F.sum("paid").cast("bigint").alias("payments"),
        F.count_distinct("session_id").alias("sessions"),
        (F.sum(F.col("paid") * lag_s) / F.sum("paid")).alias("avg_lag_s"),
    )


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Per user and product, the orders without a payment at or after them.

    One payment settles all earlier orders of the product, so only a user's
    last payment of it matters, and payments reach the join as one row each
    per user and product.
    """

    def rows(kind: str) -> DataFrame:
        product = F.col(f"{kind}_product_id")
        return actions.where(is_action(kind) & F.col("user_id").isNotNull() & product.isNotNull()).withColumn("product_id", product)

    paid = timed_rows(rows("pay")).groupBy("user_id", "product_id").agg(F.max("ts").alias("paid_at"))
    ordered = timed_rows(rows("order").select(*ACTION_IDENTITY, "product_id").distinct()).select("user_id", "product_id", "ts")
    return (
        ordered.join(paid, ["user_id", "product_id"], "left")
        .where(F.col("paid_at").isNull() | (F.col("ts") > F.col("paid_at")))
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.min("ts").alias("first_time"), F.max("ts").alias("last_time"))
    )
