"""Active users over any range of days, from one small summary per day.

A day's summary is a HyperLogLog sketch of its users, of the same size however
many there are. Each landed log day is read once: its users join the summaries
of the days on which they were active, which late rows put before the day they
landed. Joining the same users again changes nothing, so a log day may land
twice, and an update that stopped part way is simply run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructField, StructType

from clickweave import sources
from clickweave.operators.sessions import action_ts
from clickweave.sinks.runs import commit_times, read_latest, write_run
from clickweave.sinks.warehouse import database_for

# 2**14 registers, 16 KB a day: estimates have a standard error of 0.8%.
SKETCH_SIZE = 14
RANGES = (7, 30)
SUMMARIES = StructType([StructField("day", DateType()), StructField("users", BinaryType())])
LANDED = StructType([StructField("action_date", StringType())])


def add_log_days(actions: DataFrame, database: str, days: Sequence[str]) -> None:
    """Add the users of these landed log days to the stored summaries."""
    spark, location = actions.sparkSession, f"{database}/active_users"
    timed = actions.where(F.col("action_date").isin(*days) & F.col("user_id").isNotNull()).select("user_id", F.to_date(action_ts(actions)).alias("day"))
    new = timed.where("day IS NOT NULL").groupBy("day").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users")).persist()
    try:
        touched = [row[0] for row in new.select("day").collect()]
        before = read_latest(spark, location, SUMMARIES, "day").where(F.col("day").isin(*touched)) if touched else spark.createDataFrame([], SUMMARIES)
        write_run(new.union(before).groupBy("day").agg(F.hll_union_agg("users").alias("users")), location, touched)
    finally:
        new.unpersist()
    write_run(spark.createDataFrame([(day,) for day in days], LANDED), f"{database}/active_users_landed", days)


def update_summaries(actions: DataFrame, database: str) -> DataFrame:
    """Add the log days that are not in the summaries yet; returns all
    summaries. Finding new days reads no more than the log's day column."""
    spark = actions.sparkSession
    known = commit_times(spark, f"{database}/active_users_landed")
    days = [row[0] for row in actions.select("action_date").distinct().collect() if row[0] not in known]
    if days:
        add_log_days(actions, database, sorted(days))
    return read_latest(spark, f"{database}/active_users", SUMMARIES, "day")


def users_over_ranges(summaries: DataFrame, ranges: Sequence[int] = RANGES) -> DataFrame:
    """Per active day and number of days, the estimated distinct users of the
    days that end with it: ``day, range_days, est_users``."""
    lengths = F.explode(F.array(*[F.lit(length) for length in ranges])).alias("range_days")
    given = summaries.select("day", "users", lengths)
    ends = given.select("range_days", "users", F.explode(F.sequence("day", F.date_add("day", F.col("range_days") - 1))).alias("day"))
    joined = ends.join(summaries.select("day"), "day", "left_semi").groupBy("day", "range_days").agg(F.hll_union_agg("users").alias("users"))
    return joined.select("day", "range_days", F.hll_sketch_estimate("users").cast("double").alias("est_users"))


def active_users_over_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the folder's summaries up to date and answer from them alone."""
    return users_over_ranges(update_summaries(sources.visit_actions(spark, data_dir), database_for(spark, data_dir)))
