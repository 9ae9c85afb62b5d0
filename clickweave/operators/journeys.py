"""What sessions do in order: the way from a search to a payment, the page
paths that many of them share, and how many are open at once."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.times import epoch_micros
from clickweave.operators.pages import timed_page_rows
from clickweave.operators.sessions import action_ts

FUNNEL = ["searchkeys", "click", "order", "pay"]
FUNNEL_SECONDS = 1800
# A path counts as frequent from this share of all sessions, and from this many.
PATH_SHARE_PERCENT, PATH_SESSIONS = 1, 10


def session_seconds(actions: DataFrame, *columns: str) -> DataFrame:
    """Rows with a session and a valid time, that time as whole seconds."""
    seconds = (epoch_micros(action_ts(actions)) / 1_000_000).cast("bigint")
    return actions.where(F.col("session_id").isNotNull()).select("session_id", seconds.alias("second"), *columns).where("second IS NOT NULL")


def search_to_payment_funnel(actions: DataFrame, steps: list[str] = FUNNEL, within: int = FUNNEL_SECONDS) -> DataFrame:
    """Per day and step, the sessions that did all steps up to it in order, at
    rising times, at most ``within`` seconds from the first to the last.

    For each action, the latest start from which the steps before it lead up to
    it is the greatest such start of any earlier action of the step before. So
    every step is a running maximum over the session, and all steps share one
    shuffle and one sort.
    """
    rows = session_seconds(actions, "action")
    earlier = Window.partitionBy("session_id").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    start = F.when(F.col("action") == steps[0], F.col("second"))
    rows = rows.withColumn("start_1", start)
    for step, action in enumerate(steps[1:], start=2):
        rows = rows.withColumn("before", F.max(f"start_{step - 1}").over(earlier)).withColumn(f"start_{step}", F.when(F.col("action") == action, F.col("before")))
    reached = [F.max(F.coalesce(F.col("second") - F.col(f"start_{step}") <= within, F.lit(False))).alias(f"step_{step}") for step in range(1, len(steps) + 1)]
    sessions = rows.groupBy("session_id").agg(F.min("second").alias("first"), *reached).where("step_1")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("first") / 86400).cast("int"))
    counts = sessions.groupBy(day.alias("day")).agg(*[F.count_if(f"step_{step}").alias(f"step_{step}") for step in range(1, len(steps) + 1)])
    each = [F.struct(F.lit(step).alias("step"), F.lit(action).alias("action"), F.col(f"step_{step}").alias("sessions")) for step, action in enumerate(steps, start=1)]
    return counts.select("day", "step_1", F.inline(F.array(*each))).select("day", "step", "action", "sessions", (F.col("sessions") / F.col("step_1")).alias("share"))


def frequent_page_paths(actions: DataFrame, percent: int = PATH_SHARE_PERCENT, at_least: int = PATH_SESSIONS) -> DataFrame:
    """Paths of two or more pages that many sessions follow, other pages in
    between allowed, with exact counts.

    Spark's PrefixSpan mines sequences of sets; pages of one second form a set,
    as their order isn't known. A path is a pattern of single pages.
    """
    steps = timed_page_rows(actions).groupBy("session_id", "ts").agg(F.sort_array(F.collect_set("page_id")).alias("pages"))
    visits = steps.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("ts", "pages"))).alias("steps")).select(F.col("steps.pages").alias("sequence"))
    visits = visits.persist()
    total = visits.count()
    needed = max(at_least, -(-total * percent // 100))
    if needed > total:
        visits.unpersist()
        return actions.sparkSession.createDataFrame([], "path string, pages int, sessions bigint, share double")
    # Half a session less, so that rounding can't raise the number of sessions needed.
    miner = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    patterns = miner.findFrequentSequentialPatterns(visits)
    single = F.forall("sequence", lambda pages: F.size(pages) == 1)
    return patterns.where((F.size("sequence") > 1) & single).select(
        F.array_join(F.flatten("sequence").cast("array<string>"), ">").alias("path"),
        F.size("sequence").alias("pages"), F.col("freq").alias("sessions"), (F.col("freq") / F.lit(total)).alias("share"),
    )


def peak_open_sessions(actions: DataFrame) -> DataFrame:
    """Per hour in which a session starts, the most sessions open at the same
    second and the first second with that many.

    Starts and ends become one change per second. Hours add theirs up on their
    own, from the number that was open when they began; those numbers are a
    running sum over one row per hour of the log.
    """
    spans = session_seconds(actions).groupBy("session_id").agg(F.min("second").alias("first"), F.max("second").alias("last"))
    ends = [
        F.struct(second.alias("second"), F.lit(change).alias("change"), F.lit(started).alias("started"))
        for second, change, started in ((F.col("first"), 1, 1), (F.col("last") + 1, -1, 0))
    ]
    hour = F.col("second") - F.pmod("second", F.lit(3600))
    changes = spans.select(F.inline(F.array(*ends))).groupBy("second").agg(F.sum("change").alias("change"), F.sum("started").alias("started")).withColumn("hour", hour)
    hours = changes.groupBy("hour").agg(F.sum("change").alias("net"), F.sum("started").alias("started"))
    opened = hours.select("hour", "started", (F.sum("net").over(Window.orderBy("hour")) - F.col("net")).alias("carried")).where("started > 0").drop("started")
    # The first second of an hour has what was carried over, also if nothing changes then.
    seconds = changes.select("hour", "second", "change").join(opened.select("hour"), "hour", "left_semi").union(opened.select("hour", F.col("hour"), F.lit(0).cast("bigint")))
    running = Window.partitionBy("hour").orderBy("second").rangeBetween(Window.unboundedPreceding, 0)
    counted = seconds.select("hour", "second", F.sum("change").over(running).alias("open"))
    peaks = counted.groupBy("hour").agg(F.max(F.struct("open", (-F.col("second")).alias("earliest"))).alias("peak"))
    return peaks.join(opened, "hour").select(
        _wall_clock(F.col("hour")).alias("hour"), (F.col("peak.open") + F.col("carried")).alias("peak_sessions"), _wall_clock(-F.col("peak.earliest")).alias("peak_time")
    )


def _wall_clock(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
