"""The streaming queries. Each ``start_*`` function takes the action stream
and the locations of its output table and checkpoint, and runs the query
over everything that has arrived; reading the output table then gives the
result so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from clickweave import schema
from clickweave.functions import buckets
from clickweave.functions.times import epoch_micros, ntz_from_instant
from clickweave.operators import categories, sessions
from clickweave.operators.quality import dedup_actions
from clickweave.plans.ingest import QUARANTINE, checked_actions, quarantined_actions, typed_actions
from clickweave.sinks.warehouse import overwrite_partitions, overwrite_table, read_or_empty
from clickweave.streaming.runner import run_available, use_rocksdb_state, with_batch

BATCH = StructField("batch_id", LongType())
KEYS = StructType([StructField("action_key", StringType()), StructField("action_day", StringType()), BATCH])


def _action_key():
    return F.md5(F.to_json(F.struct(*schema.ACTION_IDENTITY)))


def _day_label():
    """The date that an action time begins with; ``none`` if it begins otherwise."""
    label = F.substring("action_time", 1, 10)
    return F.when(label.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), label).otherwise(F.lit("none"))


# --- ingest ------------------------------------------------------------------


def start_ingest(stream: DataFrame, tables: str, checkpoint: str) -> None:
    """Stream the raw log into ``stream_visit_actions`` (typed valid rows)
    and ``stream_visit_actions_quarantine`` (invalid rows with a reason),
    each distinct action once, at its first arrival.

    Batch b first merges the copies of an action within the batch (keeping
    the earliest arrival), then drops actions already seen in batches before
    b, using the key table ``stream_action_keys``. That table is partitioned by
    the first ten characters of the action time, which copies share, so a batch
    reads only the keys of its own days. All three outputs are written as
    partitions ``batch_id=b``: a replayed batch computes the same
    rows against the same earlier batches and replaces its own partition.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen = read_or_empty(spark, f"{tables}/stream_action_keys", KEYS).where(F.col("batch_id") < F.lit(batch_id))
        firsts = dedup_actions(batch).withColumn("action_key", _action_key()).withColumn("action_day", _day_label())
        days = [row[0] for row in batch.select(_day_label()).distinct().collect()]
        known = seen.where(F.col("action_day").isin(days)).select("action_key")
        fresh = firsts.join(known, "action_key", "left_anti").persist()
        try:
            overwrite_partitions(with_batch(fresh.select("action_key", "action_day"), batch_id), f"{tables}/stream_action_keys", "action_day", "batch_id")
            checked = checked_actions(fresh)
            overwrite_partitions(with_batch(typed_actions(checked), batch_id), f"{tables}/stream_visit_actions", "batch_id")
            overwrite_partitions(
                with_batch(quarantined_actions(checked), batch_id), f"{tables}/stream_visit_actions_quarantine", "batch_id"
            )
        finally:
            fresh.unpersist()

    run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)


INGESTED = StructType(schema.TYPED_ACTIONS.fields + [BATCH])
QUARANTINED = StructType(QUARANTINE.fields + [BATCH])


# --- running category counts and ranking --------------------------------------


def _category_counts(stream: DataFrame) -> DataFrame:
    return categories.category_action_counts(stream)


def start_category_counts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Running counts per category. The state holds one row per category;
    each batch rewrites the whole (small) table."""
    writer = _category_counts(stream).writeStream.outputMode("complete").foreachBatch(
        lambda counts, _: overwrite_table(counts, table)
    )
    run_available(writer, checkpoint)


def start_top_categories(stream: DataFrame, table: str, checkpoint: str, k: int = 10) -> None:
    """The running top ``k`` ranking, recomputed from the category counts at
    every batch."""

    def write_batch(counts: DataFrame, _: int) -> None:
        top = categories.top_categories(categories.category_scores(counts), k)
        overwrite_table(top, table)

    run_available(_category_counts(stream).writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


# --- event-time windows ---------------------------------------------------------


def _timed(stream: DataFrame) -> DataFrame:
    return stream.withColumn("ts", sessions.action_ts(stream)).where(F.col("ts").isNotNull())


def start_hourly_action_counts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Rows per event-time hour and action; late rows update their hour, so
    no watermark drops state (it grows with the hours of the log)."""
    per_hour = _timed(stream).groupBy(F.window("ts", "1 hour").alias("w"), "action").agg(F.count(F.lit(1)).alias("actions"))
    out = per_hour.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action", "actions"
    )
    run_available(out.writeStream.outputMode("complete").foreachBatch(lambda df, _: overwrite_table(df, table)), checkpoint)


def start_hourly_counts_with_watermark(stream: DataFrame, table: str, checkpoint: str, delay: str = "2 hours") -> None:
    """Hourly counts emitted once, when the watermark (latest event time
    seen minus ``delay``) passes the window's end; rows later than that are
    dropped and the window's state is freed. Appends to a Parquet sink whose
    commit log makes each window land exactly once."""
    timed = _timed(stream).withColumn("event_time", F.timestamp_micros(epoch_micros(F.col("ts"))))
    per_hour = (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "action")
        .agg(F.count(F.lit(1)).alias("actions"))
    )
    out = per_hour.select(
        ntz_from_instant(F.col("w.start")).alias("window_start"),
        ntz_from_instant(F.col("w.end")).alias("window_end"),
        "action",
        "actions",
    )
    run_available(out.writeStream.outputMode("append").format("parquet").option("path", table), checkpoint)


def start_active_sessions(stream: DataFrame, table: str, checkpoint: str, width: str = "10 minutes") -> None:
    """Distinct sessions and users per event-time window.

    Each row offers three keys: its window (so a window with only null ids
    still appears), its session and its user. Streaming de-duplication keeps
    each (window, kind, id) once, and a count per (window, kind) follows, so
    no per-window set of ids is ever gathered.
    """
    timed = _timed(stream).select(F.window("ts", width).alias("w"), "session_id", "user_id")
    keys = timed.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.explode(
            F.array(
                F.struct(F.lit("w").alias("kind"), F.lit("").alias("id")),
                F.struct(F.lit("s").alias("kind"), F.col("session_id").alias("id")),
                F.struct(F.lit("u").alias("kind"), F.col("user_id").cast("string").alias("id")),
            )
        ).alias("k"),
    ).where(F.col("k.id").isNotNull())
    flat = keys.select("window_start", "window_end", F.col("k.kind").alias("kind"), F.col("k.id").alias("id"))
    counts = flat.dropDuplicates(["window_start", "window_end", "kind", "id"]).groupBy("window_start", "window_end").agg(
        F.count_if(F.col("kind") == F.lit("s")).alias("sessions"),
        F.count_if(F.col("kind") == F.lit("u")).alias("users"),
    )
    run_available(counts.writeStream.outputMode("complete").foreachBatch(lambda df, _: overwrite_table(df, table)), checkpoint)


# --- session histogram -----------------------------------------------------------

SESSION_PAGES = StructType(
    [
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("first_ts", TimestampNTZType()),
        StructField("last_ts", TimestampNTZType()),
        BATCH,
    ]
)


def session_pages_histogram(pages: DataFrame) -> DataFrame:
    """The histogram from per-(session, page) first and last times. Repeated
    versions of a (session, page) row combine by min and max, which is how
    the running aggregate itself combines them."""
    per_page = pages.groupBy("session_id", "page_id").agg(F.min("first_ts").alias("f"), F.max("last_ts").alias("l"))
    summary = (
        per_page.groupBy("session_id")
        .agg(F.min("f").alias("start_time"), F.max("l").alias("end_time"), F.count("page_id").alias("page_count"))
        .where(F.col("start_time").isNotNull())
    )
    return sessions.session_histogram(sessions.session_profile(summary))


def start_session_histogram(stream: DataFrame, members: DataFrame, tables: str, checkpoint: str) -> None:
    """The cohort's session histogram, kept current as rows (late ones too)
    arrive.

    ``members`` is the static table of cohort user ids (one row per matching
    user record). The running aggregate keeps one state row per (session,
    page): first and last valid time. Each batch appends its updated rows as
    partition ``batch_id`` of ``stream_session_pages`` (replaced on replay)
    and rewrites the one-row histogram from that table.
    """
    use_rocksdb_state(stream.sparkSession)
    spark = stream.sparkSession
    cohort = stream.join(members, "user_id", "inner").where(F.col("session_id").isNotNull())
    per_page = cohort.groupBy("session_id", "page_id").agg(
        F.min(sessions.action_ts(stream)).alias("first_ts"), F.max(sessions.action_ts(stream)).alias("last_ts")
    )

    def write_batch(updated: DataFrame, batch_id: int) -> None:
        overwrite_partitions(with_batch(updated, batch_id), f"{tables}/stream_session_pages", "batch_id")
        pages = read_or_empty(spark, f"{tables}/stream_session_pages", SESSION_PAGES)
        overwrite_table(session_pages_histogram(pages), f"{tables}/stream_session_histogram")

    run_available(per_page.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


HISTOGRAM = StructType([StructField(c, LongType()) for c in buckets.HISTOGRAM_COLUMNS])
