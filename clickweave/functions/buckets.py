"""Session duration and page-depth buckets.

Each bucket is (label, lowest value, highest value), both ends inclusive; the
last bucket has no upper end. The first bucket starts at 0, and the labels'
upper numbers are not the bounds for the 10-and-above buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session duration buckets in seconds: label, from, to (inclusive).
DURATION_BUCKETS = [
    ("1s_3s", 0, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 29),
    ("30s_60s", 30, 59),
    ("1m_3m", 60, 179),
    ("3m_10m", 180, 599),
    ("10m_30m", 600, 1799),
    ("30m", 1800, None),
]

# Session page-depth buckets in distinct pages: label, from, to (inclusive).
STEP_BUCKETS = [
    ("1_3", 0, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 29),
    ("30_60", 30, 59),
    ("60", 60, None),
]

DURATION_COLUMNS = [f"dur_{label}" for label, _, _ in DURATION_BUCKETS]
STEP_COLUMNS = [f"step_{label}" for label, _, _ in STEP_BUCKETS]
HISTOGRAM_COLUMNS = ["session_count"] + DURATION_COLUMNS + STEP_COLUMNS


def _in_bucket(value: Column, low: int, high: int | None) -> Column:
    cond = value >= F.lit(low)
    if high is not None:
        cond = cond & (value <= F.lit(high))
    return cond


def bucket_label(value: Column, buckets) -> Column:
    """The label of the bucket holding ``value``; null for negative or null input."""
    expr = None
    for label, low, high in buckets:
        cond = _in_bucket(value, low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def duration_bucket(seconds: Column) -> Column:
    return bucket_label(seconds, DURATION_BUCKETS)


def step_bucket(page_count: Column) -> Column:
    return bucket_label(page_count, STEP_BUCKETS)


def histogram_aggregates(duration_label: Column, step_label: Column) -> list[Column]:
    """One global aggregate: the session count and 15 bucket counts.

    ``count_if`` yields 0 on empty input, so an empty cohort gives a row of
    zeros; the counts are plain aggregates and so exact under any split or retry.
    """
    aggs = [F.count(F.lit(1)).alias("session_count")]
    for label, _, _ in DURATION_BUCKETS:
        aggs.append(F.count_if(duration_label == F.lit(label)).alias(f"dur_{label}"))
    for label, _, _ in STEP_BUCKETS:
        aggs.append(F.count_if(step_label == F.lit(label)).alias(f"step_{label}"))
    return aggs


def bucket_catalog() -> list[tuple[str, str, int]]:
    """(dimension, bucket, position) for all 15 buckets in report order."""
    rows = [("duration", label, i) for i, (label, _, _) in enumerate(DURATION_BUCKETS)]
    rows += [("step", label, len(DURATION_BUCKETS) + i) for i, (label, _, _) in enumerate(STEP_BUCKETS)]
    return rows
