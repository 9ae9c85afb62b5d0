"""Hour-stratified session sampling.

Each date-hour stratum h with n_h sessions, out of N in total, gets the quota
``min(n_h, ceil(n_h * target / N))`` computed exactly in integers. Every
non-empty hour gets at least one session, so the quotas may add up to more
than the target (at most target + hours - 1). Within an hour the sessions with
the smallest draw (see ``functions.draws``) are taken, ties by session id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.draws import session_draw


def hourly_quota(per_hour: DataFrame, target: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``quota`` to ``sessions_per_hour`` rows.

    The total N is a window sum over the per-hour rows; there is one such row
    per date-hour of the log, a count that grows with the log's time span, not
    its volume.
    """
    with_total = per_hour.withColumn("_total", F.sum("sessions").over(Window.partitionBy(*by)))
    ceil_share = F.expr(f"(sessions * {int(target)} + _total - 1) div _total")
    quota = F.least(F.col("sessions"), ceil_share).cast("bigint")
    return with_total.select(*by, "session_hour", "sessions", quota.alias("quota"))


def _leading_zeros(draw: Column) -> Column:
    """How many zeros a draw begins with: each one more makes it smaller than
    all draws with fewer, and leaves about a sixteenth of them."""
    return F.length(draw) - F.length(F.ltrim(draw, F.lit("0")))


def sessions_near_quota(profile: DataFrame, quotas: DataFrame, seed: int = 42, by: Sequence[str] = ()) -> DataFrame:
    """The sessions with an hour's smallest draws: its quota and, as a rule,
    some times as many, however many sessions the hour has.

    The smallest draws are those with most leading zeros. Counting an hour's
    sessions by zeros tells how many a draw needs to be within the quota.
    """
    hour = [*by, "session_hour"]
    draw = session_draw(F.col("session_id"), seed).alias("draw")
    drawn = profile.select(*hour, "session_id", "start_time", "end_time", draw).withColumn("zeros", _leading_zeros(F.col("draw")))
    down = Window.partitionBy(*hour).orderBy(F.desc("zeros"))
    # One row for each date-hour, like the quotas.
    needed = (
        drawn.groupBy(*hour, "zeros")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .withColumn("so_far", F.sum("sessions").over(down))
        .join(quotas.select(*hour, "quota"), hour)
        .where(F.col("so_far") - F.col("sessions") < F.col("quota"))
        .groupBy(*hour, "quota")
        .agg(F.min("zeros").alias("least_zeros"))
    )
    return drawn.join(F.broadcast(needed), hour).where(F.col("zeros") >= F.col("least_zeros"))


def stratified_session_sample(
    profile: DataFrame, quotas: DataFrame, target: int = 50, seed: int = 42, by: Sequence[str] = ()
) -> DataFrame:
    """The sampled sessions with their hour, start and end time.

    Only sessions near the quota are moved and ranked, so a busy hour never
    lands whole in one task. No quota exceeds ``target``.
    """
    order = Window.partitionBy(*by, "session_hour").orderBy("draw", "session_id")
    return (
        sessions_near_quota(profile, quotas, seed, by)
        .withColumn("rn", F.row_number().over(order))
        .where((F.col("rn") <= F.col("quota")) & (F.col("rn") <= F.lit(target)))
        .select(*by, "session_id", "session_hour", "start_time", "end_time")
    )
