"""Row checks of the raw action log.

A row is valid when it names a user and a session, carries a valid action
time and one of the four known actions written exactly. The checks run in a
fixed order and a rejected row records the first one it failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.functions.times import parse_action_time
from clickweave.schema import VALID_ACTIONS

# Reasons for rejecting a row, in the order the checks run.
REASONS = ["null_user_id", "null_session_id", "bad_action_time", "bad_action"]


def invalid_reason() -> Column:
    """The first failed check of a raw row, or null for a valid row."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(F.col("session_id").isNull(), F.lit("null_session_id"))
        .when(parse_action_time(F.col("action_time")).isNull(), F.lit("bad_action_time"))
        .when(~F.coalesce(F.col("action").isin(*VALID_ACTIONS), F.lit(False)), F.lit("bad_action"))
    )


def age_ok() -> Column:
    """An age is plausible when it is known and from 0 to 150."""
    return F.coalesce(F.col("age").between(0, 150), F.lit(False))
