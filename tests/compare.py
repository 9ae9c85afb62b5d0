"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
