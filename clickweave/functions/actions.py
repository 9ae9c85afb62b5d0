"""Expressions over the action columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.schema import CATEGORY_COLUMN, PRODUCT_COLUMN


def is_action(kind: str) -> Column:
    """Exact, case-sensitive match: ``Click`` or `` click`` are not clicks."""
    return F.col("action") == F.lit(kind)


def _matching(columns: dict[str, str]) -> Column:
    expr = None
    for kind, column in columns.items():
        cond = is_action(kind)
        expr = F.when(cond, F.col(column)) if expr is None else expr.when(cond, F.col(column))
    return expr


def matching_category() -> Column:
    """The category of a click, order or pay row from that action's own column;
    null for other actions."""
    return _matching(CATEGORY_COLUMN)


def matching_product() -> Column:
    """The product of a click, order or pay row from that action's own column."""
    return _matching(PRODUCT_COLUMN)


def is_category_action() -> Column:
    return F.col("action").isin(*CATEGORY_COLUMN.keys())
