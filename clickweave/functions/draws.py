"""Reproducible random draws.

A session's draw is the lowercase hex MD5 of ``<seed>:<session_id>`` in UTF-8.
It depends only on the seed and the id, so a sample never changes with the
partitioning, the task order or a retried task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def session_draw(session_id: Column, seed: int = 42) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), session_id))
