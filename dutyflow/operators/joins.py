"""Joins with lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it is checked to hold at most ``max_rows`` rows
    (counting stops at ``max_rows + 1``); otherwise unmarked, so Spark plans a shuffle join."""
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup
