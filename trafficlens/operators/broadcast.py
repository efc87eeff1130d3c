"""Broadcasting a join side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A catalog line is a few hundred bytes, so this many rows stays well under 1 GiB.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is one small job over the side being checked. A larger side is returned
    unmarked, so the planner falls back to a shuffle join (with adaptive skew handling)
    instead of shipping an unbounded table to every executor.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
