"""Small-side lookups with a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (code lists, watch lists, calendars) are broadcast only when
# they are proven to hold at most this many rows; beyond it the join is left
# to the planner (sort-merge, or AQE's own runtime broadcast decision).
BROADCAST_ROW_LIMIT = 1_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count."""
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a table whose size is bounded by construction.

    Used for calendars (at most 38 cut-offs per academic period) and model
    tables (a fixed number of trees of bounded depth); the bound is stated
    where it is called.
    """
    return F.broadcast(df)
