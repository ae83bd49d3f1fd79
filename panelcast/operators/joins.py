"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be shipped whole to every task.
# A side above it is joined with a regular shuffle join instead.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast if it has at most ``max_rows`` rows.

    The count runs as a small job (the side is a lookup such as the trading
    calendar or the sector table); when the side is larger, the unmarked frame
    is returned and Spark plans a shuffle join, which adaptive execution may
    still turn into a broadcast at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
