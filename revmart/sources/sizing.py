"""Size checks before broadcasting.

A side is broadcast only after a bounded count proves it small; beyond the
bound the join is left to Spark's shuffle join (and adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a lookup side is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the side turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df

