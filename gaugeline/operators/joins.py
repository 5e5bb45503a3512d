"""Join helpers: broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows a dimension-sized side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      decided: bool | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    Meant for dimension-derived sides (point maps, meter attributes), whose
    count is one cheap job; ``decided`` passes a decision already taken from
    a size check.  Above the limit the side is returned unmarked and the join
    falls back to a shuffle join (or AQE's runtime choice).
    """
    if decided is None:
        decided = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if decided else df
