"""Join helpers: size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is ever broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is known to be small.

    ``rows`` may pass a count already known; otherwise the rows are counted
    (one cheap job over a dimension table). Above the limit the frame is
    returned as is, so the join falls back to a shuffle.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
