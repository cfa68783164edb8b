"""Numbering rows in order without sending a whole group to one task.

``row_number()`` over a window puts every row of a group (or, without a
group, every row) into a single task. ``number_rows`` instead range-partitions
on (group, order), so a hot group is split over many partitions, numbers
rows locally, and adds the count of the group's rows held by earlier
partitions. The per-partition count table has one row per (partition,
group) and is the only thing that is windowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airprox.session import checkpoint_dir

_POS = "_seq_pos"
_PID = "_seq_pid"
_FIRST = "_seq_first"
_BEFORE = "_seq_before"
_COUNT = "_seq_count"


def _orderable(df: DataFrame) -> list[str]:
    """Columns usable as a final tie-break, so numbering is repeatable."""

    def ok(t: T.DataType) -> bool:
        if isinstance(t, T.MapType):
            return False
        if isinstance(t, T.ArrayType):
            return ok(t.elementType)
        if isinstance(t, T.StructType):
            return all(ok(f.dataType) for f in t.fields)
        return True

    return [f.name for f in df.schema.fields if ok(f.dataType)]


def number_rows(
    df: DataFrame,
    order: list[Column | str],
    group: list[str] | None = None,
    name: str = "seq",
    num_partitions: int | None = None,
    ranged: bool = False,
) -> DataFrame:
    """Adds ``name``: 1, 2, ... in ``order`` within each ``group`` (or overall).

    Rows equal in ``order`` are numbered in the order of their remaining
    columns, so a recomputed task gives the same numbers. ``ranged=True``
    says ``df`` is already range-partitioned by (group, order) with no ties
    (see :func:`range_partition`), so no further shuffle is needed.
    """
    group = list(group or [])
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if ranged:
        keys = [F.col(g) for g in group] + order_cols
        ranged_df = df.sortWithinPartitions(*keys)
    else:
        tiebreak = [F.col(f"`{c}`") for c in _orderable(df) if c not in group]
        keys = [F.col(g) for g in group] + order_cols + tiebreak
        ranged_df = range_partition(df, keys, num_partitions).sortWithinPartitions(*keys)
    return _number_sorted(ranged_df, group, name)


def range_partition(df: DataFrame, keys: list, num_partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` by ``keys``; a busy leading key is spread over
    several partitions by the keys after it."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys)


def _number_sorted(ranged: DataFrame, group: list[str], name: str) -> DataFrame:
    # monotonically_increasing_id follows the sorted order inside a partition
    # and carries the partition index in its upper bits. Positions depend on
    # where rows landed, so they are stored once with a reliable checkpoint:
    # the count and the numbering then read the same rows, and a lost
    # executor cannot renumber a partition behind the other's back.
    checkpoint_dir(ranged.sparkSession)
    ranged = (
        ranged.withColumn(_POS, F.monotonically_increasing_id())
        .withColumn(_PID, F.shiftright(F.col(_POS), 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(_PID, *group).agg(F.count(F.lit(1)).alias(_COUNT), F.min(_POS).alias(_FIRST))
    w = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, *group, _FIRST, F.coalesce(F.sum(_COUNT).over(w), F.lit(0)).alias(_BEFORE)
    )
    if not group:
        # One row per partition: bounded by the partition count.
        offsets = F.broadcast(offsets)
    else:
        # Partition by every join key, so the join never co-partitions on
        # the group alone and a busy group stays spread over tasks.
        offsets = offsets.repartition(_PID, *group)
    joined = ranged.join(offsets, [_PID, *group], "inner")
    seq = (F.col(_BEFORE) + F.col(_POS) - F.col(_FIRST) + 1).cast("int")
    return joined.withColumn(name, seq).drop(_POS, _PID, _FIRST, _BEFORE)
