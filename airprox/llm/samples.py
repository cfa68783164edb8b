"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc32_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``."""
    return F.crc32(doc_id.cast("string")) % modulus


def sampled(rows: DataFrame, key: str, label: str, limit: int) -> DataFrame:
    """About ``limit`` of the labelled rows, in equal number for each label.

    A row is taken if a hash of its key falls under its label's share, so
    the choice needs no sorting and stays the same when a task runs again.
    The labels' counts cover all rows and are the only thing collected.
    """
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows
    place = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / (1 << 40)
    share = F.create_map(
        *(F.lit(x) for r in counts for x in (r[label], min(1.0, limit / len(counts) / r["count"])))
    )
    return rows.where(place < share[F.col(label)])
