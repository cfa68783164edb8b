"""Parquet tables and their normalisation into the shapes the operators use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airprox.functions.timefmt import snapshot_ts_of, utc_date
from airprox.schemas import ARCHIVE_ENCOUNTER_COLUMNS, ARCHIVE_SIDE_RAW, RAW_TO_SNAKE


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per (source_file, report_idx): the earliest delivery of it.

    Redelivered files and rows repeated within a delivery count once. The
    ``row_number() = 1`` filter lets Spark keep only the first row per key in
    each map task before the shuffle.
    """
    w = Window.partitionBy("source_file", "report_idx").orderBy(F.col("received_at").asc())
    return feed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def reports_from_feed(feed: DataFrame) -> DataFrame:
    """Reports in our naming from the feed table, earliest delivery only.

    Output: source_file, received_at, snapshot_ts, report_idx and the thirteen
    report fields renamed (``trail`` is the packed ``Cos`` array; ``pos_time``
    is still milliseconds here).
    """
    return first_deliveries(feed).select(
        "source_file",
        "received_at",
        snapshot_ts_of(F.col("source_file")).alias("snapshot_ts"),
        "report_idx",
        *[F.col(raw).alias(snake) for raw, snake in RAW_TO_SNAKE.items()],
    )


def archive_encounters(archive: DataFrame) -> DataFrame:
    """Stored archive rows in query naming, repeats kept.

    Side a's feed names become ``<name>_a``, the ``_`` prefixed side b becomes
    ``<name>_b``; ``PosTime`` is ``pos_time``, ``Alt_Diff`` is ``alt_diff_ft``,
    ``Distance`` is ``distance_km``, and ``event_date`` is the UTC date.
    """
    cols = [F.col("PosTime").alias("pos_time"), utc_date(F.col("PosTime")).alias("event_date")]
    for side, prefix in (("a", ""), ("b", "_")):
        for raw in ARCHIVE_SIDE_RAW:
            if raw == "PosTime":
                continue
            cols.append(F.col(f"`{prefix}{raw}`").alias(f"{RAW_TO_SNAKE[raw]}_{side}"))
    cols += [F.col("Alt_Diff").alias("alt_diff_ft"), F.col("Distance").alias("distance_km")]
    return archive.select(*cols).select(*ARCHIVE_ENCOUNTER_COLUMNS)
