"""The encounter archive laid out by place.

Rows are sorted along a curve that visits neighbouring places one after the
other, so a file covers a small area, whatever the dates. A table of the files'
ranges tells which of them can hold rows of a box; only these are opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airprox.schemas import ARCHIVE_COLUMNS

ROWS_PER_FILE, LEAST_FILES = 1_000_000, 16


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def curve_place(lat: Column, lon: Column) -> Column:
    """Place along a Z-shaped curve: the bits of both coordinates in turn, each
    cut into 65,536 steps."""

    def spread(x: Column) -> Column:
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask).cast("long"))
        return x

    step = lambda x, span: F.greatest(F.lit(0), F.least(F.lit(65535), F.floor((x + span / 2) / span * 65536))).cast("long")
    return F.shiftleft(spread(step(lat, 180)), 1).bitwiseOR(spread(step(lon, 360)))


def store_by_area(archive: DataFrame, path: str) -> None:
    """Write every row, repeats included, to a new store at ``path``.

    Rows without a finite position come before all others. A busy place is
    divided further by exact position and time.
    """
    files = max(LEAST_FILES, -(-archive.count() // ROWS_PER_FILE))
    place = F.when(_finite("Lat") & _finite("Long"), curve_place(F.col("Lat"), F.col("Long")))
    rows = archive.select(*(F.col(f"`{c}`") for c in ARCHIVE_COLUMNS), place.alias("place"))
    rows = rows.repartitionByRange(files, "place", "Lat", "Long", "PosTime").sortWithinPartitions("place")
    rows.drop("place").write.parquet(f"{path}/rows")
    ranges = [
        f(F.when(_finite(c), F.col(c))).alias(f"{name}_{c}")
        for c in ("Lat", "Long")
        for name, f in (("least", F.min), ("most", F.max))
    ]
    stored = archive.sparkSession.read.parquet(f"{path}/rows")
    stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(*ranges).write.parquet(f"{path}/files")


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """The whole archive, row for row."""
    return spark.read.parquet(f"{path}/rows")


def read_area(spark: SparkSession, path: str, lat: float, lon: float, half_deg: float = 1.0) -> DataFrame:
    """The rows of all files whose ranges meet the box around a point."""
    files = spark.read.parquet(f"{path}/files")
    for c, centre in (("Lat", lat), ("Long", lon)):
        files = files.where((F.col(f"least_{c}") <= centre + half_deg) & (F.col(f"most_{c}") >= centre - half_deg))
    names = [f"{path}/rows/{r['file']}" for r in files.select("file").collect()]
    schema = read_all(spark, path).schema
    return spark.read.schema(schema).parquet(*names) if names else spark.createDataFrame([], schema)
