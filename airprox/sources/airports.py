"""Airport dimension read from JSON Lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airprox.schemas import AIRPORT

_CORRUPT = "_corrupt_record"
_WITH_CORRUPT = T.StructType(AIRPORT.fields + [T.StructField(_CORRUPT, T.StringType(), True)])


@dataclass
class AirportLoad:
    """Airports usable for matching, and the lines set aside."""

    accepted: DataFrame
    rejected: DataFrame


def load_airports(spark: SparkSession, path: str, store: str | None = None) -> AirportLoad:
    """Read airports with a fixed schema, setting aside unusable lines.

    A line is accepted when its lat, lon and elevation are all present
    numbers, whatever else is wrong with it. Since a null field never matches
    an airport, matching against the accepted rows equals matching against
    every line.

    With ``store`` the file is read once and both sets are kept there,
    replacing those of an earlier load; ``rejected.count()`` then only reads
    the stored lines.
    """
    raw = (
        spark.read.schema(_WITH_CORRUPT)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .json(path)
    )
    usable = F.lit(True)
    for c in ("lat", "lon", "elevation"):
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c)
    fields = ["airport_id", "ident", "lat", "lon", "elevation"]
    lines = raw.select(*fields, F.coalesce(F.col(_CORRUPT), F.to_json(F.struct(*fields))).alias("line"), usable.alias("usable"))
    if store is not None:
        lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("usable").parquet(store)
        lines = spark.read.schema(lines.schema).parquet(store)
    return AirportLoad(
        accepted=lines.where("usable").select(*fields),
        rejected=lines.where("not usable").select("airport_id", "ident", "line"),
    )


def usable_airports(airports: DataFrame) -> DataFrame:
    """Airports with a position and elevation, prefixed for joining.

    Output: airport_id, ident, airport_lat, airport_lon, airport_elevation.
    """
    return airports.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("elevation").isNotNull()
    ).select(
        "airport_id",
        "ident",
        F.col("lat").alias("airport_lat"),
        F.col("lon").alias("airport_lon"),
        F.col("elevation").cast("double").alias("airport_elevation"),
    )
