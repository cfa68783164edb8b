"""SQL database sink and source over JDBC.

Encounters are appended to a table (created when absent), and the map's area
query reads the archive table with its parameters applied as typed DataFrame
filters, so no value is ever spliced into SQL text by this code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airprox.functions.timefmt import day_bounds, parse_day
from airprox.operators.summaries import area_pairs_day
from airprox.sources.tables import archive_encounters


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a SQL table, creating it when absent."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a SQL table."""
    return spark.read.jdbc(url, table, properties=properties or {})


def read_archive_area(
    spark: SparkSession,
    url: str,
    table: str,
    lat: float,
    lon: float,
    day: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Archive rows inside the map's area box on one UTC day, read over JDBC.

    The parameters are validated (floats and a parsed date) and applied as
    column filters, which the JDBC source pushes down with typed literals.
    """
    lat, lon = float(lat), float(lon)
    lo, hi = day_bounds(parse_day(day))
    rows = read_table(spark, url, table, properties)
    return rows.where(
        F.col("Lat").between(F.lit(lat - 1), F.lit(lat + 1))
        & F.col("Long").between(F.lit(lon - 1), F.lit(lon + 1))
        & F.col("PosTime").between(F.lit(lo), F.lit(hi))
    )


def area_pairs_day_over_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lat: float,
    lon: float,
    day: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The map's area query (nearest pairs on one UTC day) over an archive
    held in a SQL table, with the same summary and ranking as the Parquet
    archive."""
    rows = read_archive_area(spark, url, table, lat, lon, day, properties)
    return area_pairs_day(archive_encounters(rows), lat, lon, day)


def append_and_read_back(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Append rows to a SQL table (created when absent) and read the table
    back with the appended DataFrame's column order."""
    append_table(df, url, table, properties)
    return read_table(df.sparkSession, url, table, properties).select(*df.columns)
