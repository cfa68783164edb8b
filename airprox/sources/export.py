"""JSON export of query results for the map client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_json(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a result as JSON Lines, every column present, nulls as JSON null.

    By default the target must not exist yet, so no earlier output is
    replaced by accident.
    """
    result.write.mode(mode).option("ignoreNullFields", False).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read exported JSON back with the result's schema."""
    return spark.read.schema(schema).json(path)
