"""The daily batch job: one UTC day of minute files in, encounters out.

Layout of the store under ``store_root``::

    encounters/source_date=D/event_date=E/part-*.parquet
    audit/source_date=D/part-*.parquet
    snapshots/source_date=D/part-*.parquet   (the day's reports, parsed once)
    airports/source_date=D/usable=.../part-*.parquet   (accepted and rejected lines)

Each run overwrites only its own ``source_date=D`` folders, so a rerun of D
replaces D's rows and leaves every other input day alone, even where D's
trails crossed midnight into a neighbouring ``event_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airprox.config import DEFAULT, Thresholds
from airprox.functions.timefmt import parse_day
from airprox.plans.detection import detect_encounters
from airprox.schemas import ENCOUNTER_COLUMNS
from airprox.sources.airports import load_airports
from airprox.sources.snapshots import audit_day, stage_snapshots, staged_reports

_SIDE_TYPES = {
    "icao": T.StringType(), "reg": T.StringType(), "callsign": T.StringType(), "alt": T.LongType(),
    "lat": T.DoubleType(), "lon": T.DoubleType(), "track": T.DoubleType(), "speed": T.DoubleType(),
    "origin": T.StringType(), "destination": T.StringType(), "aircraft_type": T.StringType(),
}


def encounter_schema() -> T.StructType:
    """Schema of the encounter table."""
    fields = [T.StructField("snapshot_ts", T.LongType()), T.StructField("pos_time", T.LongType())]
    for side in ("a", "b"):
        fields += [T.StructField(f"{c}_{side}", t) for c, t in _SIDE_TYPES.items()]
    fields += [
        T.StructField("alt_diff_ft", T.LongType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("event_date", T.DateType()),
    ]
    return T.StructType(fields)


def run_day(
    spark: SparkSession,
    minutes_root: str,
    airports_path: str,
    day: str,
    store_root: str,
    limits: Thresholds = DEFAULT,
) -> DataFrame:
    """Detect one UTC day's encounters and store them; returns the audit.

    The date is checked before anything is read. Only files
    ``minutes_root/D/D-HHMMZ.json`` are read, with fixed schemas, and parsed
    once into ``snapshots/``; files that are missing, empty, truncated or
    without a list are skipped and show up in the audit instead, so a day
    without any file gives an audit and no encounters. The airport file is
    read once.
    """
    d = parse_day(day).isoformat()
    root = store_root.rstrip("/")
    parsed = stage_snapshots(spark, minutes_root, d, f"{root}/snapshots/source_date={d}")
    audit = store_audit(spark, minutes_root, d, store_root, parsed)

    airports = load_airports(spark, airports_path, f"{root}/airports/source_date={d}").accepted
    encounters = detect_encounters(staged_reports(parsed), airports, limits)
    # The folder belongs to this input day alone, so all of it is replaced,
    # event dates that a correction has emptied included.
    (
        encounters.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("event_date")
        .parquet(f"{root}/encounters/source_date={d}")
    )
    return audit


def store_audit(
    spark: SparkSession, minutes_root: str, day: str, store_root: str, parsed: DataFrame | None = None
) -> DataFrame:
    """Audit one UTC day's minute files, store the result in place of an
    earlier one, and return it as stored."""
    d = parse_day(day).isoformat()
    path = f"{store_root.rstrip('/')}/audit/source_date={d}"
    audit_day(spark, minutes_root, d, parsed=parsed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_encounters(spark: SparkSession, store_root: str, day: str | None = None) -> DataFrame:
    """Encounters in the store, optionally only those of input day ``day``."""
    schema = encounter_schema().add("source_date", T.StringType())
    path = f"{store_root.rstrip('/')}/encounters"
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if day is not None:
        df = df.where(F.col("source_date") == parse_day(day).isoformat())
    return df.select(*ENCOUNTER_COLUMNS)


def stored_audit(spark: SparkSession, store_root: str) -> DataFrame:
    """Audit rows of every stored day."""
    return spark.read.parquet(f"{store_root.rstrip('/')}/audit")
