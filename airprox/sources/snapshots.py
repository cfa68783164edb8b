"""Minute snapshot files: one multi-line JSON document ``{"acList": [...]}`` per minute."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airprox.functions.timefmt import SECONDS_PER_DAY, day_bounds, minute_file_name, parse_day, snapshot_ts_of
from airprox.operators.joins import broadcast_if_small
from airprox.schemas import RAW_TO_SNAKE, SNAPSHOT

CORRUPT = "_corrupt_record"
SNAPSHOT_WITH_CORRUPT = T.StructType(SNAPSHOT.fields + [T.StructField(CORRUPT, T.StringType(), True)])


def day_glob(root: str, day: str | _dt.date) -> str:
    """Glob of one UTC day's minute files, ``root/D/D-HHMMZ.json``."""
    d = day if isinstance(day, _dt.date) else parse_day(day)
    iso = d.isoformat()
    return f"{root.rstrip('/')}/{iso}/{iso}-[0-2][0-9][0-5][0-9]Z.json"


def read_snapshots(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Parse minute files with a fixed schema; one row per readable file.

    Unreadable files keep a row with ``_corrupt_record`` set and a null list;
    a mistyped field inside a report only nulls that field.
    Output: file_path, snapshot_ts, acList, _corrupt_record.
    """
    raw = (
        spark.read.schema(SNAPSHOT_WITH_CORRUPT)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(paths)
    )
    path = F.col("_metadata.file_path")
    return raw.select(
        path.alias("file_path"),
        snapshot_ts_of(path, anchored=False).alias("snapshot_ts"),
        "acList",
        CORRUPT,
    )


def documents(snapshots: DataFrame) -> DataFrame:
    """Small columns about every parsed document, beside its list: a number of
    its own, whether it was corrupt, had no list, and the list's length."""
    return snapshots.select(
        "snapshot_ts",
        F.monotonically_increasing_id().alias("document"),
        F.col(CORRUPT).isNotNull().alias("corrupt"),
        F.col("acList").isNull().alias("no_list"),
        F.when(F.col("acList").isNotNull(), F.size("acList")).alias("n"),
        "acList",
    )


def unnest_reports(snapshots: DataFrame) -> DataFrame:
    """One row per list element: snapshot_ts, report_idx and the renamed fields.

    ``pos_time`` keeps the feed's milliseconds; ``trail`` is the packed array.
    """
    exploded = snapshots.where(F.col("acList").isNotNull()).select(
        "snapshot_ts", F.posexplode("acList").alias("report_idx", "r")
    )
    return renamed(exploded)


def renamed(elements: DataFrame) -> DataFrame:
    """List elements ``r`` as report columns in our naming."""
    return elements.select(
        "snapshot_ts",
        "report_idx",
        *[F.col(f"r.{raw}").alias(snake) for raw, snake in RAW_TO_SNAKE.items()],
    )


def read_day(spark: SparkSession, root: str, day: str | _dt.date) -> DataFrame:
    """The parsed minute files of one UTC day; no rows for a day without files."""
    glob = day_glob(root, day)
    if list_files(spark, glob):
        return read_snapshots(spark, glob)
    columns = [T.StructField("file_path", T.StringType()), T.StructField("snapshot_ts", T.LongType())]
    return spark.createDataFrame([], T.StructType(columns + SNAPSHOT_WITH_CORRUPT.fields))


def read_day_reports(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Reports of one UTC day's minute files (only ``root/D/D-HHMMZ.json``).

    Every parsed document counts; the daily job, which stages the parse,
    also leaves out files holding more than one document.
    """
    return unnest_reports(read_day(spark, root, day))


def list_files(spark: SparkSession, glob: str) -> list[tuple[str, int]]:
    """(path, length) of the files matching a glob, from the file system's
    metadata only; one day holds at most 1,440 minute files."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(glob)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    return [(st.getPath().toString(), int(st.getLen())) for st in statuses if st.isFile()]


def file_summaries(parsed: DataFrame) -> DataFrame:
    """Per minute: corrupt flag, missing-list flag and the number of list
    elements, from the small columns of :func:`documents`. A file that parses
    into more than one document (a top-level array, say) is marked."""
    return parsed.groupBy("snapshot_ts").agg(
        F.bool_or("corrupt").alias("_corrupt"),
        (F.min("document") < F.max("document")).alias("_multi"),
        F.bool_and("no_list").alias("_no_list"),
        F.max("n").alias("_n"),
    )


def stage_snapshots(spark: SparkSession, root: str, day: str, staged_path: str) -> DataFrame:
    """Parse one UTC day's minute files once and store one row per report.

    JSON parsing is the costly step and takes one task per file; from the
    stored rows the detection can be split at will, and the audit reads only
    the small columns. A document without reports keeps one row whose
    ``report_idx`` is null.
    """
    parsed = documents(read_day(spark, root, parse_day(day)))
    rows = parsed.select(*parsed.columns[:-1], F.posexplode_outer("acList").alias("report_idx", "r"))
    rows.write.mode("overwrite").option("compression", "zstd").parquet(staged_path)
    return spark.read.schema(rows.schema).parquet(staged_path)


def staged_reports(staged: DataFrame) -> DataFrame:
    """Reports of the staged rows. A file that parsed into several documents
    is not one snapshot and is left out; the audit calls it unreadable. The
    set of those is at most one row per file of the day."""
    multi = file_summaries(staged).where("_multi").select("snapshot_ts")
    single = staged.where(F.col("report_idx").isNotNull()).join(broadcast_if_small(multi), "snapshot_ts", "left_anti")
    return renamed(single)


def audit_day(spark: SparkSession, root: str, day: str, parsed: DataFrame | None = None) -> DataFrame:
    """One status per expected minute of a UTC day, 1,440 rows.

    ``missing`` (no file), ``unreadable`` (not one valid JSON document; an
    empty file too), ``no_list`` (acList absent or null), ``empty`` (no
    elements) or ``ok``; ``reports`` counts list elements for ok and empty.
    Files are listed from file-system metadata; ``parsed`` may pass the
    day's staged rows (see :func:`stage_snapshots`), otherwise the files are
    parsed with the same fixed-schema read the detection uses. A day without
    any file has 1,440 missing minutes.
    """
    d = parse_day(day)
    start, _ = day_bounds(d)
    glob = day_glob(root, d)
    minutes = spark.range(0, SECONDS_PER_DAY // 60).select(
        (F.lit(start) + F.col("id") * 60).alias("snapshot_ts")
    ).withColumn("file_name", minute_file_name(F.col("snapshot_ts")))

    listed = spark.createDataFrame(list_files(spark, glob), "path string, length long").select(
        snapshot_ts_of(F.col("path"), anchored=False).alias("snapshot_ts"), F.col("length")
    )
    summary = file_summaries(parsed if parsed is not None else documents(read_day(spark, root, d)))
    joined = minutes.join(listed, "snapshot_ts", "left").join(summary, "snapshot_ts", "left")
    status = (
        F.when(F.col("length").isNull(), "missing")
        .when(
            (F.col("length") == 0) | F.col("_corrupt").isNull() | F.col("_multi") | (F.col("_corrupt") & F.col("_no_list")),
            "unreadable",
        )
        .when(F.col("_no_list"), "no_list")
        .when(F.col("_n") == 0, "empty")
        .otherwise("ok")
    )
    return joined.select(
        "snapshot_ts",
        "file_name",
        status.alias("status"),
        F.when(status.isin("ok", "empty"), F.col("_n").cast("long")).alias("reports"),
    )
