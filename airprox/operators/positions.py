"""From reports to clean positions: validation, trail decoding, dedup, filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airprox.config import DEFAULT
from airprox.schemas import POSITION_COLUMNS, REQUIRED_REPORT, REQUIRED_REPORT_RAW

# Report fields each decoded point carries unchanged.
CARRIED = ["icao", "reg", "callsign", "track", "speed", "origin", "destination", "aircraft_type"]
# Fields a position needs before it may pair.
REQUIRED_POSITION = ["icao", "reg", "alt", "lat", "lon", "pos_time"]


def validate_reports(reports: DataFrame) -> DataFrame:
    """Adds ``missing`` (names of absent required fields, feed names, fixed
    order) and ``complete`` (nothing missing). Empty strings and empty trails
    count as present."""
    names = [
        F.when(F.col(snake).isNull(), F.lit(raw))
        for snake, raw in zip(REQUIRED_REPORT, REQUIRED_REPORT_RAW)
    ]
    missing = F.filter(F.array(*names), lambda x: x.isNotNull())
    return reports.withColumn("missing", missing).withColumn("complete", F.size("missing") == 0)


def complete_reports(reports: DataFrame) -> DataFrame:
    """Reports with every required field present."""
    cond = F.lit(True)
    for c in REQUIRED_REPORT:
        cond = cond & F.col(c).isNotNull()
    return reports.where(cond)


def _element(trail: Column, size: Column, point: Column, field: int, zero_is_null: bool) -> Column:
    # Field ``field`` of point ``point``; past the end of an incomplete last
    # group, the previous point's element is read instead.
    idx = point * 4 + field
    value = F.get(trail, F.when(idx < size, idx).otherwise(idx - 4))
    return F.nullif(value, F.lit(0.0)) if zero_is_null else value


def decode_trails(reports: DataFrame, zero_is_null: bool = True) -> DataFrame:
    """One row per trail point of each report (the ``trail_points`` table).

    A trail of n >= 4 elements packs ceil(n/4) points ``[lat, lon, epoch_ms,
    alt_ft]``; shorter trails give none. An element that is null (or exactly
    0 when ``zero_is_null``) decodes to null; times are truncated to whole
    seconds and altitudes to whole feet. The report's own position fields
    are never used; its identity and state fields are copied to every point.
    Decoding is a per-row array expression, so it runs inside the scan stage.
    """
    trail = F.col("trail")
    size = F.size(trail)
    points = F.when(size >= 4, F.ceil(size / 4)).otherwise(F.lit(0)).cast("int")

    def point(_: Column, g: Column) -> Column:
        lat = _element(trail, size, g, 0, zero_is_null)
        lon = _element(trail, size, g, 1, zero_is_null)
        ms = _element(trail, size, g, 2, zero_is_null)
        alt = _element(trail, size, g, 3, zero_is_null)
        return F.struct(
            g.alias("point_idx"),
            lat.alias("lat"),
            lon.alias("lon"),
            (ms / 1000).try_cast("long").alias("pos_time"),
            alt.try_cast("long").alias("alt"),
        )

    decoded = F.transform(F.slice(trail, 1, points), point)
    out = reports.select(
        "snapshot_ts", "report_idx", *CARRIED, F.explode(decoded).alias("p")
    )
    return out.select(
        "snapshot_ts",
        "report_idx",
        F.col("p.point_idx").alias("point_idx"),
        "icao",
        "reg",
        "callsign",
        F.col("p.alt").alias("alt"),
        F.col("p.lat").alias("lat"),
        F.col("p.lon").alias("lon"),
        F.col("p.pos_time").alias("pos_time"),
        "track",
        "speed",
        "origin",
        "destination",
        "aircraft_type",
    )


def first_point_per_second(points: DataFrame, per_file: bool = True, within: list[str] | None = None) -> DataFrame:
    """Keep one point per aircraft and second (the ``point_dedup`` table).

    Per file: the least (report_idx, point_idx) per (snapshot_ts, icao,
    pos_time). Across files (``per_file=False``): the least (snapshot_ts,
    report_idx, point_idx) per (icao, pos_time). Null pos_time forms its own
    group. Runs before any null or altitude filter, so an invalid point can
    displace a valid one. The ``= 1`` filter lets Spark drop losers in each
    map task before the shuffle. Points partitioned by columns that these keys
    determine, named in ``within``, are not shuffled again.
    """
    keys = [*(within or []), *(["snapshot_ts", "icao", "pos_time"] if per_file else ["icao", "pos_time"])]
    order = ["report_idx", "point_idx"] if per_file else ["snapshot_ts", "report_idx", "point_idx"]
    w = Window.partitionBy(*keys).orderBy(*order)
    return points.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_positions(points: DataFrame, min_alt_ft: int = DEFAULT.min_alt_ft) -> DataFrame:
    """Points with every required value, strictly above the altitude floor."""
    cond = F.col("alt") > F.lit(min_alt_ft)
    for c in REQUIRED_POSITION:
        cond = cond & F.col(c).isNotNull()
    return points.where(cond)


def by_second(points: DataFrame, per_file: bool = True) -> DataFrame:
    """Hash-partition points by their second (and file).

    This one shuffle serves both the per-second dedup and the pairing
    (whose keys start with the same columns), so neither needs its own.
    """
    keys = ["snapshot_ts", "pos_time"] if per_file else ["pos_time"]
    return points.repartition(*keys)


def positions(reports: DataFrame, zero_is_null: bool = True, per_file: bool = True, min_alt_ft: int = DEFAULT.min_alt_ft) -> DataFrame:
    """Reports to clean positions: complete, decoded, deduplicated, filtered,
    partitioned by second for pairing.

    Points without a time are a group of their own in the dedup and are never
    clean, so they are left out before the shuffle, where they would all meet
    in one task.
    """
    points = decode_trails(complete_reports(reports), zero_is_null=zero_is_null)
    points = by_second(points.where(F.col("pos_time").isNotNull()), per_file)
    return clean_positions(first_point_per_second(points, per_file=per_file), min_alt_ft).select(*POSITION_COLUMNS)
