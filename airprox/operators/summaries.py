"""The map's questions about stored encounters.

All functions take encounters in query naming (see
:func:`airprox.sources.tables.archive_encounters`) with repeats kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airprox.config import AREA_LIMIT, HIGH_ALT_FT
from airprox.functions.text import equals_ignore_case
from airprox.functions.timefmt import day_bounds, parse_day
from airprox.operators.sequence import number_rows
from airprox.schemas import ARCHIVE_ENCOUNTER_COLUMNS

SUMMARY_COLUMNS = ARCHIVE_ENCOUNTER_COLUMNS + ["num_points", "rank"]


def _distance6(col: str = "distance_km") -> Column:
    """Distance rounded half up to six decimals, for ordering and ties."""
    return F.round(F.col(col), 6)


def summarize_pairs(enc: DataFrame) -> DataFrame:
    """One row per ordered pair (icao_a, icao_b), exact: its closest row plus
    ``num_points``, the pair's rows (repeats included).

    The closest row is the least (distance rounded to 6 decimals, pos_time,
    lat_a, lon_a, lat_b, lon_b). ``min_by`` aggregates partially in each map
    task, so a busy pair is reduced before the shuffle.
    """
    order = F.struct(_distance6(), "pos_time", "lat_a", "lon_a", "lat_b", "lon_b")
    row = F.struct(*ARCHIVE_ENCOUNTER_COLUMNS)
    agg = enc.groupBy("icao_a", "icao_b").agg(
        F.count(F.lit(1)).alias("num_points"), F.min_by(row, order).alias("_c")
    )
    return agg.select("_c.*", "num_points")


def rank_pairs(summary: DataFrame, limit: int | None = AREA_LIMIT) -> DataFrame:
    """Adds ``rank`` by (distance rounded to 6 decimals, icao_a, icao_b).

    With a limit the top rows are taken first (a bounded top-k); without one
    the ranking is computed over all pairs without a single-task sort.
    """
    order = [_distance6(), F.col("icao_a"), F.col("icao_b")]
    if limit is not None:
        top = summary.orderBy(*order).limit(limit)
        # At most ``limit`` rows reach this window.
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = number_rows(summary, order, name="rank")
    return ranked.select(*SUMMARY_COLUMNS)


def in_area(enc: DataFrame, lat: float, lon: float, start: int, end: int, half_deg: float = 1.0) -> DataFrame:
    """Rows whose side a lies in the box around (lat, lon) within [start, end]."""
    lat, lon = float(lat), float(lon)
    return enc.where(
        F.col("lat_a").between(F.lit(lat - half_deg), F.lit(lat + half_deg))
        & F.col("lon_a").between(F.lit(lon - half_deg), F.lit(lon + half_deg))
        & F.col("pos_time").between(F.lit(int(start)), F.lit(int(end)))
    )


def area_pairs_day(enc: DataFrame, lat: float, lon: float, day: str, limit: int | None = AREA_LIMIT) -> DataFrame:
    """Nearest pairs within one degree of a point on one UTC day (inclusive
    bounds), one summary row per ordered pair, ranked."""
    start, end = day_bounds(parse_day(day))
    return rank_pairs(summarize_pairs(in_area(enc, lat, lon, start, end)), limit)


def area_pairs_all(enc: DataFrame, lat: float, lon: float, now: int | None = None, limit: int | None = AREA_LIMIT) -> DataFrame:
    """As :func:`area_pairs_day` over all time: epoch 0 up to ``now`` (the
    time of the run by default), so rows stamped in the future are left out."""
    end = int(time.time()) if now is None else int(now)
    return rank_pairs(summarize_pairs(in_area(enc, lat, lon, 0, end)), limit)


def nearest_pairs(enc: DataFrame, limit: int | None = AREA_LIMIT) -> DataFrame:
    """The nearest ordered pairs worldwide over all dates."""
    return rank_pairs(summarize_pairs(enc), limit)


def high_altitude_pairs(enc: DataFrame, min_alt_ft: int = HIGH_ALT_FT) -> DataFrame:
    """Pairs that met with side a strictly above ``min_alt_ft``, all of them, ranked."""
    return rank_pairs(summarize_pairs(enc.where(F.col("alt_a") > F.lit(min_alt_ft))), None)


def result_count(result: DataFrame) -> DataFrame:
    """Pairs and stored points behind a pair-summary result; 0 when empty."""
    return result.agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.coalesce(F.sum("num_points"), F.lit(0)).cast("long").alias("points"),
    )


def pair_history(enc: DataFrame, icao1: str, icao2: str, either_order: bool = False) -> DataFrame:
    """Every stored row of one pair in time order, with ``seq``.

    Addresses match whole values ignoring case. By default only rows stored
    as (icao1, icao2) qualify; ``either_order`` also takes (icao2, icao1),
    keeping each row's sides as stored.
    """
    cond = equals_ignore_case(F.col("icao_a"), icao1) & equals_ignore_case(F.col("icao_b"), icao2)
    if either_order:
        cond = cond | (equals_ignore_case(F.col("icao_a"), icao2) & equals_ignore_case(F.col("icao_b"), icao1))
    rows = enc.where(cond)
    return number_rows(rows, [F.col("pos_time")], name="seq").select(*ARCHIVE_ENCOUNTER_COLUMNS, "seq")


def aircraft_lookup(enc: DataFrame, term: str) -> DataFrame:
    """Stored rows where address, callsign or registration of either side
    equals ``term`` ignoring case (whole values, no trimming). Not grouped,
    sorted or limited."""
    cond = F.lit(False)
    for c in ("icao_a", "icao_b", "callsign_a", "callsign_b", "reg_a", "reg_b"):
        cond = cond | F.coalesce(equals_ignore_case(F.col(c), term), F.lit(False))
    return enc.where(cond).select(*ARCHIVE_ENCOUNTER_COLUMNS)
