"""The safety report: genuine encounters gathered into incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airprox.operators.archive import episode_roots
from airprox.operators.graph import materialize
from airprox.operators.nearest import with_nearest_airports
from airprox.operators.review import SEVERITIES, severity
from airprox.operators.sequence import number_rows


def incidents(encounters: DataFrame, airports: DataFrame, gap_s: int = 60) -> DataFrame:
    """One row per incident, gravest first: a pair's encounters with gaps of at
    most ``gap_s`` seconds, described by the closest of them.

    Addresses are compared in upper case. An aircraft is named by its callsign,
    or by its registration where that is null or empty. ``severity`` is the
    gravest of all rows. ``nearest_ident`` is null where no airport has a
    position.
    """
    pair = ["icao_low", "icao_high"]
    a, b = F.upper("icao_a"), F.upper("icao_b")

    def label(side: str) -> Column:
        callsign = F.col(f"callsign_{side}")
        return F.when(callsign != "", callsign).otherwise(F.col(f"reg_{side}"))

    grades = F.array(*map(F.lit, SEVERITIES))
    rows = materialize(
        encounters.select(
            F.least(a, b).alias("icao_low"),
            F.greatest(a, b).alias("icao_high"),
            F.when(a <= b, label("a")).otherwise(label("b")).alias("label_low"),
            F.when(a <= b, label("b")).otherwise(label("a")).alias("label_high"),
            F.col("pos_time").alias("PosTime"),
            F.floor(F.col("pos_time") / gap_s).alias("bucket"),
            F.array_position(grades, severity(F.col("distance_km"), F.col("alt_diff_ft"))).alias("grade"),
            "snapshot_ts", "distance_km", "alt_diff_ft", "lat_a", "lon_a",
        )
    )
    roots = episode_roots(rows, pair, gap_s).repartition(*pair, "bucket")
    closest = F.min_by(
        F.struct("PosTime", "distance_km", "alt_diff_ft", "lat_a", "lon_a", "label_low", "label_high"),
        F.struct(F.round("distance_km", 6), "PosTime", "snapshot_ts", "lat_a", "lon_a"),
    )
    found = rows.join(roots, [*pair, "bucket"]).groupBy(*pair, "root").agg(
        F.min("PosTime").alias("start_time"),
        F.max("PosTime").alias("end_time"),
        F.count_distinct("PosTime").alias("seconds"),
        F.min("grade").alias("grade"),
        closest.alias("closest"),
    )
    found = found.select(
        *pair,
        "closest.label_low", "closest.label_high",
        "start_time", "end_time", "seconds", "grade",
        F.col("closest.PosTime").alias("closest_time"),
        F.col("closest.distance_km").alias("closest_km"),
        "closest.alt_diff_ft",
        F.col("closest.lat_a").alias("lat"),
        F.col("closest.lon_a").alias("lon"),
    )
    placed = with_nearest_airports(materialize(found), airports, "lat", "lon", k=1)
    order = ["grade", F.round("closest_km", 6), "start_time", *pair]
    ranked = number_rows(placed.withColumn("nearest_ident", F.get("nearest", F.lit(0)).ident).drop("nearest"), order, name="rank")
    return ranked.select(
        "rank", *pair, "label_low", "label_high", "start_time", "end_time", "seconds",
        F.element_at(grades, F.col("grade").cast("int")).alias("severity"),
        "closest_time", "closest_km", "alt_diff_ft", "lat", "lon", "nearest_ident",
    )
