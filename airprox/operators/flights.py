"""Flights rebuilt from reported positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airprox.functions.geo import haversine_km
from airprox.functions.timefmt import snapshot_ts_of
from airprox.operators.feed import duplicate_addresses
from airprox.operators.graph import chain_roots, materialize
from airprox.operators.proximity import near_airports


def flight_positions(positions: DataFrame, reports: DataFrame) -> DataFrame:
    """One position per aircraft and second, addresses in upper case.

    Addresses that occur twice in a minute file stand for several aircraft, so
    their positions in that file are left out.
    """
    shared = duplicate_addresses(reports).select(snapshot_ts_of(F.col("source_file")).alias("snapshot_ts"), "icao")
    own = positions.join(shared.distinct(), ["snapshot_ts", "icao"], "left_anti")
    first = F.min_by(F.struct("lat", "lon", "alt"), F.struct("snapshot_ts", "report_idx", "point_idx"))
    return own.groupBy(F.upper("icao").alias("icao"), "pos_time").agg(first.alias("at")).select("icao", "pos_time", "at.*")


def flights(positions: DataFrame, airports: DataFrame, encounters: DataFrame, gap_s: int = 600) -> DataFrame:
    """One row per flight: an aircraft's positions with gaps of at most
    ``gap_s`` seconds.

    ``departed`` and ``arrived`` name the nearest airport whose surroundings
    hold the first and last position; null where none does.
    ``encounter_seconds`` counts the seconds of the flight in which the aircraft
    was in an encounter. Positions are summed up in stretches of ``gap_s``
    seconds, which are then linked, so no aircraft is ordered in one task.
    """
    key = ["icao", "bucket"]
    bucket = F.floor(F.col("pos_time") / gap_s).alias("bucket")
    track = Window.partitionBy(*key).orderBy("pos_time")
    before = lambda c: F.lag(c).over(track)
    step = haversine_km(before("lat"), before("lon"), F.col("lat"), F.col("lon"))
    place = F.struct("pos_time", "lat", "lon", "alt")
    stretches = positions.select("*", bucket).withColumn("km", step).groupBy(*key).agg(
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"),
        F.max("alt").alias("max_alt"),
        F.min(place).alias("first"),
        F.max(place).alias("last"),
    )
    stretches = materialize(stretches)
    previous = stretches.select("icao", (F.col("bucket") + 1).alias("bucket"), F.col("last").alias("previous"))
    linked = stretches.join(previous, key, "left")
    same = F.col("first.pos_time") - F.col("previous.pos_time") <= gap_s
    between = haversine_km(F.col("previous.lat"), F.col("previous.lon"), F.col("first.lat"), F.col("first.lon"))
    linked = linked.withColumns(
        {
            "parent": F.when(same, F.col("bucket") - 1).otherwise(F.col("bucket")),
            "km": F.col("km") + F.when(same, between).otherwise(0.0),
        }
    )
    roots = chain_roots(linked, ["icao"], "bucket", "parent").repartition(*key)
    found = linked.join(roots, key).groupBy("icao", "root").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("positions").alias("positions"),
        F.sum("km").alias("distance_km"),
        F.max("max_alt").alias("max_alt"),
    )
    found = materialize(found)

    # The second side of each "pair" tells the two ends of a flight apart.
    ends = found.select("icao", F.explode(F.create_map(F.lit("departed"), "first", F.lit("arrived"), "last")).alias("end", "at"))
    ends = ends.select(
        F.col("icao").alias("icao_a"), F.col("end").alias("icao_b"), F.col("at.pos_time").alias("pos_time"),
        F.col("at.lat").alias("lat_a"), F.col("at.lon").alias("lon_a"), F.col("at.alt").alias("alt_a"),
        F.lit(0.0).alias("distance_km"),
    )
    fields = near_airports(ends, airports)
    for end, at in (("departed", "first"), ("arrived", "last")):
        named = fields.where(F.col("icao_b") == end).select(
            F.col("icao_a").alias("icao"), F.col("pos_time").alias(f"{at}_time"), F.col("nearest_ident").alias(end)
        )
        found = found.withColumn(f"{at}_time", F.col(f"{at}.pos_time")).join(named, ["icao", f"{at}_time"], "left")

    # A flight has positions in each stretch it spans, so a second belongs to
    # the flight of its own stretch or to none.
    close = encounters.select(F.explode(F.array("icao_a", "icao_b")).alias("icao"), "pos_time")
    close = close.select(F.upper("icao").alias("icao"), "pos_time", bucket).distinct().join(roots, key)
    spans = found.select("icao", "root", "first_time", "last_time")
    close = close.join(spans, ["icao", "root"]).where(F.col("pos_time").between(F.col("first_time"), F.col("last_time")))
    found = found.join(close.groupBy("icao", "root").agg(F.count("pos_time").alias("close")), ["icao", "root"], "left")
    return found.select(
        "icao",
        F.col("first_time").alias("start_time"),
        F.col("last_time").alias("end_time"),
        "positions", "distance_km", "max_alt", "departed", "arrived",
        F.coalesce("close", F.lit(0)).cast("long").alias("encounter_seconds"),
    )
