"""The places nearest to each point, at any distance and across longitude 180.

Latitude and longitude become points of the unit sphere, where the straight
distance between two points grows with their haversine distance. The sphere
is cut into cubes, and only cubes that hold points are kept. Going from large
cubes to small ones, each hands its places on to the cubes inside it, and each
of these keeps the ones that can be among the nearest to any point in it. So
far and near places cost the same, and no point meets every place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airprox.functions.geo import finite, haversine_km
from airprox.operators.graph import materialize
from airprox.operators.joins import broadcast_if_small

# Cubes along each edge of a box a little wider than the sphere, from the
# largest cubes to the smallest, which are 13 km wide.
CUBES = (4, 20, 100, 1000)
SPAN = 2.01
# Added to every reach, so that rounding never loses a place: 6 m.
SLACK = 1e-6
# Most (cube, place) rows that are sent whole to every task.
MAX_BROADCAST_PLACES = 500_000


def _on_sphere(lat: Column, lon: Column) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def _cube(numbers: list[Column]) -> Column:
    return F.struct(*(F.floor(n).alias(c) for n, c in zip(numbers, "xyz")))


def _cube_of(lat: Column, lon: Column) -> Column:
    """The smallest cube around a position; null if that is not finite."""
    side = SPAN / CUBES[-1]
    return F.when(finite(lat) & finite(lon), _cube([(v + 1) / side for v in _on_sphere(lat, lon)]))


def _outer(cube: str, times: int) -> Column:
    """The cube ``times`` as wide that holds ``cube``."""
    return _cube([F.col(f"{cube}.{c}") / times for c in "xyz"])


def _places_by_cube(cubes: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """For each smallest cube (``cube``) the places that can be among the
    ``k`` nearest to a point in it, as (cube, place) rows."""
    largest = range(CUBES[0])
    found = places.withColumn(
        "cube",
        F.explode(F.array(*(_cube([F.lit(x), F.lit(y), F.lit(z)]) for x in largest for y in largest for z in largest))),
    )
    spot = _on_sphere(F.col("lat"), F.col("lon"))
    for outer, count in zip((CUBES[0], *CUBES), CUBES):
        side = SPAN / count
        inner = cubes.select(_outer("cube", CUBES[-1] // count).alias("inner")).distinct()
        inner = inner.withColumn("cube", _outer("inner", count // outer))
        centre = [(F.col(f"inner.{c}") + 0.5) * side - 1 for c in "xyz"]
        gap = F.sqrt(sum((F.pow(a - b, 2) for a, b in zip(spot, centre)), F.lit(0.0)))
        # A point lies within half a diagonal of the centre, so its distance to
        # a place differs from the centre's by at most that much.
        by_gap = Window.partitionBy("inner").orderBy("gap")
        whole = by_gap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        reach = F.nth_value("gap", k).over(whole) + side * math.sqrt(3) + SLACK
        near = found.join(inner, "cube").withColumn("gap", gap).withColumn("reach", reach)
        near = near.where(F.col("reach").isNull() | (F.col("gap") <= F.col("reach")))
        found = near.select(*places.columns, F.col("inner").alias("cube"))
    return found


def with_nearest_airports(points: DataFrame, airports: DataFrame, lat: str, lon: str, k: int = 3) -> DataFrame:
    """``points`` with ``nearest``: the ``k`` airports nearest to (lat, lon),
    an array of (rounded_km, airport_id, ident, distance_km).

    They are ordered by distance rounded to 6 decimals, then ``airport_id``.
    Airports without a finite position take no part, and those at one position
    count as one, the least ``airport_id``. The array is shorter where fewer
    airports exist, and null where there are none or the point is not finite.
    Airports stand at different positions, so a cube 13 km wide holds few.
    """
    usable = airports.where(finite(F.col("lat")) & finite(F.col("lon")))
    places = usable.groupBy("lat", "lon").agg(F.min(F.struct("airport_id", "ident")).alias("airport"))
    points = points.withColumn("cube", _cube_of(F.col(lat), F.col(lon)))
    cubes = materialize(points.select("cube").where(F.col("cube").isNotNull()).distinct())
    found = materialize(_places_by_cube(cubes, places, k))
    rows = found.count()
    by_cube = found.groupBy("cube").agg(F.collect_list(F.struct("lat", "lon", "airport")).alias("places"))
    by_cube = broadcast_if_small(by_cube, rows, MAX_BROADCAST_PLACES)

    measured = F.transform(
        "places",
        lambda p: F.struct(p.airport.alias("airport"), haversine_km(F.col(lat), F.col(lon), p.lat, p.lon).alias("km")),
    )
    ordered = F.array_sort(
        F.transform(
            measured,
            lambda p: F.struct(
                F.round(p.km, 6).alias("rounded_km"),
                p.airport.airport_id.alias("airport_id"),
                p.airport.ident.alias("ident"),
                p.km.alias("distance_km"),
            ),
        )
    )
    return points.join(by_cube, "cube", "left").withColumn("nearest", F.slice(ordered, 1, k)).drop("cube", "places")


def nearest_airports(archive: DataFrame, airports: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` airports nearest to side a of each stored encounter, one row
    each with its ``rank``. Repeated rows count once; positions that are not
    finite are left out."""
    points = archive.where(finite(F.col("Lat")) & finite(F.col("Long"))).select(
        F.col("Icao").alias("icao_a"),
        F.col("_Icao").alias("icao_b"),
        F.col("PosTime").alias("pos_time"),
        F.col("Lat").alias("lat_a"),
        F.col("Long").alias("lon_a"),
    ).distinct()
    ranked = with_nearest_airports(points, airports, "lat_a", "lon_a", k)
    rows = ranked.select(*points.columns, F.posexplode("nearest").alias("i", "airport"))
    return rows.select(
        *points.columns,
        (F.col("i") + 1).alias("rank"),
        F.col("airport.airport_id").alias("airport_id"),
        F.col("airport.ident").alias("ident"),
        F.col("airport.distance_km").alias("distance_km"),
    )
