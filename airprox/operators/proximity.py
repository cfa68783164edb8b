"""Pairing positions: the sweep over each second, separation and airport vicinity.

The pairing predicate has only the time as an equality; every other test
is a band. Comparing all aircraft of one second is quadratic, so the aircraft
of a second and strip of longitude are put in order of latitude and each is
compared with those just north of it. This needs no other shuffle than the one
that brings a second together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airprox.config import DEFAULT
from airprox.functions.geo import band_cell_width, grid_cell, haversine_km
from airprox.functions.timefmt import utc_date
from airprox.operators.joins import broadcast_if_small
from airprox.schemas import CLOSE_PAIR_COLUMNS, SIDE_COLUMNS
from airprox.sources.airports import usable_airports


#: Fields of an aircraft that pairing does not look at.
DETAILS = ("reg", "callsign", "track", "speed", "origin", "destination", "aircraft_type")

#: Width of a longitude strip in bands: wider strips copy fewer positions to
#: two strips, narrower ones compare fewer.
STRIP_BANDS = 8


def candidate_pairs(
    positions: DataFrame,
    box_deg: float = DEFAULT.box_deg,
    max_alt_diff_ft: int = DEFAULT.max_alt_diff_ft,
    per_file: bool = True,
    within: list[str] | None = None,
) -> DataFrame:
    """Pairs of different aircraft in the same second within the box.

    Side a is the more southerly aircraft (strict), so each unordered pair
    appears once and pairs at equal latitude are absent. The box and
    altitude tests are exactly ``|a - b| <= box`` and ``|alt_a - alt_b| <
    limit`` in double precision. A position stands in every longitude strip
    that its band touches, but is side a in its own strip only, so no pair can
    appear twice. Of the identity and state fields, those that ``positions``
    has are carried along.

    Positions partitioned by their second (see ``by_second``) or by columns
    that it determines, named in ``within``, are not shuffled again.
    """
    keys = ["snapshot_ts", "pos_time"] if per_file else ["pos_time"]
    band = band_cell_width(box_deg)
    strip = lambda lon: grid_cell(lon, band * STRIP_BANDS)
    lon = F.col("lon")
    placed = positions.where(" AND ".join(f"{c} IS NOT NULL" for c in [*keys, "lat", "lon"])).select(
        *keys,
        *(within or []),
        F.struct(*[c for c in SIDE_COLUMNS if c in positions.columns]).alias("a"),
        grid_cell(F.col("lat"), band).alias("row"),
        strip(lon).alias("own"),
        F.explode(F.array_distinct(F.array(strip(lon), strip(lon - band), strip(lon + band)))).alias("strip"),
    )
    # Whoever is at most a band further north is in the same row or the next.
    north = Window.partitionBy(*(within or []), *keys, "strip").orderBy("row").rangeBetween(0, 1)
    beside = placed.withColumn("near", F.collect_list("a").over(north)).where("strip = own AND size(near) > 1")
    a, b = F.col("a"), F.col("b")
    joined = beside.select(*keys, "a", F.explode("near").alias("b")).where(
        (F.abs(a["lat"] - b["lat"]) <= F.lit(box_deg))
        & (F.abs(a["lon"] - b["lon"]) <= F.lit(box_deg))
        & (F.abs(a["alt"] - b["alt"]) < F.lit(max_alt_diff_ft))
        & (a["lat"] < b["lat"])
        & (a["icao"] != b["icao"])
    )
    sides = [F.col(side)[c].alias(f"{c}_{side}") for side in "ab" for c in SIDE_COLUMNS if c in positions.columns]
    return joined.select(*keys, *sides)


def close_pairs(candidates: DataFrame, max_distance_km: float = DEFAULT.max_distance_km) -> DataFrame:
    """Adds ``alt_diff_ft`` and ``distance_km`` and keeps pairs strictly under
    the distance limit (tested on the unrounded value)."""
    dist = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return (
        candidates.withColumn("alt_diff_ft", F.abs(F.col("alt_a") - F.col("alt_b")))
        .withColumn("distance_km", dist)
        .where(F.col("distance_km") < F.lit(max_distance_km))
    )


def _airport_cells(airports: DataFrame, box_deg: float) -> tuple[DataFrame, float]:
    """Usable airports copied to the 3 x 3 cells around their own."""
    cell = band_cell_width(box_deg)
    usable = usable_airports(airports)
    expanded = usable.select(
        "*",
        F.explode(
            F.array(
                *[
                    F.struct(
                        (grid_cell(F.col("airport_lat"), cell) + dy).alias("acy"),
                        (grid_cell(F.col("airport_lon"), cell) + dx).alias("acx"),
                    )
                    for dy in (-1, 0, 1)
                    for dx in (-1, 0, 1)
                ]
            )
        ).alias("_cell"),
    ).select("*", F.col("_cell.acy").alias("acy"), F.col("_cell.acx").alias("acx")).drop("_cell")
    return expanded, cell


def _airport_join(
    pairs: DataFrame,
    airports: DataFrame,
    how: str,
    box_deg: float,
    max_height_ft: float,
) -> DataFrame:
    expanded, cell = _airport_cells(airports, box_deg)
    expanded = broadcast_if_small(expanded)
    keyed = pairs.withColumn("acy", grid_cell(F.col("lat_a"), cell)).withColumn("acx", grid_cell(F.col("lon_a"), cell))
    cond = (
        (keyed["acy"] == expanded["acy"])
        & (keyed["acx"] == expanded["acx"])
        & (F.abs(keyed["lat_a"] - expanded["airport_lat"]) <= F.lit(box_deg))
        & (F.abs(keyed["lon_a"] - expanded["airport_lon"]) <= F.lit(box_deg))
        & ((keyed["alt_a"] - expanded["airport_elevation"]) <= F.lit(max_height_ft))
    )
    return keyed.join(expanded, cond, how).drop(keyed["acy"]).drop(keyed["acx"])


def airport_matches(
    pairs: DataFrame,
    airports: DataFrame,
    box_deg: float = DEFAULT.airport_box_deg,
    max_height_ft: float = DEFAULT.airport_max_height_ft,
) -> DataFrame:
    """Every (pair, airport) where side a is inside the airport's box and at
    most ``max_height_ft`` above the field (signed: below the field matches).

    Only side a is tested. The airport side is the small one and is
    broadcast after a row count; the grid cell makes it a hash join.
    """
    keys = [c for c in ("snapshot_ts", "pos_time") if c in pairs.columns]
    joined = _airport_join(pairs, airports, "inner", box_deg, max_height_ft)
    return joined.select(
        *keys,
        "icao_a",
        "icao_b",
        "airport_id",
        "ident",
        "airport_lat",
        "airport_lon",
        "airport_elevation",
    )


def away_from_airports(
    pairs: DataFrame,
    airports: DataFrame,
    box_deg: float = DEFAULT.airport_box_deg,
    max_height_ft: float = DEFAULT.airport_max_height_ft,
) -> DataFrame:
    """Pairs with no airport match (a left anti join on the match condition)."""
    return _airport_join(pairs, airports, "left_anti", box_deg, max_height_ft).select(*pairs.columns)


def beside_airport(
    pairs: DataFrame,
    airports: DataFrame,
    box_deg: float = DEFAULT.airport_box_deg,
    max_height_ft: float = DEFAULT.airport_max_height_ft,
) -> DataFrame:
    """Every pair with ``beside_airport``: whether :func:`away_from_airports`
    would leave it out. A cell's airports come as one row, so pairs stay single."""
    expanded, cell = _airport_cells(airports, box_deg)
    fields = F.collect_list(F.struct("airport_lat", "airport_lon", "airport_elevation")).alias("_fields")
    cells = broadcast_if_small(expanded.groupBy("acy", "acx").agg(fields))
    keyed = pairs.withColumns({"acy": grid_cell(F.col("lat_a"), cell), "acx": grid_cell(F.col("lon_a"), cell)})
    near = F.exists(
        "_fields",
        lambda f: (F.abs(F.col("lat_a") - f["airport_lat"]) <= box_deg)
        & (F.abs(F.col("lon_a") - f["airport_lon"]) <= box_deg)
        & (F.col("alt_a") - f["airport_elevation"] <= max_height_ft),
    )
    joined = keyed.join(cells, ["acy", "acx"], "left")
    return joined.select(*pairs.columns, F.coalesce(near, F.lit(False)).alias("beside_airport"))


def near_airports(
    pairs: DataFrame,
    airports: DataFrame,
    box_deg: float = DEFAULT.airport_box_deg,
    max_height_ft: float = DEFAULT.airport_max_height_ft,
) -> DataFrame:
    """Pairs explained away by an airport, with the count of matching airports
    and the nearest one (least haversine distance from side a, then least
    airport_id)."""
    keys = [c for c in ("snapshot_ts", "pos_time") if c in pairs.columns]
    joined = _airport_join(pairs, airports, "inner", box_deg, max_height_ft)
    km = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("airport_lat"), F.col("airport_lon"))
    nearest = F.min(F.struct(km.alias("km"), F.col("airport_id").alias("id"), F.col("ident"), F.col("airport_elevation").alias("elev")))
    agg = joined.groupBy(*keys, "icao_a", "icao_b", "alt_a", "distance_km").agg(
        F.count(F.lit(1)).alias("matches"), nearest.alias("_n")
    )
    return agg.select(
        *keys,
        "icao_a",
        "icao_b",
        "alt_a",
        "distance_km",
        "matches",
        F.col("_n.id").alias("nearest_airport_id"),
        F.col("_n.ident").alias("nearest_ident"),
        F.col("_n.km").alias("nearest_km"),
        (F.col("alt_a") - F.col("_n.elev")).alias("height_ft"),
    )


def airport_exclusions(
    pairs: DataFrame,
    airports: DataFrame,
    box_deg: float = DEFAULT.airport_box_deg,
    max_height_ft: float = DEFAULT.airport_max_height_ft,
) -> DataFrame:
    """Per airport: the close pairs it explains away, the aircraft involved
    on side a, the closest such pair and the lowest and highest height of
    side a above the field. Every measure aggregates partially, so a busy
    airport is reduced in each task before the shuffle."""
    joined = _airport_join(pairs, airports, "inner", box_deg, max_height_ft)
    height = F.col("alt_a") - F.col("airport_elevation")
    return joined.groupBy("airport_id", "ident").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("icao_a").alias("aircraft"),
        F.min("distance_km").alias("min_distance_km"),
        F.min(height).alias("min_height_ft"),
        F.max(height).alias("max_height_ft"),
    )


def with_event_date(pairs: DataFrame) -> DataFrame:
    """Adds ``event_date``, the UTC date of the encounter second."""
    return pairs.withColumn("event_date", utc_date(F.col("pos_time")))


def encounter_columns(per_file: bool = True) -> list[str]:
    """Columns of the encounter table (without snapshot_ts across files)."""
    cols = CLOSE_PAIR_COLUMNS + ["event_date"]
    return cols if per_file else [c for c in cols if c != "snapshot_ts"]
