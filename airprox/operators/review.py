"""Second looks at encounters: how severe they are, which are artefacts, where
they gather, and whether stored ones would still be detected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airprox.config import DEFAULT, Thresholds
from airprox.functions.geo import haversine_km
from airprox.functions.text import folded
from airprox.functions.timefmt import snapshot_ts_of, utc_date
from airprox.operators.archive import episode_roots
from airprox.operators.feed import duplicate_addresses
from airprox.operators.graph import connected_components, materialize
from airprox.operators.proximity import beside_airport
from airprox.schemas import ARCHIVE_COLUMNS

SEVERITIES = ("high", "medium", "low")


def severity(distance_km: Column, alt_diff_ft: Column, limits: Thresholds = DEFAULT) -> Column:
    """``high`` under a quarter of both detection limits, ``medium`` under a
    half of both, otherwise ``low``."""

    def under(share: float) -> Column:
        return (distance_km < limits.max_distance_km * share) & (alt_diff_ft < limits.max_alt_diff_ft * share)

    return F.when(under(0.25), "high").when(under(0.5), "medium").otherwise("low")


def with_severity(archive: DataFrame) -> DataFrame:
    """Stored rows with their UTC ``event_date`` and ``severity``."""
    return archive.withColumn("event_date", utc_date(F.col("PosTime"))).withColumn(
        "severity", severity(F.col("Distance"), F.col("Alt_Diff"))
    )


def severity_counts(classed: DataFrame) -> DataFrame:
    """Rows and distinct unordered pairs per date and severity; every date has
    all severities, with zeros where nothing qualifies."""
    pair = F.struct(F.least("Icao", "_Icao"), F.greatest("Icao", "_Icao"))
    found = classed.groupBy("event_date", "severity").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(pair).alias("pairs"))
    every = found.select("event_date").distinct()
    every = every.withColumn("severity", F.explode(F.array(*map(F.lit, SEVERITIES))))
    joined = every.join(found, ["event_date", "severity"], "left")
    return joined.select("event_date", "severity", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "pairs")))


def restated(archive: DataFrame, airports: DataFrame, limits: Thresholds = DEFAULT) -> DataFrame:
    """Each distinct stored row once, its measures computed anew, with the
    detection rules it breaks (``problems``) and its ``event_date``.

    Rows count as equal after their measures are restated, nulls equal to
    nulls. A rule whose values are missing or not a number is broken.
    """
    km = haversine_km(F.col("Lat"), F.col("Long"), F.col("_Lat"), F.col("_Long"))
    measured = archive.withColumns({"Alt_Diff": F.abs(F.col("Alt") - F.col("_Alt")), "Distance": km})
    rows = measured.select(*[F.col(f"`{c}`") for c in ARCHIVE_COLUMNS]).distinct()
    box = lambda c: F.abs(F.col(c) - F.col(f"_{c}")) <= limits.box_deg
    rules = {
        "time": F.col("PosTime") == F.col("_PosTime"),
        "same_aircraft": F.col("Icao") != F.col("_Icao"),
        "order": F.col("Lat") < F.col("_Lat"),
        "box": box("Lat") & box("Long"),
        "vertical": F.col("Alt_Diff") < limits.max_alt_diff_ft,
        "floor": (F.col("Alt") > limits.min_alt_ft) & (F.col("_Alt") > limits.min_alt_ft),
        "far": F.col("Distance") < limits.max_distance_km,
    }
    broken = F.array(*(F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items()))
    sides = rows.withColumns({"lat_a": F.col("Lat"), "lon_a": F.col("Long"), "alt_a": F.col("Alt"), "broken": broken})
    checked = beside_airport(sides, airports, limits.airport_box_deg, limits.airport_max_height_ft)
    problems = F.array_append("broken", F.when(F.col("beside_airport"), "airport"))
    return checked.select(
        *(F.col(f"`{c}`") for c in ARCHIVE_COLUMNS),
        F.filter(problems, lambda x: x.isNotNull()).alias("problems"),
        utc_date(F.col("PosTime")).alias("event_date"),
    )


def hotspots(archive: DataFrame, min_pairs: int = 2) -> DataFrame:
    """Neighbouring busy cells of a tenth of a degree joined into hotspots.

    A cell is busy if at least ``min_pairs`` distinct unordered pairs met in it
    (by side a's position); busy cells that touch at a side or corner belong
    together, over any number of steps. One row per hotspot, named by its
    least cell.
    """
    finite = lambda c: ~F.isnan(c) & (F.abs(c) < float("inf"))
    cell = F.struct(*(F.floor(F.col(c) * 10).cast("int").alias(n) for c, n in (("Lat", "lat"), ("Long", "lon"))))
    pair = F.struct(F.least("Icao", "_Icao").alias("low"), F.greatest("Icao", "_Icao").alias("high"))
    rows = archive.where(finite("Lat") & finite("Long")).select("Lat", "Long", "PosTime", "Distance", pair.alias("pair"), cell.alias("cell"))
    busy = rows.groupBy("cell").agg(F.count_distinct("pair").alias("n")).where(F.col("n") >= min_pairs).select("cell")
    busy = materialize(busy)
    # Half of a cell's neighbours; the other half have this one among theirs.
    steps = [(0, 1), (1, -1), (1, 0), (1, 1)]
    beside = F.array(*(F.struct((F.col("cell.lat") + a).alias("lat"), (F.col("cell.lon") + b).alias("lon")) for a, b in steps))
    edges = busy.select(F.col("cell").alias("src"), F.explode(beside).alias("dst"))
    edges = edges.join(busy.withColumnRenamed("cell", "dst"), "dst", "left_semi")
    labels = connected_components(edges).withColumnRenamed("node", "cell")
    spots = busy.join(labels, "cell", "left").select("cell", F.coalesce("component", "cell").alias("spot"))
    found = rows.join(spots, "cell").groupBy("spot").agg(
        F.count_distinct("cell").alias("cells"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("pair").alias("pairs"),
        F.count_distinct(utc_date(F.col("PosTime"))).alias("days"),
        F.min("Distance").alias("min_distance_km"),
        F.min("Lat").alias("south"),
        F.max("Lat").alias("north"),
        F.min("Long").alias("west"),
        F.max("Long").alias("east"),
    )
    return found.select(F.col("spot.lat").alias("cell_lat"), F.col("spot.lon").alias("cell_lon"), *found.columns[1:])


def jumps(positions: DataFrame, max_km_per_s: float = 0.5) -> DataFrame:
    """Positions that imply an impossible speed from or to the one before or
    after it of the same aircraft and file: snapshot_ts, icao, pos_time."""
    track = Window.partitionBy("snapshot_ts", "icao").orderBy("pos_time")

    def too_fast(step) -> Column:
        km = haversine_km(F.col("lat"), F.col("lon"), step("lat").over(track), step("lon").over(track))
        return km / F.abs(F.col("pos_time") - step("pos_time").over(track)) > max_km_per_s

    fast = F.coalesce(too_fast(F.lag), F.lit(False)) | F.coalesce(too_fast(F.lead), F.lit(False))
    return positions.withColumn("fast", fast).where("fast").select("snapshot_ts", "icao", "pos_time").distinct()


def long_runs(encounters: DataFrame, gap_s: int = 60, least_s: int = 300) -> DataFrame:
    """Stretches in which a pair stays close for at least ``least_s`` seconds
    with gaps of at most ``gap_s``: icao_low, icao_high and ``bucket``, the
    time divided by ``gap_s``."""
    pair = ["icao_low", "icao_high"]
    times = encounters.select(
        F.least("icao_a", "icao_b").alias("icao_low"),
        F.greatest("icao_a", "icao_b").alias("icao_high"),
        F.col("pos_time").alias("PosTime"),
        F.floor(F.col("pos_time") / gap_s).alias("bucket"),
    ).distinct()
    roots = episode_roots(times, pair, gap_s).repartition(*pair, "bucket")
    runs = times.join(roots, [*pair, "bucket"]).groupBy(*pair, "root").agg(
        (F.max("PosTime") - F.min("PosTime")).alias("length")
    )
    lasting = runs.where(F.col("length") >= least_s).select(*pair, "root")
    return roots.join(lasting, [*pair, "root"], "left_semi").select(*pair, "bucket")


def triage(
    encounters: DataFrame, reports: DataFrame, positions: DataFrame, gap_s: int = 60, details: tuple[str, ...] = ()
) -> DataFrame:
    """Every encounter with the ``reasons`` to take it for an artefact or for
    intended company, in fixed order: ``shared_address``, ``jump``,
    ``same_aircraft``, ``together``. None for a real close call. ``details``
    names further encounter columns to return."""
    shared = duplicate_addresses(reports).select(snapshot_ts_of(F.col("source_file")).alias("snapshot_ts"), "icao")
    found = encounters = materialize(encounters)
    for name, marks in (("shared_address", shared.distinct()), ("jump", jumps(positions))):
        for side in ("a", "b"):
            keys = {c: f"{c}_{side}" if c == "icao" else c for c in marks.columns}
            marked = marks.select(*(F.col(c).alias(k) for c, k in keys.items()), F.lit(True).alias(f"{name}_{side}"))
            found = found.join(marked, list(keys.values()), "left")
    runs = long_runs(encounters, gap_s).withColumn("together", F.lit(True))
    found = found.withColumns(
        {
            "icao_low": F.least("icao_a", "icao_b"),
            "icao_high": F.greatest("icao_a", "icao_b"),
            "bucket": F.floor(F.col("pos_time") / gap_s),
        }
    ).join(runs, ["icao_low", "icao_high", "bucket"], "left")

    def alike(c: str) -> Column:
        a, b = folded(F.col(f"{c}_a")), folded(F.col(f"{c}_b"))
        return F.coalesce((a == b) & (a != ""), F.lit(False))

    reasons = F.array(
        F.when(F.coalesce("shared_address_a", "shared_address_b"), "shared_address"),
        F.when(F.coalesce("jump_a", "jump_b"), "jump"),
        F.when(alike("icao") | alike("reg") | alike("callsign"), "same_aircraft"),
        F.when(F.col("together"), "together"),
    )
    return found.select(
        "snapshot_ts", "pos_time", "icao_a", "icao_b", "distance_km", "alt_diff_ft", "event_date", *details,
        F.filter(reasons, lambda x: x.isNotNull()).alias("reasons"),
    )
