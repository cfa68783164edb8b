"""Ready-made jobs over a folder of Parquet tables.

Each function takes a session and the folder holding ``aircraft_reports``,
``airports`` and ``encounter_archive`` and returns a DataFrame. Parameters of
the map's questions default to an area and day that the archive covers, and
pair or term lookups default to the busiest pair found in the data itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airprox.operators import archive as arc
from airprox.operators import feed as fd
from airprox.operators import approaches, density, flights as fl, incidents, nearest, prediction, present, review, simplification, summaries, tracks, trios
from airprox.operators.graph import materialize
from airprox.operators.positions import clean_positions, complete_reports, decode_trails, first_point_per_second, validate_reports
from airprox.operators.proximity import airport_matches as match_airports
from airprox.operators.proximity import candidate_pairs as pair_candidates
from airprox.operators.proximity import close_pairs as measure_pairs
from airprox.operators.proximity import airport_exclusions, near_airports
from airprox.plans import archive_store, area_store, period_store
from airprox.plans.detection import close_pairs_of, detect_encounters, detect_from_positions
from airprox.operators.positions import positions as clean_positions_of
from airprox.schemas import POSITION_COLUMNS
from airprox.session import checkpoint_dir
from airprox.sources.export import read_json, write_json
from airprox.sources.tables import archive_encounters, read_table, reports_from_feed

# Map point and day used when no parameters are given: the busiest airport
# area of the archive, on the day the archive holds twice.
DEFAULT_LAT = 41.2731
DEFAULT_LON = 12.6489
DEFAULT_DAY = "2021-02-27"
# Base of the aircraft profile links on the page.
DEFAULT_PREFIX = "https://aircraft.example.org/profile?icao="
# Placeholder address shared by unrelated targets; a lookup for it finds many reports.
DEFAULT_TERM = " 000000 "


# -- inputs ---------------------------------------------------------------

def feed(spark: SparkSession, root: str) -> DataFrame:
    """The aircraft report table as delivered."""
    return read_table(spark, root, "aircraft_reports")


def reports(spark: SparkSession, root: str) -> DataFrame:
    """Reports: the earliest delivery of each (file, report index), renamed."""
    return reports_from_feed(feed(spark, root))


def airports(spark: SparkSession, root: str) -> DataFrame:
    """The airport dimension table."""
    return read_table(spark, root, "airports")


def archive(spark: SparkSession, root: str) -> DataFrame:
    """The stored encounter archive in its own layout."""
    return read_table(spark, root, "encounter_archive")


def stored(spark: SparkSession, root: str) -> DataFrame:
    """The archive in query naming with its UTC event date."""
    return archive_encounters(archive(spark, root))


def busiest_stored_pair(spark: SparkSession, root: str) -> tuple[str, str]:
    """The ordered pair with the most archive rows (ties by address); two
    empty strings, which no row has, if the archive is empty."""
    row = (
        archive(spark, root)
        .groupBy("Icao", "_Icao")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "Icao", "_Icao")
        .first()
    )
    return (row["Icao"], row["_Icao"]) if row else ("", "")


def busiest_detected_pair(encounters: DataFrame) -> tuple[str, str] | None:
    """The ordered pair with the most detected encounters (ties by address), or None."""
    row = (
        encounters.groupBy("icao_a", "icao_b")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "icao_a", "icao_b")
        .first()
    )
    return None if row is None else (row["icao_a"], row["icao_b"])


def _stored(rows: DataFrame, part: str, out: str | None, name: str) -> DataFrame:
    """Write ``rows`` in one folder per value of ``part`` and read them back."""
    spark = rows.sparkSession
    path = out or f"{checkpoint_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex[:8]}"
    rows.write.partitionBy(part).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# -- detection stages -----------------------------------------------------

def report_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Complete reports and the quarantine of reports missing a required field, naming the fields.

    Both are stored with all their fields, apart from each other, by default
    in a fresh folder under the checkpoint folder.
    """
    checked = _stored(validate_reports(reports(spark, root)), "complete", out, "reports")
    return checked.select("source_file", "report_idx", "snapshot_ts", "icao", "complete", "missing")


def trail_points(spark: SparkSession, root: str) -> DataFrame:
    """Every complete report's trail decoded into one row per point."""
    return decode_trails(complete_reports(reports(spark, root))).select(*POSITION_COLUMNS)


def point_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One trail point per aircraft and second within each file, the first in file order."""
    return first_point_per_second(trail_points(spark, root)).select(*POSITION_COLUMNS)


def clean_positions_table(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated points with every required value, strictly above 500 ft."""
    return clean_positions(point_dedup(spark, root)).select(*POSITION_COLUMNS)


def candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of clean positions in the same file and second within the box and 1,000 ft."""
    return pair_candidates(clean_positions_of(reports(spark, root)))


def close_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pairs with their separations, kept under 1 km."""
    return measure_pairs(candidate_pairs(spark, root))


def airport_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every airport that explains a close pair away (side a near and low over the field)."""
    return match_airports(close_pairs(spark, root), airports(spark, root))


def encounters(spark: SparkSession, root: str) -> DataFrame:
    """Close pairs away from airports: the detected encounters."""
    return detect_encounters(reports(spark, root), airports(spark, root))


def encounters_global_scope(spark: SparkSession, root: str) -> DataFrame:
    """Encounters with dedup and pairing across all files, one row per second and pair."""
    return detect_encounters(reports(spark, root), airports(spark, root), per_file=False)


def encounters_keep_zero(spark: SparkSession, root: str) -> DataFrame:
    """Encounters when trail values of exactly zero are real values, not missing ones."""
    return detect_encounters(reports(spark, root), airports(spark, root), zero_is_null=False)


def airport_excluded_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Close pairs dropped near airports, with the match count and the nearest airport."""
    return near_airports(close_pairs_of(reports(spark, root)), airports(spark, root))


def airport_exclusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per airport, the close pairs it explained away; for tuning the
    airport box and height."""
    return airport_exclusions(close_pairs_of(reports(spark, root)), airports(spark, root))


def minute_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per minute file: reports, complete reports, aircraft, trail points,
    clean positions and encounters; zero where nothing qualifies.

    Trail points follow from trail lengths (ceil(n / 4) per complete report
    with n >= 4), so they are counted with the reports; positions and
    encounters come from one detection branch that shares its exchanges.
    """
    reps = validate_reports(reports(spark, root))
    n = F.size("trail")
    trail_points_of = F.when(F.col("complete") & (n >= 4), F.ceil(n / 4)).otherwise(F.lit(0))
    per_file = reps.groupBy("source_file", "snapshot_ts").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if("complete").alias("complete_reports"),
        F.count_distinct("icao").alias("aircraft"),
        F.sum(trail_points_of).alias("points"),
    )
    pos = clean_positions_of(reps).where(F.col("snapshot_ts").isNotNull())
    positions = pos.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("positions"))
    enc = detect_from_positions(pos, airports(spark, root)).groupBy("snapshot_ts").agg(
        F.count(F.lit(1)).alias("encounters")
    )
    out = per_file.join(positions, "snapshot_ts", "left").join(enc, "snapshot_ts", "left")
    zero = ["reports", "complete_reports", "aircraft", "points", "positions", "encounters"]
    return out.select("source_file", "snapshot_ts", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in zero])


def aircraft_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each aircraft's clean track across all files, in time order."""
    return tracks.aircraft_tracks(decode_trails(complete_reports(reports(spark, root))))


def pair_full_track(spark: SparkSession, root: str, icao1: str | None = None, icao2: str | None = None) -> DataFrame:
    """Both aircraft's tracks around their encounters; by default for the
    pair with the most detected encounters."""
    reps = reports(spark, root)
    enc = detect_encounters(reps, airports(spark, root))
    if icao1 is None or icao2 is None:
        pair = busiest_detected_pair(enc)
        if pair is None:
            return tracks.track_near_encounters(
                tracks.track_points(decode_trails(complete_reports(reps))).where(F.lit(False)), enc, "", ""
            )
        icao1, icao2 = pair
    mine = reps.where(F.col("icao").isin(icao1, icao2))
    pair_enc = detect_encounters(mine, airports(spark, root))
    trk = tracks.track_points(decode_trails(complete_reports(mine)))
    return tracks.track_near_encounters(trk, pair_enc, icao1, icao2)


def encounter_rate_by_cell(spark: SparkSession, root: str) -> DataFrame:
    """Encounters per thousand aircraft-minutes per day and one-degree cell,
    so busy airspace is not mistaken for risky airspace."""
    pos = clean_positions_of(reports(spark, root)).where(F.col("snapshot_ts").isNotNull())
    enc = detect_from_positions(pos, airports(spark, root))
    return tracks.encounter_rates(pos, enc)


def airspace_density(spark: SparkSession, root: str) -> DataFrame:
    """Per file, the ten busiest 0.1-degree cells by distinct aircraft."""
    return tracks.airspace_density(clean_positions_table(spark, root))


def flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights rebuilt from positions: where they began and ended, how far
    they went, and how long each was close to other aircraft."""
    reps = reports(spark, root)
    positions = fl.flight_positions(clean_positions_of(reps), reps)
    enc = detect_encounters(reps, airports(spark, root), per_file=False, details=())
    return fl.flights(positions, airports(spark, root), enc)


def simplified_tracks(spark: SparkSession, root: str, max_km: float = 0.05) -> DataFrame:
    """Every aircraft's track in the few positions that still place it within
    ``max_km`` at each reported second, for maps and storage."""
    points = decode_trails(complete_reports(reports(spark, root))).withColumn("icao", F.upper("icao"))
    return simplification.simplified_tracks(points, max_km)


def adaptive_density_map(spark: SparkSession, root: str, max_positions: int = 1000) -> DataFrame:
    """Traffic in cells that divide where it is dense: detail over busy areas,
    coarse cells over empty ones."""
    points = decode_trails(complete_reports(reports(spark, root))).withColumn("icao", F.upper("icao"))
    return density.adaptive_density(tracks.track_points(points), max_positions)


def encounter_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups of three or more aircraft linked by encounters in the same file and second."""
    return tracks.encounter_clusters(detect_encounters(reports(spark, root), airports(spark, root), details=()))


def encounter_triage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every encounter with the reasons to take it for an artefact.

    Real close calls and the others are stored apart, by default in a fresh
    folder under the checkpoint folder, and read back.
    """
    reps = reports(spark, root)
    enc = detect_encounters(reps, airports(spark, root), details=("reg", "callsign"))
    found = review.triage(enc, reps, clean_positions_of(reps))
    return _stored(found.withColumn("artefact", F.size("reasons") > 0), "artefact", out, "triage").drop("artefact")


def incident_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The safety report: real close calls as incidents, gravest first, with
    both aircraft named and the nearest airport.

    It is stored by severity, by default in a fresh folder under the checkpoint
    folder, and read back.
    """
    reps = reports(spark, root)
    details = ("lat_a", "lon_a", "reg_a", "reg_b", "callsign_a", "callsign_b")
    enc = detect_encounters(reps, airports(spark, root), details=("reg", "callsign"))
    genuine = review.triage(enc, reps, clean_positions_of(reps), details=details).where(F.size("reasons") == 0)
    return _stored(incidents.incidents(genuine, airports(spark, root)), "severity", out, "incidents")


def interpolated_approaches(spark: SparkSession, root: str) -> DataFrame:
    """Pairs that came close between reported seconds, which detection by
    equal seconds misses."""
    reps = reports(spark, root)
    points = decode_trails(complete_reports(reps)).withColumn("icao", F.upper("icao"))
    filled = approaches.filled_tracks(tracks.track_points(points, bucket_s=60), gap_s=60)
    enc = detect_encounters(reps, airports(spark, root), per_file=False, details=())
    return approaches.approaches(filled, airports(spark, root), enc)


# -- feed monitoring -------------------------------------------------------

def predicted_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs that heading and speed will bring too close within two minutes, and whether they did."""
    positions = clean_positions_of(reports(spark, root))
    return prediction.predicted_conflicts(positions, airports(spark, root), encounters_global_scope(spark, root))


def file_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered minute file with its minute, deliveries, reports and lateness."""
    return fd.file_minutes(feed(spark, root))


def trail_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per file, the trail defects the decoder has to survive."""
    return fd.trail_quality(reports(spark, root))


def redelivery_check(spark: SparkSession, root: str) -> DataFrame:
    """Files delivered more than once, and whether the deliveries agree."""
    return fd.redelivery_check(feed(spark, root))


def duplicate_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Addresses found in more than one report of the same file."""
    return fd.duplicate_addresses(reports(spark, root))


def aircraft_identity_changes(spark: SparkSession, root: str) -> DataFrame:
    """Addresses reported under more than one callsign or registration."""
    return fd.identity_changes(reports(spark, root))


def report_lookup(spark: SparkSession, root: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Raw reports of an aircraft by address, callsign or registration."""
    return fd.report_lookup(reports(spark, root), term)


# -- the map's questions -----------------------------------------------------

def area_pairs_day(spark: SparkSession, root: str, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON, day: str = DEFAULT_DAY) -> DataFrame:
    """Nearest pairs around a map point on one UTC day, one row per ordered pair."""
    return summaries.area_pairs_day(stored(spark, root), lat, lon, day)


def area_pairs_all(spark: SparkSession, root: str, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON) -> DataFrame:
    """Nearest pairs around a map point over all dates up to now."""
    return summaries.area_pairs_all(stored(spark, root), lat, lon)


def archive_by_area(
    spark: SparkSession, root: str, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON, out: str | None = None
) -> DataFrame:
    """The all-dates area question, answered from a copy of the archive laid
    out by place (by default in a fresh folder under the checkpoint folder)."""
    path = out or f"{checkpoint_dir(spark).rstrip('/')}/archives/by-area-{uuid.uuid4().hex[:8]}"
    area_store.store_by_area(archive(spark, root), path)
    return summaries.area_pairs_all(archive_encounters(area_store.read_area(spark, path, lat, lon)), lat, lon)


def result_count(spark: SparkSession, root: str, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON, day: str = DEFAULT_DAY) -> DataFrame:
    """The page's found-count: pairs and stored points behind an area query."""
    return summaries.result_count(area_pairs_day(spark, root, lat, lon, day))


def report_rows(spark: SparkSession, root: str, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON, day: str = DEFAULT_DAY, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """An area query shaped into the page's table rows."""
    return present.report_rows(area_pairs_day(spark, root, lat, lon, day), prefix)


def result_json_export(
    spark: SparkSession, root: str, lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON, day: str = DEFAULT_DAY,
    out: str | None = None,
) -> DataFrame:
    """Write the area result as JSON Lines (nulls kept) and read it back.

    By default the files go to a fresh folder under the session's
    checkpoint folder.
    """
    result = area_pairs_day(spark, root, lat, lon, day)
    path = out or f"{checkpoint_dir(spark).rstrip('/')}/exports/area-{uuid.uuid4().hex[:8]}"
    write_json(result, path)
    return read_json(spark, path, result.schema)


def nearest_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The 10,000 nearest ordered pairs worldwide."""
    return summaries.nearest_pairs(stored(spark, root))


def high_altitude_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All ordered pairs that met above 18,000 ft, nearest first."""
    return summaries.high_altitude_pairs(stored(spark, root))


def pair_history(spark: SparkSession, root: str, icao1: str | None = None, icao2: str | None = None) -> DataFrame:
    """Every stored encounter of one ordered pair in time order (default: the busiest pair)."""
    if icao1 is None or icao2 is None:
        icao1, icao2 = busiest_stored_pair(spark, root)
    return summaries.pair_history(stored(spark, root), icao1, icao2)


def pair_history_unordered(spark: SparkSession, root: str, icao1: str | None = None, icao2: str | None = None) -> DataFrame:
    """Every stored encounter of two aircraft in either order (default: the busiest pair)."""
    if icao1 is None or icao2 is None:
        icao1, icao2 = busiest_stored_pair(spark, root)
    return summaries.pair_history(stored(spark, root), icao1, icao2, either_order=True)


def aircraft_lookup(spark: SparkSession, root: str, term: str | None = None) -> DataFrame:
    """By default looks up side a of the busiest pair, in lower case."""
    if term is None:
        term = busiest_stored_pair(spark, root)[0].lower()
    return summaries.aircraft_lookup(stored(spark, root), term)


def map_markers(spark: SparkSession, root: str) -> DataFrame:
    """Two map markers per stored encounter."""
    return present.map_markers(archive(spark, root))


# -- archive statistics --------------------------------------------------------

def pair_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ordered pair: rows, seconds, days, time span and closest approach."""
    return arc.pair_summary(archive(spark, root))


def pair_summary_unordered(spark: SparkSession, root: str) -> DataFrame:
    """Per unordered pair, merging both stored orders."""
    return arc.pair_summary_unordered(archive(spark, root))


def encounter_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's encounter seconds split into episodes at gaps over a minute."""
    return arc.episodes(archive(spark, root))


def encounter_closure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Closing speeds between consecutive stored seconds of each pair, to
    tell converging pairs from aircraft flying side by side."""
    return arc.closure_rates(archive(spark, root))


def daily_encounter_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals of the archive."""
    return arc.daily_stats(archive(spark, root))


def encounter_density_grid(spark: SparkSession, root: str) -> DataFrame:
    """Stored encounters per one-degree cell and day, for a heat map."""
    return arc.density_grid(archive(spark, root))


def busiest_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """The 100 aircraft with the most distinct encounter partners."""
    return arc.busiest_aircraft(archive(spark, root))


def repeat_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs that met on two or more days."""
    return arc.repeat_pairs(archive(spark, root))


def new_pairs_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day, pairs met, pairs met for the first time, and pairs met so far."""
    return arc.new_pairs_by_day(archive(spark, root))


def altitude_band_stats(spark: SparkSession, root: str) -> DataFrame:
    """Encounters by 5,000 ft band of the southern aircraft."""
    return arc.altitude_bands(archive(spark, root))


def archive_validation(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows that break a detection rule, with the rules they break."""
    return arc.validate_archive(archive(spark, root))


def track_difference_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Encounters by the angle between the two headings."""
    return arc.track_difference_histogram(archive(spark, root))


def route_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Encounter participation by origin and destination airport code."""
    return arc.route_encounters(archive(spark, root))


def type_pair_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Encounters by the unordered pair of aircraft types."""
    return arc.type_pairs(archive(spark, root))


def aircraft_encounter_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each aircraft's encounter record."""
    return arc.aircraft_profiles(archive(spark, root))


def daily_pair_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day and ordered pair, rows and the closest approach."""
    return arc.daily_pair_summary(archive(spark, root))


def hourly_encounter_profile(spark: SparkSession, root: str) -> DataFrame:
    """Encounters by UTC hour of day."""
    return arc.hourly_profile(archive(spark, root))


def contact_components(spark: SparkSession, root: str) -> DataFrame:
    """Each aircraft's contact group: all aircraft linked to it by chains of encounters."""
    return arc.contact_components(archive(spark, root))


def contact_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Trios of aircraft that have all met each other, in stored or newly
    detected encounters, and the seconds in which all three were close."""
    enc = detect_encounters(reports(spark, root), airports(spark, root), details=())
    detected = archive_store.to_archive_layout(enc)
    columns = ["Icao", "_Icao", "PosTime", "Distance"]
    return trios.contact_triangles(archive(spark, root).select(*columns).unionByName(detected.select(*columns)))


def nearest_airports(spark: SparkSession, root: str) -> DataFrame:
    """The three airports nearest to each stored encounter, at any distance."""
    return nearest.nearest_airports(archive(spark, root), airports(spark, root))


def approx_distinct_aircraft_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct aircraft per day, from a HyperLogLog sketch."""
    return arc.approx_distinct_aircraft_daily(archive(spark, root))


def aircraft_any_period(
    spark: SparkSession, root: str, periods: list[tuple[dt.date, dt.date]] | None = None, out: str | None = None
) -> DataFrame:
    """Approximate distinct aircraft in any range of dates, from one stored
    sketch per date (by default in a fresh folder under the checkpoint folder)."""
    path = out or f"{checkpoint_dir(spark).rstrip('/')}/sketches/{uuid.uuid4().hex[:8]}"
    period_store.store_daily_sketches(archive(spark, root), path)
    return period_store.distinct_aircraft(spark, path, periods)


def approx_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distance quantiles per day, from a quantile sketch."""
    return arc.approx_distance_quantiles(archive(spark, root))


def approx_partner_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct partners per aircraft."""
    return arc.approx_partner_counts(archive(spark, root))


def archive_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the archive without repeated rows into a new store (by
    default a fresh folder under the checkpoint folder) and read it back."""
    path = out or f"{checkpoint_dir(spark).rstrip('/')}/archives/dedup-{uuid.uuid4().hex[:8]}"
    return archive_store.rewrite_without_repeats(archive(spark, root), path)


def archive_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The archive as today's detection would keep it, by event date.

    Measures are computed anew and repeats removed. Rows that break a rule are
    stored apart with the rules they break; by default both go to a fresh
    folder under the checkpoint folder.
    """
    checked = review.restated(archive(spark, root), airports(spark, root))
    checked = materialize(checked)
    path = out or f"{checkpoint_dir(spark).rstrip('/')}/archives/rebuilt-{uuid.uuid4().hex[:8]}"
    kept = checked.where(F.size("problems") == 0).drop("problems")
    kept.write.partitionBy("event_date").parquet(f"{path}/encounters")
    checked.where(F.size("problems") > 0).write.parquet(f"{path}/quarantine")
    return spark.read.schema(kept.schema).parquet(f"{path}/encounters").select(*kept.columns)


def encounter_severity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored encounters per day and severity. Every encounter is stored with
    its severity, by default in a fresh folder under the checkpoint folder."""
    return review.severity_counts(_stored(review.with_severity(archive(spark, root)), "event_date", out, "severity"))


def encounter_hotspots(spark: SparkSession, root: str, min_pairs: int = 2) -> DataFrame:
    """Neighbouring busy cells joined into hotspots, whatever their shape."""
    return review.hotspots(archive(spark, root), min_pairs)
