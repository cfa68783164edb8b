"""The map's questions on small made-up archive rows."""

import pytest
from pyspark.sql import functions as F

from airprox.operators import summaries
from airprox.schemas import ARCHIVE_COLUMNS
from airprox.sources.tables import archive_encounters

DAY = 1614384000  # 2021-02-27 00:00:00 UTC
ARCHIVE_SCHEMA = (
    "Icao string, Reg string, Call string, Alt bigint, Lat double, Long double, PosTime bigint, Trak double, "
    "Spd double, `From` string, `To` string, Type string, _Icao string, _Reg string, _Call string, _Alt bigint, "
    "_Lat double, _Long double, _PosTime bigint, _Trak double, _Spd double, _From string, _To string, "
    "_Type string, Alt_Diff bigint, Distance double"
)


def row(a, b, t, dist, alt=5000, lat=41.0, lon=12.0, call=None):
    # A made-up stored encounter.
    values = {c: None for c in ARCHIVE_COLUMNS}
    values.update(
        {
            "Icao": a, "Reg": "R" + a, "Call": call, "Alt": alt, "Lat": lat, "Long": lon, "PosTime": t,
            "_Icao": b, "_Reg": "R" + b, "_Alt": alt + 100, "_Lat": lat + 0.001, "_Long": lon,
            "_PosTime": t, "Alt_Diff": 100, "Distance": dist,
        }
    )
    return tuple(values[c] for c in ARCHIVE_COLUMNS)


@pytest.fixture
def archive(spark):
    rows = [
        row("A", "B", DAY, 0.5),
        row("A", "B", DAY + 86399, 0.4),
        row("A", "B", DAY + 86400, 0.1),  # next day
        row("B", "A", DAY + 10, 0.3),  # stored the other way round
        row("C", "D", DAY + 20, 0.2, alt=18001),
        row("E", "F", DAY + 30, 0.2, alt=18000, call=""),
        row("G", "H", DAY + 40, 0.9, lat=43.5),  # outside the box
    ]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_area_day_bounds_and_ordered_pairs(spark, archive):
    got = summaries.area_pairs_day(archive_encounters(archive), 42.0, 12.5, "2021-2-27").collect()
    by_pair = {(r["icao_a"], r["icao_b"]): r for r in got}
    assert set(by_pair) == {("A", "B"), ("B", "A"), ("C", "D"), ("E", "F")}
    assert by_pair[("A", "B")]["num_points"] == 2
    assert by_pair[("A", "B")]["distance_km"] == 0.4
    assert [r["icao_a"] for r in sorted(got, key=lambda r: r["rank"])] == ["C", "E", "B", "A"]


def test_area_limit_keeps_the_nearest(spark, archive):
    got = summaries.area_pairs_day(archive_encounters(archive), 42.0, 12.5, "2021-02-27", limit=2).collect()
    assert sorted((r["rank"], r["icao_a"]) for r in got) == [(1, "C"), (2, "E")]


def test_high_altitude_is_strict_on_side_a(spark, archive):
    got = summaries.high_altitude_pairs(archive_encounters(archive)).collect()
    assert [(r["icao_a"], r["rank"]) for r in got] == [("C", 1)]


def test_history_ignores_case_and_keeps_stored_order(spark, archive):
    enc = archive_encounters(archive)
    assert [r["seq"] for r in summaries.pair_history(enc, "a", "b").orderBy("seq").collect()] == [1, 2, 3]
    both = summaries.pair_history(enc, "a", "b", either_order=True).orderBy("seq").collect()
    assert [(r["icao_a"], r["pos_time"] - DAY) for r in both] == [("A", 0), ("B", 10), ("A", 86399), ("A", 86400)]


def test_lookup_matches_whole_values(spark, archive):
    enc = archive_encounters(archive)
    assert summaries.aircraft_lookup(enc, "rc").count() == 1
    assert summaries.aircraft_lookup(enc, "").count() == 1  # the empty callsign
    assert summaries.aircraft_lookup(enc, "R").count() == 0


def test_result_count_of_nothing_is_zero(spark, archive):
    empty = summaries.area_pairs_day(archive_encounters(archive), -80.0, 0.0, "2021-02-27")
    r = summaries.result_count(empty).first()
    assert (r["pairs"], r["points"]) == (0, 0)


def test_track_histogram_keeps_null_headings_apart(spark):
    from airprox.operators.archive import track_difference_histogram

    def with_tracks(a, b, ta, tb):
        r = list(row(a, b, DAY, 0.5))
        r[ARCHIVE_COLUMNS.index("Trak")] = ta
        r[ARCHIVE_COLUMNS.index("_Trak")] = tb
        return tuple(r)

    df = spark.createDataFrame(
        [with_tracks("A", "B", 10.0, 190.0), with_tracks("C", "D", None, 5.0), with_tracks("E", "F", 350.0, 5.0)],
        ARCHIVE_SCHEMA,
    )
    got = {r["bin_deg"]: r["rows"] for r in track_difference_histogram(df).collect()}
    assert got == {170: 1, None: 1, 10: 1}
