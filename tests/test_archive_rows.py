"""Archive statistics on a few made-up rows, with the expected values written out."""

import datetime as dt

import pytest

from airprox.operators import archive as arc
from airprox.operators import review
from airprox.schemas import ARCHIVE_COLUMNS

T0 = 1614988800  # 2021-03-06 00:00:00 UTC
DAY0, DAY1 = dt.date(2021, 3, 6), dt.date(2021, 3, 7)


def row(a, b, t, lat=10.0, alt=20_000, gap=100, km=0.5, track=(0.0, 90.0), types=("T1", "T2"), origin=None):
    side = lambda icao, la, al, tr, ty: [icao, "N" + icao, "FL", al, la, 20.0, t, tr, 200.0, origin, None, ty]
    return tuple(side(a, lat, alt, track[0], types[0]) + side(b, lat + 0.001, alt + gap, track[1], types[1]) + [gap, km])


@pytest.fixture(scope="module")
def archive(spark):
    kinds = {"Alt": "long", "_Alt": "long", "PosTime": "long", "_PosTime": "long", "Alt_Diff": "long"}
    kinds |= {c: "double" for s in ("", "_") for c in (f"{s}Lat", f"{s}Long", f"{s}Trak", f"{s}Spd")} | {"Distance": "double"}
    schema = ", ".join(f"`{c}` {kinds.get(c, 'string')}" for c in ARCHIVE_COLUMNS)
    rows = [
        row("A", "B", T0, km=0.2, origin="QAAA Town, Land"),
        row("A", "B", T0, km=0.2, origin="QAAA Town, Land"),  # stored twice
        row("B", "A", T0 + 60, km=0.1, gap=300),
        row("A", "C", T0 + 86400, lat=11.5, alt=4000, km=0.9, track=(350.0, 10.0)),
        row("D", "D", T0 + 3600, lat=12.0, km=0.7),  # one address on both sides
    ]
    return spark.createDataFrame(rows, schema)


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_partners_are_other_aircraft(archive):
    assert values(arc.aircraft_profiles(archive), "icao", "partners", "rows_a", "rows_b", "days", "high_rows") == [
        ("A", 2, 3, 1, 2, 3), ("B", 1, 1, 2, 1, 3), ("C", 1, 0, 1, 1, 0), ("D", 0, 1, 1, 1, 1),
    ]
    assert values(arc.busiest_aircraft(archive), "rank", "icao", "partners", "rows") == [
        (1, "A", 2, 4), (2, "B", 1, 3), (3, "C", 1, 1), (4, "D", 0, 1),
    ]
    assert values(arc.approx_partner_counts(archive), "icao", "approx_partners") == [("A", 2), ("B", 1), ("C", 1), ("D", 0)]


def test_totals_per_day_and_hour(archive):
    columns = ("event_date", "rows", "distinct_rows", "ordered_pairs", "unordered_pairs", "aircraft", "high_rows")
    assert values(arc.daily_stats(archive), *columns) == [(DAY0, 4, 3, 3, 2, 3, 4), (DAY1, 1, 1, 1, 1, 2, 0)]
    assert values(arc.hourly_profile(archive), "hour", "rows", "pairs", "days") == [(0, 4, 2, 2), (1, 1, 1, 1)]
    assert values(arc.new_pairs_by_day(archive), "event_date", "pairs", "new_pairs", "cumulative_pairs") == [
        (DAY0, 2, 2, 2), (DAY1, 1, 1, 3),
    ]


def test_pairs_bands_and_types(archive):
    assert values(arc.repeat_pairs(archive, 1), "icao_low", "icao_high", "days", "rows", "min_distance_km") == [
        ("A", "B", 1, 3, 0.1), ("A", "C", 1, 1, 0.9), ("D", "D", 1, 1, 0.7),
    ]
    assert arc.repeat_pairs(archive).count() == 0
    assert values(arc.pair_summary_unordered(archive), "icao_low", "num_points", "seconds", "rows_swapped")[:1] == [("A", 1, 1, 0)]
    assert values(arc.altitude_bands(archive), "band_ft", "rows", "pairs", "share") == [(0, 1, 1, 0.2), (20000, 4, 2, 0.8)]
    assert values(arc.track_difference_histogram(archive), "bin_deg", "rows") == [(20, 1), (90, 4)]
    assert values(arc.type_pairs(archive), "type_low", "type_high", "rows", "pairs") == [("T1", "T2", 5, 3)]
    assert values(arc.route_encounters(archive), "origin_ident", "contributions", "aircraft") == [("QAAA", 4, 2)]
    assert values(arc.episodes(archive), "icao_low", "icao_high", "seconds", "rows")[0] == ("A", "B", 2, 3)
    assert arc.dedup_archive(archive).count() == 4


def test_severity(archive):
    classed = review.severity_counts(review.with_severity(archive))
    assert values(classed, "event_date", "severity", "rows", "pairs") == [
        (DAY0, "high", 2, 1), (DAY0, "low", 1, 1), (DAY0, "medium", 1, 1),
        (DAY1, "high", 0, 0), (DAY1, "low", 1, 1), (DAY1, "medium", 0, 0),
    ]


def test_rebuild_names_every_broken_rule_and_is_stable(spark, archive):
    airports = spark.createDataFrame([(1, "QAAA", 11.5, 20.0, 3000.0)], "airport_id long, ident string, lat double, lon double, elevation double")
    checked = review.restated(archive, airports)
    assert values(checked, "Icao", "_Icao", "problems") == [
        ("A", "B", []), ("A", "C", ["airport"]), ("B", "A", []), ("D", "D", ["same_aircraft"]),
    ]
    kept = checked.where("size(problems) = 0")
    again = review.restated(kept, airports)
    assert again.count() == 2 and again.exceptAll(kept).count() == 0


def test_hotspots_follow_neighbouring_cells(spark, archive):
    rows = [row(a, b, T0, lat=lat) for lat in (10.01, 10.11, 10.21, 10.51) for a, b in (("A", "B"), ("A", "C"))]
    rows += [row("A", "B", T0, lat=10.61), row("A", "B", T0, lat=float("nan"))]
    found = review.hotspots(spark.createDataFrame(rows, archive.schema))
    assert values(found, "cell_lat", "cell_lon", "cells", "rows", "pairs") == [(100, 200, 3, 6, 2), (105, 200, 1, 2, 2)]
