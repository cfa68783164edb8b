"""Nearest airports, trios, density cells and incidents against plain Python.
All rows are made up for the tests."""

import itertools
import math
import random
from collections import Counter

import pytest

from airprox.operators.density import adaptive_density
from airprox.operators.incidents import incidents
from airprox.operators.nearest import nearest_airports
from helpers import T0, airports_df

ARCHIVE = "Icao string, _Icao string, PosTime long, Lat double, Long double, Distance double"


def km(a, b):
    (la, lo), (lb, lp) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6372.8 * math.asin(min(1.0, math.sqrt(h)))


def nearest_of(place, fields, k=3):
    ranked = sorted((round(km(place, f[4:6]), 6), f[0]) for f in fields)
    return [i for _, i in ranked[:k]]


def test_nearest_airports_anywhere_on_earth(spark):
    rng = random.Random(5)
    # A dense group, single fields far away, both poles and both sides of longitude 180.
    spots = [(50 + rng.random() / 5, 10 + rng.random() / 5) for _ in range(60)]
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    spots += [(90.0, 0.0), (-90.0, 0.0), (10.0, 179.99), (10.0, -179.99)]
    fields = [(i, f"Q{i}", "", "", lat, lon, None) for i, (lat, lon) in enumerate(spots)]
    odd = [(900, "QX", "", "", None, 1.0, 0.0), (901, "QY", "", "", math.nan, 1.0, 0.0), (902, "QZ", "", "", *spots[0], 0.0)]
    places = [(10.0, 180.0), (10.0, -180.0), (89.9, 120.0), (-89.9, 3.0), (50.1, 10.1), (0.0, 0.0)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    rows = [("A", "B", i, lat, lon, 0.1) for i, (lat, lon) in enumerate(places)]
    rows += rows[:3] + [("A", "B", 99, math.nan, 1.0, 0.1), ("A", "B", 99, 1.0, math.inf, 0.1)]
    found = nearest_airports(spark.createDataFrame(rows, ARCHIVE), airports_df(spark, fields + odd)).collect()
    got = {(r["pos_time"], r["rank"]): r["airport_id"] for r in found}
    assert len(found) == len(got) == 3 * len(places)
    for i, place in enumerate(places):
        assert [got[i, n] for n in (1, 2, 3)] == nearest_of(place, fields), place


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_airports_than_asked_for(spark, count):
    fields = [(i, f"Q{i}", "", "", 10.0 * i, 5.0, 0.0) for i in range(count)]
    rows = spark.createDataFrame([("A", "B", 1, -60.0, -170.0, 0.1)], ARCHIVE)
    assert [r["rank"] for r in nearest_airports(rows, airports_df(spark, fields)).collect()] == list(range(1, count + 1))


def test_cells_divide_where_traffic_is_dense(spark):
    rng = random.Random(3)
    spots = [(rng.gauss(-33, 0.05), rng.gauss(151, 0.05)) for _ in range(400)] + [(1.0, 1.0)] * 50
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)]
    rows = [(f"A{i % 7}", lat, lon) for i, (lat, lon) in enumerate(spots)]
    odd = [("A0", math.nan, 1.0), ("A0", 1.0, math.inf), ("A0", None, 1.0)]

    def cells(held, level):
        size = 16 / 2**level
        parts = {}
        for r in held:
            parts.setdefault((level, math.floor(r[1] / size), math.floor(r[2] / size)), []).append(r)
        for cell, inside in parts.items():
            if len(inside) > 20 and level < 10:
                yield from cells(inside, level + 1)
            else:
                yield (*cell, len(inside), len({r[0] for r in inside}))

    df = spark.createDataFrame(rows + odd, "icao string, lat double, lon double")
    found = adaptive_density(df, max_positions=20)
    got = [tuple(r) for r in found.select("level", "cell_lat", "cell_lon", "positions", "aircraft").collect()]
    assert Counter(got) == Counter(cells(rows, 0))
    assert max(r[0] for r in got) == 10  # one spot holds more than a cell may, at every size


def test_incidents_are_gathered_named_and_ranked(spark):
    def met(a, b, t, d, gap, call_a="FL1", snapshot=T0):
        return (snapshot, T0 + t, a, b, "RA", "RB", call_a, None, d, gap, 1.0, 1.0)

    schema = (
        "snapshot_ts long, pos_time long, icao_a string, icao_b string, reg_a string, reg_b string, "
        "callsign_a string, callsign_b string, distance_km double, alt_diff_ft long, lat_a double, lon_a double"
    )
    rows = [
        met("b", "A", 0, 0.6, 900), met("A", "B", 60, 0.4, 100, call_a=""), met("A", "B", 60, 0.4, 100, "X", T0 + 60),
        met("A", "B", 121, 0.9, 100),  # 61 seconds later: an incident of its own
        met("C", "D", 5, 0.2, 100),
    ]
    found = incidents(spark.createDataFrame(rows, schema), airports_df(spark, [(1, "QAAA", "", "", 2.0, 2.0, None)]))
    columns = ["rank", "icao_low", "icao_high", "label_low", "label_high", "start_time", "end_time", "seconds", "severity", "nearest_ident"]
    assert [tuple(r) for r in found.select(*columns).orderBy("rank").collect()] == [
        (1, "C", "D", "FL1", "RB", T0 + 5, T0 + 5, 1, "high", "QAAA"),
        (2, "A", "B", "RA", "RB", T0, T0 + 60, 2, "medium", "QAAA"),
        (3, "A", "B", "FL1", "RB", T0 + 121, T0 + 121, 1, "low", "QAAA"),
    ]
    nothing = incidents(spark.createDataFrame([], schema), airports_df(spark))
    assert nothing.collect() == []
