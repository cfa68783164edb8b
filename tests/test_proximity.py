import random

import pytest

from airprox.operators.positions import by_second
from airprox.operators.proximity import airport_matches, away_from_airports, candidate_pairs, close_pairs, near_airports
from airprox.plans.detection import detect_encounters

from helpers import T0, airports_df, report, reports_df

POS_SCHEMA = (
    "snapshot_ts long, report_idx int, point_idx int, icao string, reg string, callsign string, alt long, "
    "lat double, lon double, pos_time long, track double, speed double, origin string, destination string, "
    "aircraft_type string"
)


def positions(spark, rows):
    """rows: (icao, lat, lon, alt[, second[, snapshot]])"""
    out = []
    for i, r in enumerate(rows):
        icao, lat, lon, alt = r[:4]
        second = r[4] if len(r) > 4 else T0
        snap = r[5] if len(r) > 5 else T0
        out.append((snap, i, 0, icao, "N", "C", alt, lat, lon, second, 0.0, 0.0, None, None, None))
    return spark.createDataFrame(out, POS_SCHEMA)


@pytest.mark.parametrize(
    "first, second, expected",
    [
        ((10.0, 20.0), (10.005, 20.0), True),
        ((10.0, 20.0), (10.0089, 20.0), True),
        ((10.0, 20.0), (10.009, 20.0), False),
        ((10.0, 20.0), (10.008, 20.008), False),
        ((10.0, 20.0), (10.0, 20.001), False),
        ((60.0, 20.0), (60.001, 20.012), False),
        ((10.0, 179.999), (10.001, -179.999), False),
    ],
)
def test_pair_geometry(spark, first, second, expected):
    pos = positions(spark, [("A", *first, 5000), ("B", *second, 5000)])
    assert (close_pairs(candidate_pairs(pos)).count() == 1) is expected


def test_box_is_exact_in_double_precision(spark):
    assert candidate_pairs(positions(spark, [("A", 10.0, 5.0, 5000), ("B", 10.01, 5.0, 5000)])).count() == 1
    assert candidate_pairs(positions(spark, [("A", 20.0, 5.0, 5000), ("B", 20.01, 5.0, 5000)])).count() == 0


def test_vertical_and_time_thresholds(spark):
    def near(alt_b, sec_b=T0):
        return [("A", 10.0, 20.0, 5000), ("B", 10.001, 20.0, alt_b, sec_b)]

    assert candidate_pairs(positions(spark, near(5999))).count() == 1
    assert candidate_pairs(positions(spark, near(6000))).count() == 0
    assert candidate_pairs(positions(spark, near(5000, T0 + 1))).count() == 0


def test_points_of_different_files_never_pair(spark):
    pos = positions(spark, [("A", 10.0, 20.0, 5000, T0, T0), ("B", 10.001, 20.0, 5000, T0, T0 + 60)])
    assert candidate_pairs(pos).count() == 0
    assert candidate_pairs(pos, per_file=False).count() == 1


def test_side_a_is_the_southern_aircraft(spark):
    pos = positions(spark, [("N", 10.002, 20.0, 5000), ("S", 10.0, 20.0, 5000)])
    r = close_pairs(candidate_pairs(pos)).first()
    assert (r["icao_a"], r["icao_b"], r["alt_diff_ft"]) == ("S", "N", 0)
    assert r["distance_km"] == pytest.approx(0.222453, abs=1e-6)


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        # Dense clusters around cell edges, including negative coordinates.
        base_lat = rng.choice([-0.0101 * 3, 0.0, 45.45, 10.0])
        base_lon = rng.choice([-179.99, -0.0101, 0.0, 20.2])
        rows.append(
            (
                f"{i:06X}",
                base_lat + rng.uniform(-0.02, 0.02),
                base_lon + rng.uniform(-0.02, 0.02),
                rng.choice([1000, 1500, 1999, 2000, 2600]),
                T0 + rng.randint(0, 2),
            )
        )
    pos = positions(spark, rows)
    grid = {(r["pos_time"], r["icao_a"], r["icao_b"]) for r in candidate_pairs(pos).collect()}
    brute = set()
    for a in rows:
        for b in rows:
            if (
                a[4] == b[4]
                and abs(a[1] - b[1]) <= 0.01
                and abs(a[2] - b[2]) <= 0.01
                and abs(a[3] - b[3]) < 1000
                and a[1] < b[1]
                and a[0] != b[0]
            ):
                brute.add((a[4], a[0], b[0]))
    assert grid == brute
    assert len(brute) > 100


@pytest.mark.parametrize("per_file", [True, False])
def test_pairing_shuffles_positions_once(spark, per_file):
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")  # Spark's default
    try:
        pos = positions(spark, [("A", 10.0, 20.0, 5000), ("B", 10.001, 20.0, 5000)])
        pairs = candidate_pairs(by_second(pos, per_file), per_file=per_file)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert plan.count("Exchange hashpartitioning") == 1


def test_airport_rules(spark):
    airports = airports_df(
        spark,
        [
            (1, "QAAA", "Field", "X", 10.05, 20.05, 1000.0),
            (2, "QAAA", "Field", "X", 10.05, 20.05, 1000.0),
            (3, "QNUL", "Null", "X", None, 20.0, 0.0),
        ],
    )
    pos = positions(
        spark,
        [
            ("A1", 10.0, 20.0, 3001),  # 2,001 ft above: kept
            ("B1", 10.001, 20.0, 3001),
            ("A2", 11.0, 20.0, 3000, T0 + 1),
            ("B2", 11.001, 20.0, 3000, T0 + 1),
        ],
    )
    pairs = close_pairs(candidate_pairs(pos))
    assert airport_matches(pairs, airports).count() == 0
    # Move the second pair over the field at 2,000 ft above it: matched twice.
    pos2 = positions(spark, [("A", 10.0, 20.0, 3000), ("B", 10.001, 20.0, 3000), ("C", 10.06, 20.0, 200, T0 + 5), ("D", 10.061, 20.0, 200, T0 + 5)])
    pairs2 = close_pairs(candidate_pairs(pos2))
    m = airport_matches(pairs2, airports)
    assert m.count() == 4
    assert away_from_airports(pairs2, airports).count() == 0
    audit = near_airports(pairs2, airports).orderBy("pos_time").collect()
    assert [(r["matches"], r["nearest_airport_id"]) for r in audit] == [(2, 1), (2, 1)]
    assert audit[0]["height_ft"] == 2000.0


def test_only_side_a_is_tested_against_airports(spark):
    airports = airports_df(spark, [(1, "QAAA", "Field", "X", 10.0, 20.0, 0.0)])
    # Side b is right over the field; side a is 0.1 degrees away.
    pos = positions(spark, [("A", 9.8995, 20.0, 1500), ("B", 9.9, 20.0, 1500)])
    pairs = close_pairs(candidate_pairs(pos))
    assert pairs.count() == 1
    assert away_from_airports(pairs, airports).count() == 1


def test_detection_end_to_end_example(spark):
    rows = [
        report("AAAAAA", [10.0, 20.0, 1577836800100.0, 5000.0], idx=0, callsign="FL1"),
        report("BBBBBB", [10.005, 20.0, 1577836800900.0, 5500.0], idx=1, callsign=None),
    ]
    enc = detect_encounters(reports_df(spark, rows), airports_df(spark)).collect()
    assert len(enc) == 1
    r = enc[0]
    assert (r["icao_a"], r["pos_time"], r["alt_diff_ft"]) == ("AAAAAA", 1577836800, 500)
    assert r["distance_km"] == pytest.approx(0.556132, abs=1e-6)
    assert str(r["event_date"]) == "2020-01-01"
