"""Flights from a few made-up positions, with the expected values written out."""

import pytest

from airprox.operators.flights import flight_positions, flights
from helpers import T0, airports_df

B0 = T0 - T0 % 600  # where a stretch of 600 seconds begins


def position(icao, second, lat=10.0, alt=3000, snapshot=T0, idx=0):
    return (snapshot, idx, 0, icao, lat, 20.0, alt, B0 + second)


POSITION = "snapshot_ts long, report_idx int, point_idx int, icao string, lat double, lon double, alt long, pos_time long"


def test_flights_end_at_long_gaps(spark):
    rows = [
        position("ab", 599, 10.0, 900), position("AB", 1199, 10.5, 9000), position("AB", 1200, 11.0, 2500),
        position("AB", 1801, 11.0),  # 601 seconds later: another flight
        position("CD", 0), position("CD", 0, lat=50.0, idx=1),  # one second, reported twice
    ]
    rows += [position("ZZ", 5), position("zz", 9)]  # ZZ stands for two aircraft in this file
    minute = "2020-01-01/2020-01-01-0000Z.json"
    reports = [(minute, icao, "N1", i) for i, icao in enumerate(["ZZ", "AB", "ZZ", "zz"])]
    reports = spark.createDataFrame(reports, "source_file string, icao string, reg string, report_idx int")
    fields = [(1, "QAAA", "", "", 10.05, 20.0, 0.0), (2, "QBBB", "", "", 11.0, 20.05, 1000.0), (3, "QCCC", "", "", 11.0, 20.05, 1000.0)]
    close = [("Ab", "CD", B0 + 599), ("AB", "EF", B0 + 599), ("EF", "AB", B0 + 700), ("AB", "EF", B0 + 1500), ("CD", "AB", B0 + 598)]
    met = spark.createDataFrame(close, "icao_a string, icao_b string, pos_time long")
    points = flight_positions(spark.createDataFrame(rows, POSITION), reports)
    found = flights(points, airports_df(spark, fields), met).orderBy("icao", "start_time").collect()
    degree = 6372.8 * 3.141592653589793 / 180
    assert [(r["icao"], r["start_time"] - B0, r["end_time"] - B0, r["positions"], r["max_alt"]) for r in found] == [
        ("AB", 599, 1200, 3, 9000), ("AB", 1801, 1801, 1, 3000), ("CD", 0, 0, 1, 3000), ("ZZ", 9, 9, 1, 3000),
    ]
    assert [r["distance_km"] for r in found] == pytest.approx([degree, 0.0, 0.0, 0.0])
    assert [(r["departed"], r["arrived"]) for r in found] == [("QAAA", "QBBB"), ("QBBB", "QBBB"), (None, None), (None, None)]
    assert [r["encounter_seconds"] for r in found] == [2, 0, 0, 0]
