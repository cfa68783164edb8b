"""Tracks filled to whole seconds, and what travels with positions that pair."""

import re
from airprox.plans.detection import detect_encounters
from airprox.schemas import CLOSE_PAIR_COLUMNS
from helpers import T0, airports_df, point, report, reports_df


def _tracks(spark, rows):
    points = spark.createDataFrame(rows, "icao string, pos_time long, lat double, lon double, alt long")
    return points.selectExpr("*", "floor(pos_time / 60) AS bucket")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_wanted_details_travel_with_positions(spark):
    trail = lambda lat: point(lat, 5.0, T0 - 10, 9000.0) + point(lat + 0.01, 5.0, T0, 9000.0)
    reports = reports_df(spark, [report("A1", trail(50.0)), report("B2", trail(50.001), idx=1)])
    every = detect_encounters(reports, airports_df(spark))
    few = detect_encounters(reports, airports_df(spark), details=("reg",))
    left_out = {f"{c}_{s}" for c in ("callsign", "track", "speed", "origin", "destination", "aircraft_type") for s in "ab"}
    assert few.columns == [c for c in [*CLOSE_PAIR_COLUMNS, "event_date"] if c not in left_out]
    assert few.count() == 2 and sorted(few.collect()) == sorted(every.select(*few.columns).collect())
    shuffled = lambda df: _plan(df).split("Exchange hash")[-1].split("Generate")[0]
    assert "destination" in shuffled(every) and "destination" not in shuffled(few)
