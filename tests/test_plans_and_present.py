"""Plan shape of the main jobs, and the map-ready tables."""

import os
import re

from pyspark.sql import functions as F

from airprox.operators.present import map_markers, report_rows
from airprox.plans import table_queries as tq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_plan_is_native_and_keyed(spark, data_root):
    plan = _plan(tq.encounters(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    # Aircraft are paired within a file, second and strip of longitude.
    assert re.search(r"windowspecdefinition\(snapshot_ts#\d+L, pos_time#\d+L, strip#\d+L, row#", plan)
    assert "BroadcastHashJoin" in plan


def test_area_query_filters_reach_the_scan(spark, data_root):
    df = tq.area_pairs_day(spark, os.path.join(data_root, "sf0.001"))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(PosTime,1614384000)" in plan
    assert "LessThanOrEqual(PosTime,1614470399)" in plan
    assert "GreaterThanOrEqual(Lat," in plan


def test_archive_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(tq.pair_summary(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "_From" not in scan and "Trak" not in scan


def test_results_do_not_depend_on_partitioning(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    base = sorted(tuple(r) for r in tq.encounters(spark, root).select("snapshot_ts", "pos_time", "icao_a", "icao_b").collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(tuple(r) for r in tq.encounters(spark, root).select("snapshot_ts", "pos_time", "icao_a", "icao_b").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_two_markers_per_stored_row(spark, data_root):
    archive = tq.archive(spark, os.path.join(data_root, "odd"))
    markers = map_markers(archive)
    assert markers.count() == 2 * archive.count()
    stored_order = archive.select(F.col("Icao").alias("h1"), F.col("_Icao").alias("h2"))
    assert markers.where(F.col("side") == "a").select("history_icao1", "history_icao2").exceptAll(stored_order).count() == 0
    assert markers.where(F.col("side") == "b").select("history_icao1", "history_icao2").exceptAll(stored_order).count() == 0
    r = markers.where(F.col("side") == "b").first()
    assert r["color"] == "red" and r["is_other_plane"] and r["history_icao2"] == r["icao"]


def test_report_rows_formatting(spark):
    # A made-up ranked pair summary row.
    row = {
        "rank": 1, "callsign_a": "FL1", "reg_a": "N1", "alt_a": 5000, "aircraft_type_a": "T1",
        "callsign_b": None, "reg_b": "N2", "alt_b": 5500, "aircraft_type_b": None,
        "lat_a": 41.27305, "lon_a": -12.64885, "distance_km": 0.2055, "alt_diff_ft": 500,
        "pos_time": 1615075510, "num_points": 3, "icao_a": "AAAAAA", "icao_b": "BBBBBB",
    }
    schema = (
        "rank int, callsign_a string, reg_a string, alt_a long, aircraft_type_a string, callsign_b string, "
        "reg_b string, alt_b long, aircraft_type_b string, lat_a double, lon_a double, distance_km double, "
        "alt_diff_ft long, pos_time long, num_points long, icao_a string, icao_b string"
    )
    df = spark.createDataFrame([tuple(row.values())], schema)
    r = report_rows(df, prefix="p/").first()
    assert r["position_text"] == "41.2731, -12.6489"
    assert r["distance_m"] == 206
    assert r["time_text"] == "3/7/21 00:05:10"
    assert (r["link_a"], r["link_b"]) == ("p/AAAAAA", "p/BBBBBB")
    local = report_rows(df, zone="America/Los_Angeles").first()["time_text"]
    assert local == "3/6/21 16:05:10"
