import datetime as dt

import pytest
from pyspark.sql import functions as F

from airprox.functions.geo import haversine_km
from airprox.functions.text import route_ident, title
from airprox.functions.timefmt import (
    day_bounds,
    display_time,
    minute_file_name,
    parse_day,
    snapshot_ts_of,
    utc_date,
)


def test_haversine_examples(spark):
    rows = [
        (10.0, 20.0, 10.005, 20.0, 0.556132),
        (10.0, 20.0, 10.0089, 20.0, 0.989914),
        (10.0, 20.0, 10.009, 20.0, 1.001037),
        (10.0, 20.0, 10.008, 20.008, 1.248853),
        (0.0, 0.0, 1.0, 0.0, 111.226343),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, want double")
    got = df.select(F.round(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")), 6).alias("km"), "want")
    for r in got.collect():
        assert r["km"] == pytest.approx(r["want"], abs=1e-6)


def test_haversine_null_stays_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] is None


def test_snapshot_name_round_trip(spark):
    names = [
        "2021-03-06/2021-03-06-2331Z.json",
        "2021-03-07/2021-03-07-0000Z.json",
        "2020-02-29/2020-02-29-2359Z.json",
    ]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    out = df.select("n", snapshot_ts_of(F.col("n")).alias("ts")).select("n", "ts", minute_file_name(F.col("ts")).alias("back"))
    for r in out.collect():
        assert r["ts"] is not None
        assert r["back"] == r["n"]
    ts = out.where(F.col("n") == names[0]).first()["ts"]
    assert ts == int(dt.datetime(2021, 3, 6, 23, 31, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize(
    "name",
    [
        "2021-03-06/2021-03-07-2331Z.json",
        "2021-02-30/2021-02-30-0000Z.json",
        "2021-03-06/2021-03-06-2460Z.json",
        "2021-03-06/2021-03-06-2531Z.json",
        "2021-03-06-2331Z.json",
        "x/2021-03-06/2021-03-06-2331Z.json",
        "",
    ],
)
def test_bad_snapshot_names_give_null(spark, name):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(snapshot_ts_of(F.col("n"))).first()[0] is None


def test_tail_of_a_path_is_accepted(spark):
    df = spark.createDataFrame([("file:/data/2021-03-06/2021-03-06-2331Z.json",)], "n string")
    assert df.select(snapshot_ts_of(F.col("n"), anchored=False)).first()[0] == 1615073460


def test_display_time_and_date(spark):
    ts = int(dt.datetime(2021, 3, 7, 0, 5, 10, tzinfo=dt.timezone.utc).timestamp())
    df = spark.createDataFrame([(ts,)], "t long")
    r = df.select(display_time(F.col("t")).alias("s"), utc_date(F.col("t")).alias("d")).first()
    assert r["s"] == "3/7/21 00:05:10"
    assert r["d"] == dt.date(2021, 3, 7)


def test_display_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1615075510,)], "t long")
        assert df.select(display_time(F.col("t"))).first()[0] == "3/7/21 00:05:10"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_day():
    assert parse_day("2021-3-6") == dt.date(2021, 3, 6)
    assert parse_day("2021-03-06") == dt.date(2021, 3, 6)
    start, end = day_bounds(parse_day("2021-03-06"))
    assert end - start == 86399
    for bad in ["2021-13-01", "2021-02-30", "yesterday", "2021/03/06", ""]:
        with pytest.raises(ValueError):
            parse_day(bad)


def test_title_and_route_ident(spark):
    df = spark.createDataFrame(
        [("FL1", "N1", "QZUS Isonolmor Field, Pelloria"), ("", "N2", "   "), (None, "N3", None), (None, None, "qabc")],
        "c string, r string, p string",
    )
    got = [tuple(r) for r in df.select(title(F.col("c"), F.col("r")), route_ident(F.col("p"))).collect()]
    assert got == [("FL1", "QZUS"), ("N2", None), ("N3", None), (None, "QABC")]
