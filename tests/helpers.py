"""Small hand-made inputs. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_ts", T.LongType()),
        T.StructField("report_idx", T.IntegerType()),
        T.StructField("icao", T.StringType()),
        T.StructField("reg", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("trail", T.ArrayType(T.DoubleType())),
        T.StructField("alt", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("pos_time", T.LongType()),
        T.StructField("track", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("aircraft_type", T.StringType()),
    ]
)

T0 = 1577836800  # 2020-01-01 00:00:00 UTC


def report(icao, trail, idx=0, snapshot=T0, reg="N1", callsign="FL1", track=90.0):
    """A complete report whose own position fields are placeholders."""
    return (snapshot, idx, icao, reg, callsign, trail, 1000, 1.0, 1.0, 1000 * snapshot, track, 200.0, "X", "Y", "T1")


def point(lat, lon, second, alt):
    return [lat, lon, 1000.0 * second + 400, alt]


def reports_df(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


AIRPORT_SCHEMA = "airport_id long, ident string, name string, country string, lat double, lon double, elevation double"


def airports_df(spark, rows=()):
    return spark.createDataFrame(list(rows), AIRPORT_SCHEMA)
