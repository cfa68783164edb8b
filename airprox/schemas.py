"""Fixed schemas for the inputs and the stored tables.

Raw feed names (``Icao``, ``Long``, ``From`` ...) are only used at the edges;
everything in between uses the snake_case names of ``RAW_TO_SNAKE``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen report fields the feed delivers, in feed order.
RAW_FIELDS = [
    ("Icao", T.StringType()),
    ("Reg", T.StringType()),
    ("Call", T.StringType()),
    ("Cos", T.ArrayType(T.DoubleType())),
    ("Alt", T.LongType()),
    ("Lat", T.DoubleType()),
    ("Long", T.DoubleType()),
    ("PosTime", T.LongType()),
    ("Trak", T.DoubleType()),
    ("Spd", T.DoubleType()),
    ("From", T.StringType()),
    ("To", T.StringType()),
    ("Type", T.StringType()),
]

# Feed field name -> our column name.
RAW_TO_SNAKE = {
    "Icao": "icao",
    "Reg": "reg",
    "Call": "callsign",
    "Cos": "trail",
    "Alt": "alt",
    "Lat": "lat",
    "Long": "lon",
    "PosTime": "pos_time",
    "Trak": "track",
    "Spd": "speed",
    "From": "origin",
    "To": "destination",
    "Type": "aircraft_type",
}

REPORT_STRUCT = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# One minute snapshot file: only the aircraft list is read.
SNAPSHOT = T.StructType([T.StructField("acList", T.ArrayType(REPORT_STRUCT), True)])

# Airport dimension as JSON Lines.
AIRPORT = T.StructType(
    [
        T.StructField("airport_id", T.LongType(), True),
        T.StructField("ident", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("elevation", T.DoubleType(), True),
    ]
)

# Report fields that must be present for a report to be decoded.
REQUIRED_REPORT = ["icao", "reg", "alt", "lat", "lon", "pos_time", "trail"]
# The same, under the feed's names, in the order they are reported as missing.
REQUIRED_REPORT_RAW = ["Icao", "Reg", "Alt", "Lat", "Long", "PosTime", "Cos"]

# Columns of one decoded trail point (a position), in output order.
POSITION_COLUMNS = [
    "snapshot_ts",
    "report_idx",
    "point_idx",
    "icao",
    "reg",
    "callsign",
    "alt",
    "lat",
    "lon",
    "pos_time",
    "track",
    "speed",
    "origin",
    "destination",
    "aircraft_type",
]

# The position columns repeated for each side of an encounter.
SIDE_COLUMNS = [
    "icao",
    "reg",
    "callsign",
    "alt",
    "lat",
    "lon",
    "track",
    "speed",
    "origin",
    "destination",
    "aircraft_type",
]

PAIR_COLUMNS = (
    ["snapshot_ts", "pos_time"]
    + [f"{c}_a" for c in SIDE_COLUMNS]
    + [f"{c}_b" for c in SIDE_COLUMNS]
)
CLOSE_PAIR_COLUMNS = PAIR_COLUMNS + ["alt_diff_ft", "distance_km"]
ENCOUNTER_COLUMNS = CLOSE_PAIR_COLUMNS + ["event_date"]

# Stored archive layout: side a under feed names, side b prefixed with "_".
ARCHIVE_SIDE_RAW = [n for n, _ in RAW_FIELDS if n != "Cos"]
ARCHIVE_COLUMNS = ARCHIVE_SIDE_RAW + [f"_{n}" for n in ARCHIVE_SIDE_RAW] + ["Alt_Diff", "Distance"]

# Archive rows as the query layer sees them (one timestamp, snake_case sides).
ARCHIVE_ENCOUNTER_COLUMNS = (
    ["pos_time", "event_date"]
    + [f"{c}_a" for c in SIDE_COLUMNS]
    + [f"{c}_b" for c in SIDE_COLUMNS]
    + ["alt_diff_ft", "distance_km"]
)
