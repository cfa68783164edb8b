"""Map-ready tables: report rows and markers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.functions.text import profile_link, title
from airprox.functions.timefmt import display_time

# Default base of the aircraft profile links.
PROFILE_PREFIX = "https://aircraft.example.org/profile?icao="


def report_rows(result: DataFrame, prefix: str = PROFILE_PREFIX, zone: str = "UTC") -> DataFrame:
    """Shape a ranked pair summary into the page's table rows.

    Position text has four decimals rounded half up, distance is whole
    metres rounded half up, and time is ``M/d/yy HH:mm:ss`` in ``zone``
    (UTC by default).
    """
    return result.select(
        "rank",
        F.col("callsign_a").alias("call_a"),
        "reg_a",
        "alt_a",
        F.col("aircraft_type_a").alias("type_a"),
        F.col("callsign_b").alias("call_b"),
        "reg_b",
        "alt_b",
        F.col("aircraft_type_b").alias("type_b"),
        F.format_string("%.4f, %.4f", F.round("lat_a", 4), F.round("lon_a", 4)).alias("position_text"),
        F.round(F.col("distance_km") * 1000).cast("long").alias("distance_m"),
        "alt_diff_ft",
        display_time(F.col("pos_time"), zone).alias("time_text"),
        "num_points",
        profile_link(prefix, F.col("icao_a")).alias("link_a"),
        profile_link(prefix, F.col("icao_b")).alias("link_b"),
    )


def map_markers(archive: DataFrame) -> DataFrame:
    """Two markers per stored row: blue for the southern aircraft (side a),
    red for the other. Each carries the stored pair order so a click can ask
    for the pair's history. Built with one scan and an inline of two structs.
    """

    def marker(side: str, own: str, other: str, color: str, is_other: bool):
        return F.struct(
            F.col("PosTime").alias("pos_time"),
            F.lit(side).alias("side"),
            F.lit(color).alias("color"),
            F.col(f"{own}Lat").alias("lat"),
            F.col(f"{own}Long").alias("lon"),
            F.col(f"{own}Trak").alias("rotation"),
            title(F.col(f"{own}Call"), F.col(f"{own}Reg")).alias("title"),
            F.col(f"{own}Icao").alias("icao"),
            F.col(f"{other}Icao").alias("other_icao"),
            F.col(f"{own}Call").alias("callsign"),
            F.col(f"{own}Reg").alias("reg"),
            F.col(f"{other}Reg").alias("other_reg"),
            F.lit(is_other).alias("is_other_plane"),
        )

    flat = archive.select(F.inline(F.array(marker("a", "", "_", "blue", False), marker("b", "_", "", "red", True))))
    # The stored order: swap back when the marker is the other plane.
    return flat.withColumn(
        "history_icao1", F.when(F.col("is_other_plane"), F.col("other_icao")).otherwise(F.col("icao"))
    ).withColumn("history_icao2", F.when(F.col("is_other_plane"), F.col("icao")).otherwise(F.col("other_icao")))
