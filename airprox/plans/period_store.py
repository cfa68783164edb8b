"""Distinct aircraft over any range of dates, from one stored sketch per date.

Sketches can be merged, and merging one twice changes nothing. So any period is
the union of two blocks of dates whose length is a power of two. These blocks
are merged once, after which each period takes two of them, however long it is.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airprox.functions.timefmt import utc_date
from airprox.operators.graph import materialize

# Binary logarithm of a sketch's registers: an error of about 1%, in 16 kB.
SKETCH_BITS = 14


def store_daily_sketches(archive: DataFrame, path: str) -> None:
    """Write one sketch of the addresses on either side per UTC date, in place
    of what the store held for the same dates."""
    sides = archive.select(utc_date(F.col("PosTime")).alias("event_date"), F.explode(F.array("Icao", "_Icao")).alias("icao"))
    sketches = sides.groupBy("event_date").agg(F.hll_sketch_agg("icao", SKETCH_BITS).alias("sketch"))
    writer = sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date").parquet(path)


def _blocks(days: DataFrame, longest: int) -> DataFrame:
    """The union of the sketches of each 2**level days from ``start`` on, for
    every level up to a period of ``longest`` days."""
    level = materialize(days)
    levels = [level.withColumn("level", F.lit(0))]
    for i in range(1, longest.bit_length()):
        starts = F.explode(F.array(F.col("start"), F.col("start") - 2 ** (i - 1))).alias("start")
        level = level.select(starts, "sketch").where("start >= 0")
        level = materialize(level.groupBy("start").agg(F.hll_union_agg("sketch").alias("sketch")))
        levels.append(level.withColumn("level", F.lit(i)))
    return reduce(DataFrame.unionByName, levels)


def distinct_aircraft(spark: SparkSession, path: str, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Approximate distinct aircraft per period, both of its dates included; 0
    where the store has nothing. By default every period that starts and ends
    on a stored date."""
    stored = spark.read.schema("sketch binary, event_date date").parquet(path)
    first, last = stored.agg(F.min("event_date"), F.max("event_date")).first()
    if periods is None:
        # One date for each day of the store.
        dates = stored.agg(F.collect_set("event_date").alias("dates"))
        starts = dates.select("dates", F.explode("dates").alias("first_date"))
        later = F.filter("dates", lambda d: d >= F.col("first_date"))
        asked = starts.select("first_date", F.explode(later).alias("last_date"))
    else:
        asked = spark.createDataFrame(periods, "first_date date, last_date date").distinct()
    if first is None:
        return asked.withColumn("approx_aircraft", F.lit(0).cast("long"))

    blocks = _blocks(stored.select(F.date_diff("event_date", F.lit(first)).alias("start"), "sketch"), (last - first).days + 1)
    begin = F.date_diff(F.greatest("first_date", F.lit(first)), F.lit(first))
    days = F.date_diff(F.least("last_date", F.lit(last)), F.lit(first)) - begin + 1
    # A number of n binary digits is at least 2**(n-1).
    placed = asked.select("*", begin.alias("begin"), days.alias("days")).withColumn(
        "level", F.when(F.col("days") > 0, F.length(F.bin("days")) - 1)
    )
    placed = placed.withColumn("final", F.expr("begin + days - shiftleft(1, level)"))
    for start in ("begin", "final"):
        half = blocks.select("level", F.col("start").alias(start), F.col("sketch").alias(f"{start}_sketch"))
        placed = placed.join(half, ["level", start], "left")
    both = F.coalesce(F.hll_union("begin_sketch", "final_sketch"), "begin_sketch", "final_sketch")
    return placed.select(
        "first_date", "last_date", F.coalesce(F.hll_sketch_estimate(both), F.lit(0)).cast("long").alias("approx_aircraft")
    )
