"""Traffic density in cells that divide where traffic is dense."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.functions.geo import finite
from airprox.operators.graph import materialize


def adaptive_density(positions: DataFrame, max_positions: int = 1000, size_deg: float = 16.0, levels: int = 10) -> DataFrame:
    """Positions and distinct aircraft per cell, where a cell with more than
    ``max_positions`` positions is replaced by its four quarters, ``levels``
    times at most.

    Every position lies in one cell; those that are not finite are left out.
    Positions are counted once, by aircraft and smallest cell. The larger cells
    are sums of these counts, so a dense cell is never gathered in one task.
    """
    finest = size_deg / 2**levels
    small = ["small_lat", "small_lon"]
    held = positions.where(finite(F.col("lat")) & finite(F.col("lon"))).groupBy(
        F.floor(F.col("lat") / finest).alias("small_lat"), F.floor(F.col("lon") / finest).alias("small_lon"), "icao"
    )
    held = materialize(held.agg(F.count(F.lit(1)).alias("positions")))

    def cell(df: DataFrame) -> DataFrame:
        """Adds the cell of ``level`` that holds each smallest cell."""
        up = {f"cell_{c}": F.expr(f"shiftright(small_{c}, {levels} - level)").cast("int") for c in ("lat", "lon")}
        return df.withColumns(up)

    key = ["level", "cell_lat", "cell_lon"]
    counts = held.groupBy(*small).agg(F.sum("positions").alias("positions"))
    around = cell(counts.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))))
    dense = around.groupBy(*key).agg(F.sum("positions").alias("n")).where(F.col("n") > max_positions)
    # The cells around a smallest one divide from the largest down, so their
    # number is the level at which dividing ends.
    depth = around.join(dense, key, "left_semi").groupBy(*small).agg(F.count("level").cast("int").alias("level"))
    placed = held.join(depth, small, "left").withColumn("level", F.coalesce("level", F.lit(0)))
    found = cell(placed).groupBy(*key).agg(
        F.sum("positions").alias("positions"), F.count_distinct("icao").alias("aircraft")
    )
    size = F.lit(size_deg) / F.pow(F.lit(2.0), "level")
    return found.select(
        *key,
        size.alias("size_deg"),
        (F.col("cell_lat") * size).alias("south"),
        (F.col("cell_lon") * size).alias("west"),
        "positions",
        "aircraft",
    )
