"""Tracks reduced to the few positions that still tell where an aircraft was."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airprox.config import DEFAULT, EARTH_RADIUS_KM
from airprox.operators.positions import clean_positions
from airprox.session import ship_package

#: Positions by which a line is extended at a time.
STEP = 32
_SIMPLIFIED = "icao string, pos_time long, piece int, lat double, lon double, alt long, dropped long"


def track_pieces(points: DataFrame, gap_s: int = 60, min_alt_ft: int = DEFAULT.min_alt_ft) -> DataFrame:
    """Each aircraft's clean positions in stretches of ``gap_s`` seconds:
    icao, ``piece``, ``bucket`` and ``positions`` in time order.

    A new piece begins where consecutive positions lie over ``gap_s`` seconds
    apart, which can only be at the first position of a stretch. So an aircraft
    is ordered by its stretches alone, about half a million a year at most.
    """
    stretch = ["icao", "bucket"]
    keyed = points.where(F.col("icao").isNotNull() & F.col("pos_time").isNotNull())
    keyed = keyed.withColumn("bucket", F.floor(F.col("pos_time") / gap_s)).repartition(*stretch)
    first = F.min_by(F.struct("reg", "lat", "lon", "alt"), F.struct("snapshot_ts", "report_idx", "point_idx"))
    seconds = keyed.groupBy(*stretch, "pos_time").agg(first.alias("at")).select(*stretch, "pos_time", "at.*")
    held = F.array_sort(F.collect_list(F.struct("pos_time", "lat", "lon", "alt")))
    stretches = clean_positions(seconds, min_alt_ft).groupBy(*stretch).agg(held.alias("positions"))
    track = Window.partitionBy("icao").orderBy("bucket")
    before = F.lag(F.element_at("positions", -1)["pos_time"]).over(track)
    begins = F.coalesce(F.element_at("positions", 1)["pos_time"] - before > gap_s, F.lit(True))
    stretches = stretches.withColumn("begins", begins.cast("int"))
    return stretches.select("icao", F.sum("begins").over(track).cast("int").alias("piece"), "bucket", "positions")


def simplified_tracks(points: DataFrame, max_km: float = 0.05, gap_s: int = 60) -> DataFrame:
    """The positions of each aircraft between which straight lines, flown at
    even speed, stay within ``max_km`` of every position left out.

    ``points`` are decoded trail points. Tracks are cut into pieces at gaps of
    over ``gap_s`` seconds; each piece keeps its ends. From a kept position the
    line is extended one position at a time, and the last one before it first
    fails is kept next. ``dropped`` counts the positions left out before a kept
    one. The pieces of a busy address are spread over tasks, and a task reads
    them as a stream, holding only what the current line still depends on.
    """
    ship_package(points.sparkSession)
    pieces = track_pieces(points, gap_s).repartition("icao", "piece").sortWithinPartitions("icao", "piece", "bucket")
    rows = pieces.select("icao", "piece", F.explode("positions").alias("at")).select("icao", "piece", "at.*")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, line = None, None
        for batch in batches:
            kept = []
            # Whole seconds and feet, so floats hold them exactly.
            places = batch[["pos_time", "lat", "lon", "alt"]].to_numpy(dtype=float)
            changes = (batch[["icao", "piece"]] != batch[["icao", "piece"]].shift()).any(axis=1).to_numpy()
            starts = np.flatnonzero(changes)
            for a, b in zip(starts, [*starts[1:], len(batch)]):
                own = (batch["icao"].iat[a], batch["piece"].iat[a])
                ahead = places[a:b]
                if own != name:
                    if line:
                        kept += [(*name, *row) for row in line.finish()]
                    name, line = own, Line(ahead[0], max_km)
                    kept.append((*own, *ahead[0], 0))
                    ahead = ahead[1:]
                kept += [(*own, *row) for row in line.extend(ahead)]
            yield _frame(kept)
        if line:
            yield _frame([(*name, *row) for row in line.finish()])

    return rows.mapInPandas(run, _SIMPLIFIED)


def _frame(kept: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(kept, columns=["icao", "piece", "pos_time", "lat", "lon", "alt", "dropped"])
    return frame.astype({"piece": "int32", "pos_time": "int64", "lat": float, "lon": float, "alt": "int64", "dropped": "int64"})


class Line:
    """The line from a kept position to the last one it reaches. Positions are
    rows of time, latitude, longitude and altitude."""

    def __init__(self, start: np.ndarray, max_km: float):
        self.max_km = max_km
        self._begin(start)

    def _begin(self, start: np.ndarray) -> None:
        self.start, self.end, self.reached = start, start, 0
        self.passed = np.empty((0, 4))

    def extend(self, ahead: np.ndarray) -> Iterator[tuple]:
        """Takes the next positions; yields those kept, each with the number
        left out before it."""
        while len(ahead):
            block = ahead[:STEP]
            n = self._fitting(block)
            if n:
                self.end, self.reached = block[n - 1], self.reached + n
                self.passed = self._needed(np.concatenate([self.passed, block[:n]]))
            if n < len(block):
                yield from self.finish()
                self._begin(self.end)
            ahead = ahead[n:]

    def finish(self) -> Iterator[tuple]:
        """The line's end, unless it never left its start."""
        if self.reached:
            yield (*self.end, self.reached - 1)

    def _fitting(self, block: np.ndarray) -> int:
        """How many positions the line reaches one after the other."""
        between = np.concatenate([self.passed, block[:-1]])
        t1, lat1, lon1, _ = self.start
        t2, lat2, lon2, _ = block.T[:, :, None]
        t, lat, lon, _ = between.T
        off = _km(lat1 + (lat2 - lat1) * (t - t1) / (t2 - t1), lon1 + (lon2 - lon1) * (t - t1) / (t2 - t1), lat, lon)
        fits = ((off <= self.max_km) | (t >= t2)).all(axis=1)
        return len(block) if fits.all() else int(fits.argmin())

    def _needed(self, passed: np.ndarray) -> np.ndarray:
        """The passed positions that can still stop the line.

        Seen from its start, a position lets through the lines that cross a
        circle around it. One whose circle holds that of the latest position
        decides nothing more. Of a long straight or standing track, only the
        last few percent remain. Close to a pole or the date line all are kept.
        """
        seen = np.vstack([self.start, passed])
        if len(passed) <= 2 * STEP or (np.abs(seen[:, 1]) > 89).any() or (np.abs(seen[:, 2]) > 179).any():
            return passed
        after = passed[:, 0] - self.start[0]
        north, east = ((passed[:, 1:3] - self.start[1:3]) / after[:, None]).T
        width = np.cos(np.radians(passed[:, 1]))
        apart = np.radians(np.hypot(north - north[-1], (east - east[-1]) * width)) * EARTH_RADIUS_KM
        # A thousandth less room makes up for the Earth's curvature.
        latest = self.max_km / after[-1] * np.maximum(1, width / width[-1])
        idle = apart + latest <= 0.999 * self.max_km / after
        idle[-1] = False
        return passed[~idle]


def _km(lat1, lon1, lat2, lon2):
    """Great-circle distance in km, as :func:`airprox.functions.geo.haversine_km`."""
    lat1, lon1, lat2, lon2 = (np.radians(x) for x in (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1)))
