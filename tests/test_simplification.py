"""Simplified tracks against a plain walk along each track."""

import os
import random
from math import asin, cos, radians, sin, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from airprox.operators.simplification import Line, simplified_tracks
from airprox.plans import table_queries as tq
from helpers import T0


def km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(radians, (lat1, lon1, lat2, lon2))
    a = sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    return 2 * 6372.8 * asin(sqrt(min(a, 1)))


def fits(piece, i, k):
    t1, lat1, lon1, _ = piece[i]
    t2, lat2, lon2, _ = piece[k]
    return all(
        km(lat1 + (lat2 - lat1) * (t - t1) / (t2 - t1), lon1 + (lon2 - lon1) * (t - t1) / (t2 - t1), lat, lon) <= 0.05
        for t, lat, lon, _ in piece[i + 1 : k]
    )


def walked(track):
    """(time, piece, lat, lon, alt, dropped) of each kept position."""
    pieces = []
    for place in sorted(track):
        if not pieces or place[0] - pieces[-1][-1][0] > 60:
            pieces.append([])
        pieces[-1].append(place)
    for number, piece in enumerate(pieces, 1):
        yield piece[0][0], number, *piece[0][1:], 0
        i = 0
        while i < len(piece) - 1:
            k = i + 1
            while k + 1 < len(piece) and fits(piece, i, k + 1):
                k += 1
            yield piece[k][0], number, *piece[k][1:], k - i - 1
            i = k


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tracks(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    points = tq.trail_points(spark, root)
    first = {}
    for r in points.where("icao is not null and pos_time is not null").collect():
        key, order = (r["icao"].upper(), r["pos_time"]), (r["snapshot_ts"], r["report_idx"], r["point_idx"])
        if key not in first or order < first[key][0]:
            first[key] = order, r
    tracks = {}
    for (icao, second), (_, r) in first.items():
        if None not in (r["reg"], r["alt"], r["lat"], r["lon"]) and r["alt"] > 500:
            tracks.setdefault(icao, []).append((second, r["lat"], r["lon"], r["alt"]))
    expected = sorted((icao, *row) for icao, track in tracks.items() for row in walked(track))
    found = tq.simplified_tracks(spark, root).select("icao", "pos_time", "piece", "lat", "lon", "alt", "dropped")
    assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) + sum(r[-1] for r in expected) == sum(map(len, tracks.values()))


def test_pieces_end_at_long_gaps(spark):
    seconds = [0, 10, 59, 60, 120, 180, 241, 302, 362]
    rows = [(T0, 0, i, "AB", "N1", 10.0, 20.0 + s / 1000, 3000, T0 + s) for i, s in enumerate(seconds)]
    schema = "snapshot_ts long, report_idx int, point_idx int, icao string, reg string, lat double, lon double, alt long, pos_time long"
    points = spark.createDataFrame(rows, schema)
    found = simplified_tracks(points).orderBy("pos_time").collect()
    assert [(r["pos_time"] - T0, r["piece"], r["dropped"]) for r in found] == [
        (0, 1, 0), (180, 1, 4), (241, 2, 0), (302, 3, 0), (362, 3, 0),
    ]
    assert simplified_tracks(points.where(F.lit(False))).collect() == []


@pytest.mark.parametrize("noise_m", [0, 5, 15, 30, 60])
@pytest.mark.parametrize("speed", [0.0, 0.002])
def test_long_lines_equal_a_plain_walk_however_they_arrive(noise_m, speed):
    rng = random.Random(noise_m)
    noise = lambda: rng.uniform(-1, 1) * noise_m / 111_000
    turn = lambda i: 0.3 if i > 400 else 1.0
    track = [(float(i), 60 + speed * i * turn(i) + noise(), 5 + speed * i + noise(), 3000.0) for i in range(600)]
    line, kept, at = Line(np.array(track[0]), 0.05), [], 1
    while at < len(track):
        size = rng.choice([1, 7, 100])
        kept += line.extend(np.array(track[at : at + size]))
        at += size
    kept += line.finish()
    assert [(r[0], r[-1]) for r in kept] == [(r[0], r[-1]) for r in walked(track)][1:]


def test_a_few_percent_of_a_standing_track_stay_in_memory():
    rng = np.random.default_rng(1)
    n = 50_000
    places = np.column_stack([np.arange(n), 40 + rng.normal(0, 2e-5, n), 5 + rng.normal(0, 2e-5, n), np.full(n, 3000)])
    line = Line(places[0], 0.05)
    assert list(line.extend(places[1:])) == []
    assert len(line.passed) < n / 20
    assert [row[-1] for row in line.finish()] == [n - 2]
