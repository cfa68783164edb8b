"""Distinct aircraft of any period against exact counts. All rows are made up."""

import datetime as dt
import itertools
import random

from airprox.plans.period_store import distinct_aircraft, store_daily_sketches

FIRST = dt.date(2021, 3, 1)
SCHEMA = "Icao string, _Icao string, PosTime long"


def day(n):
    return FIRST + dt.timedelta(days=n)


def rows_of(n, seed, count):
    rng = random.Random(seed)
    midnight = int(dt.datetime.combine(day(n), dt.time(), dt.timezone.utc).timestamp())
    name = lambda: f"{rng.randrange(3000):06X}"
    return [(name(), name(), midnight + rng.randrange(86400)) for _ in range(count)]


def check(found, by_day):
    for r in found:
        inside = [rows for n, rows in by_day.items() if r["first_date"] <= day(n) <= r["last_date"]]
        exact = len({a for rows in inside for row in rows for a in row[:2]})
        assert abs(r["approx_aircraft"] - exact) <= max(1, 0.05 * exact), r


def test_every_period_from_daily_sketches(spark, workdir):
    path = f"{workdir}/sketches"
    by_day = {n: rows_of(n, n, 50 + 90 * n) for n in (0, 1, 2, 5, 6, 12)}
    store_daily_sketches(spark.createDataFrame(sum(by_day.values(), []) + by_day[2], SCHEMA), path)
    found = distinct_aircraft(spark, path).collect()
    assert len(found) == 21
    check(found, by_day)

    # A date that is stored again replaces its own sketch alone; a new one is added.
    by_day |= {5: rows_of(5, 77, 20), 13: rows_of(13, 5, 400)}
    store_daily_sketches(spark.createDataFrame(by_day[5] + by_day[13], SCHEMA), path)
    periods = [(day(a), day(b)) for a, b in itertools.product(range(-3, 17, 2), range(-2, 17, 3))]
    found = distinct_aircraft(spark, path, periods + periods[:2]).collect()
    assert len(found) == len(periods)
    check(found, by_day)
    gaps = {(r["first_date"], r["last_date"]): r["approx_aircraft"] for r in distinct_aircraft(spark, path, [(day(7), day(9)), (day(20), day(30))]).collect()}
    assert set(gaps.values()) == {0}
