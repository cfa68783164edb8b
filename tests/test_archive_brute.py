"""Jobs without reference SQL, checked against plain Python over the rows."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airprox.operators import archive as arc
from airprox.operators.graph import chain_roots, connected_components
from airprox.operators.sequence import number_rows
from airprox.plans import table_queries as tq


@pytest.fixture(scope="module")
def archive_rows(spark, data_root):
    root = os.path.join(data_root, "odd")
    return root, tq.archive(spark, root).collect()


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for n in list(parent):
        groups[find(n)].add(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_contact_components(spark, archive_rows):
    root, rows = archive_rows
    edges = [(r["Icao"], r["_Icao"]) for r in rows if r["Icao"] is not None and r["_Icao"] is not None]
    want = _components(edges)
    partners = defaultdict(set)
    for a, b in edges:
        partners[a].add(b)
        partners[b].add(a)
    got = {r["icao"]: (r["component"], r["size"], r["direct_partners"]) for r in tq.contact_components(spark, root).collect()}
    assert got == {n: (c, s, len(partners[n])) for n, (c, s) in want.items()}


def test_components_of_long_chain(spark):
    n = 300
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n)], "src string, dst string")
    got = connected_components(edges).groupBy("component").count().collect()
    assert [(r["component"], r["count"]) for r in got] == [("n0000", n + 1)]


def test_chain_roots(spark):
    rows = [("p", i, i - 1 if i % 50 else i) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, node long, parent long")
    got = {r["node"]: r["root"] for r in chain_roots(df, ["k"], "node", "parent").collect()}
    assert got == {i: i - i % 50 for i in range(400)}


def test_encounter_clusters(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    enc = tq.encounters(spark, root).select("snapshot_ts", "pos_time", "icao_a", "icao_b").collect()
    by_key = defaultdict(list)
    for r in enc:
        by_key[(r["snapshot_ts"], r["pos_time"])].append((r["icao_a"], r["icao_b"]))
    want = set()
    for key, edges in by_key.items():
        comp = _components(edges)
        for node, (c, size) in comp.items():
            if size >= 3:
                links = sum(1 for a, _ in edges if comp[a][0] == c)
                want.add((*key, node, c, size, links))
    got = {tuple(r) for r in tq.encounter_clusters(spark, root).collect()}
    assert got == want
    assert want


def test_approx_distinct_aircraft(spark, archive_rows):
    root, rows = archive_rows
    exact = {r["event_date"]: r["aircraft"] for r in tq.daily_encounter_stats(spark, root).collect()}
    got = {r["event_date"]: r["approx_aircraft"] for r in tq.approx_distinct_aircraft_daily(spark, root).collect()}
    assert set(got) == set(exact)
    for d, v in got.items():
        assert abs(v - exact[d]) <= 0.05 * exact[d]


def test_approx_partner_counts(spark, archive_rows):
    root, _ = archive_rows
    exact = {r["icao"]: r["partners"] for r in tq.aircraft_encounter_profile(spark, root).collect()}
    got = {r["icao"]: r["approx_partners"] for r in tq.approx_partner_counts(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        assert abs(v - exact[k]) <= max(0.05 * exact[k], 1)


def test_approx_distance_quantiles(spark, archive_rows):
    root, rows = archive_rows
    per_day = defaultdict(list)
    for r in rows:
        per_day[r["PosTime"] // 86400].append(r["Distance"])
    got = tq.approx_distance_quantiles(spark, root).collect()
    assert len(got) == len(per_day)
    for r in got:
        values = sorted(per_day[(r["event_date"].toordinal() - 719163)])
        n = len(values)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50_km"]), (0.9, r["p90_km"]), (0.99, r["p99_km"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "quantile is not a value of the day"
            target = math.ceil(q * n)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_number_rows_splits_a_hot_group(spark):
    rows = [("hot", i % 997, i) for i in range(3000)] + [(f"k{i % 7}", i, i) for i in range(200)] + [(None, 1, 1)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    got = number_rows(df, [F.col("t")], group=["g"], name="seq", num_partitions=6).collect()
    per = defaultdict(list)
    for r in got:
        per[r["g"]].append((r["seq"], r["t"]))
    for g, items in per.items():
        items.sort()
        assert [s for s, _ in items] == list(range(1, len(items) + 1))
        assert [t for _, t in items] == sorted(t for _, t in items)


def test_number_rows_without_group(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("t"))
    got = sorted((r["seq"], r["t"]) for r in number_rows(df, [F.col("t")], name="seq", num_partitions=5).collect())
    assert got == [(i + 1, i) for i in range(5000)]


def test_episodes_split_on_gaps(spark):
    # Made-up archive rows for one pair: seconds 0, 60, 121 (gap 61), 130.
    base = 1614000000
    cols = arc.ARCHIVE_COLUMNS
    def row(t, d):
        values = {c: None for c in cols}
        values.update({"Icao": "B", "_Icao": "A", "PosTime": base + t, "_PosTime": base + t, "Distance": d, "Alt_Diff": 100})
        return tuple(values[c] for c in cols)
    schema = tq.archive(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).schema
    df = spark.createDataFrame([row(0, 0.5), row(60, 0.4), row(60, 0.4), row(121, 0.9), row(130, 0.2)], schema)
    got = sorted((r["start_time"] - base, r["end_time"] - base, r["seconds"], r["rows"], r["closest_pos_time"] - base) for r in arc.episodes(df).collect())
    assert got == [(0, 60, 2, 3, 60), (121, 130, 2, 2, 130)]


def test_number_rows_on_ranged_input_with_a_hot_group(spark):
    from airprox.operators.sequence import range_partition

    rows = [("hot", t) for t in range(4000)] + [(f"k{i}", t) for i in range(30) for t in range(5)]
    df = spark.createDataFrame(rows, "g string, t long")
    ranged = range_partition(df, [F.col("g"), F.col("t")], num_partitions=7)
    assert ranged.rdd.glom().map(lambda part: any(r["g"] == "hot" for r in part)).sum() > 1
    got = number_rows(ranged, [F.col("t")], group=["g"], name="seq", ranged=True).collect()
    per = defaultdict(list)
    for r in got:
        per[r["g"]].append((r["t"], r["seq"]))
    for items in per.values():
        items.sort()
        assert [s for _, s in items] == list(range(1, len(items) + 1))
