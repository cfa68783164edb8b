"""Every table-level job against its reference SQL, on the smallest scale and
on the small copy of the tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from airprox.plans import table_queries as tq
from airprox.plans.table_queries_sql import REFERENCE_SQL
from oracle import compare

JOBS = {name: getattr(tq, "clean_positions_table" if name == "clean_positions" else name) for name in REFERENCE_SQL}

# Pair summaries take the other columns from any of the rows still tied on
# (distance, time, positions); histories number rows of the same second in
# any order. Those columns are compared only where the order decides them.
_SIDE_DETAIL = [
    f"{c}_{s}"
    for s in ("a", "b")
    for c in ("reg", "callsign", "alt", "track", "speed", "origin", "destination", "aircraft_type")
] + ["alt_diff_ft"]
UNDECIDED = {
    "area_pairs_day": _SIDE_DETAIL,
    "area_pairs_all": _SIDE_DETAIL,
    "archive_by_area": _SIDE_DETAIL,
    "nearest_pairs": _SIDE_DETAIL,
    "high_altitude_pairs": _SIDE_DETAIL,
    "report_rows": ["call_a", "reg_a", "alt_a", "type_a", "call_b", "reg_b", "alt_b", "type_b", "alt_diff_ft"],
    "pair_history": ["seq"],
    "pair_history_unordered": ["seq"],
    "aircraft_tracks": ["seq"],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    result = JOBS[name](spark, root)
    problems = compare(result, root, REFERENCE_SQL[name], ignore=tuple(UNDECIDED.get(name, ())))
    assert not problems, "\n".join(problems)
    if "seq" in UNDECIDED.get(name, ()):
        group = ["icao"] if name == "aircraft_tracks" else []
        rows = result.select(*group, "pos_time", "seq").collect()
        per = {}
        for r in rows:
            per.setdefault(tuple(r[g] for g in group), []).append((r["seq"], r["pos_time"]))
        for items in per.values():
            items.sort()
            assert [s for s, _ in items] == list(range(1, len(items) + 1))
            assert [t for _, t in items] == sorted(t for _, t in items)
