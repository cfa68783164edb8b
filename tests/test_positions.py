from pyspark.sql import functions as F

from airprox.operators.positions import (
    clean_positions,
    decode_trails,
    first_point_per_second,
    positions,
    validate_reports,
)
from helpers import T0, report, reports_df


def decoded(spark, trail, zero_is_null=True):
    df = decode_trails(reports_df(spark, [report("AAAAAA", trail)]), zero_is_null=zero_is_null)
    return [(r["point_idx"], r["lat"], r["lon"], r["pos_time"], r["alt"]) for r in df.orderBy("point_idx").collect()]


def test_full_point_truncates_time_and_altitude(spark):
    assert decoded(spark, [10.0, 20.0, 1000.0 * T0 + 900, 1000.9]) == [(0, 10.0, 20.0, T0, 1000)]


def test_zero_and_null_elements(spark):
    assert decoded(spark, [0.0, 20.0, 1000.0 * T0, None]) == [(0, None, 20.0, T0, None)]
    assert decoded(spark, [0.0, 20.0, 1000.0 * T0, 0.0], zero_is_null=False) == [(0, 0.0, 20.0, T0, 0)]


def test_incomplete_last_group_reads_previous_point(spark):
    trail = [10.0, 20.0, 1000.0 * T0, 1000.0, 11.0, 21.0, 1000.0 * (T0 + 1)]
    assert decoded(spark, trail) == [(0, 10.0, 20.0, T0, 1000), (1, 11.0, 21.0, T0 + 1, 1000)]
    assert decoded(spark, [10.0, 20.0, 1000.0 * T0, 1000.0, 11.0]) == [(0, 10.0, 20.0, T0, 1000), (1, 11.0, 20.0, T0, 1000)]


def test_short_trails_give_no_points(spark):
    assert decoded(spark, [10.0, 20.0]) == []
    assert decoded(spark, []) == []
    assert decoded(spark, [10.0, 20.0, 1000.0 * T0]) == []


def test_report_fields_are_copied_and_own_position_unused(spark):
    df = decode_trails(reports_df(spark, [report("AAAAAA", [10.0, 20.0, 1000.0 * T0, 700.0], track=45.0)]))
    r = df.first()
    assert (r["icao"], r["reg"], r["callsign"], r["track"], r["lat"]) == ("AAAAAA", "N1", "FL1", 45.0, 10.0)


def test_validation_names_missing_fields_in_order(spark):
    bad = (T0, 1, None, None, None, [], None, 1.0, None, None, 0.0, 0.0, None, None, None)
    ok = report("AAAAAA", [])
    df = validate_reports(reports_df(spark, [bad, ok])).orderBy("report_idx")
    rows = df.select("complete", "missing").collect()
    assert rows[0]["complete"] and rows[0]["missing"] == []
    assert not rows[1]["complete"] and rows[1]["missing"] == ["Icao", "Reg", "Alt", "Long", "PosTime"]


def test_dedup_keeps_first_in_file_order_before_filters(spark):
    # Point 0 of report 0 and point 1 of report 0 share a second; the first
    # one is below the floor, so it hides the valid one.
    trail = [10.0, 20.0, 1000.0 * T0 + 100, 400.0, 10.5, 20.5, 1000.0 * T0 + 900, 2000.0]
    other = [11.0, 21.0, 1000.0 * T0 + 300, 3000.0]
    pts = decode_trails(reports_df(spark, [report("AAAAAA", trail, idx=0), report("AAAAAA", other, idx=1)]))
    kept = first_point_per_second(pts)
    assert kept.count() == 1
    assert kept.first()["alt"] == 400
    assert clean_positions(kept).count() == 0


def test_dedup_is_per_file_and_exact_on_address(spark):
    rows = [
        report("AAAAAA", [10.0, 20.0, 1000.0 * T0, 1000.0], snapshot=T0),
        report("AAAAAA", [10.0, 20.0, 1000.0 * T0, 1000.0], snapshot=T0 + 60),
        report("aaaaaa", [10.0, 20.0, 1000.0 * T0, 1000.0], snapshot=T0, idx=1),
    ]
    pts = decode_trails(reports_df(spark, rows))
    assert first_point_per_second(pts).count() == 3
    assert first_point_per_second(pts, per_file=False).count() == 2


def test_altitude_floor_is_strict(spark):
    rows = [report("A", [10.0, 20.0, 1000.0 * T0, 501.0]), report("B", [10.0, 20.0, 1000.0 * T0, 500.0], idx=1)]
    kept = clean_positions(first_point_per_second(decode_trails(reports_df(spark, rows))))
    assert [r["icao"] for r in kept.collect()] == ["A"]


def test_empty_registration_counts_as_present(spark):
    rows = [report("A", [10.0, 20.0, 1000.0 * T0, 900.0], reg="")]
    assert clean_positions(decode_trails(reports_df(spark, rows))).where(F.col("reg") == "").count() == 1


def test_points_without_a_time_stay_out_of_the_shuffle(spark):
    timed = [10.0, 20.0, 1000.0 * T0, 900.0]
    rows = [report(f"{i:06X}", [10.0, 20.0, None, 900.0] * 5 + timed, idx=i) for i in range(40)]
    for per_file in (True, False):
        found = positions(reports_df(spark, rows), per_file=per_file)
        assert found.count() == 40
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        below = plan[plan.index("RepartitionByExpression") :]
        assert "isnotnull" in below and "pos_time" in below[: below.index("Generate")]


def _decode_in_python(trail, zero_is_null=True):
    """Plain-Python statement of the decoding rules, for comparison."""
    n = len(trail)
    if n < 4:
        return []

    def value(i):
        v = trail[i] if i < n else trail[i - 4]
        if v is None or (zero_is_null and v == 0):
            return None
        return v

    out = []
    for g in range((n + 3) // 4):
        lat, lon, ms, alt = (value(4 * g + j) for j in range(4))
        second = None if ms is None else int(ms / 1000)
        feet = None if alt is None else int(alt)
        out.append((g, lat, lon, second, feet))
    return out


def test_decoding_matches_plain_rules_on_random_trails(spark):
    import random

    rng = random.Random(11)
    choices = [None, 0.0, -0.0, 10.25, -33.5, 1000.0 * T0 + 999, 1000.0 * T0, 501.9, 35000.0]
    trails = [[rng.choice(choices) for _ in range(rng.randint(0, 14))] for _ in range(400)]
    rows = [report(f"{i:06X}", t, idx=i) for i, t in enumerate(trails)]
    for zero_is_null in (True, False):
        got = {}
        for r in decode_trails(reports_df(spark, rows), zero_is_null=zero_is_null).collect():
            got.setdefault(r["report_idx"], []).append((r["point_idx"], r["lat"], r["lon"], r["pos_time"], r["alt"]))
        for i, t in enumerate(trails):
            assert sorted(got.get(i, [])) == _decode_in_python(t, zero_is_null), (i, t)
