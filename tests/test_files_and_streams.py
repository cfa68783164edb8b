"""The file-based daily job and the streaming jobs on small made-up files."""

import json
import os

import pytest
from pyspark.sql import functions as F

from airprox.plans import daily
from airprox.sources.airports import load_airports
from airprox.sources.export import read_json, write_json
from airprox.sources.snapshots import audit_day, read_day_reports
from airprox.sources.tables import read_table

T0 = 1614988800  # 2021-03-06 00:00:00 UTC
DAY = "2021-03-06"


def ac(icao, lat, second, alt, call="FL1", reg="N1"):
    # A made-up aircraft report with a one-point trail.
    return {
        "Icao": icao, "Reg": reg, "Call": call, "Alt": alt, "Lat": lat, "Long": 20.0, "PosTime": second * 1000,
        "Trak": 90.0, "Spd": 250.0, "From": "QAAA A, B", "To": None, "Type": "T1",
        "Cos": [lat, 20.0, second * 1000.0 + 100, float(alt)],
    }


def minute_name(minute):
    return f"{DAY}/{DAY}-{minute // 60:02d}{minute % 60:02d}Z.json"


def write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def pair_doc(second, lat=10.0):
    return json.dumps({"acList": [ac("AAAAAA", lat, second, 5000), ac("BBBBBB", lat + 0.005, second, 5500)]})


@pytest.fixture
def minutes(workdir):
    # Minute files made up for the test, some deliberately broken.
    root = os.path.join(workdir, "minutes")
    write(root, minute_name(0), pair_doc(T0))
    write(root, minute_name(1), pair_doc(T0 + 60)[:40])  # truncated
    write(root, minute_name(2), "")  # empty
    write(root, minute_name(3), json.dumps({"other": 1}))
    write(root, minute_name(4), json.dumps({"acList": []}))
    bad = json.loads(pair_doc(T0 + 300))
    bad["acList"][1]["Alt"] = "high"  # one mistyped field
    write(root, minute_name(5), json.dumps(bad))
    write(root, minute_name(7), "[" + pair_doc(T0 + 420) + ", " + pair_doc(T0 + 420) + "]")  # two documents
    write(root, "2021-03-07/2021-03-07-0000Z.json", pair_doc(T0 + 86400))
    write(root, f"{DAY}/notes.txt", "not a minute file")
    return root


def test_audit_gives_every_minute_a_status(spark, minutes):
    rows = {r["file_name"]: (r["status"], r["reports"]) for r in audit_day(spark, minutes, DAY).collect()}
    assert len(rows) == 1440
    assert rows[minute_name(0)] == ("ok", 2)
    assert rows[minute_name(1)] == ("unreadable", None)
    assert rows[minute_name(2)] == ("unreadable", None)
    assert rows[minute_name(3)] == ("no_list", None)
    assert rows[minute_name(4)] == ("empty", 0)
    assert rows[minute_name(5)] == ("ok", 2)
    assert rows[minute_name(6)] == ("missing", None)
    assert rows[minute_name(7)] == ("unreadable", None)


def test_day_reads_only_its_own_files(spark, minutes):
    reps = read_day_reports(spark, minutes, "2021-3-6")
    # Every parsed document counts here, including both halves of minute 7.
    assert sorted({r["snapshot_ts"] for r in reps.collect()}) == [T0, T0 + 300, T0 + 420]
    mistyped = reps.where((F.col("snapshot_ts") == T0 + 300) & (F.col("report_idx") == 1)).first()
    assert mistyped["alt"] is None and mistyped["icao"] == "BBBBBB"


def test_daily_job_is_safe_to_rerun(spark, minutes, workdir):
    airports = os.path.join(workdir, "airports.jsonl")
    write(workdir, "airports.jsonl", json.dumps({"airport_id": 1, "ident": "QFAR", "lat": -40.0, "lon": 0.0, "elevation": 0.0}) + "\n")
    store = os.path.join(workdir, "store")
    with pytest.raises(ValueError):
        daily.run_day(spark, minutes, airports, "2021-02-30", store)
    daily.run_day(spark, minutes, airports, DAY, store)
    daily.run_day(spark, minutes, airports, "2021-03-07", store)
    first = sorted(tuple(r) for r in daily.stored_encounters(spark, store).select("snapshot_ts", "icao_a", "icao_b").collect())
    daily.run_day(spark, minutes, airports, DAY, store)
    again = sorted(tuple(r) for r in daily.stored_encounters(spark, store).select("snapshot_ts", "icao_a", "icao_b").collect())
    # The mistyped altitude drops one point, so minute 5 has no pair.
    assert first == again == [(T0, "AAAAAA", "BBBBBB"), (T0 + 86400, "AAAAAA", "BBBBBB")]
    assert daily.stored_audit(spark, store).count() == 2880


def test_rerun_replaces_every_event_date(spark, workdir):
    # build_session sets dynamic overwrite; the day's folder must still be replaced as a whole.
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "dynamic"
    write(workdir, "airports.jsonl", "{}\n")
    root, airports, store = (os.path.join(workdir, p) for p in ("minutes", "airports.jsonl", "store"))

    def dates_after(text):
        write(root, minute_name(0), text)
        daily.run_day(spark, root, airports, DAY, store)
        return [str(r["event_date"]) for r in daily.stored_encounters(spark, store).collect()]

    assert dates_after(pair_doc(T0 - 5)) == ["2021-03-05"]
    assert dates_after(pair_doc(T0 + 5)) == ["2021-03-06"]
    assert dates_after(json.dumps({"acList": []})) == []


def test_a_day_without_files(spark, workdir):
    write(workdir, "airports.jsonl", "{}\n")
    nowhere, store = os.path.join(workdir, "minutes"), os.path.join(workdir, "store")
    audit = daily.run_day(spark, nowhere, os.path.join(workdir, "airports.jsonl"), DAY, store)
    assert {r["status"]: r["count"] for r in audit.groupBy("status").count().collect()} == {"missing": 1440}
    assert audit_day(spark, nowhere, DAY).where("status = 'missing'").count() == 1440
    assert daily.stored_encounters(spark, store).count() == 0
    assert read_day_reports(spark, nowhere, DAY).count() == 0


def test_airport_load_sets_aside_bad_lines(spark, workdir):
    lines = [
        json.dumps({"airport_id": 1, "ident": "QAAA", "name": "A", "lat": 1.0, "lon": 2.0, "elevation": 3.0}),
        json.dumps({"airport_id": 2, "ident": "QBBB", "name": "B", "lat": None, "lon": 2.0, "elevation": 3.0}),
        json.dumps({"airport_id": 3, "ident": "QCCC", "name": "C", "lat": "north", "lon": 2.0, "elevation": 3.0}),
        "{not json",
        json.dumps({"airport_id": 4, "ident": "QAAA", "name": "A", "lat": 1.0, "lon": 2.0, "elevation": 3.0}),
        json.dumps({"airport_id": "five", "ident": "QEEE", "name": "E", "lat": 1.0, "lon": 2.0, "elevation": 3.0}),
    ]
    write(workdir, "airports.jsonl", "\n".join(lines) + "\n")
    path, store = os.path.join(workdir, "airports.jsonl"), os.path.join(workdir, "airports")
    for kept_in in (None, store, store):
        loaded = load_airports(spark, path, kept_in)
        # A mistyped id does not make a position useless.
        assert sorted(r["ident"] for r in loaded.accepted.collect()) == ["QAAA", "QAAA", "QEEE"]
        assert loaded.rejected.count() == 3
        assert loaded.rejected.where("line = '{not json'").count() == 1


def test_json_export_keeps_nulls(spark, workdir):
    df = spark.createDataFrame([(1, None), (2, "x")], "rank int, name string")
    path = os.path.join(workdir, "export")
    write_json(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"name":null' in text
    assert sorted(tuple(r) for r in read_json(spark, path, df.schema).collect()) == [(1, None), (2, "x")]


def test_archive_by_area_reads_only_files_that_meet_the_box(spark, data_root, workdir):
    from airprox.plans import area_store

    # Odd positions are added to the stored rows.
    stored = read_table(spark, f"{data_root}/odd", "encounter_archive")
    far = stored.limit(3).withColumn("Lat", F.lit(float("nan")))
    archive = stored.unionByName(far).unionByName(stored.limit(2).withColumn("Long", F.lit(None).cast("double")))
    path = f"{workdir}/by-area"
    area_store.store_by_area(archive, path)
    back = area_store.read_all(spark, path)
    assert back.count() == archive.count() and back.exceptAll(archive).count() == 0
    inside = "Lat between 40.2 and 42.2 and Long between 11.6 and 13.6"
    found = area_store.read_area(spark, path, 41.2, 12.6)
    assert found.where(inside).count() == archive.where(inside).count() > 0
    assert 0 < len(found.inputFiles()) < len(back.inputFiles())
    for c, lo, hi in (("Lat", 40.2, 42.2), ("Long", 11.6, 13.6)):
        files = found.where(f"abs({c}) < 1000").groupBy(F.input_file_name()).agg(F.min(c), F.max(c)).collect()
        assert all(r[1] <= hi and r[2] >= lo for r in files)
    assert area_store.read_area(spark, path, -80.0, -170.0).count() == 0
