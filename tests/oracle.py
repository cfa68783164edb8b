"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("aircraft_reports", "airports", "encounter_archive")


def data_dir(sf: str) -> str:
    """Folder of one scale factor under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of the SQL over the tables under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        items = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in items)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(rows: list[tuple], digits: int) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in rec) for rec in rows]


def spark_rows(sdf, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v, digits) for v in r) for r in sdf.collect()]
    rows.sort(key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))
    return sdf.columns, rows


def compare(sdf, root: str, sql: str, digits: int = 6, ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between a Spark result and the SQL result, as text lines."""
    cols, srows = spark_rows(sdf, digits)
    ref_cols, ref_rows = run_sql(root, sql)
    problems = []
    if list(ref_cols) != list(cols):
        problems.append(f"columns differ: spark={cols} sql={list(ref_cols)}")
        return problems
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    s = sorted([tuple(r[i] for i in keep) for r in srows], key=repr)
    d = sorted([tuple(r[i] for i in keep) for r in rows_of(ref_rows, digits)], key=repr)
    if s != d:
        sset, dset = set(s), set(d)
        problems.append(f"rows differ: spark={len(s)} sql={len(d)}")
        for r in list(sset - dset)[:3]:
            problems.append(f"  only spark: {r}")
        for r in list(dset - sset)[:3]:
            problems.append(f"  only sql:   {r}")
    return problems
