"""Applying a function to every text of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from airprox.session import ship_package


_kept: dict[object, dict] = {}


def kept_for_stage() -> dict:
    """What this Python process keeps for later tasks of the same stage. It is
    dropped when a task of another stage begins here."""
    context = TaskContext.get()
    stage = context and context.stageId()
    if stage not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
    return _kept.setdefault(stage, {})


def quoted(name: str) -> str:
    """The name as a column reference, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def views(column: pa.Array) -> Iterator[np.ndarray | None]:
    """Each text's UTF-8 bytes, without copying them; None for null."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for ok, a, b in zip(valid, at[:-1], at[1:]):
        yield raw[a:b] if ok else None


def annotate(
    df: DataFrame,
    text: str,
    keep: list[str],
    into: str,
    fields: str,
    make: Callable[[], Callable[[Iterable], list[tuple]]],
    strings: bool = False,
) -> DataFrame:
    """One output row per input row: the ``keep`` columns and a struct ``into``.

    ``make`` runs once in each task and returns the function that turns the
    texts of a batch into one tuple per text, in the order of ``fields`` (a
    DDL string). Texts arrive as byte arrays, or as ``str`` with ``strings``.
    """
    out = T._parse_datatype_string(fields)
    types = [to_arrow_type(f.dataType) for f in out]
    names = [f.name for f in out]
    sent = df.select(*(F.col(quoted(c)).alias(f"c{i}") for i, c in enumerate([*keep, text])))
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(into, out)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_for_stage()
        work = make()
        for batch in batches:
            *kept, texts = batch.columns
            rows = work(texts.to_pylist() if strings else views(texts))
            columns = zip(*rows) if rows else [()] * len(names)
            made = [pa.array(list(c), t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*kept, pa.StructArray.from_arrays(made, names)], schema.names)

    ship_package(df.sparkSession)
    return sent.mapInArrow(run, schema)
