"""Periodic runs: passages in which the same few words come again and again.

A run whose words repeat after ``q`` words begins twice, ``q`` words apart,
and these two beginnings agree up to the run's end: they are a maximal pair, two
equal passages that differ in the word before and in the word after. The
intervals of equal common prefix in a text's suffix array form a tree; going
through it from the leaves up, each interval joins the positions of its parts.
Positions are classed by the word before them, and only neighbours of different
classes can be the two beginnings of a run. Pairs that lie close enough for
their length are exactly the runs, so none has to be extended.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.llm.suffixes import suffix_array
from airprox.llm.texts import annotate
from airprox.llm.words import hash_spans, spans

FIELDS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_runs(symbols: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """Rows (start, length, smallest period), by start and period, of all
    stretches of at least ``least`` symbols and ``times`` (two or more) periods
    that cannot be extended."""
    order, common = suffix_array(symbols)
    # The two beginnings of a run agree on all of it but one period.
    deep = np.concatenate([[False], common >= -(-least * (times - 1) // times), [False]])
    edges = np.flatnonzero(deep[1:] != deep[:-1])
    before = [-1, *np.unique(symbols, return_inverse=True)[1].tolist()] if len(edges) else []
    found: dict[tuple[int, int], int] = {}

    def join(a: list[int], b: list[int], depth: int) -> list[int]:
        """One interval's positions from those of two parts of it."""
        few, many = (a, b) if len(a) < len(b) else (b, a)
        for x in few:
            at = bisect_left(many, x)
            for y in many[max(0, at - 1) : at + 1]:
                start, period = min(x, y), abs(x - y)
                length = depth + period
                if length >= max(least, times * period) and before[x] != before[y]:
                    # A multiple of the smallest period gives the same stretch.
                    found[start, length] = min(period, found.get((start, length), period))
        if 8 * len(few) < len(many):
            for x in few:
                insort(many, x)
            return many
        return sorted(a + b)

    for first, last in zip(edges[::2], edges[1::2]):
        waiting: list[tuple[int, list[int]]] = []
        now = [int(order[first])]
        for depth, position in zip(common[first:last].tolist(), order[first + 1 : last + 1].tolist()):
            while waiting and waiting[-1][0] >= depth:
                above, positions = waiting.pop()
                now = join(positions, now, above)
            waiting.append((depth, now))
            now = [position]
        while waiting:
            above, positions = waiting.pop()
            now = join(positions, now, above)
    rows = sorted((start, period, length) for (start, length), period in found.items())
    return np.array(rows, dtype=np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _collapsed(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, runs: np.ndarray) -> bytes:
    """The words that no run repeats, with single spaces between."""
    edges = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges[:-1]) == 0
    # Every kept word goes out with one space behind it.
    out = np.append(text, np.uint8(32))
    out[ends] = 32
    change = np.zeros(len(out) + 1, dtype=np.int8)
    change[starts[kept]] += 1
    change[ends[kept] + 1] -= 1
    return out[np.cumsum(change[:-1], dtype=np.int8).astype(bool)].tobytes()[:-1]


def collapse_runs(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, into: str = "periodic", least: int = 24, times: int = 3
) -> DataFrame:
    """The periodic runs of every text, and the text without their repetitions.

    A run is a stretch of at least ``least`` words and ``times`` periods that
    no neighbouring word extends. One row per input row: the ``keep`` columns
    (all by default) and a struct ``into`` with ``n_words``, ``runs`` (word
    number from 0, length, smallest period; by start, then period) and
    ``collapsed``: the words, one space between them, less those that some run
    holds after its first period. Words are runs without ASCII white space. A
    null, empty or blank text has no runs and collapses to an empty one;
    repeated rows are treated each.
    """

    def one(raw: np.ndarray | None) -> tuple:
        if raw is None or not len(raw):
            return 0, [], ""
        starts, ends = spans(raw)
        runs = find_runs(hash_spans(raw, starts, ends), least, times)
        rows = [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()]
        return len(starts), rows, _collapsed(raw, starts, ends, runs).decode()

    return annotate(docs, text, docs.columns if keep is None else keep, into, FIELDS, lambda: lambda ts: [one(t) for t in ts])


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, the one with the most periods (of equal
    ones the first, then that of the smallest period; null without any), and
    digests of all runs and of the collapsed text."""
    found = collapse_runs(docs, text, [doc_id], "found")
    runs = F.col("found.runs")
    # Distinct fractions of word counts stay distinct as doubles.
    ranked = F.transform(
        runs, lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"])
    )
    listed = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", F.array_min(ranked))
    return best.select(
        F.col(doc_id),
        F.size(runs).cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )
