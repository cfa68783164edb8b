"""Whitening, periodic runs and license scans on small tables made for the tests.

All texts and notices below are made up.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from airprox.llm import license_signatures, licenses, periodic_runs, whitening
from airprox.llm.words import PIECE, hash_spans, spans

ODD_TEXTS = [None, "", " \n\t ", "word", "é 語", "x" * 200_000, "word " * 30_000]


def documents(spark, texts):
    rows = [(i, t, 7, 8) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row int, found int")


# --- whitening ----------------------------------------------------------------------


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string")


@pytest.mark.parametrize("case", ["plain", "few dimensions vary", "equal eigenvalues", "one"])
def test_eigenpairs_against_a_library(case):
    rng = np.random.default_rng(3)
    a = rng.normal(size=(40, 90))
    if case == "few dimensions vary":
        a[6:] = 0
    matrix = a @ a.T / 90
    if case == "equal eigenvalues":
        q = np.linalg.qr(a[:, :40])[0]
        matrix = q @ np.diag([5.0] * 4 + [3.0] * 3 + [1.0] * 33) @ q.T
        matrix = (matrix + matrix.T) / 2
    if case == "one":
        matrix = np.eye(40)
    values, axes = whitening.leading_eigenpairs(matrix, 16)
    assert len(values) == (6 if case == "few dimensions vary" else 16)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][: len(values)], rel=1e-12)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-13 * values[0]
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-13


def test_whitening_counts_each_distinct_vector_once(spark):
    rng = np.random.default_rng(5)
    made = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0]).round(2)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(made)]
    rows += [(1000 + i, made[0].tolist(), "b") for i in range(200)]  # copies
    odd = [(1, None, ""), (2, [1.0, None], ""), (3, [float("nan")] * 6, ""), (4, [float("inf")] * 6, ""), (None, [1.0], "")]
    table = vectors(spark, rows + odd)
    model = whitening.fit_whitening(table, components=4)
    x = np.floor(64 * np.array([*made.astype(np.float32), [1, 0, 0, 0, 0, 0]], dtype=float)).astype(np.int64) + 10**6
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert (model.rows, model.sums.tolist()) == (n, sums.tolist())
    covariance = np.cov(fit.T, bias=True)
    assert model.variances == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:4])
    assert model.total == pytest.approx(np.trace(covariance)) and model.identity_error < 1e-9

    found = whitening.whiten(table, model).select("vec_id", "x", "white.*").collect()
    assert len(found) == len(rows) + 1
    by_id = {r["vec_id"]: r for r in found}
    white = np.array([by_id[i]["whitened"] for i in range(300)])
    assert np.abs(white @ model.axes.T @ np.linalg.pinv(model.axes.T) - white).max() < 1e-6
    for i in (0, 7, 299):
        assert by_id[i]["deviation"] == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[i], sums))
        assert by_id[i]["whitened"] == pytest.approx((x[i] - sums / n) @ model.axes)
    assert by_id[1000]["whitened"] == by_id[0]["whitened"]


def test_whitening_without_variance_or_rows(spark):
    for rows in ([], [(1, None, "")], [(1, [1.0, 2.0], "")] * 3, [(1, [], "")]):
        table = vectors(spark, rows)
        model = whitening.fit_whitening(table)
        found = whitening.whiten(table, model).select("white.*").collect()
        assert len(found) == sum(v is not None for _, v, _ in rows)
        assert all(r["whitened"] == [] and r["deviation"] == 0 for r in found)
    huge = vectors(spark, [(1, [3e38, 1.0], ""), (2, [0.0, 2.0], "")])
    found = whitening.whiten(huge, whitening.fit_whitening(huge)).select("white.*").collect()
    assert all(r["deviation"] is None and len(r["whitened"]) == 1 for r in found)


# --- periodic runs --------------------------------------------------------------------


def all_runs(words, least, times):
    """Every stretch that keeps a period as far as it goes, for every period."""
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, times * q) and j > i:
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def test_runs_against_every_period():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(60))]
        period, start = rng.randrange(1, 8), rng.randrange(60)
        for i in range(start + period, len(words)):
            words[i] = words[i - period] if rng.random() < 0.98 else 9
        least, times = rng.choice([(6, 3), (4, 2), (24, 3), (9, 2)])
        found = periodic_runs.find_runs(np.array(words, dtype=np.int64), least, times)
        assert [(s, q, n) for s, n, q in found.tolist()] == all_runs(words, least, times)


def test_collapsed_texts(spark):
    texts = ["start  " + "a b\n" * 12 + "end", "x y " * 11, "q " * 24 + "r", *ODD_TEXTS]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 0"))
    found = periodic_runs.collapse_runs(docs)
    assert found.columns == [*docs.columns, "periodic"]
    rows = {r["doc_id"]: r for r in found.select("doc_id", "periodic.*").collect()}
    assert [tuple(r) for r in rows[0]["runs"]] == [(1, 24, 2)]
    collapsed = ["start a b end", "x y " * 10 + "x y", "q r", "", "", "", "word", "é 語", "x" * 200_000, "word"]
    assert [rows[i]["collapsed"] for i in range(len(texts))] == collapsed
    assert found.count() == len(texts) + 1 and periodic_runs.collapse_runs(docs.limit(0)).count() == 0

    report = {r["doc_id"]: r for r in periodic_runs.run_report(docs).collect()}
    best = ["start", "length", "period", "exponent_milli"]
    assert [report[0][c] for c in best] == [1, 24, 2, 12000] and [report[1][c] for c in best] == [None] * 4
    assert report[3]["runs_sha256"] == report[3]["collapsed_sha256"] != report[0]["runs_sha256"]


def test_words_have_one_hash_wherever_they_stand():
    rng = random.Random(2)
    long = "y" * (3 * PIECE + 5)
    words = [rng.choice(["a", "bc", "A", long, long + "z"]) for _ in range(60)] + ["bc"] * PIECE
    text = np.frombuffer(" ".join(words).encode(), np.uint8)
    hashes = hash_spans(text, *spans(text)).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


# --- licenses ------------------------------------------------------------------------------


def test_signatures_can_only_match_where_their_keyword_is():
    found = license_signatures.signatures()
    assert sum(map(len, found.values())) > 200
    for keyword, group in found.items():
        for s in group:
            re.compile(s.pattern)
            fixed = s.pattern.replace("[cs]", "c") if "licenc" in keyword else s.pattern.replace("[cs]", "s")
            assert keyword in fixed or keyword.removesuffix("licen") in fixed, s


def test_license_notices(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0. See the Apache License.": ["apache-2.0", "apache"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "CC BY-NC 4.0, all rights reserved": ["cc-by", "cc-by-nc", "reserved"],
        "under the GNU General Public License version 3, or (c) XYZ": ["gpl", "gpl-3.0"],
        "permit, gplus, apaches": [],
    }
    docs = documents(spark, [*texts, *ODD_TEXTS, "Cc  bY " * 3000])
    docs = docs.unionByName(docs.where("doc_id = 2"))
    found = licenses.scan_licenses(docs)
    assert found.columns == [*docs.columns, "licenses"]
    rows = {r["doc_id"]: r for r in found.select("doc_id", "text", "licenses.*").collect()}
    assert found.count() == len(rows) + 1
    for i, (text, labels) in enumerate(texts.items()):
        assert rows[i]["text"] == text and sorted(m["label"] for m in rows[i]["found"]) == sorted(labels), text
    assert [(m["start"], m["length"]) for m in rows[0]["found"]] == [(0, 8), (10, 2)]
    assert [rows[5 + i]["n_words"] for i in range(len(ODD_TEXTS))] == [0, 0, 0, 1, 2, 1, 30_000]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0

    report = {r["doc_id"]: r for r in licenses.license_report(docs).collect()}
    last = report[max(rows)]
    assert (last["n_base"], last["first_word"], last["last_word"], last["labels"]) == (3000, 0, 5998, "cc-by")
    assert (report[2]["base_labels"], report[2]["labels"]) == ("cc-by,reserved", "cc-by,cc-by-nc,reserved")
    assert (report[4]["n_base"], report[4]["first_word"], report[4]["labels"], report[4]["score"]) == (0, None, "", 0.0)
