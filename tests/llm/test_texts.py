"""Word spans, hashes, repetition and the small learners, without Spark."""

import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airprox.llm import boosting, ftrl
from airprox.llm.classifiers import gram_counts, quality_features, toxicity_features
from airprox.llm.repetition import covered, repeat_lengths
from airprox.llm.words import hash_spans, hash_windows, spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def as_bytes(text):
    return np.frombuffer(text.encode(), dtype=np.uint8)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="aB é\n\t\x1f 語", max_size=40))
def test_words_and_hashes_follow_the_text(text):
    data = as_bytes(text)
    starts, ends = spans(data)
    words = WORD.findall(text)
    assert [data[a:b].tobytes().decode() for a, b in zip(starts, ends)] == words
    hashes = hash_spans(data, starts, ends, fold_case=True)
    folded = [w.replace("B", "b") for w in words]
    assert len(set(hashes.tolist())) == len(set(folded))
    pairs = hash_windows(hashes, 2)
    assert len(set(pairs.tolist())) == len(set(zip(folded, folded[1:])))


def test_hash_is_the_same_wherever_a_word_stands():
    data = as_bytes("x" * 70000 + " word " + "y" * 90000 + " word")
    hashes = hash_spans(data, *spans(data))
    assert hashes[1] == hashes[3] and hashes[0] != hashes[2]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=30))
def test_repeats_against_all_pairs_of_positions(symbols):
    n = len(symbols)
    expected = [0] * n
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and symbols[i + k] == symbols[j + k]:
                k += 1
            expected[i] = max(expected[i], k)
    found = repeat_lengths(np.array(symbols, dtype=np.uint64))
    assert found.tolist() == expected
    windows = defaultdict(list)
    for i in range(n - 2):
        windows[tuple(symbols[i : i + 3])].append(i)
    inside = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    assert covered(found, 3) == len(inside)


def test_features_of_odd_texts():
    for text in ("", " ", "a", "é", "\n\n", "1 2"):
        for features in (quality_features, toxicity_features):
            assert len(features(as_bytes(text))) == len(set(features(as_bytes(text)).tolist()))
        assert gram_counts(as_bytes(text)).sum() == sum(max(0, len(text) - k) for k in range(4))


def test_ftrl_learns_a_sparse_rule_and_reports_honest_probabilities():
    rng = np.random.default_rng(3)
    examples, labels = [], []
    for _ in range(2000):
        x = np.unique(rng.integers(0, 500, 20))
        examples.append((x, 1.0))
        labels.append(int(7 in x or 8 in x) if rng.random() > 0.1 else int(rng.random() < 0.5))
    model = ftrl.fit(examples, labels, 500, l1=10.0, alpha=0.5)
    table = model.dense()
    assert len(model.rows) < 150
    with_rule = model.probabilities(table, np.array([7, 100]))[1]
    without = model.probabilities(table, np.array([9, 100]))[1]
    assert 0.85 < with_rule < 0.99 and 0.005 < without < 0.15


@pytest.mark.parametrize("labels", [[], ["en"], ["en", "en"]])
def test_ftrl_with_too_little_to_learn(labels):
    model = ftrl.fit([(np.array([1]), 1.0)] * len(labels), labels, 10)
    assert model.classes == sorted(set(labels))
    if labels:
        assert model.probabilities(model.dense(), np.array([2])).tolist() == [1.0]


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(5)
    x = rng.random((1500, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    trees = boosting.fit(x[:1000], y[:1000])
    assert ((trees.probability(x[1000:]) > 0.5) == y[1000:]).mean() > 0.95
    scores, truth = np.array([0.9, 0.8, 0.8, 0.4]), np.array([1.0, 1.0, 0.0, 1.0])
    assert boosting.threshold_for(scores, truth, 0.9) == 0.9
    assert boosting.threshold_for(scores, truth, 0.7) == 0.4
    assert boosting.threshold_for(scores, np.zeros(4), 0.7) == float("inf")
