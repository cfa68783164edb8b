"""The corpus operators on small tables made for the tests, odd rows included.

All texts, addresses, numbers and keys below are made up.
"""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airprox.llm import (
    classifiers,
    mixing,
    near_dups,
    packing,
    personal_data,
    repetition,
    tool_calls,
    vector_search,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns whose names the operators might use themselves.
CLASHING = ("id", "text_", "n", "s", "signed", "repetition", "personal", "size", "at", "key", "row")
ODD_TEXTS = [None, "", " \n\t ", "word", "é 語", "x" * 50_000, "word " * 30_000]


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def with_clashes(df):
    return df.withColumns({c: F.lit(7) for c in CLASHING})


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


# --- near-duplicates ----------------------------------------------------------


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts, percent=85):
    """Least reachable id over links between all pairs."""
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                b = sets[j]
                if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(4)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = prose(rng, rng.randrange(3, 200))
        group = [base, base.upper().replace("W", "w"), base]
        group += [edited(rng, base, e) for e in (1, 1, 2, 3)]
        group += [edited(rng, group[-1], 1)]  # a copy of a copy
        texts += group
    rng.shuffle(texts)
    docs = with_clashes(documents(spark, texts))
    found = {r["id"]: (r["n"], r["component"]) for r in near_dups.near_duplicates(docs).collect()}
    expected = components(texts)
    assert found == {i: (len(shingles(t)), expected[i]) for i, t in enumerate(texts)}

    kept = near_dups.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == sorted(set(expected))


def test_links_that_no_bucket_leader_has(spark):
    # The least id is too far from the others, which are linked one by one.
    rng = random.Random(9)
    text = prose(rng, 120)
    texts = [edited(rng, text, 3)]
    for _ in range(60):
        texts.append(text)
        text = edited(rng, text, 1)
    found = near_dups.near_duplicates(documents(spark, texts)).collect()
    assert {r["id"]: r["component"] for r in found} == dict(enumerate(components(texts)))


def test_links_inside_a_large_group_of_weakly_similar_texts(spark):
    # All share a template but are no copies, except for a few pairs among them.
    rng = random.Random(5)
    template = prose(rng, 300)
    texts = [edited(rng, template, 4) for _ in range(250)]
    texts += [edited(rng, t, 4) for t in texts[:3]]
    expected = components(texts)
    assert 3 <= sum(i != c for i, c in enumerate(expected)) < 25
    found = near_dups.near_duplicates(documents(spark, texts)).collect()
    assert {r["id"]: r["component"] for r in found} == dict(enumerate(expected))


def test_near_duplicates_of_repeated_rows_and_of_none(spark):
    docs = documents(spark, ["one two three", "one two three", "other"])
    docs = docs.unionByName(docs).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    found = near_dups.near_duplicates(docs)
    rows = sorted((r["id"], r["component"]) for r in found.where("id is not null").collect())
    assert rows == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 2), (2, 2)]
    assert found.where("id is null").first()["component"] is None
    kept = near_dups.drop_near_duplicates(docs).collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["0", "2", "None"]
    assert near_dups.near_duplicates(docs.limit(0)).count() == 0


def test_estimates_stay_near_the_true_similarity():
    rng = np.random.default_rng(2)
    one = near_dups._sign(1)
    for share in (0.3, 0.7, 0.9):
        errors = []
        for _ in range(30):
            common, rest = int(600 * share), int(600 * (1 - share) / 2)
            words = [f"w{x}" for x in rng.permutation(10**6)[: common + 2 * rest]]
            a, b = words[: common + rest], words[:common] + words[common + rest :]
            planes = [one(np.frombuffer(" ".join(t).encode(), np.uint8))[2].view(np.uint8).reshape(4, -1) for t in (a, b)]
            equal = 1 - np.unpackbits(np.bitwise_or.reduce(planes[0] ^ planes[1])).mean()
            errors.append((equal - 1 / 16) / (1 - 1 / 16) - common / (common + 2 * rest))
        assert abs(np.mean(errors)) < 0.03


# --- packing --------------------------------------------------------------------


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("markers", [True, False])
def test_packing_keeps_every_token_once(spark, tokenizer, markers):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = ODD_TEXTS[:5] + [prose(rng, rng.randrange(1, 900)) + ". The end!" for _ in range(60)]
    texts += ["it's <|endoftext|> É́ don't... A b", "w" * 20_000]
    texts += ["<|endoftext|>", "a<|EndOfText|>b <|endoftext|>. <|startoftext|>C", "É <|ENDOFTEXT|> <|endoftext |> <|endoftext|><|endoftext|>"]
    docs = with_clashes(documents(spark, texts).repartition(3))
    pieces = packing.pack(docs, tokenizer, window=256, markers=markers).collect()

    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = not markers
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        mine = sorted(by_doc[i], key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["ids"] for p in mine), "<u4").tolist() == ids
        assert [p["start"] for p in mine] == [sum(q["length"] for q in mine[:k]) for k in range(len(mine))]
        assert {p["doc_tokens"] for p in mine} == {len(ids)}
    padding = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in parts] == [sum(q["length"] for q in parts[:k]) for k in range(len(parts))]
        total = sum(p["length"] for p in parts)
        assert total <= 256
        padding += 0 if total & (total - 1) == 0 else 256 - total
    assert padding < 0.06 * sum(p["length"] for p in pieces)
    assert packing.pack(documents(spark, []), tokenizer).count() == 0


def test_words_are_encoded_alike_after_being_forgotten(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", 20_000)
    encode = packing.Encoder(open(tokenizer, encoding="utf-8").read())
    rng = random.Random(4)
    texts = [prose(rng, 60, 3000) for _ in range(100)]
    found = [encode(t).tolist() for t in texts]
    assert encode.by_part and found == [encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(encode.known) + len(encode.older) < 250


def test_documents_longer_than_a_block(monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 100)
    packer = packing.Packer(16, np.zeros(10, dtype=bool), 0)
    sizes = [5, 1000, 3, 250]
    pieces = [p for key, n in enumerate(sizes) for p in packer.add(key, np.arange(n, dtype="<u4"))] + list(packer.finish())
    for key, n in enumerate(sizes):
        mine = [np.frombuffer(p[3], "<u4") for p in pieces if p[0] == key]
        assert np.concatenate(mine).tolist() == list(range(n))


def test_cuts_are_the_cheapest_of_all():
    rng = random.Random(8)
    for _ in range(300):
        places = sorted({0, *(rng.randrange(1, 40) for _ in range(12))})
        places = [0, *[p for a, p in zip(places, places[1:]) if p - a <= 10]]
        if any(b - a > 10 for a, b in zip(places, places[1:])):
            continue
        penalties = [0, *(rng.choice([0, 2, 5]) for _ in places[1:])]
        best = {0: 0}
        for j in range(1, len(places)):
            ways = [best[i] + 10 - places[j] + places[i] for i in range(j) if places[j] - places[i] <= 10]
            best[j] = min(ways) + penalties[j]
        cuts = packing.best_cuts(places, penalties, 10)
        cost = sum(10 - places[b] + places[a] + penalties[b] for a, b in zip([0, *cuts], cuts))
        ends = [j for j in range(1, len(places)) if places[j] > places[-1] - 10]
        assert cost == min((best[j] for j in ends), default=0)


# --- personal data ----------------------------------------------------------------


def test_plain_personal_data_follows_the_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda t: re.sub("[^0-9]", "", t)
    fits = {
        "email": lambda t: True,
        "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
        "card": lambda t: 14 <= len(digits(t)) <= 19 and personal_data.luhn(digits(t)),
        "phone": lambda t: 10 <= len(digits(t)) <= 15,
    }
    rng = random.Random(6)
    made = ["a.b@c-d.example", "4111 1111-1111 1111", "+1 (743) 555-0100", "10.0.0.255", "1.2.3.256", "5", ".", " ", "@", "é"]
    for _ in range(3000):
        text = "".join(rng.choice(made) for _ in range(rng.randrange(8)))
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if fits[k](m[0])]
        assert personal_data.plain_spans(text) == expected, text
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_redaction(spark):
    texts = [
        "write to a@b.example or call (743) 555-0100 now",
        'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" on 2021-03-06',
        "order 12345678, page 12, version 1.2.3",
        "é +1 (743) 555-0100",
        *ODD_TEXTS,
    ]
    docs = with_clashes(documents(spark, texts))
    found = personal_data.redact_personal_data(docs, personal_data.fit_detector())
    assert found.schema == docs.schema
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [rows[i]["text"] for i in range(4)] == [
        "write to [EMAIL] or call [PHONE] now",
        'token = "[SECRET]" on 2021-03-06',
        texts[2],
        "é [PHONE]",
    ]
    assert [rows[i + 4]["text"] for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert rows[0]["n_chars"] == len(rows[0]["text"])


# --- source mix --------------------------------------------------------------------


def test_targets_against_repeated_sharing(spark):
    rng = random.Random(5)
    for _ in range(4):
        sizes = [rng.choice([0, 10, 100, 1000, 5000]) for _ in range(7)]
        weights = [3.0, 1.0, 2.0, 3.0, 1.0, 2.0, 3.0]
        target, full = [0.0] * 7, set()
        while True:
            left = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in full)
            open_ = [i for i in range(7) if i not in full]
            for i in open_:
                target[i] = left * weights[i] / sum(weights[j] for j in open_)
            over = {i for i in open_ if target[i] > 2 * sizes[i]}
            if not over:
                break
            full |= over
            for i in over:
                target[i] = 2.0 * sizes[i]
        rows = spark.createDataFrame(list(zip(range(7), sizes, weights)), "number int, size long, weight double")
        found = {r["number"]: r["target"] for r in mixing.targets(rows).collect()}
        assert [found[i] for i in range(7)] == pytest.approx(target)


def test_mix_meets_targets_and_repeats_no_word_thrice(spark):
    rng = random.Random(7)
    texts = [prose(rng, rng.randrange(1, 600)) for _ in range(200)] + ODD_TEXTS
    docs = with_clashes(documents(spark, texts, ("b", "a", None, "b", "b")))
    docs = docs.unionByName(docs.where("doc_id < 20"))
    parts, placed = mixing.mix(docs)
    assert placed.count() == docs.count()
    spread = parts.groupBy("slot").count()
    assert spread.agg(F.max("slot")).first()[0] == spread.count() - 1  # every slot is filled
    used = defaultdict(int)
    for p in parts.collect():
        for k in range(p["start"], p["start"] + p["length"]):
            used[p["number"], p["at"], k] += 1
    assert max(used.values()) == 2
    by_source = defaultdict(int)
    for (number, _, _), times in used.items():
        by_source[number] += times
    for r in placed.select("number", "target").distinct().collect():
        assert abs(by_source[r["number"]] - r["target"]) <= 128

    again = mixing.mix(docs.repartition(5))[0]
    assert parts.exceptAll(again).count() == again.exceptAll(parts).count() == 0
    assert mixing.mix(docs.limit(0))[0].count() == 0


def test_small_sources_meet_their_targets(spark):
    rng = random.Random(8)
    sizes = [1, 5, 15, 20, 47, 100, 127, 300, 383, 512, 513, 700, 1500, 9000]
    docs = documents(spark, [prose(rng, n) for n in sizes], [f"s{i:02}" for i in range(len(sizes))])
    for block in (64, 512):
        parts, placed = mixing.mix(docs, block=block)
        taken = {r["number"]: r["taken"] for r in parts.groupBy("number").agg(F.sum("length").alias("taken")).collect()}
        targets = {r["number"]: r["target"] for r in placed.collect()}
        assert len(targets) == len(sizes)
        assert all(abs(taken.get(i, 0) - t) <= 1 for i, t in targets.items())


def test_mixed_documents_hold_the_words_taken(spark):
    rng = random.Random(11)
    texts = [prose(rng, rng.randrange(1, 900)) for _ in range(80)] + ODD_TEXTS[:5]
    docs = documents(spark, texts)
    found = mixing.mixed_documents(docs, block=128)
    assert found.schema.names == docs.schema.names
    rows = found.collect()
    taken = sum(len(r["text"].split()) for r in rows)
    assert abs(taken - 1.5 * sum(len((t or "").split()) for t in texts)) < 600
    for r in rows:
        whole = texts[r["doc_id"]].split()
        assert set(r["text"].split()) <= set(whole) and r["n_chars"] == len(r["text"])


def test_permutation_reaches_every_number(spark):
    for n in (1, 2, 7, 1000):
        rows = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3)).alias("x")).collect()
        assert sorted(r["x"] for r in rows) == list(range(n))


# --- classifiers and rules -------------------------------------------------------------


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(2)
    languages = {"en": "the of and with house tree", "de": "der die und mit haus baum", "fr": "le la et avec maison arbre"}
    texts, langs, labels = [], [], []
    for i in range(600):
        lang = list(languages)[i % 3]
        words = [rng.choice(languages[lang].split()) for _ in range(rng.randrange(5, 60))]
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        if toxic:
            words[rng.randrange(len(words))] = "nastyword" + rng.choice(["", "s", "ly"])
        if not good:
            words = [w.upper() + "!!" for w in words]
        texts.append(" ".join(words))
        langs.append(lang)
        labels.append((i, good, toxic))
    rows = [(i, t, langs[i], "s", 1) for i, t in enumerate(texts)]
    docs = with_clashes(spark.createDataFrame(rows, DOCS))
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    model, weigh = classifiers.fit_language(docs.where("doc_id < 300"))
    found = classifiers.predict_language(docs, model, weigh, keep=["doc_id"]).select("doc_id", "language.*").collect()
    right = [r["lang_pred"] == langs[r["doc_id"]] for r in found if r["doc_id"] >= 300]
    assert np.mean(right) > 0.98

    for label, column in (("quality", 1), ("toxic", 2)):
        fit = getattr(classifiers, "fit_quality" if label == "quality" else "fit_toxicity")
        score = getattr(classifiers, "score_quality" if label == "quality" else "score_toxicity")
        model = fit(docs, known.where("doc_id < 400"))
        scores = {r["doc_id"]: r["score"] for r in score(docs, model, keep=["doc_id"]).select("doc_id", "scored.*").collect()}
        right = [(scores[i] > 0.5) == labels[i][column] for i in range(400, 600)]
        assert np.mean(right) > 0.95, label


def test_languages_that_share_letters_and_pairs_of_letters(spark):
    # Made-up languages in Cyrillic script: only runs of three letters differ.
    words = {"x": ["абвабв", "вгдвгд"], "y": ["абдабд", "вгввгв", "бвбв", "дв", "бд"]}
    words["x"] += ["абдв", "бдаб", "гввг", "вбв", "дабд"[:2]]
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words["xy"[i % 2]], k=30)), "xy"[i % 2], "s", 1) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    model, weigh = classifiers.fit_language(docs.where("doc_id < 100"))
    found = classifiers.predict_language(docs, model, weigh).where("doc_id >= 100 and language.lang_pred = lang")
    assert found.count() >= 98


def test_classifiers_on_odd_rows_and_without_labels(spark):
    docs = with_clashes(documents(spark, [*ODD_TEXTS, "1 2 — €", "abc"]))
    model, weigh = classifiers.fit_language(docs)
    found = classifiers.predict_language(docs, model, weigh).select("doc_id", "language.*").collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {0: "und", 1: "und", 2: "und", 7: "und", 3: "en", 4: "en", 5: "en", 6: "en", 8: "en"}
    none = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    model = classifiers.fit_quality(docs, none)
    assert {r["score"] for r in classifiers.score_quality(docs, model).select("scored.score").collect()} == {0.0}
    model, weigh = classifiers.fit_language(docs.limit(0))
    assert classifiers.predict_language(docs, model, weigh).where("language.lang_pred = 'und'").count() == docs.count()


def test_repetition_rules(spark):
    rng = random.Random(1)
    passage = prose(rng, 60, 10**6)
    texts = [
        prose(rng, 300, 10**6),
        "too short",
        "again " * 200,
        " ".join([passage, prose(rng, 400, 10**6), passage]),  # quotes itself: a fifth of the text
        " ".join([passage, prose(rng, 60, 10**6), passage]),
        *ODD_TEXTS,
    ]
    docs = with_clashes(documents(spark, texts))
    kept = repetition.keep_unrepetitive(docs)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == [0]
    one = repetition.measure_repetition(docs, into="m").where("doc_id = 4").select("m.*").first()
    assert (one["n_words"], one["n_repeat_words"], one["longest_repeat"]) == (180, 120, 60)


# --- tool calls and vectors ---------------------------------------------------------------


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls; c needs b, b needs a, and x and y need each other.
    calls = [
        (1, 5, "a", "search", '{"limit": 3, "query": "x"}', []),
        (1, 1, "c", "search", '{"query": 1}', ["b"]),
        (1, 2, "b", "search", '{"other": true}', ["a", "gone"]),
        (1, 3, "x", "search", "[1]", ["y"]),
        (1, 4, "y", "nothing", "{}", ["x"]),
        (1, 6, None, "search", '{"query": "q", "limit": null}', None),
        (2, 1, "a", "search", "not json", []),
        (2, 1, "a", "search", "not json", []),
    ]
    results = [(1, "a", '{"b": 2.50, "a": [1, null]}'), (1, "a", "~ later"), (1, "b", "plain text"), (3, "a", "stray")]
    schemas = [("search", "query", "string", True), ("search", "limit", "integer", False)]
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame(schemas, "name string, parameter string, type string, required boolean"),
    )
    rows = {(r["conv_id"], r["position"]): r for r in found.collect()}
    order = [rows[1, i]["call_id"] for i in range(1, 7)]
    assert order.index("a") < order.index("b") < order.index("c") and sorted(order[-2:]) == ["x", "y"]
    first = rows[1, order.index("a") + 1]
    assert first["json"] == (
        '{"arguments":{"limit":3,"query":"x"},"id":"a","name":"search","result":{"a":[1,null],"b":2.5}}'
    )
    problems = {r["call_id"]: r["problems"] for k, r in rows.items() if k[0] == 1}
    assert problems == {
        "a": [],
        "b": ["missing query", "unexpected other"],
        "c": ["query is no string"],
        "x": ["arguments are no object", "circular needs"],
        "y": ["unknown tool", "circular needs"],
        None: ["limit is no integer"],
    }
    assert [rows[2, i]["problems"] for i in (1, 2)] == [["arguments are no object"]] * 2


def test_search_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 8)) * 3
    vectors = centres[rng.integers(0, 5, 900)] + rng.normal(size=(900, 8)) * 0.2
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None] * 4), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, [1.0] * 8)]
    table = with_clashes(spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>"))
    found = defaultdict(list)
    for r in vector_search.top_k(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = np.floor(64 * np.array([v for _, v in rows]))
    assert sorted(found) == list(range(0, 900, 20))
    for q, got in found.items():
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        assert got == [(i, scores[i]) for i in best]
    few = vector_search.top_k(table.where("vec_id < 5"), F.col("vec_id") == 0)
    assert [r["vec_id"] for r in few.orderBy("vec_id").collect()] == [1, 2, 3, 4]
    assert vector_search.top_k(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_search_scores_are_exact_for_large_components(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-(2**23), 2**23, size=(60, 16)) * rng.choice([1, 64], size=(60, 1))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    whole = [[int(64 * x) for x in v] for _, v in rows]  # Python's whole numbers have no limit
    found = defaultdict(list)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for r in vector_search.top_k(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    largest = 2**63 - 1
    for q in (0, 20, 40):
        scores = [(max(-largest, min(largest, sum(a * b for a, b in zip(whole[q], v)))), i) for i, v in enumerate(whole)]
        best = sorted((-score, i) for score, i in scores if i != q)[:20]
        assert found[q] == [(i, -score) for score, i in best]


def test_cover_tree_covers_and_prunes():
    rng = np.random.default_rng(6)
    points = np.repeat(rng.normal(size=(12, 4)) * 50, 200, axis=0) + rng.normal(size=(2400, 4))
    tree = vector_search.cover_tree(points)
    assert tree.children
    stack = [tree]
    while stack:
        node = stack.pop()
        assert np.linalg.norm(points[node.rows] - node.centre, axis=1).max() <= node.radius + 1e-9
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
            assert all(c.radius <= node.radius / 2 + 1e-9 for c in node.children)
        stack += node.children


def test_crc_split_matches_zlib(spark):
    from airprox.llm.samples import crc32_remainder

    rows = spark.range(50).select("id", crc32_remainder(F.col("id"), 4).alias("r")).collect()
    assert all(r["r"] == zlib.crc32(str(r["id"]).encode()) % 4 for r in rows)


CALLS = "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>"
RESULTS = "conv_id long, call_id string, content string"
PARAMETERS = "name string, parameter string, type string, required boolean"


def linked(spark, calls, results=(), schemas=()):
    made = (spark.createDataFrame(list(r), s) for r, s in zip((calls, results, schemas), (CALLS, RESULTS, PARAMETERS)))
    return tool_calls.link_tool_calls(*made)


@pytest.mark.parametrize("step", [1, -1])
def test_long_chains_of_calls(spark, step):
    # Each call needs the one before it, or the one after it.
    calls = [(1, i, f"c{i:04}", "t", "{}", [f"c{i - step:04}"]) for i in range(2000)]
    found = linked(spark, calls)
    assert len(found._jdf.queryExecution().logical().toString()) < 20_000
    order = [r["call_id"] for r in found.orderBy("position").collect()]
    assert order == [c[2] for c in calls][::step]


def test_calls_come_after_all_they_need(spark):
    rng = random.Random(12)
    calls, circular = [], set()
    for conv in range(30):
        turns = rng.sample(range(40), 7)
        ids = [f"{conv}-{i}" for i in range(7)]
        needs = {i: {ids[j] for j in rng.sample(range(i), min(i, rng.choice([0, 1, 1, 2])))} for i in range(7)}
        if conv % 5 == 0:
            needs[3].add(ids[6])
            needs[6].add(ids[3])
            stuck = {ids[3], ids[6]}
            while len(stuck) < len(stuck := stuck | {ids[i] for i in needs if needs[i] & stuck}):
                pass
            circular |= stuck
        calls += [(conv, turns[i], ids[i], "t", "{}", sorted(needs[i])) for i in range(7)]
    rng.shuffle(calls)
    place = {r["call_id"]: r for r in linked(spark, calls).collect()}
    assert {i for i, r in place.items() if "circular needs" in r["problems"]} == circular
    for _, _, call, _, _, needs in calls:
        if call not in circular:
            assert all(place[n]["position"] < place[call]["position"] for n in needs)


def test_odd_tool_calls(spark):
    assert linked(spark, []).count() == 0
    long = '{"query": "' + "x" * 2_000_000 + '"}'
    calls = [(1, None, "a", "t", long, ["b"]), (1, 2, "b", None, None, None), (None, 1, "c", "t", "", [None]), (1, 2, "b", None, None, None)]
    rows = with_clashes(linked(spark, calls, [(1, "a", None), (None, "c", "x")])).collect()
    assert len(rows) == 4
    by_id = {r["call_id"]: r for r in rows}
    assert len(by_id["a"]["json"]) > 2_000_000 and by_id["a"]["position"] == 3
    assert all(r["problems"] == ["unknown tool"] for r in rows)
