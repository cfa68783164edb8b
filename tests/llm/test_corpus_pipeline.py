"""All steps of the corpus pipeline on a small table with odd rows, made for the test."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_from_documents_to_sequences(spark, workdir):
    rng = random.Random(5)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) + "."
    texts = [prose(rng.randrange(30, 300)) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", "again " * 300, "too short", None, "", "y" * 300_000, prose(60_000)]
    texts.append(prose(40) + " write to someone@mail.example now")
    rows = [(i, t, "en", "ab"[i % 2] if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{workdir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, workdir).collect()
    kept = {p["doc_id"] for p in pieces}
    assert kept <= {*range(40), 47, 48} and {0, 1, 47} <= kept and len(kept) > 35
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048

    spark.createDataFrame([], SCHEMA).write.parquet(f"{workdir}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{workdir}/empty").count() == 0
