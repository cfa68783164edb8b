"""The corpus jobs, each over a whole table.

Every job takes a session and the folder that holds the tables
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airprox.llm import (
    classifiers,
    licenses,
    mixing,
    near_dups,
    packing,
    personal_data,
    repetition,
    vector_search,
    whitening,
)
from airprox.llm.samples import crc32_remainder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, and whether
    it is the one to keep."""
    found = near_dups.near_duplicates(table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of 2048, one row per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with counts by kind and a
    digest of the spans that follow the strict rules."""
    docs = table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_detector(), keep=["doc_id"], into="found")
    spans = F.col("found.spans")
    plain = F.filter(spans, lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    count = lambda kind: F.size(kinds) - F.size(F.array_remove(kinds, kind))
    return found.select(
        "doc_id",
        *(count(kind).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(personal_data.joined(plain), 256).alias("base_sha256"),
        personal_data.joined(spans).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of sources takes from every document."""
    parts, docs = mixing.mix(table(spark, folder, "documents"))
    taken = parts.groupBy("number", "at").agg(F.sum("length").alias("taken"))
    used = docs.where("size > 0").join(taken, ["number", "at"], "left").drop("number", "at")
    every = used.unionByName(docs.where("size = 0").drop("number", "at"), allowMissingColumns=True)
    return every.select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth one."""
    return vector_search.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's 16 leading components at unit variance, one row each,
    with the share of the variance that a component explains."""
    vectors = table(spark, folder, "embeddings")
    model = whitening.fit_whitening(vectors)
    white = whitening.whiten(vectors, model, keep=["vec_id"], into="white")
    explained = F.array(*(F.lit(float(v) / model.total) for v in model.variances)).cast("array<double>")
    rows = white.select("vec_id", "white.deviation", F.posexplode("white.whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names, and where."""
    return licenses.license_report(table(spark, folder, "documents"))


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols, repeated lines and passages per document,
    and whether the document passes the quality rules."""
    m = "repetition"
    measured = repetition.measure_repetition(table(spark, folder, "documents"), keep=["doc_id"], into=m)
    failed = repetition.too_short_or_repetitive(m)
    return measured.select(
        "doc_id",
        *(f"{m}.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & ~repetition.repeats_at_length(m)).alias("kept"),
        f"{m}.longest_repeat",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = crc32_remainder(F.col("doc_id"), 4) == 2
    model, weigh = classifiers.fit_language(docs.where(~held_out))
    found = classifiers.predict_language(docs, model, weigh, keep=["doc_id"], into="found")
    return found.select("doc_id", held_out.alias("held_out"), "found.lang_pred", "found.score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality, for every document."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = crc32_remainder(F.col("doc_id"), 5) == 0
    model = classifiers.fit_quality(docs, labels.where(~held_out))
    found = classifiers.score_quality(docs, model, keep=["doc_id"], into="found")
    return _decided(found, held_out, 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is toxic, for every document."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = crc32_remainder(F.col("doc_id"), 3) == 1
    model = classifiers.fit_toxicity(docs, labels.where(~held_out))
    found = classifiers.score_toxicity(docs, model, keep=["doc_id"], into="found")
    return _decided(found, held_out, 0.7)


def _decided(found: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        "found.score",
        (F.col("found.score") >= threshold).cast("int").alias("predicted"),
    )
