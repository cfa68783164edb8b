"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents
its predecessor kept (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``)
and the folder of the tables, and returns a DataFrame; all but the last return
documents again. ``run`` writes every step's result as Parquet and reads it
back for the next, so a step is never computed twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from airprox.llm.mixing import mixed_documents
from airprox.llm.near_dups import drop_near_duplicates
from airprox.llm.packing import pack
from airprox.llm.personal_data import fit_detector, redact_personal_data
from airprox.llm.repetition import keep_unrepetitive
from airprox.session import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are neither very short nor full of repetition."""
    return keep_unrepetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id.
    Texts count as copies if they share four fifths of their five-word runs."""
    return drop_near_duplicates(docs, percent=80)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return redact_personal_data(docs, fit_detector())


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often, or as far, as the mix of sources takes them."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training, one row per piece of a document."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    place = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
