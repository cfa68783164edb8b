"""License scans by ordered signatures, with DataFrame operations only.

Texts are reduced to their words. A signature, a regular expression over words, is
tried only where its keyword occurs. Its matches become rows with their place
in the text, and a running maximum over them finds every match that lies within
another one of at least the same strength; such a match says nothing of its own
and is suppressed ("Apache License" inside "Apache License, Version 2.0").
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airprox.llm.license_signatures import KINDS, signatures
from airprox.llm.texts import quoted

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: How sure each kind of evidence is.
CONFIDENCE = dict(zip(KINDS, (1.0, 0.9, 0.7, 0.5)))
_GROUPS = "array<struct<keyword: string, signatures: array<struct<rule: int, kind: int, label: string, pattern: string>>>>"


def words(text: Column) -> Column:
    """The text's words in lower case with a space before and after each;
    words are runs of ASCII letters, digits and all characters beyond ASCII."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), F.lit(NO_WORD), F.lit(" "))
    return F.concat(F.lit(" "), F.trim(plain), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def matches(text: Column) -> Column:
    """All matches of all signatures in ``words``: rule, kind, label, ``turn``
    (number among the rule's matches), the words ``between`` the match before
    and this one, and its ``length`` in words."""
    groups = [{"keyword": k, "signatures": [s._asdict() for s in found]} for k, found in signatures().items()]

    def places(s: Column) -> Column:
        pattern = F.concat(F.lit("(?<= )(?:"), s["pattern"], F.lit(")(?= )"))
        both = F.zip_with(
            F.split(text, pattern, F.lit(-1)),
            F.regexp_extract_all(text, pattern, F.lit(0)),
            lambda gap, match: F.struct((_spaces(gap) - 1).alias("between"), (_spaces(match) + 1).alias("length")),
        )
        numbered = F.transform(
            both, lambda m, i: F.struct(s["rule"], s["kind"], s["label"], i.alias("turn"), m["between"], m["length"])
        )
        return F.filter(numbered, lambda m: m["length"].isNotNull())

    likely = F.filter(F.from_json(F.lit(json.dumps(groups)), _GROUPS), lambda g: F.contains(text, g["keyword"]))
    return F.flatten(F.transform(likely, lambda g: F.flatten(F.transform(g["signatures"], places))))


def scan_licenses(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, into: str = "licenses"
) -> DataFrame:
    """License notices in every text: the ``keep`` columns (all by default) and a
    struct ``into`` with ``n_words`` and ``found``.

    ``found`` lists ``start`` (word number from 0), ``length`` in words, ``label``
    and ``kind`` of evidence, by start. Phrases always stay; another match is
    left out if it lies within a match of a stronger or the same kind, and of
    equal stretches the first signature counts. One row per input row, repeated
    rows included; a null or empty text has no words and nothing found.
    """
    keep = docs.columns if keep is None else keep
    kept = F.struct(*(F.col(quoted(c)) for c in keep)).alias("kept")
    # Rows are told apart by a number of their own, as ids and texts may repeat.
    read = docs.select(kept, words(F.col(quoted(text))).alias("words"), F.monotonically_increasing_id().alias("row"))
    n_words = F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1).cast("long")
    rows = read.select("kept", "row", n_words.alias("n_words"), F.posexplode_outer(matches(F.col("words"))).alias("at", "m"))
    # Its other columns travel with a row's first match only.
    first = F.when(F.coalesce("at", F.lit(0)) == 0, F.col("kept")).alias("kept")
    rows = rows.select(first, "row", "n_words", "m.*").repartition("row")

    upto = Window.partitionBy("row", "rule").orderBy("turn")
    end = F.sum(F.col("between") + F.col("length")).over(upto)
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind", "rule")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.max(F.when(F.col("kind") <= k, F.col("end"))).over(earlier) for k in range(len(KINDS) - 1)]
    placed = placed.withColumn("reach", F.get(F.array(*reach), F.col("kind")))
    stays = F.col("rule").isNotNull() & (F.col("reach").isNull() | (F.col("reach") < F.col("end")))
    kind = F.get(F.array(*(F.lit(k) for k in KINDS)), F.col("kind")).alias("kind")
    match = F.struct(*(F.col(c).cast("long").alias(c) for c in ("start", "length")), "label", kind)
    found = placed.groupBy("row").agg(
        F.first("kept", ignorenulls=True).alias("kept"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.collect_list(F.when(stays, match))).alias("found"),
    )
    columns = [F.col("kept")[c].alias(c) for c in keep]
    return found.select(*columns, F.struct("n_words", "found").alias(into))


def license_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of words, where the phrases that always count
    stand, the licenses they and all signatures name, and how sure the best
    evidence is (0 without any)."""
    scanned = scan_licenses(docs, text, [doc_id], "scan")
    found = F.col("scan.found")
    phrases = F.filter(found, lambda m: m["kind"] == "phrase")
    starts = F.transform(phrases, lambda m: m["start"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    sure = F.create_map(*(F.lit(x) for item in CONFIDENCE.items() for x in item))
    return scanned.select(
        F.col(doc_id),
        "scan.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda m: sure[m["kind"]])), F.lit(0.0)).alias("score"),
    )
