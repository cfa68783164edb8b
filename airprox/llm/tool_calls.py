"""Linking tool calls to their results, with DataFrame operations only.

Calls and results of a conversation come as separate messages, in any order.
Each call is joined to its result by identifier, placed after the calls whose
results it needs, checked against its tool's parameters, and written as JSON
in one canonical form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airprox.operators.graph import materialize
from airprox.operators.joins import broadcast_if_small
from airprox.operators.sequence import number_rows

KEY = ["conv_id", "call_id"]
#: The level of calls that cannot be put in order.
CIRCULAR = 1 << 30


def json_type(value: Column) -> Column:
    """JSON's name for the type of a variant value."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "BIGINT", "integer")
        .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("null")
    )


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with ``arguments`` (a map to variants, null if they were
    no JSON object), in the order of ``parameters`` (name, type, required)."""

    def problem(p: Column) -> Column:
        found = json_type(arguments[p["parameter"]])
        fits = (found == p["type"]) | ((found == "integer") & (p["type"] == "number"))
        given = F.map_contains_key(arguments, p["parameter"])
        return F.when(~given, F.when(p["required"], F.concat(F.lit("missing "), p["parameter"]))).when(
            ~fits, F.concat(p["parameter"], F.lit(" is no "), p["type"])
        )

    known = F.transform(parameters, lambda p: p["parameter"])
    extra = F.array_sort(F.array_except(F.map_keys(arguments), known))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("arguments are no object")))
        .otherwise(
            F.concat(
                F.filter(F.transform(parameters, problem), lambda x: x.isNotNull()),
                F.transform(extra, lambda k: F.concat(F.lit("unexpected "), k)),
            )
        )
    )


def detours(calls: DataFrame) -> DataFrame:
    """For each (``conv_id``, ``call_id``) that has to wait for a later turn its
    ``level``: the most jumps to a later turn on any chain of its needs.

    Sorted by level and turn, every call comes after those it needs. Where all
    needs name earlier turns, as they mostly do, there is nothing to follow. Calls
    that need each other in a circle, or need such calls, get ``CIRCULAR``.
    """
    turn = F.coalesce("turn", F.lit(-1 << 31))  # calls without a turn come first
    nodes = calls.dropna(subset=["call_id"]).groupBy(*KEY).agg(F.min(turn).alias("first"), F.max(turn).alias("last"))
    needed = nodes.select("conv_id", F.col("call_id").alias("need"), F.col("last").alias("before"))
    jump = F.struct("before", "need") >= F.struct("first", "call_id")
    edges = calls.select(*KEY, F.explode("needs").alias("need")).distinct().join(nodes, KEY)
    edges = materialize(edges.join(needed, ["conv_id", "need"]).select(*KEY, "need", jump.cast("int").alias("jump")))
    late = edges.where("jump > 0").select("conv_id").distinct()
    waiting = materialize(edges.join(late, "conv_id", "left_semi"))
    calls = nodes.join(late, "conv_id", "left_semi").select(*KEY)
    placed = materialize(calls.join(waiting, KEY, "left_anti").withColumn("level", F.lit(0)))
    while not waiting.isEmpty():
        found = follow(waiting, placed)
        if found.isEmpty():
            stuck = waiting.select(*KEY).distinct().withColumn("level", F.lit(CIRCULAR))
            return placed.unionByName(stuck).where("level > 0")
        placed = materialize(placed.unionByName(found))
        waiting = materialize(waiting.join(found, KEY, "left_anti"))
    return placed.where("level > 0")


def follow(waiting: DataFrame, placed: DataFrame) -> DataFrame:
    """Levels of all calls that lead to ``placed`` ones over single needs.

    A call's level is ``least``, or that of its one open need ``next`` plus
    ``more``. Each step replaces a need by the need's own, so chains of any length
    take as many steps as their length has binary digits.
    """
    before = placed.select("conv_id", F.col("call_id").alias("need"), "level")
    is_open = F.col("level").isNull()
    cur = (
        waiting.join(before, ["conv_id", "need"], "left")
        .groupBy(*KEY)
        .agg(
            F.coalesce(F.max(F.col("level") + F.col("jump")), F.lit(0)).alias("least"),
            F.count_if(is_open).alias("open"),
            F.max(F.when(is_open, F.col("need"))).alias("next"),
            F.coalesce(F.max(F.when(is_open, F.col("jump"))), F.lit(0)).alias("more"),
        )
        .where("open < 2")
        .drop("open")
    )
    cur = materialize(cur)
    for _ in range(cur.count().bit_length()):
        if cur.where("next is not null").isEmpty():
            break
        ahead = cur.select(
            "conv_id",
            F.col("call_id").alias("next"),
            F.col("least").alias("its_least"),
            F.col("next").alias("its_next"),
            F.col("more").alias("its_more"),
            F.lit(True).alias("known"),
        )
        # What leads to a call with several open needs has to wait for it.
        cur = materialize(
            cur.join(ahead, ["conv_id", "next"], "left")
            .where("next is null or known")
            .select(
                *KEY,
                F.greatest("least", F.col("its_least") + F.col("more")).alias("least"),
                F.col("its_next").alias("next"),
                (F.col("more") + F.coalesce("its_more", F.lit(0))).alias("more"),
            )
        )
    return cur.where("next is null").select(*KEY, F.col("least").alias("level"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, linked, ordered, checked and serialised.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON
    text), ``needs`` (ids of calls whose results it uses). ``results``:
    ``conv_id``, ``call_id``, ``content``. ``schemas``: ``name``,
    ``parameter``, ``type`` (a JSON type), ``required``. Other columns are
    ignored.

    Returns ``conv_id``, ``position`` (from 1, every call after those it
    needs, else by turn), ``call_id``, ``name``, ``problems`` and ``json``:
    an object with the keys in order and no white space. A call without an id
    or result has a null result. Several results for one id: the first by
    content. Needs that name no call are ignored; calls in a circle come last
    with that problem. Repeated calls each give a row.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", "needs")
    parameters = schemas.dropna(subset=["name", "parameter"]).groupBy("name").agg(
        F.array_sort(F.collect_set(F.struct("parameter", "type", "required"))).alias("parameters")
    )
    answers = results.groupBy(*KEY).agg(F.min("content").alias("content"))
    later = detours(calls)

    linked = (
        calls.join(answers.hint("shuffle_hash"), KEY, "left")
        .join(later, KEY, "left")
        .join(broadcast_if_small(parameters, schemas.count()), "name", "left")
    )
    given = F.try_parse_json("arguments")
    checked = linked.withColumn(
        "problems", argument_problems(F.try_variant_get(given, "$", "map<string,variant>"), F.col("parameters"))
    )
    circular = F.coalesce(F.col("level") == CIRCULAR, F.lit(False))
    checked = checked.withColumn(
        "problems", F.when(circular, F.array_append("problems", F.lit("circular needs"))).otherwise(F.col("problems"))
    )
    written = F.to_json(
        F.struct(
            F.coalesce(given, F.col("arguments").cast("variant")).alias("arguments"),
            F.col("call_id").alias("id"),
            "name",
            F.coalesce(F.try_parse_json("content"), F.col("content").cast("variant")).alias("result"),
        ),
        {"ignoreNullFields": "false"},
    )
    rows = checked.select(
        "conv_id", "turn", "call_id", "name", "problems", written.alias("json"),
        F.coalesce("level", F.lit(0)).alias("level"),
    )
    # As a struct, so that calls without a conversation are numbered too.
    rows = rows.withColumn("conversation", F.struct("conv_id"))
    ordered = number_rows(rows, ["level", "turn", "call_id"], group=["conversation"], name="position")
    return ordered.select("conv_id", "position", "call_id", "name", "problems", "json")
