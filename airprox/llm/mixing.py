"""Mixing sources to target weights, with DataFrame operations only.

The words of each source are laid end to end and cut into blocks of equal
length. The mix is a row of slots, one block each, dealt over shards: a
pseudorandom permutation of all slots decides which source fills which slot,
so a shard's counts are a multinomial draw whose totals meet the targets
exactly. A permutation of the source's own block numbers, another one for
each pass over the source, decides which block it gives. Of the last block that
a source gives only as many words are taken as its target still lacks, so small
sources get their share too. Numbers alone tell
which words a slot holds; documents are joined to them by block.

A busy source is laid out in about as many groups as the square root of the
number of documents, so no task sees more than a small part of it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airprox.llm.texts import quoted
from airprox.operators.graph import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Rounds of the permutation, slots written by one task row, slots in a shard.
ROUNDS, CHUNK = 10, 4096


def permuted(x: Column, n: Column, *seed: Column, inverse: bool = False) -> Column:
    """A pseudorandom permutation of 0 to ``n`` - 1, chosen by ``seed``.

    In each round a number and its mirror image about a random point change
    places or not, as a hash of the pair decides, so any ``n`` will do. The
    same rounds from last to first are the ``inverse``.
    """

    def round_(y: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(r, *seed), n) - y, n)
        return F.when(F.xxhash64(F.greatest(y, mirror), r, *seed) % 2 == 0, y).otherwise(mirror)

    rounds = F.array(*(F.lit(r) for r in (reversed(range(ROUNDS)) if inverse else range(ROUNDS))))
    return F.aggregate(rounds, x.cast("long"), round_)


def targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to one row per source with ``size`` and ``weight``.

    Targets follow the weights and add up to ``share`` of all sizes. None
    exceeds ``most`` times its source's size: what it would get beyond that
    goes to the others by weight. Filling the sources in the order in which
    they reach their limit gives the same in one pass.
    """
    order = Window.orderBy(F.col("size") / F.col("weight"), "number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = most * F.col("size")
    left = share * F.sum("size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    # What a unit of weight gets if all sources before this one are full. The
    # first source that stays under its limit sets it for all that follow;
    # later ones would only see less.
    level = left / F.sum("weight").over(after)
    levels = sizes.withColumn("level", F.when(level * F.col("weight") <= limit, level))
    level = F.max("level").over(everything)
    return levels.withColumn("target", F.least(limit, level * F.col("weight"))).drop("level")


def lay_out(sized: DataFrame, weights: tuple[float, ...]) -> tuple[DataFrame, DataFrame]:
    """Documents with their place ``at`` in their source, and the sources.

    ``sized`` has ``key``, ``hash`` (of the text), ``source`` and ``size``.
    Sources are numbered by name, null last, and weighted by ``weights`` in turn.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*(F.lit(float(w)) for w in weights))
    sources = sources.withColumn("number", number).withColumn("weight", turn[F.col("number") % len(weights)])
    sources = materialize(targets(sources))

    rows = sources.agg(F.sum("rows")).first()[0] or 0
    group = F.pmod(F.xxhash64("key", "hash"), F.lit(math.isqrt(rows) + 1))
    grouped = sized.withColumn("group", group)
    named = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    grouped = grouped.withColumn("source", named)
    within = Window.partitionBy("source", "group").orderBy("key", "hash").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("source", "group").agg(F.sum("size").alias("total"))
    starts = starts.select("source", "group", F.coalesce(F.sum("total").over(across), F.lit(0)).alias("start"))
    numbers = sources.withColumn("source", named).select(
        "source", "number", F.col("size").alias("source_size"), "target"
    )
    # Partitioned by both keys, so a busy source stays spread over the tasks.
    starts = starts.join(numbers, "source").repartition("source", "group")
    placed = grouped.withColumn("at", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, ["source", "group"]
    )
    placed = placed.withColumn("at", F.when(F.col("size") > 0, F.col("at") + F.col("start")))
    return placed.drop("group", "start", "source"), sources


def slots(sources: DataFrame, block: int) -> DataFrame:
    """One row per slot of the mix: ``slot``, source ``number``, ``block``
    number in the source, the ``pass`` over the source that gives it, and how
    many words to ``take`` from it at most."""
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Some full passes, then one that ends where the target is met. It matters
    # there whether the source's last block, short by ``gap``, has come by then.
    drawn = (
        sources.where("target > 0")
        .withColumn("words", F.greatest(F.round("target"), F.lit(1)).cast("long"))
        .withColumn("blocks", F.ceil(F.col("size") / block))
        .withColumn("gap", F.col("blocks") * block - F.col("size"))
        .withColumn("full", F.expr("words div size"))
        .withColumn("rest", F.expr("words % size"))
        .withColumn("last", permuted(F.col("blocks") - 1, F.col("blocks"), F.col("number"), F.col("full"), inverse=True))
        .withColumn("more", F.ceil(F.col("rest") / block))
        .withColumn("more", F.expr(f"if(more <= last, more, ceil((rest + gap) / {block}))"))
        .withColumn("final", F.expr(f"rest - (more - 1) * {block} + if(more - 1 > last, gap, 0)"))
        .withColumn("draws", F.expr("full * blocks + more"))
        .withColumn("first", F.coalesce(F.sum("draws").over(upto), F.lit(0)))
        .withColumn("all", F.sum("draws").over(everything))
    )
    chunks = drawn.withColumn("chunk", F.explode(F.expr(f"sequence(0, (draws - 1) div {CHUNK})")))
    # A fixed number of partitions: the few rows here become many below, which
    # the planner cannot know when it merges small partitions.
    partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(partitions, "number", "chunk")
    draw = F.expr(f"sequence(chunk * {CHUNK}, least(draws, (chunk + 1) * {CHUNK}) - 1)")
    draws = chunks.withColumn("draw", F.explode(draw)).withColumn("pass", F.expr("draw div blocks"))
    return draws.select(
        permuted(F.col("first") + F.col("draw"), F.col("all"), F.lit(-1)).alias("slot"),
        "number",
        permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.col("number"), F.col("pass")).alias("block"),
        "pass",
        F.when(F.col("draw") == F.col("draws") - 1, F.col("final")).otherwise(block).alias("take"),
    )


def mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    block: int = 64,
    shard: int = 4096,
) -> tuple[DataFrame, DataFrame]:
    """The mix and the documents it draws on.

    A document's size is its number of words. Sources, in order of their
    names with null last, get ``weights`` in turn and share one and a half
    times all words; none gives more than twice what it has. Returns

    * parts: ``shard``, ``slot``, ``pass``, source ``number``, ``at`` (the
      document), ``start`` and ``length`` of the words taken from it;
    * documents: ``key`` (the id), ``hash`` (of the text), ``size``,
      ``source_size``, ``target``, ``number`` and ``at``, one row per input
      row. Documents without words are never taken; their ``at`` is null.

    The same rows give the same mix, in whatever order they come.
    """
    size = F.coalesce(F.regexp_count(quoted(text), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(
        F.col(quoted(doc_id)).alias("key"),
        F.xxhash64(quoted(text)).alias("hash"),
        F.col(quoted(source)).cast("string").alias("source"),
        size.alias("size"),
    )
    placed, sources = lay_out(materialize(sized), weights)
    placed = materialize(placed)

    span = F.expr(f"sequence(at div {block}, (at + size - 1) div {block})")
    pieces = placed.where("size > 0").select("number", "at", "size", F.explode(span).alias("block"))
    begin = F.greatest(F.col("at"), F.col("block") * block)
    end = F.least(F.col("at") + F.col("size"), F.col("block") * block + F.col("take"))
    # For the same reason neither side may be broadcast on its estimated size.
    parts = slots(sources, block).hint("shuffle_merge").join(pieces, ["number", "block"]).where(begin < end)
    return parts.select(
        F.expr(f"slot div {shard}").alias("shard"),
        "slot",
        "pass",
        "number",
        "at",
        (begin - F.col("at")).alias("start"),
        (end - begin).alias("length"),
    ), placed


def mixed_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n_chars: str = "n_chars", block: int = 512, **options
) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    Each pass over a source gives one row per document that it takes anything
    from, with those words as its text, so a document comes up to twice and
    may be shortened at the edge of a block. ``n_chars`` is set anew where
    there is such a column. Documents without words never come.
    """
    parts, placed = mix(docs, doc_id, text, block=block, **options)
    taken = parts.groupBy("number", "at", "pass").agg(
        F.sum("length").alias("words"), F.array_sort(F.collect_list(F.struct("start", "length"))).alias("spans")
    )
    # Equal rows under one id are told apart by counting them.
    copy = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*by))
    placed = placed.where("size > 0").withColumn("copy", copy("key", "hash"))
    taken = taken.join(placed.select("number", "at", "key", "hash", "copy", "size"), ["number", "at"])

    row = F.struct(*(F.col(quoted(c)) for c in docs.columns)).alias("row")
    rows = docs.select(F.col(quoted(doc_id)).alias("id"), F.xxhash64(quoted(text)).alias("texthash"), row)
    rows = rows.withColumn("number_of_copy", copy("id", "texthash"))
    same = F.col("id").eqNullSafe(F.col("key")) & (F.col("texthash") == F.col("hash"))
    found = rows.join(taken, same & (F.col("number_of_copy") == F.col("copy")))

    whole = F.col("row")[text]
    # Every element is a word with the white space before it.
    words = F.split(whole, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", -1)
    cut = F.flatten(F.transform("spans", lambda s: F.slice(words, s["start"].cast("int") + 1, s["length"].cast("int"))))
    new = F.when(F.col("words") == F.col("size"), whole).otherwise(F.array_join(cut, ""))
    found = found.withColumn("taken", new)
    kind = {f.name: f.dataType for f in docs.schema}
    values = {text: F.col("taken"), n_chars: F.length("taken")}
    return found.select(*(values.get(c, F.col("row")[c]).cast(kind[c]).alias(c) for c in docs.columns))
