"""Near-duplicate documents by b-bit MinHash.

Every text becomes the set of its distinct word shingles. Sets are compared
in steps, each on far fewer documents than the one before:

1. Texts with equal sets form one class, and only its smallest id goes on.
2. MinHash values, five to a band, put similar sets into common buckets. A
   bucket proposes its most central member to all others, so a
   bucket of any size makes one proposal per member, never all pairs.
3. Of each minimum only the low bits are kept, packed into machine words.
   Counting equal bits, corrected for chance agreement, estimates the
   similarity of a proposed pair and drops the hopeless ones.
4. The full sets confirm what is left, and confirmed links are joined into
   components. In buckets that still hold several, all members of different
   components are compared by their full sets, so that no link within a
   bucket is missed, however large it is.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airprox.llm.texts import annotate, quoted, ship_package, unused, views
from airprox.llm.words import constants, hash_spans, hash_windows, mix, spans
from airprox.operators.graph import chain_roots, materialize
from airprox.operators.joins import broadcast_if_small

BANDS, ROWS = 25, 5
SLOTS = 128  # minima per signature; the bands use the first 125
BITS = 4  # low bits kept of each minimum
_MULTIPLIERS = (constants(SLOTS, 3) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_BAND_KEYS = constants(BANDS, 4)
PART = 256  # members of a bucket that are compared with as many others at once


def shingle_set(text: np.ndarray | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z read as a-z.

    A text with fewer words has one shingle, all of it; one without words
    has none.
    """
    if text is None or not len(text):
        return np.empty(0, dtype=np.uint64)
    words = hash_spans(text, *spans(text), fold_case=True)
    return np.unique(hash_windows(words, min(size, len(words)))) if len(words) else words


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a non-empty set."""
    low = np.full(SLOTS, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):  # blocks that stay in the cache
        np.minimum(low, np.multiply.outer(_MULTIPLIERS, short[at : at + 1024]).min(axis=1), out=low)
    return low


def _sign(size: int):
    shifts = np.arange(BITS, dtype=np.uint32)[:, None]

    def one(text: np.ndarray | None) -> tuple:
        shingles = shingle_set(text, size)
        if not len(shingles):
            return 0, None, None, None
        low = mix(minima(shingles).astype(np.uint64))
        bands = low[: BANDS * ROWS].reshape(BANDS, ROWS) @ constants(ROWS, 5)
        planes = np.packbits((low >> shifts.astype(np.uint64) & np.uint64(1)).astype(bool), axis=1)
        both = np.array([shingles.sum(), mix(shingles).sum()], dtype=np.uint64)
        return (
            len(shingles),
            both.tobytes(),
            planes.reshape(-1).view(np.int64),
            mix(bands + _BAND_KEYS).view(np.int64),
        )

    return one


def sign(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """``id``, set size ``n``, a 128-bit ``digest`` of the set, the packed
    low bits ``packed`` and one bucket key per band for every row."""

    def make():
        one = _sign(size)
        return lambda texts: [one(t) for t in texts]

    fields = "n long, digest binary, packed array<long>, bands array<long>"
    signed = annotate(docs, text, [doc_id], unused(docs, "signed"), fields, make)
    return signed.toDF("id", "s").select("id", "s.*")


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two packed signatures: the share of slots with equal
    bits, corrected for those that agree by chance."""
    words = SLOTS // 64
    differs = [
        reduce(lambda x, y: x.bitwiseOR(y), [a[p * words + w].bitwiseXOR(b[p * words + w]) for p in range(BITS)])
        for w in range(words)
    ]
    equal = 1 - sum((F.bit_count(d) for d in differs), F.lit(0)) / SLOTS
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def least_estimate(percent: int, deviations: float = 5.0) -> float:
    """What a pair at the threshold still reaches in all but one of millions
    of cases."""
    chance = 2.0**-BITS
    equal = chance + (1 - chance) * percent / 100
    return percent / 100 - deviations * math.sqrt(equal * (1 - equal) / SLOTS) / (1 - chance)


def weighted(buckets: DataFrame) -> DataFrame:
    """Shared buckets only, with the ``weight`` of each id: the members of all
    its buckets. The text that others were copied from has the largest."""
    sizes = buckets.groupBy("key").count().where("count > 1")
    shared = materialize(buckets.join(sizes, "key"))
    weights = shared.groupBy("id").agg(F.sum("count").alias("weight"))
    return materialize(shared.select("id", "key", "count").join(weights, "id"))


def proposals(buckets: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of each bucket's leader, the member of the largest
    weight, with every other member."""
    leader = F.min(F.struct((-F.col("weight")).alias("order"), "id")).alias("leader")
    chosen = buckets.groupBy("key").agg(leader).select(F.col("key").alias("own"), F.col("leader.id").alias("first"))
    found = buckets.join(chosen, (F.col("key") == F.col("own")) & (F.col("id") != F.col("first")))
    return found.select(F.least("id", "first").alias("a"), F.greatest("id", "first").alias("b")).distinct()


def plausible(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs whose set sizes and packed signatures allow a link, with the
    estimate ``e``."""
    side = lambda c: signed.select(F.col("id").alias(c), F.col("n").alias(f"n{c}"), F.col("packed").alias(f"p{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return (
        both.where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
        .withColumn("e", estimate(F.col("pa"), F.col("pb")))
        .where(F.col("e") >= least_estimate(percent))
        .select("a", "b", "e")
    )


def chosen_texts(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """One ``text`` for each of the ``ids``."""
    return texts.join(broadcast_if_small(ids), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))


def confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough.

    Only texts that occur in a pair are moved; ``texts`` has ``id`` and
    ``text``, and ``pairs`` should be stored, since it is read twice.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = chosen_texts(ids, texts)
    named = lambda c: wanted.select(F.col("id").alias(c), F.col("text").alias(f"t{c}"))
    both = pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "ta", "tb")

    def check(batches):
        for batch in batches:
            linked = []
            for x, y in zip(views(batch.column(2)), views(batch.column(3))):
                x, y = shingle_set(x, size), shingle_set(y, size)
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            found = pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"])
            yield found.filter(pa.array(linked, pa.bool_()))

    ship_package(texts.sparkSession)
    return materialize(both.mapInArrow(check, pairs.schema))


def components(links: DataFrame) -> DataFrame:
    """The least id of its component for every linked ``node`` but that one.

    Each node points to its least neighbour below it, and following the
    pointers leads to a root. Links between different roots are treated in
    the same way until there are none; near copies mostly hang on one text,
    so a round or two will do.
    """
    labels = None
    while True:
        up = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent"))
        found = chain_roots(up, [], "node", "parent").withColumnRenamed("root", "component")
        if labels is not None:
            moved = found.select(F.col("node").alias("component"), F.col("component").alias("lower"))
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("lower", "component").alias("component"))
            found = labels.unionByName(found)
        labels = materialize(found)
        side = lambda c: labels.select(F.col("node").alias(c), F.col("component").alias(f"c{c}"))
        ends = links.join(side("a"), "a", "left").join(side("b"), "b", "left")
        ends = ends.select(F.coalesce("ca", "a").alias("x"), F.coalesce("cb", "b").alias("y")).where("x != y")
        links = materialize(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        if links.isEmpty():
            return labels


def roots(links: DataFrame) -> DataFrame:
    """For each linked ``id`` an id of its component that is mostly, but not
    always, the same for all of them: two steps towards smaller ids."""
    up = links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("parent"))
    higher = up.select(F.col("id").alias("parent"), F.col("parent").alias("higher"))
    two = up.join(higher, "parent", "left").select("id", F.coalesce("higher", "parent").alias("component"))
    return materialize(two)


def apart(pairs: DataFrame, up: DataFrame) -> DataFrame:
    """The pairs whose ends ``roots`` does not show to be in one component."""
    side = lambda c: up.select(F.col("id").alias(c), F.col("component").alias(f"c{c}"))
    both = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
    return both.where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b")


def undecided(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets of three or more that still hold several components;
    in a bucket of two the only pair has been looked at."""
    found = buckets.where("count > 2").select("id", "key", "count")
    found = found.join(labels.withColumnRenamed("node", "id"), "id", "left")
    found = found.withColumn("component", F.coalesce("component", "id"))
    several = found.groupBy("key").agg((F.min("component") < F.max("component")).alias("several")).where("several")
    return found.join(several.select("key"), "key", "left_semi")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    keep = shared[value]
    value, owner = (np.cumsum(shared) - 1)[value[keep]], owner[keep]
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    common = np.zeros((len(sets), len(sets)))
    width = 4096  # columns at a time, so that memory stays small
    for start in range(0, int(shared.sum()), width):
        now = slice(*np.searchsorted(value, (start, start + width)))
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[now], value[now] - start] = 1
        common += has @ has.T
    return common


def joining(sets: list[np.ndarray], component: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Of all links between sets of different components as many as it takes
    to join these components."""
    sizes, common = np.array([len(s) for s in sets]), common_counts(sets)
    a, b = np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1))
    component, found = component.copy(), []
    while True:
        apart = component[a] != component[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return found
        found.append((int(a[0]), int(b[0])))
        component[component == component[b[0]]] = component[a[0]]


def remaining(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join the components of each bucket wherever
    any two of its members are similar enough.

    A large bucket is cut into parts, and each two parts meet in a task of
    their own.
    """
    parts = F.ceil(F.col("count") / PART)
    part = F.pmod(F.xxhash64("id"), parts)
    others = F.when(parts == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), parts - 1), part)
    )
    spread = members.select("id", "key", "component", part.alias("part"), F.explode(others).alias("other"))
    spread = spread.select("id", "component", "key", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))
    texts = chosen_texts(members.select("id").distinct(), texts)
    kind = members.schema["id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").combine_chunks()
        component = table.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
        pairs = []
        if component.any():
            sets = [shingle_set(t, size) for t in views(table.column("text").combine_chunks())]
            pairs = joining(sets, component, percent)
        a, b = (ids.take(pa.array([p[side] for p in pairs], pa.int64())) for side in (0, 1))
        return pa.table({"a": a, "b": b})

    ship_package(texts.sparkSession)
    found = spread.join(texts, "id").groupBy("key", "x", "y").applyInArrow(compare, f"a {kind}, b {kind}")
    return materialize(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 85
) -> DataFrame:
    """Set size ``n`` and ``component`` of every row, with its ``id``.

    Two texts are linked if their sets of distinct ``size``-word shingles
    share at least ``percent`` of their union. ``component`` is the smallest
    id that can be reached over links, the row's own included. Null and empty
    texts, and texts of white space only, have no shingles and stay alone, as
    do rows without an id. Repeated rows each give a row. If one id has
    several texts, the others are linked through equal sets only.
    """
    signed = materialize(sign(docs, doc_id, text, size))
    known = signed.where("n > 0 and id is not null")
    classes = materialize(known.groupBy("digest").agg(F.min("id").alias("first")))
    firsts = known.join(classes, "digest").where("id = first").groupBy("id")
    firsts = materialize(firsts.agg(F.min(F.struct("digest", "n", "packed", "bands")).alias("s")).select("id", "s.*"))
    texts = docs.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).alias("text"))

    buckets = weighted(firsts.select("id", F.explode("bands").alias("key")))
    pairs = materialize(plausible(proposals(buckets), firsts, percent))
    # The best proposal for each id joins most copies. Others are only checked
    # where the links found so far do not bring the ends together.
    best = F.max(F.struct("e", "a", "b")).alias("best")
    ends = pairs.select("*", F.explode(F.array("a", "b")).alias("id"))
    tried = materialize(ends.groupBy("id").agg(best).select("best.a", "best.b").distinct())
    links = confirm(tried, texts, size, percent)
    rest = materialize(apart(pairs.select("a", "b").join(tried, ["a", "b"], "left_anti"), roots(links)))
    links = links.unionByName(confirm(rest, texts, size, percent))

    # Members that no leader is linked to may still be linked to each other.
    labels = components(links)
    found = remaining(materialize(undecided(buckets, labels)), texts, size, percent)
    if not found.isEmpty():
        labels = components(links.unionByName(found))

    groups = classes.join(labels, F.col("first") == F.col("node"), "left")
    groups = groups.select("digest", F.coalesce("component", "first").alias("component"))
    linked = known.select("id", "n", "digest").join(groups, "digest").select("id", "n", "component")
    alone = signed.where("n = 0 or id is null").select("id", "n", F.col("id").alias("component"))
    return linked.unionByName(alone)


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows whose id is the smallest of its component, unchanged.

    Repeated rows of such an id are reduced to one. Rows without an id and
    texts without words all stay.
    """
    found = materialize(near_duplicates(docs, doc_id, text, **options))
    lost = found.where("id != component").select(F.col("id").alias(doc_id)).distinct()
    kept = docs.join(broadcast_if_small(lost), doc_id, "left_anti")
    several = found.where("id = component").groupBy(F.col("id").alias(doc_id)).count().where("count > 1").drop("count")
    if several.isEmpty():
        return kept
    several = broadcast_if_small(several)
    row = F.struct(*(F.col(quoted(c)) for c in docs.columns))
    first = kept.join(several, doc_id, "left_semi").groupBy(doc_id).agg(F.min_by(row, F.xxhash64(text)).alias("row"))
    return kept.join(several, doc_id, "left_anti").unionByName(first.select("row.*"))
