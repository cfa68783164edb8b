"""Exact top-k search by inner product with two cover trees.

Queries and candidates are dealt into blocks of bounded size, and every pair
of blocks is one task. Within it both blocks are indexed by cover trees: a
node holds all its points within a radius of its centre. The centres and
radii of two nodes bound every inner product between them, so a pair of nodes
is skipped if that bound is below the worst k-th score among the queries of
the first. The answers of a query's tasks are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airprox.llm.texts import quoted, ship_package
from airprox.operators.graph import materialize

#: Rows of a block at most, and blocks of candidates at least, so that a
#: small table is searched by many tasks too.
QUERY_BLOCK, CANDIDATE_BLOCK, LEAST_BLOCKS = 4096, 16384, 16
#: Points that need no further division, and children of a node at most.
LEAF, CHILDREN = 256, 32
#: Queries whose products with a leaf are held at once.
SLICE = 512
#: The largest long, and the score of a place that no candidate has taken.
LARGEST, NONE = np.iinfo(np.int64).max, np.iinfo(np.int64).min


@dataclass
class Node:
    """Points ``rows`` within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray) -> Node:
    """A tree whose children cover their parent's points with half its radius.

    Points that would need more than ``CHILDREN`` such balls have no
    structure worth following and stay together in a leaf.
    """

    def distances(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))

    def grow(rows: np.ndarray, centre: np.ndarray) -> Node:
        far = distances(rows, centre)
        node = Node(centre, float(far.max(initial=0.0)), rows)
        if len(rows) <= LEAF or node.radius == 0:
            return node
        parts, left = [], rows
        while len(left):
            if len(parts) == CHILDREN:
                return node
            # Each next centre is a point that the balls so far leave out.
            head = centre if not parts else points[left[0]]
            near = distances(left, head) <= node.radius / 2
            parts.append((left[near], head))
            left = left[~near]
        node.children = [grow(part, head) for part, head in parts if len(part)]
        return node

    return grow(np.arange(len(points)), points.mean(axis=0) if len(points) else np.zeros(0))


def whole_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact as far as a long holds them.

    Doubles hold every whole number up to 2**53 and are fast; larger products
    are summed as longs. What no long can hold becomes the largest long or its
    negative.
    """
    a, b = left.astype(float), right.astype(float)
    products = a @ b.T
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2.0**53:
        return products.astype(np.int64)
    exact = left @ right.T
    # Longs wrap around, which puts them far from the rounded product.
    wrapped = np.abs(products - exact) > 2.0**62
    return np.where(wrapped, np.where(products > 0, LARGEST, -LARGEST), exact)


class BestSoFar:
    """The k best (score, id) of each query; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), NONE)
        self.ids = np.full((queries, k), LARGEST)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer ``scores`` of candidates ``ids`` (ascending) to queries ``rows``."""
        if scores.shape[1] > self.k:
            # Among equal scores the k-th place goes by id, so everything
            # above the k-th score is taken, then ties from the left.
            last = np.partition(scores, -self.k, axis=1)[:, -self.k, None]
            above, tied = scores > last, scores == last
            room = self.k - above.sum(axis=1, keepdims=True)
            chosen = above | (tied & (np.cumsum(tied, axis=1) <= room))
            at = np.nonzero(chosen)[1].reshape(len(rows), self.k)
            scores, ids = np.take_along_axis(scores, at, axis=1), ids[at]
        else:
            ids = np.broadcast_to(ids, scores.shape)
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], ids], axis=1)
        # ``~`` turns the order of longs round and cannot overflow.
        order = np.lexsort((ids, ~scores), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> BestSoFar:
    """Best ``k`` candidates of each query within one pair of blocks of
    whole-number vectors; a candidate with the query's own id takes no part."""
    order = np.argsort(ids, kind="stable")
    ids, candidates = ids[order], candidates[order]
    best = BestSoFar(len(queries), k)

    def bound(q: Node, c: Node) -> float:
        norms = np.linalg.norm(q.centre), np.linalg.norm(c.centre)
        reach = (norms[0] + q.radius) * (norms[1] + c.radius)
        limit = float(q.centre @ c.centre + reach - norms[0] * norms[1])
        return limit + 1e-9 * reach + 1e-6  # rounding must not hide a tie

    stack = [(cover_tree(queries), cover_tree(candidates))] if len(queries) and len(ids) else []
    while stack:
        q, c = stack.pop()
        if bound(q, c) < best.scores[q.rows, -1].min():
            continue
        if c.children and (not q.children or c.radius >= q.radius):
            # The most promising part is looked at first.
            stack += [(q, part) for part in sorted(c.children, key=lambda part: bound(q, part))]
        elif q.children:
            stack += [(part, c) for part in q.children]
        else:
            rows = np.sort(c.rows)
            for start in range(0, len(q.rows), SLICE):
                part = q.rows[start : start + SLICE]
                scores = whole_products(queries[part], candidates[rows])
                scores[query_ids[part][:, None] == ids[rows]] = NONE
                best.add(part, scores, ids[rows])
    return best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def top_k(
    vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20,
    scale: float = 64.0,
) -> DataFrame:
    """For each query row the ``k`` other rows with the largest inner product.

    Components are turned into ``floor(scale * x)`` first, so scores are whole
    numbers, exact whatever their size, and ties are real; they go to the smaller id. ``is_query`` is a
    condition on ``vec_id``. Columns: ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``. Fewer candidates than ``k`` give them all.

    Rows whose id or vector is null, or whose vector has a null or non-finite
    component, take no part. Rows under one id count once, with the least
    vector; shorter vectors are taken to end in zeros.
    """
    whole = F.transform(quoted(vector), lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(usable(F.col(quoted(vector))) & F.col(quoted(vec_id)).isNotNull()).select(
        F.col(quoted(vec_id)).cast("long").alias("id"), whole.alias("v"), is_query.alias("asks")
    )
    rows = materialize(rows.groupBy("id").agg(F.min("v").alias("v"), F.bool_or("asks").alias("asks")))
    n, asking, width = rows.agg(F.count("id"), F.count_if("asks"), F.max(F.size("v"))).first()
    columns = max(LEAST_BLOCKS, -(-n // CANDIDATE_BLOCK))
    lines = max(1, -(-asking // QUERY_BLOCK))

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own)
        others = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        return table.select("id", "v", block, others)

    queries = dealt(rows.where("asks"), "line", lines, "column", columns)
    candidates = dealt(rows, "column", columns, "line", lines)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [t.combine_chunks() for t in (left, right)]
        own, ids = (t.column("id").to_numpy() for t in sides)
        q, c = (
            _matrix(t.column("v").combine_chunks(), width or 0) if t.num_rows else np.zeros((0, width or 0), dtype=np.int64)
            for t in sides
        )
        best = search_block(own, q, ids, c, k)
        line, place = np.nonzero(best.scores != NONE)
        return pa.table(
            {
                "query_id": own[line],
                "vec_id": best.ids[line, place],
                "score": best.scores[line, place],
            }
        )

    ship_package(vectors.sparkSession)
    found = (
        queries.groupBy("line", "column")
        .cogroup(candidates.groupBy("line", "column"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
