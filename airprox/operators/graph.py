"""Connected components and chain roots as iterated joins.

Both algorithms keep one row per node and move labels along edges with
joins and ``min`` aggregates, so no node's neighbourhood is ever collected
into one row. Labels are cut from their lineage with reliable checkpoints
in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.session import checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` with a reliable checkpoint (one job computes and writes
    it) and read it from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, group: list[str] | None = None, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the least node of its connected component.

    ``edges`` holds ``group`` columns (components never cross groups) and
    two node columns. Output: group columns, ``node``, ``component``.

    Each round takes the least label among a node and its neighbours, hooks
    the old label's node to that value too, then jumps every label to its
    label's label. Labels only decrease and always name a node of the same
    component, so the loop ends with every node labelled by its component's
    least node.
    """
    group = list(group or [])
    e = edges.select(*group, F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull()
    )
    both = e.unionByName(e.select(*group, F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    both = materialize(both)
    labels = materialize(both.groupBy(*group, "u").agg(F.least(F.min("v"), F.col("u")).alias("label")))

    while True:
        # Least label seen among the neighbours.
        seen = both.join(labels.withColumnRenamed("u", "v").withColumnRenamed("label", "nl"), [*group, "v"]).groupBy(
            *group, "u"
        ).agg(F.min("nl").alias("nl"))
        step = labels.join(seen, [*group, "u"], "left").select(
            *group, "u", "label", F.least("label", F.coalesce("nl", "label")).alias("new")
        )
        # Hook: the node named by an old label also takes the new value.
        hooked = step.groupBy(*group, F.col("label").alias("u")).agg(F.min("new").alias("hook"))
        merged = step.join(hooked, [*group, "u"], "left").select(
            *group, "u", "label", F.least("new", F.coalesce("hook", "new")).alias("new")
        )
        # Shortcut: jump to the label's label, twice.
        jumped = merged
        for _ in range(2):
            parent = jumped.select(*group, F.col("u").alias("new"), F.col("new").alias("jump"))
            jumped = jumped.join(parent, [*group, "new"], "left").select(
                *group, "u", "label", F.least("new", F.coalesce("jump", "new")).alias("new")
            )
        jumped = materialize(jumped)
        if jumped.where(F.col("new") != F.col("label")).limit(1).count() == 0:
            return jumped.select(*group, F.col("u").alias("node"), F.col("new").alias("component"))
        labels = jumped.select(*group, "u", F.col("new").alias("label"))


def chain_roots(nodes: DataFrame, keys: list[str], node: str, parent: str) -> DataFrame:
    """Follow ``parent`` links to the root of each chain by pointer jumping.

    ``nodes`` has one row per (keys, node) with ``parent`` naming another
    node of the same keys, or itself at a root. Each round replaces a
    pointer by its target's pointer, so a chain of length L resolves in
    about log2(L) rounds. Output: keys, node, ``root``.
    """
    cur = nodes.select(*keys, F.col(node).alias("n"), F.col(parent).alias("p"))
    cur = materialize(cur)
    while True:
        nxt = cur.join(
            cur.select(*keys, F.col("n").alias("p"), F.col("p").alias("pp")), [*keys, "p"], "left"
        ).select(*keys, "n", "p", F.coalesce("pp", "p").alias("pp"))
        nxt = materialize(nxt)
        if nxt.where(F.col("pp") != F.col("p")).limit(1).count() == 0:
            return nxt.select(*keys, F.col("n").alias(node), F.col("pp").alias("root"))
        cur = nxt.select(*keys, "n", F.col("pp").alias("p"))
