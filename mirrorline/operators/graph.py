"""Parent-link forests: root and depth of every node by pointer jumping.

Each round joins every unresolved node with the current state of the node it
points at and jumps two links for one, so a chain of length d resolves in
about log2(d) rounds, each a single equi-join.  Rounds are checkpointed to cut
lineage and write only the nodes still unresolved.  A node is left unresolved for good when a round resolves nothing
new: that only happens to nodes on a cycle or whose chain leads into one, and
they get a null root and depth.

The join key is the pointed-at node; a node with many children appears on the
probe side many times but once on the build side, which adaptive execution's
skew handling can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.operators.lookup import skew_aware_join
from mirrorline.workspace import cut_lineage


def resolve_roots(nodes: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """``(node, root_id, depth)`` for every row of ``nodes`` (node ids must be unique).

    A node is a root when its parent is null or names no node.  Nodes on a cycle,
    or whose chain reaches one, get null ``root_id`` and ``depth``.
    """
    ids = nodes.select(F.col(node).alias("_pid")).distinct()
    links = nodes.select(F.col(node).alias("n"), F.col(parent).alias("p"))
    # Nodes without a parent skip the join (their null keys would all land in one task).
    links = skew_aware_join(links, ids, "p", "_pid", "left").select(
        "n", F.when(F.col("_pid").isNotNull(), F.col("p")).alias("p")
    )
    # state: n -> a (current ancestor pointer), d (links jumped), done (a is a root)
    state = cut_lineage(
        links.select(
            "n",
            F.coalesce("p", "n").alias("a"),
            F.when(F.col("p").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("d"),
            F.col("p").isNull().alias("done"),
        )
    )
    # Resolved nodes are only read from here on; each round writes the unresolved ones anew.
    resolved, open_ = state.where("done"), state.where("NOT done")
    pending = open_.count()
    while pending:
        target = resolved.unionByName(open_).select(
            F.col("n").alias("_tn"), F.col("a").alias("_ta"), F.col("d").alias("_td"), F.col("done").alias("_tdone")
        )
        stepped = cut_lineage(
            open_.join(target, F.col("a") == F.col("_tn"), "left").select(
                "n",
                F.col("_ta").alias("a"),
                (F.col("d") + F.col("_td")).alias("d"),
                F.col("_tdone").alias("done"),
            )
        )
        resolved, open_ = resolved.unionByName(stepped.where("done")), stepped.where("NOT done")
        now = open_.count()
        if now == pending:
            break
        pending = now
    state = resolved.unionByName(open_)
    return state.select(
        F.col("n").alias(node),
        F.when(F.col("done"), F.col("a")).alias("root_id"),
        F.when(F.col("done"), F.col("d")).cast("int").alias("depth"),
    )
