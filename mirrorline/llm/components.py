"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round moves every node to the smallest neighbour of its smallest neighbour and
    keeps the links between what remains apart, so their number falls fast and long
    chains take few rounds.  Minima are found before the shuffle, which keeps nodes with many links cheap.
    """
    links = materialize(links.where("a != b").distinct(), "links")
    moves: DataFrame | None = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))
        least = materialize(least, "nearest")
        step = least.select(F.col("node").alias("to"), F.col("to").alias("next"))
        move = materialize(least.join(step, "to").select("node", F.col("next").alias("to")), "moves")
        ends = [move.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in ("a", "b")]
        links = links.join(ends[0], "a").join(ends[1], "b").where("to_a != to_b")
        links = materialize(links.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        if moves is None:
            moves = move
        else:
            further = move.select(F.col("node").alias("to"), F.col("to").alias("next"))
            moves = moves.join(further, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    if moves is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return materialize(moves.select("node", F.col("to").alias("component")), "components")
