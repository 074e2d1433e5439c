"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.storing import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of a link.

    ``links`` has the long columns ``a`` and ``b``.  Each round, every node
    joins the neighbour that a hash ranks lowest, and the links are rewritten
    between the joined nodes until none is left.  The hash changes by round, so
    also long chains shrink by a constant share; a node with very many links is
    only ever aggregated, never gathered.
    """
    links = store(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels, turn = None, 0
    while labels is None or not links.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("to"))
        ends = links.select(F.col("a").alias("node"), F.least(rank("a"), rank("b")).alias("low")).union(
            links.select(F.col("b").alias("node"), F.least(rank("a"), rank("b")).alias("low")))
        moves = store(ends.groupBy("node").agg(F.min("low")["to"].alias("to")), "moves")
        if labels is None:
            labels = moves
        else:
            next_ = moves.select(F.col("node").alias("to"), F.col("to").alias("next"))
            labels = store(labels.join(next_, "to", "left").select("node", F.coalesce("next", "to").alias("to")), "labels")
        moved = links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("c")), "a").join(
            moves.select(F.col("node").alias("b"), F.col("to").alias("d")), "b")
        links = store(moved.where("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "links")
        turn += 1
    lowest = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(lowest, "to").select("node", "component")
