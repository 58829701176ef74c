"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a`` and ``b``, of one type) with the smallest node they reach.

    Returns ``node`` and ``component`` for every node with a link to another.
    Repeated links, links in both directions and links of a node to itself are
    allowed; a null end is not a node.  In each pass every node moves to its
    smallest neighbour and the links move along, which keeps components whole
    and leaves fewer nodes each time.  The passes are written to the shared
    checkpoint folder, so a lost executor does not undo them.
    """
    links = written(links.select("a", "b").where("a <> b").distinct(), "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        move = written(nearest.select("node", F.least("node", "to").alias("to")), "moves")
        moves.append(move)
        moved = (
            links.join(move.select(F.col("node").alias("a"), F.col("to").alias("new_a")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("to").alias("new_b")), "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct()
        )
        links = written(moved, "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = moves.pop().withColumnRenamed("to", "component")
    while moves:
        later = labels.select(F.col("node").alias("to"), F.col("component").alias("later"))
        labels = moves.pop().join(later, "to", "left").select("node", F.coalesce("later", "to").alias("component"))
    return labels
