"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to a common ``root`` of its component.

    Each round moves every node to its smallest neighbour and rewrites the
    links between the nodes that remain, so a star of any size folds in one
    round and the graph shrinks by a constant share each time. Nulls, self
    links and repeated links change nothing. Returns (node, root), one row per
    node that has a link; empty for no links.
    """
    links = keep(links.select("a", "b").where("a <> b").distinct(), "links")
    roots = None
    while roots is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = keep(
            both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")), "moves"
        )
        if roots is None:
            roots = moves
        else:
            onward = moves.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = keep(
                roots.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots"
            )
        to_a = moves.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        to_b = moves.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        moved = links.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
        links = keep(moved.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
    return roots


def add_links(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The (node, root) table of a graph that gains further ``links`` (a, b).

    The links are moved to the roots of their ends first, so the work grows with
    the links that are new and not with the groups that they join.
    """
    ends = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    known = keep(roots.join(ends, "node").select("node", "root"), "known-ends")
    for end in ("a", "b"):
        at = known.select(F.col("node").alias(end), F.col("root").alias("at"))
        links = links.join(at, end, "left").withColumn(end, F.coalesce("at", end)).drop("at")
    joined = connected_components(links)
    new = joined.join(known.select(F.col("root").alias("node")), "node", "left_anti")
    onward = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
    moved = roots.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return moved.union(new.select("node", "root"))
