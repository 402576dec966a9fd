"""A Merkle manifest of a dataset: one digest for all rows, a proof for each.

The rows of a source are the leaves of a tree in which every three consecutive
nodes hash to one above; the tops of all sources are the leaves of a last tree.
A row belongs to the dataset if its digest, hashed with the other nodes on its
way up (its proof), gives the root.

Trees are cut into superblocks of 3**8 leaves. Going up, each is reduced to its
top node, until one node per tree remains. Going down, each superblock receives
the nodes outside it that its rows need, and one task finishes its inner nodes,
the proofs and the check of every row.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.tables import keep

FAN = 3
BLOCK_LEVELS = 8
BLOCK = FAN**BLOCK_LEVELS

NODES = "source string, id string, tree long, first long, size long, pos long, digest string, received string"
PROVEN = f"{NODES}, proof array<string>, subroot string, root string, folded string"


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 over values, each written as its length in bytes, a colon and its
    text, or as ``-`` if null, so that different rows never read alike."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    written = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.sha2(F.concat(*written), 256)


def merkle_manifest(rows: DataFrame, source_column: str = "source", id_column: str = "doc_id") -> DataFrame:
    """Prove every row and check the copies that were received.

    ``rows`` holds a source, an id, ``leaf`` (the digest of the row when the
    manifest is made) and ``received`` (that of the copy to check, null if it is
    missing). Leaves are ordered by id, equal ids by digest; a null source is a
    source of its own and comes first, null ids come first in theirs. Repeated
    rows are leaves of their own. An empty table gives an empty one.

    Returns the source and the id, leaf, subroot (the source's top node), root,
    proof, folded_root (the root that follows from ``received``) and verified.
    ``proof`` has two texts per level from the leaf up: the digests left of the
    row's node in its group of three and those right of it.
    """
    types = {c: rows.schema[c].dataType for c in (source_column, id_column)}
    leaves = keep(rows.select(F.col(source_column).alias("source"), F.col(id_column).alias("id"), "leaf", "received"), "leaves")
    leaves = ranked(leaves, "source", "id", "leaf", "received")
    sources = leaves.groupBy("source").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    sources = keep(ranked(sources, "first").withColumnRenamed("rank", "tree"), "sources")
    placed = leaves.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    texts = [F.col(c).cast("string").alias(c) for c in ("source", "id")]
    nodes = placed.select(
        *texts, "tree", "first", "size", (F.col("rank") - F.col("first")).alias("pos"), F.col("leaf").alias("digest"), "received"
    )
    levels, tops = climb(keep(nodes, "nodes"))

    # The last tree: one leaf per source, in the order of the sources.
    number = sources.count()
    above = tops.select(
        "source", "id", F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("first"),
        F.lit(number).cast("long").alias("size"), F.col("tree").alias("pos"), "digest", F.col("digest").alias("received"),
    )
    top_levels, root = climb(keep(above, "subroots"))
    outer = root.select("tree", "first", "level", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    proven = descend(top_levels, outer).select(F.col("pos").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    rows = descend(levels, tops.select("tree", "first", "level").join(proven, "tree"))
    return rows.select(
        F.col("source").cast(types[source_column]).alias(source_column),
        F.col("id").cast(types[id_column]).alias(id_column),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof",
        F.col("folded").alias("folded_root"),
        F.coalesce(F.col("folded") == F.col("root"), F.lit(False)).alias("verified"),
    )


def ranked(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with their place in the order of ``keys`` (``rank``, from 0).
    The driver sees one count per partition."""
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    placed = keep(placed, "ranked")
    part = F.shiftrightunsigned("_at", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").toPandas()
    starts = sizes.assign(start=sizes["n"].cumsum() - sizes["n"])[["part", "start"]]
    starts = rows.sparkSession.createDataFrame(list(starts.itertuples(index=False, name=None)), "_part long, _start long")
    within = F.col("_at").bitwiseAND((1 << 33) - 1)
    placed = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return placed.withColumn("rank", F.col("_start") + within).drop("_at", "_part", "_start")


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce the trees in ``nodes``, one round of superblocks after another.

    Returns the nodes that entered each round, and the top node of every tree
    with the round (``level``) that found it.
    """
    levels, tops = [], []
    while not levels or not nodes.isEmpty():
        reduced = nodes.groupBy(superblock(len(levels), F.expr(f"pos div {BLOCK}"))).applyInPandas(_block_tops, NODES)
        reduced = keep(reduced.withColumn("level", F.lit(len(levels))), "block-tops")
        levels.append(nodes)
        tops.append(reduced.where("size = 1"))
        nodes = reduced.where("size > 1").drop("level")
    found = tops[0]
    for more in tops[1:]:
        found = found.union(more)
    return levels, keep(found, "tops")


def descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Prove the nodes of the first level, given what lies above every tree:
    ``proof``, ``subroot`` and ``root`` by tree, with its ``level``."""
    proven = None
    for level in reversed(range(len(levels))):
        outer = above.where(F.col("level") == level).withColumn("block", F.lit(0).cast("long")).drop("level")
        if proven is not None:
            # What was proven last are the top nodes of the blocks of this level.
            outer = outer.unionByName(proven.select("tree", "first", F.col("pos").alias("block"), "proof", "subroot", "root"))
        inner = levels[level].groupBy(superblock(level, F.expr(f"pos div {BLOCK}")))
        proven = inner.cogroup(outer.groupBy(superblock(level, F.col("block")))).applyInPandas(_prove_blocks, PROVEN)
        proven = keep(proven, "proven")
    return proven


def superblock(level: int, block: Column) -> Column:
    """The group that finishes a block. Blocks of small trees that lie together
    in the order of all rows share one, so no group exceeds two full blocks."""
    start = F.expr(f"first div {BLOCK**level}") + block * BLOCK
    return F.floor(start / BLOCK).alias("superblock")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def inner_nodes(leaves: list[str], tree_size: int) -> list[list[str]]:
    """The levels of one block from its leaves to its top node. A block of a
    larger tree always has all its levels, however few leaves it holds."""
    levels = [leaves]
    while len(levels) <= BLOCK_LEVELS if tree_size > BLOCK else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def _blocks(nodes: pd.DataFrame):
    """The blocks of a superblock, each in the order of its leaves."""
    nodes = nodes.sort_values(["tree", "pos"], ignore_index=True)
    keys = nodes["tree"].to_numpy(), nodes["pos"].to_numpy() // BLOCK
    new = np.flatnonzero((np.diff(keys[0]) != 0) | (np.diff(keys[1]) != 0)) + 1
    for begin, end in zip([0, *new], [*new, len(nodes)], strict=True):
        if end > begin:
            yield int(keys[0][begin]), int(keys[1][begin]), nodes.iloc[begin:end]


def _block_tops(nodes: pd.DataFrame) -> pd.DataFrame:
    tops = []
    for tree, block, leaves in _blocks(nodes):
        first = leaves.iloc[0]
        top = inner_nodes(leaves["digest"].tolist(), first["size"])[-1][0]
        tops.append((first["source"], None, tree, first["first"], -(-first["size"] // BLOCK), block, top, top))
    return pd.DataFrame(tops, columns=nodes.columns)


def _prove_blocks(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Finish the inner nodes of each block, join them with the outer ones to
    whole proofs, and fold every received digest up to a root."""
    above = {(row.tree, row.block): row for row in outer.itertuples()}
    out = []
    for tree, block, leaves in _blocks(nodes):
        path = above[tree, block]
        levels = inner_nodes(leaves["digest"].tolist(), leaves["size"].iloc[0])
        proofs, folded = [], []
        for at, node in enumerate(leaves["received"]):
            proof = []
            for level in levels[:-1]:
                group = at - at % FAN
                proof += ("".join(level[group:at]), "".join(level[at + 1 : group + FAN]))
                at //= FAN
            proof.extend(path.proof)
            proofs.append(proof)
            folded.append(None if node is None else fold(node, proof))
        out.append(leaves.assign(proof=proofs, subroot=path.subroot, root=path.root, folded=folded))
    return pd.concat(out) if out else pd.DataFrame(columns=[*nodes.columns, "proof", "subroot", "root", "folded"])


def fold(node: str, proof: list[str]) -> str:
    """The root that follows from a leaf's digest and its proof."""
    for before, after in zip(proof[::2], proof[1::2], strict=True):
        node = digest(before + node + after)
    return node
