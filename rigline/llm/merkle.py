"""Merkle manifest of a dataset: a digest for each row, and proofs that rows belong to the dataset.

The rows of each group form a tree of their own: neighbours are hashed in
pairs (the last one of an odd number alone) until one node, the subroot, is
left.  The subroots form the upper tree, whose last node is the root.  All
digests are lowercase hexadecimal SHA-256 of the joined texts of their parts.

To prove rows, those of a block are taken together.  Most nodes that their
proofs need can be computed from the block's own leaves or are shared by
several proofs, so a block first works out which nodes are really missing,
fetches each of them once, derives all others, and then writes out the proof
of each row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigline.llm.shared import stored

# Levels of a tree that one task hashes at once, and so the bits of a leaf's place inside its block.
LEVELS = 8
# Names of trees: that of a null group, of the others (which follow the mark), and of the upper tree.
NULL_TREE, NAMED_TREE, UPPER_TREE = "", "=", "^"
NODES = "tree string, level int, place long, width long, digest string"


@dataclass
class Manifest:
    """``leaves``: key columns, tree, place, leaf.  ``nodes``: all nodes with their level's width.  ``trees``: sizes and subroots."""

    leaves: DataFrame
    nodes: DataFrame
    trees: DataFrame


def field(column: Column) -> Column:
    """A value as part of a row's digest: its UTF-8 length, a colon and the value, or a hyphen for null."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: Column) -> Column:
    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def parent(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` by ``order`` from 0 and add the tree's ``width``, whatever the size of a tree."""
    columns = rows.columns
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The high bits of this number are the partition, the low ones the row in it.
    ranged = stored(ranged.withColumn("number", F.monotonically_increasing_id()), "merkle-leaves").withColumn("part", F.shiftright("number", 33))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
    parts = ranged.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    parts = parts.select(
        "tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("width"),
    )
    return ranged.join(parts, ["tree", "part"]).select(*columns, (F.col("number") + F.col("shift")).alias("place"), "width")


def _hash_block(nodes: pd.DataFrame) -> pd.DataFrame:
    """Up to ``LEVELS`` levels above the neighbouring nodes of one block, as far as their tree reaches."""
    nodes = nodes.sort_values("place")
    tree, level, width, place = nodes.tree[0], int(nodes.level[0]), int(nodes.width[0]), int(nodes.place.min())
    digests, out = nodes.digest.tolist(), []
    for _ in range(LEVELS):
        if width == 1:
            break
        digests = [parent(digests[i : i + 2]) for i in range(0, len(digests), 2)]
        level, width, place = level + 1, (width + 1) // 2, place // 2
        out += [(tree, level, place + i, width, d) for i, d in enumerate(digests)]
    return pd.DataFrame(out, columns=["tree", "level", "place", "width", "digest"])


def _grown(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, place, width, leaf), a few levels of all trees at a time."""
    top = leaves.select("tree", F.lit(0).alias("level"), "place", "width", F.col("leaf").alias("digest"))
    nodes, level = top, 0
    while not (open_nodes := top.filter(f"level = {level} and width > 1")).isEmpty():
        block = F.shiftright("place", LEVELS).alias("block")
        top = stored(open_nodes.groupBy("tree", block).applyInPandas(_hash_block, NODES), "merkle-nodes")
        nodes, level = nodes.union(top), level + LEVELS
    return nodes


def build_manifest(rows: DataFrame, group: str, order: str) -> Manifest:
    """Manifest of ``rows`` (group, order, leaf and any others), whose trees are the values of ``group``.

    Leaves ascend by ``order``, nulls first and ties by their digest; repeated
    rows are leaves of their own.  Groups ascend by their UTF-8 bytes, null first.
    An empty table has no nodes.
    """
    name = F.col(group).cast("string")
    rows = rows.withColumn("tree", F.when(name.isNull(), NULL_TREE).otherwise(F.concat(F.lit(NAMED_TREE), name)))
    leaves = stored(_placed(rows, [order, "leaf"]), "merkle-places")
    lower = _grown(leaves)
    subroots = lower.filter("width = 1").select(F.col("tree").alias("of_tree"), F.lit(UPPER_TREE).alias("tree"), F.col("digest").alias("leaf"))
    upper = stored(_placed(subroots, ["of_tree"]), "merkle-subroots")
    root = _grown(upper)
    sizes = leaves.select("tree", F.col("width").alias("size")).distinct()
    trees = upper.select(
        F.col("of_tree").alias("tree"), F.col("leaf").alias("subroot"), F.col("place").alias("tree_place"), F.col("width").alias("trees")
    )
    found = root.filter("width = 1").first()
    trees = trees.join(sizes, "tree").withColumn("root", F.lit(found.digest if found else None).cast("string"))
    return Manifest(leaves, lower.union(root), stored(trees, "merkle-trees"))


def _levels(places: list[int], width: int) -> Iterator[tuple[int, list[int], int]]:
    """Level, ascending places of the nodes above ``places``, and width of each level that has siblings to hash."""
    level = 0
    while width > 1:
        yield level, places, width
        places = sorted({p >> 1 for p in places})
        level, width = level + 1, (width + 1) // 2


def _missing(claims: pd.DataFrame) -> pd.DataFrame:
    """The nodes that the proofs of a block need and that can't be computed from its own leaves."""
    first = claims.iloc[0]
    out = []
    for tree, places, width in ((first.tree, sorted(set(claims.place)), first.width), (UPPER_TREE, [first.tree_place], first.trees)):
        for level, known, size in _levels(places, width):
            held = set(known)
            out += [(first.tree, first.block, tree, level, p ^ 1) for p in known if p ^ 1 not in held and p ^ 1 < size]
    return pd.DataFrame(out, columns=["for_tree", "for_block", "tree", "level", "place"])


def _proofs(claims: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """Proof of every claim of a block and the root that its claimed digest leads to."""
    first = claims.iloc[0]
    nodes = dict(zip(zip(fetched.tree, fetched.level, fetched.place, strict=True), fetched.digest, strict=True))
    # What the block shares is computed once: all nodes above its leaves, up to the subroot.
    nodes |= {(first.tree, 0, p): d for p, d in zip(claims.place, claims.leaf, strict=True)}
    for level, known, size in _levels(sorted(set(claims.place)), first.width):
        for place in {p >> 1 for p in known}:
            children = [nodes[first.tree, level, p] for p in (2 * place, 2 * place + 1) if p < size]
            nodes[first.tree, level + 1, place] = parent(children)
    proofs, roots = [], []
    for place, digest in zip(claims.place, claims.claimed, strict=True):
        proof = []
        for tree, at, width in ((first.tree, place, first.width), (UPPER_TREE, first.tree_place, first.trees)):
            for level, (own,), size in _levels([at], width):
                run = [digest]
                if own ^ 1 < size:
                    proof.append(nodes[tree, level, own ^ 1])
                    run.insert(1 - own % 2, proof[-1])
                digest = parent(run)
        proofs.append(proof)
        roots.append(digest)
    return claims[["tree", "place"]].assign(proof=proofs, folded_root=roots)


def prove(manifest: Manifest, claims: DataFrame) -> DataFrame:
    """Proofs of ``claims``: any rows of the manifest's leaves, with the digest ``claimed`` for each.

    Adds the subroot and root, ``proof`` (the siblings on the way from leaf to
    root, as they stood when the manifest was made) and ``folded_root``, which
    equals ``root`` only if the claimed digest is that of the leaf.
    """
    trees = manifest.trees.select("tree", "tree_place", "trees", "subroot", "root")
    claims = claims.join(trees, "tree").withColumn("block", F.shiftright("place", LEVELS))
    places = claims.select("tree", "block", "place", "width", "tree_place", "trees")
    missing = places.groupBy("tree", "block").applyInPandas(_missing, "for_tree string, for_block long, tree string, level int, place long")
    fetched = missing.join(manifest.nodes, ["tree", "level", "place"]).drop("width")
    leaves = claims.select("tree", "block", "place", "width", "tree_place", "trees", "leaf", "claimed")
    found = (
        leaves.groupBy("tree", "block")
        .cogroup(fetched.groupBy("for_tree", "for_block"))
        .applyInPandas(_proofs, "tree string, place long, proof array<string>, folded_root string")
    )
    return claims.drop("tree_place", "trees", "block").join(found, ["tree", "place"])
