"""A Merkle tree over a data set: one digest for all rows, and what a changed row does to it.

The tree is persistent: its nodes are written once and never change. A changed row makes a
new version, which copies only the row's ancestors and shares every other node. Up to 2,187
neighbouring nodes form an aligned block that one task folds to its root; the blocks' roots
are the leaves of the next, much smaller table, and so on up to the root of everything.

Rows belong to trees of their own (one for each source), whose roots, in order, are the
leaves of the top tree. On every level three neighbours become one node; the last ones may
be two or one. A level with one node ends its tree.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayclock.llm.common import Workspace, place_in_order, sized

FAN = 3
#: Levels that one task folds at once: blocks of 2,187 nodes.
BLOCK_LEVELS = 7
#: Stands in a proof where the digest of the node below goes.
OWN = "*"
NODE = "tree string, place long, size long, digest string"


def field_digest(*fields: Column) -> Column:
    """Digest of a row's fields: each counts with its length, so that no two rows with
    different fields give the same text. Null differs from an empty text."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def tree_of(source: Column) -> Column:
    """Name of a source's tree; the tree of null comes before all others."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def levels(digests: list[str], size: int, height: int) -> list[list[str]]:
    """All levels of a block, from its nodes up to its root. ``size`` is the number of nodes
    that the whole tree has on the lowest of them, ``height`` that of levels above a full block."""
    found = [digests]
    while len(found) <= height if size > FAN ** height else len(found[-1]) > 1:
        below = found[-1]
        found.append([sha256("".join(below[i:i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
    return found


def _root(height: int, block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    size, width = block["size"][0].as_py(), FAN ** height
    return pa.table({"tree": block["tree"].slice(0, 1), "place": [block["place"][0].as_py() // width],
                     "size": [-(-size // width)], "digest": levels(block["digest"].to_pylist(), size, height)[-1]})


def _with_proofs(height: int, block: pa.Table, above: pa.Table) -> pa.Table:
    """Nodes of a block with their proofs; ``above`` has the one of the block's root."""
    block = block.sort_by("place")
    found = levels(block["digest"].to_pylist(), block["size"][0].as_py(), height)[:-1]
    texts, rows, firsts = [], [], 0
    for level, nodes in enumerate(found):
        rows.append(firsts + np.arange(len(block)) // FAN ** level)
        firsts += len(nodes)
        for i in range(len(nodes)):
            run = i - i % FAN
            texts.append("".join(nodes[run:i]) + OWN + "".join(nodes[i + 1:run + FAN]))
    upper = above["proof"][0].as_py()
    rows += [np.full(len(block), firsts + i) for i in range(len(upper))]
    width = len(rows)
    picked = np.stack(rows, axis=1).ravel() if rows else np.empty(0, np.int64)
    proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1) * width, pa.int32()),
                                      pa.array(texts + upper, pa.string()).take(pa.array(picked)))
    root = pa.array([above["subroot"][0].as_py()] * len(block), pa.string())
    return block.drop_columns(["size", "block"]).append_column("proof", proofs).append_column("subroot", root)


@dataclass
class Manifest:
    """``root`` is the digest of everything (null without rows). ``rows`` has each leaf with
    its tree and place, the ``subroot`` of its tree and its ``proof``: on each level up to
    the root, the text that is hashed there, with ``*`` for the node on the row's own path."""

    root: str | None
    rows: DataFrame


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN ** height))


def _fold(work: Workspace, nodes: DataFrame, height: int, name: str) -> list[DataFrame]:
    """``nodes`` and the tables above it; in the last one every tree has one node."""
    tables = [nodes]
    while not tables[-1].where("size > 1").isEmpty():
        # Trees that have already ended keep their one node.
        blocks = _blocks(tables[-1].select("tree", "place", "size", "digest"), height).groupBy("tree", "block")
        tables.append(work.save(blocks.applyInArrow(lambda block: _root(height, block), NODE), f"{name}_{len(tables)}"))
    return tables


def _prove(work: Workspace, tables: list[DataFrame], proofs: DataFrame, height: int, name: str) -> DataFrame:
    """Proofs of the lowest table's nodes, from those of the highest one's."""
    for i, nodes in reversed(list(enumerate(tables[:-1]))):
        kept = [f for f in nodes.schema.fields if f.name != "size"]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", proof array<string>, subroot string"
        above = proofs.select("tree", F.col("place").alias("block"), "proof", "subroot")
        proofs = _blocks(nodes, height).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
            lambda block, upper: _with_proofs(height, block, upper), schema)
        if i:
            proofs = work.save(proofs, f"{name}_{i}")
    return proofs


def build(work: Workspace, leaves: DataFrame, order: list[str], height: int = BLOCK_LEVELS) -> Manifest:
    """The manifest of ``leaves``: tree (see ``tree_of``), digest, the columns ``order``
    that rank the leaves of a tree, and others, which stay. Columns named place, size,
    block, proof and subroot are the manifest's own.

    Leaves that are equal in ``order`` are ranked by their digest. Repeated rows are leaves each.
    """
    placed = place_in_order(work, leaves, ["tree", *order, "digest"], "place", "leaves")
    trees = sized(work.save(placed.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size")), "trees"))
    placed = placed.join(trees, "tree").withColumn("place", F.col("place") - F.col("first")).drop("first")
    tables = _fold(work, placed, height, "nodes")
    roots = place_in_order(work, tables[-1].select(F.col("tree").alias("name"), "digest"), ["name"], "place", "subroots")
    top = _fold(work, roots.withColumns({"tree": F.lit(""), "size": F.lit(roots.count())}), height, "top")
    found = top[-1].first()
    whole = top[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"))
    proofs = _prove(work, top, whole, height, "top_proofs") if len(top) > 1 else roots.withColumn("proof", F.array().cast("array<string>"))
    subroots = proofs.select(F.col("name").alias("tree"), "place", "proof").join(
        roots.select("place", F.col("digest").alias("subroot")), "place").withColumn("place", F.lit(0).cast("long"))
    if len(tables) == 1:  # every tree is a single leaf
        rows = placed.drop("size").join(subroots.drop("place"), "tree")
    else:
        rows = _prove(work, tables, work.save(subroots, "subroot_proofs"), height, "proofs")
    return Manifest(found and found["digest"], rows)


def copied_nodes(leaf: Column, proof: Column) -> Column:
    """The version that a changed leaf makes: its new ancestors from the lowest one to the
    new root. All other nodes are shared with the tree as it was."""
    grow = lambda path, level: F.concat(path, F.array(F.sha2(F.replace(level, F.lit(OWN), F.element_at(path, -1)), 256)))
    return F.aggregate(proof, F.array(leaf), grow, lambda path: F.slice(path, 2, F.size(proof)))


def version_root(leaf: Column, proof: Column) -> Column:
    """The root after a leaf has become ``leaf``."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.replace(level, F.lit(OWN), node), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, level by level from left to right."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit("")), 256)
