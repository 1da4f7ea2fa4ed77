"""Near-duplicate vectors by a pigeonhole join over subspaces.

Vectors of unit length with a cosine of at least c lie at a squared distance of at most
2 - 2c. After a rotation the coordinates are dealt into blocks, and each block gets a
part of that squared distance in proportion to its spread. Two close vectors must be
within budget in at least one block (pigeonholes), so each block is range-joined on its
own, and what any block finds is verified on the whole vectors.

A block is joined by cells of its widest coordinates. Where no coordinate is wide against
the budget, as with evenly spread random vectors, cells can't separate anything. Then all
vectors meet, cut into chunks, and only the block distance prunes. As every pair meets
there, the other blocks are joined in the same place, and each vector moves once. Each
block then costs a comparison of all pairs, so there are only two, which also prune better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclock.llm.common import Workspace, sized
from dayclock.llm.components import components
from dayclock.llm.near_duplicates import joined

BLOCKS = 4
#: Blocks where cells can't separate the vectors.
WIDE_BLOCKS = 2
#: Coordinates of a block that may carry its cells.
CELL_AXES = 3
#: Vectors from which the rotation is fitted. It decides how much is pruned, not what is found.
FIT_VECTORS = 20_000
#: Vectors of a cell that one task compares with each other or with as many others.
CHUNK = 4096
TILE = 1024
SLACK = 1e-6


@dataclass
class Subspaces:
    """A rotation into blocks, with each block's share of the squared distance."""

    blocks: list[np.ndarray]  # columns: directions of the block, widest first
    budgets: np.ndarray
    axes: list[int]  # leading directions of the block that carry cells

    def width(self, block: int) -> float:
        return 2 * float(np.sqrt(self.budgets[block]))

    def joins(self) -> list[list[int]]:
        """Blocks by the join that serves them: one each, or one for all if any has no cells."""
        every = list(range(len(self.blocks)))
        return [[block] for block in every] if all(self.axes) else [every]


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # else squares of huge values overflow
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def fit_subspaces(sample: np.ndarray, least_cosine: float) -> Subspaces:
    """Principal directions of ``sample``, dealt in turn so that all blocks spread alike."""
    spread, directions = np.linalg.eigh(np.cov(sample.T) + 1e-12 * np.eye(sample.shape[1]))
    order = np.argsort(-spread)
    for blocks in (BLOCKS, WIDE_BLOCKS):
        dealt = [order[b::blocks] for b in range(min(blocks, len(order)))]
        share = np.array([spread[d].sum() for d in dealt])
        budgets = (2 - 2 * least_cosine + SLACK) * share / share.sum()
        axes = [int((np.sqrt(spread[d[:CELL_AXES]]) > 2 * np.sqrt(t)).sum()) for d, t in zip(dealt, budgets)]
        if all(axes):
            break
    return Subspaces([directions[:, d] for d in dealt], budgets, axes)


def cells(unit_vectors: np.ndarray, spaces: Subspaces, blocks: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Cells of one join: (rows, cell ids, home). A vector is at home in its own cell and
    a guest in later cells that its budget reaches, so two vectors meet in one of them."""
    block = min(blocks, key=spaces.axes.__getitem__)
    axes, width = spaces.axes[block], spaces.width(block)
    if not axes:
        yield np.arange(len(unit_vectors)), np.zeros(len(unit_vectors), np.int64), True
        return
    at = unit_vectors @ spaces.blocks[block][:, :axes] / width
    home = np.floor(at).astype(np.int64)
    place = (1 << 20) ** np.arange(axes)[::-1]
    for step in product((-1, 0, 1), repeat=axes):
        if step < (0,) * axes:
            continue
        gap = np.where(np.array(step) > 0, home + 1 - at, np.where(np.array(step) < 0, at - home, 0))
        near = np.flatnonzero((gap**2).sum(axis=1) <= 0.25 + SLACK)
        yield near, (home[near] + step) @ place, not any(step)


def close_pairs(x: np.ndarray, y: np.ndarray, budget: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows within a squared distance of about ``budget``, in tiles."""
    x, y = x.astype(np.float32), y.astype(np.float32)
    xx, yy = (x**2).sum(axis=1) / 2, (y**2).sum(axis=1) / 2
    for i in range(0, len(x), TILE):
        for j in range(0, len(y), TILE):
            near = x[i:i + TILE] @ y[j:j + TILE].T
            near -= yy[None, j:j + TILE]
            found = near >= (xx[i:i + TILE] - budget / 2 - 1e-5)[:, None]
            # Few pairs are found, and numpy searches a flat array many times faster than a matrix.
            a, b = np.divmod(np.flatnonzero(found), found.shape[1])
            yield a + i, b + j


def vector_links(work: Workspace, vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Links and group of every vector (vec_id, embedding): vec_id, n_links (other
    vectors at a cosine of at least ``least_cosine``), component_id (smallest vec_id
    reachable over links), kept (component_id is the vector's own).

    Equal vectors form a class that is compared once. Vectors that are null, empty, zero
    or hold null or non-finite values link with nothing, as do vectors of different
    lengths with each other. Rows without vec_id link with nothing and are kept.
    """
    values = F.col("embedding")
    fine = F.coalesce((F.size(values) > 0) & ~F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
                      & F.exists(values, lambda v: v != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = work.save(vectors.select("vec_id", F.when(fine, values.cast("array<double>")).alias("embedding")).select(
        "vec_id", "embedding", F.xxhash64(F.lit(1), "embedding").alias("key_a"),
        F.xxhash64(F.lit(2), "embedding").alias("key_b")), "rows")
    classes = work.save(rows.where("embedding is not null").groupBy("key_a", "key_b").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "classes")
    links = classes.select("id", F.lit(None).cast("long").alias("other"), F.lit(0).cast("long").alias("links")).limit(0)
    for size in [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]:
        alike = classes.where(F.size("embedding") == size)
        links = links.unionByName(_links_of_length(work, alike, size, least_cosine))
    links = work.save(links, "links")
    groups = components(work, links.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")),
                        "groups")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = work.save(
        classes.select("id", "key_a", "key_b", "copies").join(counts, "id", "left").join(groups, "id", "left")
        .where("copies > 1 or links > 0").select(
            "key_a", "key_b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component")), "known")
    own = F.coalesce("component", "vec_id")
    return (rows.select("vec_id", "key_a", "key_b", F.col("embedding").isNotNull().alias("fine"))
            .join(known.withColumn("fine", F.lit(True)), ["key_a", "key_b", "fine"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    own.alias("component_id"), own.eqNullSafe(F.col("vec_id")).alias("kept")))


def _links_of_length(work: Workspace, classes: DataFrame, size: int, least_cosine: float) -> DataFrame:
    """Links among classes of vectors of one length. Rows (id, null, links) count the
    vectors linked with a class, rows (id, other, 0) are links that connect all linked."""
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, FIT_VECTORS / max(1, classes.count()))
    sample = np.array([r[0] for r in classes.where(chance).select("embedding").limit(2 * FIT_VECTORS).collect()])
    spaces = fit_subspaces(unit(np.vstack([sample.reshape(-1, size), np.eye(size)])), least_cosine)
    joins = spaces.joins()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["embedding"])
                packed = np.array([v.tobytes() for v in vectors], object)
                for number, blocks in enumerate(joins):
                    for at, cell, home in cells(unit(vectors), spaces, blocks):
                        yield pd.DataFrame({"join_no": number, "cell": cell, "home": home, "id": batch["id"].to_numpy()[at],
                                            "copies": batch["copies"].to_numpy()[at], "vector": packed[at]})

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        vectors = unit(np.frombuffer(b"".join(group["vector"]), np.float64).reshape(len(group), size))
        home, chunk = group["home"].to_numpy(), group["own"].to_numpy()
        first, second = (np.flatnonzero(chunk == c) for c in (chunk.min(), chunk.max()))
        alone = group["chunk_a"].iloc[0] == group["chunk_b"].iloc[0]
        pairs = [(np.empty(0, int), np.empty(0, int))]
        for block in joins[group["join_no"].iloc[0]] if alone or chunk.min() != chunk.max() else []:
            inside = vectors @ spaces.blocks[block]
            for i, j in close_pairs(inside[first], inside[second], spaces.budgets[block]):
                i, j = first[i], second[j]
                stay = (home[i] | home[j]) & ((i < j) | (not alone))
                i, j = i[stay], j[stay]
                stay = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= least_cosine
                i, j = i[stay], j[stay]
                # Found in several blocks, a link counts in the first that has it within budget.
                gaps = vectors[i] - vectors[j]
                within = np.stack([((gaps @ b)**2).sum(axis=1) <= t for b, t in zip(spaces.blocks, spaces.budgets)])
                stay = within.argmax(axis=0) == block
                pairs.append((i[stay], j[stay]))
        i, j = (np.concatenate(x) for x in zip(*pairs))
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        some = np.flatnonzero(links)
        tree = joined(ids.tolist(), i, j, lambda a, b: True)
        return pd.concat([
            pd.DataFrame({"id": ids[some], "other": None, "links": links[some].astype("int64")}),
            pd.DataFrame({"id": [a for a, _ in tree], "other": [b for _, b in tree], "links": 0})],
        ).astype({"id": "int64", "other": "Int64", "links": "int64"})

    placed = work.save(classes.select("id", "copies", "embedding").mapInPandas(
        place, "join_no int, cell long, home boolean, id long, copies long, vector binary"), f"placed_{size}")
    sizes = placed.groupBy("join_no", "cell").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("home"), 1)).alias("homes")).where("homes > 0 and n > 1")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    met = (placed.join(sized(work.save(sizes, f"sizes_{size}")), ["join_no", "cell"])
           .withColumn("own", F.pmod(F.xxhash64("id"), chunks).cast("int"))
           .withColumn("with", F.explode(F.sequence(F.lit(0), chunks - 1)))
           .select("join_no", "cell", "home", "id", "copies", "vector", "own",
                   F.least("own", "with").alias("chunk_a"), F.greatest("own", "with").alias("chunk_b")))
    return met.groupBy("join_no", "cell", "chunk_a", "chunk_b").applyInPandas(meet, "id long, other long, links long")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector at a cosine of at least 0.9."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_links(Workspace(spark, "embedding_groups"), vectors)
