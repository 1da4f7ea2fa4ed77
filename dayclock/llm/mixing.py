"""Mix sources to target weights: whole copies of documents by pivotal rounding.

Each source gets a target number of words. Its documents would have to be taken
``target / source size`` times, which is rarely whole. The whole part is taken as it
is; the fractions are rounded *dependently*: two documents meet, one hands part of its
probability to the other, weighted by their sizes, until one of them is 0 or 1. The
source's expected number of words never changes, so its total ends within one document
of the target. Documents first meet inside small random groups; what is left of each
group (one document at most) meets again one level higher, until one per source remains.
Very large documents are rounded before the others meet, which then make up for them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayclock.llm.common import Workspace, free_name

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that meet in one group of the reduction tree.
GROUP_ROWS = 2000
#: A document is large if it has this share of the words of all smaller ones in its group.
LARGE = 0.005


def word_count(text: str):
    """Number of words (runs without ASCII white space); 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(work: Workspace, sizes: DataFrame, weights: Sequence[float],
                   max_repeats: float) -> DataFrame:
    """Words that each source shall give: one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn. Together they
    give as many words as all documents hold. No source gives more than
    ``max_repeats`` times its size; what it can't give is shared again by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (place % len(weights) + 1).cast("int"))
    sources = work.save(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("weight", weight), "sources")
    most = F.col("source_size") * float(max_repeats)
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level, full = 0.0, -1
    while True:  # the level only rises, and with it the set of sources at their limit
        at_limit = most <= F.col("weight") * level
        now, given, left = sources.agg(
            F.count(F.when(at_limit, 1)), F.coalesce(F.sum(F.when(at_limit, most)), F.lit(0.0)),
            F.sum(F.when(~at_limit, F.col("weight")))).first()
        if now == full or not left:
            break
        level, full = (total - given) / left, now
    return sources.withColumn("target", F.least(most, F.col("weight") * level))


def _round_large(share: np.ndarray, size: np.ndarray, chance: np.ndarray, least: int) -> None:
    """Round the documents that are large beside all smaller ones, the largest first, and
    spread the words that each gains or loses evenly over the shares of those after it.

    Met in pairs, such a document could stay fractional to the end and miss the target by
    its size. It is left for the pairs where a share would leave the range from ``least`` to
    1. Shares below 0 take from whole copies.
    """
    after = np.cumsum(size[::-1])[::-1] - size
    lowest, highest = np.minimum.accumulate(share[::-1])[::-1], np.maximum.accumulate(share[::-1])[::-1]
    moved = 0.0
    for i in range(len(share) - 1):
        if size[i] < LARGE * after[i]:
            break
        share[i] += moved
        up, down = (1 - share[i]) * size[i] / after[i], share[i] * size[i] / after[i]
        if up < lowest[i + 1] + moved - least and down < 1 - highest[i + 1] - moved:
            taken = chance[i] < share[i]
            share[i], moved = float(taken), moved - up if taken else moved + down
    else:
        i = len(share) - 1
    share[i:] += moved


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the fractions of one group; at most one row stays fractional, and none
    where the group is all that its source has left. Large documents meet first, so
    that what stays fractional is mostly small."""
    rows = rows.sort_values(["size", "draw"], ascending=[False, True]).reset_index(drop=True)
    share, size = rows["share"].to_numpy(copy=True), rows["size"].to_numpy(float)
    chance = np.random.default_rng(abs(int(rows["draw"].iloc[0]))).random(len(rows))
    _round_large(share, size, chance, -int(rows["copies"].min()))
    rows["copies"] += np.floor(share).astype("int64")
    share -= np.floor(share)
    open_rows = np.flatnonzero((share > 0) & (share < 1))
    held = open_rows[0] if len(open_rows) else 0
    for i in open_rows[1:]:
        p, q, ratio = share[held], share[i], size[i] / size[held]
        up, down = min(1 - p, q * ratio), min(p, (1 - q) * ratio)
        if chance[i] * (up + down) < down:
            p, q = p + up, q - up / ratio
        else:
            p, q = p - down, q + down / ratio
        share[held], share[i] = (round(x) if min(x, 1 - x) < 1e-9 else x for x in (p, q))
        if share[held] in (0, 1):
            held = i
    if rows["groups"].iloc[0] == 1:
        share[held] = float(chance[0] < share[held])
    done = (share == 0) | (share == 1)
    rows["copies"] += np.where(done, share, 0).astype("int64")
    rows["share"] = np.where(done, 0.0, share)
    return rows


def mix_documents(work: Workspace, docs: DataFrame, weights: Sequence[float] = (1, 2, 3),
                  max_repeats: float = 3, keep: Sequence[str] = ()) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` needs doc_id, text and source; further columns are ignored unless named in
    ``keep``. Returns one row per input row: doc_id, source, size (words), source_size,
    target, copies (0 to ``max_repeats``, rounded up), and the columns of ``keep``.

    Null and blank texts have size 0 and count as part of their source. A null source is
    a source of its own. Repeated rows are rounded one by one. An empty table gives an
    empty result. The same rows give the same mix, however they are stored.
    """
    sizes = work.save(docs.select("doc_id", "source", word_count("text").alias("size"), *keep), "sizes")
    targets = source_targets(work, sizes, weights, max_repeats).select(
        F.col("source").alias("of_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(rate + 1e-9)
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
            .withColumn("copies", whole)
            .withColumn("share", F.when(F.col("size") > 0, F.greatest(rate - whole, F.lit(0.0)))
                        .otherwise(F.lit(0.0))))
    columns = rows.columns
    rows = work.save(rows, "level_0")
    settled = rows.where("share = 0")
    level = 0
    while True:
        open_rows = rows.where("share > 0")
        waiting = open_rows.groupBy("source").agg(
            F.ceil(F.count("*") / GROUP_ROWS).alias("groups")).withColumnRenamed("source", "of_source")
        if waiting.isEmpty():
            return settled
        level += 1
        draw = F.xxhash64("doc_id", "size", F.lit(level))
        met = (open_rows.join(waiting, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
               .withColumn("draw", draw)
               .withColumn("group_no", F.pmod(F.xxhash64("draw"), F.col("groups"))))
        rows = work.save(met.groupBy("source", "group_no").applyInPandas(_meet, met.schema)
                         .select(columns), f"level_{level}")
        settled = settled.unionByName(rows.where("share = 0"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix over all sources takes from each document.

    Sources weigh 1, 2, 3 in turn and give at most 3 times their size. One row per
    document: doc_id, size, source_size, target (of its source), taken, copies, source.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mix = mix_documents(Workspace(spark, "document_mix"), docs)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def take_mix(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (1, 2, 3),
             max_repeats: float = 3) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, same columns."""
    work = Workspace(spark, "take_mix")
    row_key = free_name(docs, "row_key")
    keyed = work.save(docs.withColumn(row_key, F.monotonically_increasing_id()), "keyed")
    mix = mix_documents(work, keyed, weights, max_repeats, keep=[row_key])
    times = free_name(docs, "times")
    taken = mix.where("copies > 0").select(row_key, F.expr("sequence(1, copies)").alias(times))
    return (keyed.join(taken, row_key).withColumn(times, F.explode(times))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
