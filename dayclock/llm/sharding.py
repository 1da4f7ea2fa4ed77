"""Put documents into shards of equal row counts, linked documents together.

Balanced label propagation: a document's label is its shard. Documents that share a
link key (such as the hash of an equal text) are neighbours. In each round, joins tell
every linked document where most of its neighbours are, and it moves there as far as
the shards' quotas allow. Documents without neighbours can lie anywhere, so they fill
what the linked ones leave free, and counts end at most one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclock.llm.common import Workspace, free_name, number_rows

MAX_ROUNDS = 10


def admitted(wishes: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], float]:
    """Share of each move (from, to) that the quotas allow.

    A shard takes in what it has room for plus what leaves it in the same round.
    Cutting one flow lowers the room elsewhere, so cuts repeat until all hold.
    """
    allowed = dict(wishes)
    while True:
        cut = False
        for to in {t for _, t in allowed}:
            into = {k: n for k, n in allowed.items() if k[1] == to and n}
            free = max(0, room[to] + sum(n for (f, _), n in allowed.items() if f == to))
            if (wanted := sum(into.values())) > free:
                cut = True
                allowed |= {k: n * free // wanted for k, n in into.items()}
        if not cut:
            return {k: n / wishes[k] for k, n in allowed.items()}


def propagate(work: Workspace, linked: DataFrame, quotas: list[int]) -> DataFrame:
    """Shards of the linked rows (row_key, link, link_size) after label propagation."""
    shards = len(quotas)
    state = work.save(linked.withColumn("shard", F.pmod(F.xxhash64("row_key"), F.lit(shards)).cast("int")),
                      "round_0")
    for turn in range(1, MAX_ROUNDS + 1):
        # Where most neighbours are; a link larger than a shard gets several homes. Small
        # links break ties anew in each round, as the first choice may stay full.
        tie = F.xxhash64("link", "shard", F.when(F.first("link_size") <= min(quotas), F.lit(turn)))
        homes = (state.groupBy("link", "shard").agg(F.count("*").alias("n"), tie.alias("tie"), F.first("link_size").alias("size"))
                 .groupBy("link").agg(F.sort_array(F.collect_list(F.struct("n", "tie", "shard")), False)
                                      .alias("found"), F.first("size").alias("size"))
                 .select("link", F.expr(f"transform(slice(found, 1, cast(ceil(size / {max(1, min(quotas))})"
                                        " as int)), x -> x.shard)").alias("homes")))
        homes = work.save(homes, f"homes_{turn}")
        pick = F.pmod(F.xxhash64("row_key", F.lit(turn)), F.size("homes")).cast("int") + 1
        wished = work.save(
            state.join(homes, "link").withColumn(
                "wish", F.when(F.array_contains("homes", F.col("shard")), F.col("shard"))
                .otherwise(F.element_at("homes", pick))).drop("homes"), f"wishes_{turn}")
        flows = {(r["shard"], r["wish"]): r["count"]
                 for r in wished.groupBy("shard", "wish").count().collect()}  # shards x shards at most
        room = [q - sum(n for (f, _), n in flows.items() if f == s) for s, q in enumerate(quotas)]
        moves = {k: n for k, n in flows.items() if k[0] != k[1]}
        share = {k: x for k, x in admitted(moves, room).items() if x > 0}
        if not share:
            break
        allowed = work.spark.createDataFrame([(f, t, x) for (f, t), x in share.items()],
                                             "shard int, wish int, allowed double")
        chance = F.pmod(F.xxhash64("row_key", F.lit(-turn)), F.lit(1 << 20)) / (1 << 20)
        state = work.save(
            wished.join(F.broadcast(allowed), ["shard", "wish"], "left")
            .select("row_key", "link", "link_size",
                    F.when(chance < F.col("allowed"), F.col("wish")).otherwise(F.col("shard")).alias("shard")),
            f"round_{turn}")
        work.drop(f"round_{turn - 1}", f"wishes_{turn}", f"homes_{turn}")
    return state


def assign_shards(work: Workspace, rows: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every row: row_key, shard int, slot long.

    ``rows`` has a unique row_key and a link; rows with equal links are neighbours, a
    null link has none. Slots count from 0 in each shard without gaps. Row counts of any
    two shards differ by one at most, also where one link holds most rows.
    """
    rows = rows.select("row_key", "link")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    links = work.save(rows.where("link is not null").groupBy("link").agg(F.count("*").alias("link_size"))
                      .where("link_size > 1"), "links")
    linked = propagate(work, rows.join(links, "link").select("row_key", "link", "link_size"), quotas)
    limit = F.element_at(F.array(*[F.lit(q) for q in quotas]), F.col("shard") + 1)
    placed = work.save(number_rows(linked.select("row_key", "shard"), ["shard"], F.col("row_key"), "slot",
                                   total // shards + 1).where(F.col("slot") < limit), "placed")
    used = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    starts, gap = [], 0
    for s, quota in enumerate(quotas):
        starts.append(gap)
        gap += quota - used.get(s, 0)
    free = number_rows(rows.select("row_key").join(placed, "row_key", "left_anti"), [], F.col("row_key"),
                       "place", total)
    at = lambda values: F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col("shard") + 1)
    last = F.size(F.filter(F.array(*[F.lit(v).cast("long") for v in starts]), lambda x: x <= F.col("place")))
    filled = (free.withColumn("shard", (last - 1).cast("int"))
              .withColumn("slot", F.col("place") - at(starts) + at([used.get(s, 0) for s in range(shards)])))
    return placed.select("row_key", "shard", "slot").unionByName(filled.select("row_key", "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards whose row counts are at most one apart.

    Documents of equal text are neighbours. One row per document: doc_id, size (UTF-8
    bytes of the text plus 16), text_crc32, law (``rows``: what the shards keep equal),
    shard, slot (gapless in the shard), grown_shard (always null under this law).

    A null text has size 16, no checksum and no neighbours. Repeated rows each get a slot.
    """
    work = Workspace(spark, "document_shards")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = work.save(docs.select(
        F.monotonically_increasing_id().alias("row_key"), "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("link")), "rows")
    return rows.join(assign_shards(work, rows, shards), "row_key").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shard_corpus(spark: SparkSession, docs: DataFrame, shards: int = 40) -> DataFrame:
    """``docs`` with two more columns, shard and slot (named anew if taken)."""
    work = Workspace(spark, "shard_corpus")
    row_key = free_name(docs, "row_key")
    keyed = work.save(docs.withColumn(row_key, F.monotonically_increasing_id()), "keyed")
    rows = work.save(keyed.select(
        F.col(row_key).alias("row_key"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("link")), "rows")
    places = assign_shards(work, rows, shards).select(
        F.col("row_key").alias(row_key), F.col("shard").alias(free_name(docs, "shard")),
        F.col("slot").alias(free_name(docs, "slot")))
    return keyed.join(places, row_key).drop(row_key)
