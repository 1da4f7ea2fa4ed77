"""Groups of near-duplicate texts: MinHash bands and sequential Bayesian verification.

Texts are sets of word shingles. Documents with equal sets form a class at once; one of
each class goes on. Classes whose signatures agree in a whole band meet. There their
signatures are compared batch by batch, and a pair is given up as soon as the posterior
probability that it is similar enough falls below a chosen miss probability. Survivors
are verified on their full sets. Tasks return each member with the smallest one it is
joined with, not all pairs, so a large group of copies stays as small as its members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType
from xxhash import xxh3_64_intdigest

from dayclock.llm.common import Workspace, free_name, sized
from dayclock.llm.components import components

SHINGLE_WORDS = 5
HASHES = 120
#: How often two sets that are just similar enough may share no band.
BAND_MISS = 1e-4
MOST_BAND_ROWS = 8
BATCH = 24
MISS = 1e-5
#: Members of a group that one task compares with each other or with as many others.
CHUNK = 256

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 1 << 63, HASHES, np.uint64)
_PLACES = _RANDOM.integers(0, 1 << 63, max(SHINGLE_WORDS, MOST_BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words, A-Z in lower case. A text of
    fewer words is one run, a null or blank text none."""
    words = [] if text is None else text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(h))
    runs = len(h) - width + 1
    return np.unique(mixed(sum(h[i:i + runs] * _PLACES[i] for i in range(width)) + np.uint64(width)))


def signature(found: np.ndarray) -> np.ndarray:
    """MinHash values, cut to 16 bits."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), 2048):
        values = found[None, i:i + 2048] * _FACTORS[:, None] + _TERMS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return (least >> np.uint64(16)).astype(np.uint16)


@F.pandas_udf(StructType().add("n_shingles", LongType()).add("set_a", LongType()).add("set_b", LongType())
              .add("signature", BinaryType()))
def sketch(texts: pd.Series) -> pd.DataFrame:
    """Size, 128-bit fingerprint and signature of a text's shingle set."""
    rows = []
    for text in texts:
        found = shingles(text)
        marks = (np.bitwise_xor.reduce(found), mixed(found).sum(dtype=np.uint64)) if len(found) else (0, 0)
        rows.append((len(found), *(np.uint64(m).astype(np.int64) for m in marks), signature(found).tobytes()))
    return pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "signature"])


@F.pandas_udf(BinaryType())
def shingle_set(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: shingles(t).tobytes(), na_action=None)


def band_rows(percent: int) -> int:
    """Hashes in a band: as many as still let sets of a similarity of ``percent`` meet,
    but for one pair in 1 / ``BAND_MISS``. More rows bring fewer chance meetings."""
    for rows in range(MOST_BAND_ROWS, 0, -1):
        if (1 - (percent / 100)**rows)**(HASHES // rows) <= BAND_MISS:
            return rows
    raise ValueError(f"{HASHES} hashes are too few for a similarity of {percent}%")


def least_matches(hashes: int, percent: int) -> int:
    """Fewest equal hashes among ``hashes`` with which the similarity may still reach
    ``percent``: below it the posterior (flat prior) is less than ``MISS``."""
    t, below = percent / 100, 0.0
    for m in range(hashes + 1):
        below += comb(hashes + 1, m) * t**m * (1 - t)**(hashes + 1 - m)
        if below >= MISS:
            return m
    return hashes


def checks(percent: int) -> list[tuple[int, int]]:
    """After how many hashes a pair is checked, and how many must be equal by then."""
    return [(end, least_matches(end, percent)) for end in range(BATCH, HASHES + 1, BATCH)]


def likely_pairs(signatures: np.ndarray, bounds: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (i < j) that no check in ``bounds`` gives up, with their equal hashes, best first."""
    n = len(signatures)
    found = []
    for i in range(n - 1):
        j, equal, start = np.arange(i + 1, n), np.zeros(n - i - 1, np.int64), 0
        for end, least in bounds:
            equal = equal + (signatures[j, start:end] == signatures[i, start:end]).sum(axis=1)
            stay = equal >= least
            j, equal, start = j[stay], equal[stay], end
            if not len(j):
                break
        found.append((np.full(len(j), i), j, equal))
    i, j, equal = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
    order = np.argsort(-equal, kind="stable")
    return i[order], j[order], equal[order]


def joined(ids: Sequence[int], i: np.ndarray, j: np.ndarray, linked: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Each id with the smallest id that it is joined with, itself left out.

    Pairs of positions (i, j) are tried in order; those already joined are passed over.
    """
    root = list(range(len(ids)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in zip(i.tolist(), j.tolist()):
        if (x := top(a)) != (y := top(b)) and linked(a, b):
            root[max(x, y, key=ids.__getitem__)] = min(x, y, key=ids.__getitem__)
    return [(ids[a], ids[top(a)]) for a in range(len(ids)) if top(a) != a]


def _links(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Joined members of each group of members (id, signature, shingles or null)."""
    bounds = checks(percent)
    for batch in batches:
        edges = []
        for members in batch["members"]:
            ids = [m["id"] for m in members]
            i, j, _ = likely_pairs(np.stack([np.frombuffer(m["signature"], np.uint16) for m in members]), bounds)
            sets = [None if m["shingles"] is None else np.frombuffer(m["shingles"], np.uint64) for m in members]

            def linked(a: int, b: int) -> bool:
                if sets[a] is None:
                    return True
                both = len(sets[a]) + len(sets[b])
                if 100 * min(len(sets[a]), len(sets[b])) < percent * max(len(sets[a]), len(sets[b])):
                    return False
                common = both - len(np.union1d(sets[a], sets[b]))
                return 100 * common >= percent * (both - common)

            edges += joined(ids, i, j, linked)
        yield pd.DataFrame(edges, columns=["a", "b"], dtype="int64")


def links_within(groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among the members of each group that connect all that are linked.

    ``groups`` has group_key, group_size, id, signature and shingles. Large groups are
    cut into chunks, and each pair of chunks is compared in a task of its own.
    """
    chunks = F.ceil(F.col("group_size") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("id"), chunks).cast("int")
    met = F.transform(F.sequence(F.lit(0), chunks - 1),
                      lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
    return (groups.withColumn("chunks", F.explode(met)).groupBy("group_key", "chunks")
            .agg(F.collect_list(F.struct("id", "signature", "shingles")).alias("members"))
            .where("size(members) > 1").select("members")
            .mapInPandas(lambda batches: _links(batches, percent), "a long, b long"))


def _bands(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    n_bands = HASHES // rows
    for batch in batches:
        if len(batch):
            values = np.stack([np.frombuffer(s, np.uint16) for s in batch["signature"]]).astype(np.uint64)
            keys = mixed((values[:, :n_bands * rows].reshape(-1, n_bands, rows) * _PLACES[:rows]).sum(axis=2, dtype=np.uint64)
                         + np.arange(n_bands, dtype=np.uint64))
            yield pd.DataFrame({"band": keys.ravel().astype(np.int64), "id": np.repeat(batch["id"].to_numpy(), n_bands)})


def near_duplicate_groups(work: Workspace, docs: DataFrame, percent: int) -> DataFrame:
    """Group of every document (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two texts are linked if they share at least ``percent`` of all their shingles.
    component_id is the smallest doc_id reachable over links, kept says that it is the
    document's own. Null and blank texts link with nothing, nor do rows without doc_id,
    which are kept. Rows that share a doc_id are one document: they stay or go together.
    """
    sketches = work.save(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")
    classes = work.save(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature")),
        "classes")
    rows = band_rows(percent)
    bands = work.save(classes.select("id", "signature").mapInPandas(
        lambda batches: _bands(batches, rows), "band long, id long"), "bands")
    # Bands that hold the same members say the same; one of them is enough.
    shared = (bands.groupBy("band").agg(F.count("*").alias("group_size"), F.sum(F.xxhash64("id").cast("decimal(38,0)"))
                                        .alias("members")).where("group_size > 1")
              .groupBy("group_size", "members").agg(F.min("band").alias("band")).select("band", "group_size"))
    met = bands.join(sized(work.save(shared, "shared")), "band").withColumnRenamed("band", "group_key")
    signatures = classes.select("id", "signature")
    likely = components(work, links_within(
        met.join(signatures, "id").withColumn("shingles", F.lit(None).cast("binary")), percent), "likely")
    likely = work.save(likely, "likely")
    sets = work.save(docs.select("doc_id", "text").join(
        sized(likely.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), shingle_set("text").alias("shingles")), "sets")
    sizes = likely.groupBy("component").agg(F.count("*").alias("group_size"))
    exact = work.save(components(work, links_within(
        likely.join(sizes, "component").withColumnRenamed("component", "group_key")
        .join(signatures, "id").join(sets, "id"), percent), "exact"), "exact")
    grouped = work.save(
        classes.join(exact, "id", "left").where("copies > 1 or component is not null")
        .select("set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component")), "grouped")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.drop("signature").join(grouped, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of five words and a
    similarity of at least 0.85: doc_id, n_shingles, component_id, kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(Workspace(spark, "document_groups"), docs, percent=85)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id.
    Texts that share at least ``percent`` of their shingles are near-duplicates."""
    work = Workspace(spark, "drop_near_duplicates")
    gone_id = free_name(docs, "gone_doc_id")
    gone = near_duplicate_groups(work, docs, percent).where("not kept").select(F.col("doc_id").alias(gone_id)).distinct()
    return docs.join(sized(work.save(gone, "gone")), F.col("doc_id") == F.col(gone_id), "left_anti")
