"""Byte-level BPE: texts to token ids and back, in parallel also within long texts.

A long text is cut into overlapping chunks, which are split into pre-tokens side by side. A
chunk may begin inside a pre-token, but its split soon falls in with that of the chunk before.
At the first place in the overlap where both agree the text can be cut, and the pieces are
encoded on their own. Ids are those of the whole text encoded at once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayclock.llm.common import Workspace, free_name

#: How the ranks' byte pairs expect a text to be split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
#: Characters from one chunk to the next, and those that a chunk shares with the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 11
#: A split that ends this near the end of a chunk may depend on what follows.
UNSURE = 8


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=pairs, special_tokens={})


@lru_cache(maxsize=4)
def _tokens(ranks: bytes) -> pa.Array:
    """Bytes of every token by id."""
    pairs = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    return pa.array([pairs.get(i) for i in range(max(pairs) + 1)], pa.binary())


def split_points(text: str, pattern: str) -> list[int]:
    """Ends of pre-tokens at which a text can be cut.

    They follow a solid character and come before white space, so neither part looks
    beyond the cut. Unicode tables of the libraries differ in new letters, not in white space.
    """
    return [m.end() for m in regex.finditer(pattern, text)
            if not text[m.end() - 1].isspace() and text[m.end():m.end() + 1].isspace()]


def _chunks(step: int, overlap: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row, text in zip(batch["row"], batch["text"]):
            for i, begin in enumerate(range(0, len(text), step)):
                yield pd.DataFrame({"row": [row], "chunk": [i], "text": [text[begin:begin + step + overlap]]})


def _points(pattern: str, step: int, overlap: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where each chunk can be cut in the part shared with the chunk before and after."""
    for batch in batches:
        rows = []
        for row, chunk, text in zip(batch["row"], batch["chunk"], batch["text"]):
            found = [0, *split_points(text, pattern)]
            rows.append((row, chunk, [chunk * step + p for p in found if p < overlap],
                         [chunk * step + p for p in found if step <= p < step + overlap - UNSURE]))
        yield pd.DataFrame(rows, columns=["row", "chunk", "head", "tail"])


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row, text, cuts in zip(batch["row"], batch["text"], batch["cuts"]):
            for i, (begin, end) in enumerate(zip(cuts, [*cuts[1:], len(text)])):
                yield pd.DataFrame({"row": [row], "piece": [i], "text": [text[begin:end]]})


class Vocabulary:
    """Byte pairs of a rank file (each line a token in base64 and its rank), sent to all
    executors once, and the pattern that splits texts for them."""

    def __init__(self, spark: SparkSession, path: str, pattern: str = PATTERN):
        with open(path, "rb") as file:  # about a megabyte, on the machine that starts the job
            self.ranks = spark.sparkContext.broadcast(file.read())
        self.pattern = pattern

    def ids(self, text: str):
        """Ids of a text column; null and empty texts have none."""
        ranks, pattern = self.ranks, self.pattern

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoding = _encoding(ranks.value, pattern)
            found = [encoding.encode_to_numpy(t.as_py() or "", disallowed_special=()) for t in texts]
            ends = np.cumsum([0, *map(len, found)])
            flat = np.concatenate([np.empty(0, np.uint32), *found]).view(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

        return encode(text)

    def decoded(self, ids: str):
        """A struct for a column of ids: ``packed`` has them as little-endian 32-bit numbers,
        as token files do, and ``bytes`` the raw bytes of the tokens, one after the other."""
        ranks = self.ranks

        @F.arrow_udf("packed binary, bytes binary")
        def decode(lists: pa.Array) -> pa.Array:
            ids = lists.flatten()
            joined = _tokens(ranks.value).take(ids)
            ends = np.cumsum([0, *(len(i) for i in lists)], dtype=np.int64)
            places = np.frombuffer(joined.buffers()[1], np.int32)[:len(joined) + 1] if len(joined) else np.zeros(1, np.int32)
            column = lambda at, data: pa.Array.from_buffers(
                pa.binary(), len(lists), [None, pa.py_buffer(at.astype(np.int32).tobytes()), data])
            return pa.StructArray.from_arrays(
                [column(ends * 4, pa.py_buffer(ids.to_numpy().astype("<u4").tobytes())), column(places[ends], joined.buffers()[2])],
                ["packed", "bytes"])

        return decode(ids)


def encode(work: Workspace, docs: DataFrame, vocabulary: Vocabulary, step: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with a column ``ids``: the token ids of ``text``. Texts of more than ``step``
    characters are encoded in chunks, of which neighbours share ``overlap``.

    Null and empty texts get no ids, repeated rows each get theirs. A text whose chunks
    share no place to cut, such as a run of letters longer than the overlap, is encoded whole.
    """
    fits = F.coalesce(F.length("text") <= step, F.lit(True))
    short = docs.where(fits).withColumn("ids", vocabulary.ids("text"))
    row = free_name(docs, "row")
    long = work.save(docs.where(~fits).withColumn(row, F.monotonically_increasing_id()), "long_texts")
    texts = long.select(F.col(row).alias("row"), "text")
    pattern = vocabulary.pattern
    points = (texts.mapInPandas(partial(_chunks, step, overlap), "row long, chunk int, text string").repartition("row", "chunk")
              .mapInPandas(partial(_points, pattern, step, overlap), "row long, chunk int, head array<long>, tail array<long>"))
    before = F.lag("tail").over(Window.partitionBy("row").orderBy("chunk"))
    cut = F.when(F.col("chunk") == 0, F.lit(0)).otherwise(F.array_min(F.array_intersect("head", before)))
    cuts = points.select("row", cut.alias("cut")).groupBy("row").agg(
        F.sort_array(F.collect_list("cut")).alias("cuts"), F.count("*").alias("n")).select(
        "row", F.when(F.size("cuts") == F.col("n"), F.col("cuts")).otherwise(F.array(F.lit(0).cast("long"))).alias("cuts"))
    pieces = texts.join(cuts, "row").mapInPandas(_pieces, "row long, piece int, text string").repartition("row", "piece")
    ids = pieces.select("row", F.struct("piece", vocabulary.ids("text").alias("ids")).alias("part")).groupBy("row").agg(
        F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias("ids"))
    return short.unionByName(long.join(ids.withColumnRenamed("row", row), row).drop(row))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded
    from them: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``tokenizer_dir`` holds the rank file; by default the environment's TOKENIZER_DIR.
    """
    vocabulary = Vocabulary(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode(Workspace(spark, "document_tokens"), docs, vocabulary)
    # The ids are used once only, so texts are encoded once and in the worker that decodes them.
    found = encoded.select("doc_id", vocabulary.decoded("ids").alias("found"))
    return found.select("doc_id", (F.length("found.packed") / 4).cast("long").alias("n_tokens"),
                        F.sha2("found.packed", 256).alias("ids_sha256"), F.sha2("found.bytes", 256).alias("decoded_sha256"))
