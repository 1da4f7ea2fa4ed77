"""Turn raw documents into a training corpus, one written table per stage.

Each stage takes what the one before it kept and returns the same columns; the last one
adds the shard and the slot of every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayclock.llm import language, mixing, near_duplicates, phrases, sharding
from dayclock.llm.common import Workspace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in which a language is found."""
    return language.keep_identified(spark, docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(spark, docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without passages of the benchmark."""
    return phrases.drop_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the mix over sources asks for."""
    return mixing.take_mix(spark, docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into 40 shards of equal row counts; adds shard and slot."""
    return sharding.shard_corpus(spark, docs)


STAGES = [
    ("language ID", identify_languages),
    ("MinHash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("mixing sources", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before it wrote."""
    work = Workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"stage_{number}")
    return docs
