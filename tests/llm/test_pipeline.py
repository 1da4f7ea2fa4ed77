"""The corpus pipeline as a whole."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from dayclock.llm.common import Workspace


def test_stages_keep_their_promises(spark, sf001):
    """Each stage returns the columns it got, and only the named ones drop documents."""
    work = Workspace(spark, "test")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = work.save(stage(spark, docs, sf001), f"stage_{number}")
        counts.append(docs.count())
        assert docs.columns == columns + (["shard", "slot"] if number == 4 else [])
    assert counts[0] >= counts[1] > counts[2] > counts[3] > 0.7 * counts[0]
    assert counts[5] == counts[4]
    shards = Counter(r["shard"] for r in docs.select("shard").collect())
    assert len(shards) == 40 and max(shards.values()) - min(shards.values()) <= 1


def test_empty_documents_pass_through(spark, sf001, tmp_path):
    for name in ("documents", "benchmark"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows.limit(0) if name == "documents" else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_take_any_further_columns(spark, sf001):
    """Columns named like those that the operators add for themselves are kept as they are."""
    names = ["gone_doc_id", "hit_doc_id", "hit_text_key", "row_key", "times", "bucket", "first_number", "order_key", "place", "size", "id"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumns({n: F.lit(n) for n in names})
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, sf001)
        assert found.columns[:len(docs.columns)] == docs.columns
        assert found.select(names).distinct().collect() == [tuple(names)]
