"""Reading result feeds from each consumer's saved position.

One streaming reader per topic, each with its own checkpoint (its saved
position); without a checkpoint a reader starts at the beginning. Runs that
landed twice share (topic, feed_offset) and are delivered once: each batch leaves
out the offsets that were delivered before. Those are kept as runs of consecutive
offsets, a handful of rows where a feed has few gaps, so no delivered line is read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayclock.sources.tables import RESULT_LINES
from dayclock.streaming.loaders import feed_stream
from dayclock.streaming.rolling import BatchLog, StateTable
from dayclock.streaming.runs import run_until_caught_up

TOPICS = ("max", "min", "sum", "avg", "late")
DELIVERED = T.StructType([f for f in RESULT_LINES.fields if f.name != "topic"])
# Runs end at stretches of 65,536 offsets, so that lines find theirs by an equal stretch.
STRETCH_BITS = 16
RUNS = T.StructType([T.StructField(name, T.LongType()) for name in ("stretch", "lo", "hi")])


def merge_runs(runs: DataFrame) -> DataFrame:
    """Runs (stretch, lo, hi) with those that touch or overlap joined."""
    before = Window.partitionBy("stretch").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("lo") > F.max("hi").over(before) + 1, F.lit(True))
    numbered = runs.withColumn("begins", begins.cast("int")).withColumn(
        "run", F.sum("begins").over(Window.partitionBy("stretch").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("stretch", "run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("run")


class TopicReader:
    """Delivers the messages of one topic into ``out_dir/delivered/topic=<topic>``."""

    def __init__(self, spark: SparkSession, topic: str, out_dir: str):
        self.spark, self.topic, self.out = spark, topic, out_dir
        self.log = BatchLog(spark, f"{out_dir}/delivered/topic={topic}", DELIVERED)
        self.runs = StateTable(spark, f"{out_dir}/offsets/topic={topic}", RUNS, merge_runs)

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        stretch = F.shiftright("feed_offset", STRETCH_BITS)
        lines = batch.drop("topic").dropDuplicates(["feed_offset"]).withColumn("stretch", stretch)
        if batch_id:
            known = self.runs.rows(batch_id - 1).select("stretch", "lo", "hi")
            lines = lines.join(known, (lines.stretch == known.stretch) & F.col("feed_offset").between(F.col("lo"), F.col("hi")), "left_anti")
        self.log.write(lines, batch_id)
        new = self.log.tiers[0].read_one(batch_id).withColumn("stretch", stretch)
        offset = F.col("feed_offset")
        self.runs.add(merge_runs(new.select("stretch", offset.alias("lo"), offset.alias("hi"))), batch_id)

    def run(self, feed: str | DataFrame) -> None:
        """Deliver what is new in ``feed``, a folder of landed files or any streaming
        DataFrame with their columns."""
        query = (feed_stream(self.spark, feed, [self.topic]).writeStream.foreachBatch(self.deliver)
                 .option("checkpointLocation", f"{self.out}/_checkpoints/{self.topic}")
                 .trigger(availableNow=True).start())
        run_until_caught_up(query)

    def delivered(self) -> DataFrame:
        """Everything delivered so far."""
        return self.log.read(self.runs.last_batch()).withColumn("topic", F.lit(self.topic))


def resume_all(spark: SparkSession, feed: str | DataFrame, out_dir: str, topics=TOPICS) -> DataFrame:
    """Run every topic's reader and return everything delivered so far."""
    readers = [TopicReader(spark, topic, out_dir) for topic in topics]
    for reader in readers:
        reader.run(feed)
    delivered = reduce(DataFrame.unionByName, [reader.delivered() for reader in readers])
    return delivered.select("topic", "feed_offset", "produced_ts", "line")
