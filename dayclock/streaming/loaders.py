"""Loading result feeds into stored tables from their saved read position.

A loader is a streaming query over the feed with its own checkpoint: the
checkpoint is the consumer's saved position, and a new checkpoint starts at
the beginning of the feed. Every micro-batch is merged into a parquet table
partitioned for scans, last write winning per key (see
:mod:`dayclock.operators.upsert`). A batch only reads and rewrites the
partitions it touches; the merged rows are first written to a staging
folder, so the rewrite never reads the files it replaces. A stop during the
rewrite loses nothing: a complete staging folder that was not marked as applied
is applied again when its batch is replayed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dayclock.functions.timeparts import date_of
from dayclock.operators.upsert import feed_rows, last_write_wins, late_writes, metric_writes
from dayclock.sources.tables import RESULT_LINES, stream_path
from dayclock.streaming.runs import (
    existing_paths, overwrite_partitions, read_or_empty, run_until_caught_up, write_partition,
)

METRICS_TABLE = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("src", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("day_no", T.LongType()),
])

LATE_TABLE = T.StructType([
    T.StructField("epoch_s", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("src", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("day_no", T.LongType()),
])


# Batch id of the initial rows.
SEED = -1


@dataclass
class PartitionedUpsert:
    """Merge writes into ``table_dir``: one row per ``key``, last write wins."""

    spark: SparkSession
    table_dir: str
    staging_dir: str
    schema: T.StructType
    key: list[str]
    partitions: list[str]

    @property
    def payload(self) -> list[str]:
        return [f.name for f in self.schema.fields
                if f.name not in self.key and f.name not in ("src", "feed_offset")]

    def seed(self, rows: DataFrame) -> None:
        """Merge an initial set of writes (the store export) into the table, once."""
        if not self._applied(SEED):
            self.merge(rows, SEED)

    def _applied(self, batch_id: int) -> bool:
        return bool(existing_paths(self.spark, [f"{self.staging_dir}/applied/batch={batch_id}/_SUCCESS"]))

    def merge(self, writes: DataFrame, batch_id: int) -> None:
        """Merge one batch of writes into the partitions it touches."""
        staged = f"{self.staging_dir}/batch={batch_id}"
        columns = self.schema.fieldNames()
        if not self._applied(batch_id) and existing_paths(self.spark, [f"{staged}/_SUCCESS"]):
            # An earlier run stopped while it replaced partitions: finish its work.
            self._write(self.spark.read.schema(self.schema).parquet(staged))
        elif not existing_paths(self.spark, [self.table_dir]):
            # A new table: nothing to merge with and nothing read while writing.
            self._write(last_write_wins(writes, self.key, self.payload).select(*columns))
        else:
            rows = self.touched(writes).unionByName(writes.select(*columns))
            write_partition(last_write_wins(rows, self.key, self.payload).select(*columns), staged)
            self._write(self.spark.read.schema(self.schema).parquet(staged))
        write_partition(self.spark.range(1), f"{self.staging_dir}/applied/batch={batch_id}")

    def touched(self, writes: DataFrame) -> DataFrame:
        """Stored rows of the partitions that ``writes`` touch. Only those are read: the
        scan waits for the list, which has a row for each folder that will be replaced."""
        columns = self.schema.fieldNames()
        # Spark prunes partitions by a join only where the other side has a filter.
        listed = writes.select(*self.partitions).where(F.col(self.partitions[-1]) >= -(2**63)).distinct()
        return self._stored().join(F.broadcast(listed), self.partitions, "left_semi").select(*columns)

    def _write(self, rows: DataFrame) -> None:
        """Replace the partitions present in ``rows``.

        Rows are range-partitioned on the partition columns and the key first:
        tasks stay balanced, each partition folder gets few files, and files
        come out sorted by key.
        """
        ordered = rows.repartitionByRange(*self.partitions, *self.key).sortWithinPartitions(
            *self.partitions, *self.key)
        overwrite_partitions(ordered, self.table_dir, self.partitions)

    def _stored(self) -> DataFrame:
        return read_or_empty(self.spark, self.table_dir, self.schema)

    def read(self) -> DataFrame:
        """The table with the UTC date of each row."""
        return self._stored().withColumn("day", date_of(F.col("day_no")))


def feed_stream(spark: SparkSession, feed: str | DataFrame, topics: list[str],
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Some topics of a result feed as a stream: of any streaming DataFrame with the
    feed's columns, or of a folder of landed files."""
    if isinstance(feed, DataFrame):
        return feed.where(F.col("topic").isin(*topics))
    reader = spark.readStream.schema(RESULT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(feed)).where(F.col("topic").isin(*topics))


def start_metric_loader(spark: SparkSession, feed: str | DataFrame, roster: DataFrame, out_dir: str,
                        store_rows: DataFrame | None = None, max_files_per_trigger: int | None = None,
                        **trigger) -> tuple[PartitionedUpsert, StreamingQuery]:
    """Start loading the max, min, sum and avg feeds into ``out_dir/metrics``.

    Unparsable lines and unregistered sensors are set aside in
    ``out_dir/set_aside``. The read position lives in
    ``out_dir/_checkpoints/metrics``; starting again resumes from it. ``trigger`` is that of
    the stream, such as ``processingTime="1 minute"``.
    """
    table = PartitionedUpsert(spark, f"{out_dir}/metrics", f"{out_dir}/_staging/metrics",
                              METRICS_TABLE, ["sensor_id", "metric", "epoch_s"], ["metric", "day_no"])
    if store_rows is not None:
        table.seed(store_rows)

    def batch(df: DataFrame, batch_id: int) -> None:
        # Stored and set-aside rows come from the same lines, which are read and parsed once.
        # On disk they take no memory from the merge.
        parsed = feed_rows(df).drop("produced_ts").persist(StorageLevel.DISK_ONLY)
        try:
            writes, set_aside = metric_writes(parsed, roster)
            write_partition(set_aside, f"{out_dir}/set_aside/batch={batch_id}")
            table.merge(writes, batch_id)
        finally:
            parsed.unpersist()

    return table, (feed_stream(spark, feed, ["max", "min", "sum", "avg"], max_files_per_trigger).writeStream
                   .foreachBatch(batch).option("checkpointLocation", f"{out_dir}/_checkpoints/metrics")
                   .trigger(**(trigger or {"availableNow": True})).start())


def load_metric_feeds(*args, **options) -> PartitionedUpsert:
    """Load what the metric feeds hold now; takes the arguments of ``start_metric_loader``."""
    table, query = start_metric_loader(*args, **options)
    run_until_caught_up(query)
    return table


def start_late_loader(spark: SparkSession, feed: str | DataFrame, out_dir: str,
                      store_rows: DataFrame | None = None, key: tuple[str, ...] = ("epoch_s",),
                      max_files_per_trigger: int | None = None, **trigger) -> tuple[PartitionedUpsert, StreamingQuery]:
    """Start loading the late feed into ``out_dir/late_log``.

    Keyed by the second alone by default, so a later late reading in the same
    second replaces the earlier one whichever sensor it names; with
    ``key=("sensor_id", "epoch_s")`` every sensor's late readings are kept.
    """
    table = PartitionedUpsert(spark, f"{out_dir}/late_log", f"{out_dir}/_staging/late_log",
                              LATE_TABLE, list(key), ["day_no"])
    if store_rows is not None:
        table.seed(store_rows)

    def batch(df: DataFrame, batch_id: int) -> None:
        table.merge(late_writes(feed_rows(df)), batch_id)

    return table, (feed_stream(spark, feed, ["late"], max_files_per_trigger).writeStream
                   .foreachBatch(batch).option("checkpointLocation", f"{out_dir}/_checkpoints/late")
                   .trigger(**(trigger or {"availableNow": True})).start())


def load_late_feed(*args, **options) -> PartitionedUpsert:
    """Load what the late feed holds now; takes the arguments of ``start_late_loader``."""
    table, query = start_late_loader(*args, **options)
    run_until_caught_up(query)
    return table
