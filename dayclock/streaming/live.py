"""The whole chain as streams: messages, day windows, feeds, stored series.

Three queries run side by side, each with its own trigger and read position: the window
job publishes its feeds, and two loaders bring the feeds into the stored series and the
late log. Each gives the same result when a batch is replayed, so a stop of any of them
loses and repeats nothing, and a slow loader does not hold up the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dayclock.streaming.continuous import FEEDS, ContinuousWindowJob
from dayclock.streaming.loaders import LATE_TABLE, METRICS_TABLE, start_late_loader, start_metric_loader
from dayclock.streaming.runs import read_or_empty, run_until_caught_up


class LiveSeriesJob:
    """A window job with loaders that keep the stored series and the late log up to date.

    Sums and means are stored at their window's end. Results of sensors that are not on
    ``roster`` are set aside under ``store/set_aside``.
    """

    def __init__(self, spark: SparkSession, out_dir: str, roster: DataFrame, **options):
        self.spark = spark
        self.windows = ContinuousWindowJob(spark, out_dir, stamp_at="window_end", **options)
        self.roster = roster
        self.store = f"{self.windows.out}/store"

    def start_loaders(self, **trigger) -> list[StreamingQuery]:
        """Load the feeds, each from its saved position on."""
        feeds = f"{self.windows.out}/feeds"
        # The folder may still be missing; an empty write makes it.
        self.spark.createDataFrame([], FEEDS).write.mode("append").partitionBy("topic", "batch").parquet(feeds)
        # A late line's offset is its arrival, so the last to arrive wins. Each result is
        # published once, so any number that is its own will do.
        offset = F.coalesce("seq", F.xxhash64("sensor_id", "window_start"))
        lines = lambda: self.spark.readStream.schema(FEEDS).parquet(feeds).select(
            offset.alias("feed_offset"), "topic", F.current_timestamp().alias("produced_ts"), "line")
        return [start_metric_loader(self.spark, lines(), self.roster, self.store, **trigger)[1],
                start_late_loader(self.spark, lines(), self.store, **trigger)[1]]

    def start(self, source: DataFrame, load_every: str = "1 minute", **trigger) -> list[StreamingQuery]:
        """Start all three queries and keep them running until stopped. ``trigger`` is that
        of the window job."""
        return [self.windows.start(source, **trigger), *self.start_loaders(processingTime=load_every)]

    def run(self, source: DataFrame) -> None:
        """Process and load everything ``source`` has, then stop."""
        self.windows.run(source)
        for query in self.start_loaders(availableNow=True):
            run_until_caught_up(query)

    def stored(self) -> DataFrame:
        """All stored points: sensor_id, metric (``late`` for the late log), epoch_s, value."""
        columns = ["sensor_id", "metric", "epoch_s", "value"]
        late = read_or_empty(self.spark, f"{self.store}/late_log", LATE_TABLE).withColumn("metric", F.lit("late"))
        return read_or_empty(self.spark, f"{self.store}/metrics", METRICS_TABLE).select(*columns).unionByName(late.select(*columns))
