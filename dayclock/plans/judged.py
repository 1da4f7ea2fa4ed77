"""Readings judged once and kept: later runs only judge what has arrived since.

Whether a reading was late depends on what arrived before it, so it never changes. All
that a later run has to know of the past is how far it has read and the second that the
shared clock had reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayclock.functions.timeparts import DAY_S
from dayclock.operators.clock import attach_clock, bucket_width, seq_range
from dayclock.operators.parse import readings_of
from dayclock.operators.windows import assign_windows, mark_late
from dayclock.plans.readings import shuffle_parallelism
from dayclock.sources import tables
from dayclock.streaming.rolling import BatchLog, Ring

JUDGED = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("sensor_id", T.StringType()),
    T.StructField("epoch_s", T.LongType()), T.StructField("value", T.DoubleType()),
    T.StructField("clock_s", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("is_late", T.BooleanType()),
])
POSITION = T.StructType([T.StructField("last_seq", T.LongType()), T.StructField("clock_s", T.LongType())])


class JudgedReadings:
    """A table of judged readings in ``path``, for one window size and delay."""

    def __init__(self, spark: SparkSession, path: str, size_s: int = DAY_S, delay_s: int = 0):
        self.spark, self.size_s, self.delay_s = spark, size_s, delay_s
        folder = f"{path}/size={size_s}-delay={delay_s}"
        self.log = BatchLog(spark, f"{folder}/readings", JUDGED)
        self.positions = Ring(spark, f"{folder}/positions", POSITION, 2)

    def update(self, messages: DataFrame) -> DataFrame:
        """Judge the messages after the saved position and return all judged readings.

        The position is saved last, so a run that stopped halfway is done again as a whole.
        """
        last = self.positions.read(0, 2**63 - 1).orderBy(F.desc("batch")).first()
        new = messages if last is None else messages.where(F.col("seq") > last["last_seq"])
        extent, run = seq_range(new.select("seq")), 0 if last is None else last["batch"] + 1
        if extent.rows:
            # What lands while this runs waits for the next run.
            readings = readings_of(new.where(F.col("seq") <= extent.hi))
            clocked = attach_clock(readings, bucket_width(extent, shuffle_parallelism(self.spark)), last and last["clock_s"])
            self.log.write(mark_late(assign_windows(clocked, self.size_s), self.delay_s), run)
            reached = self.log.tiers[0].read_one(run).agg(F.max(F.greatest("epoch_s", "clock_s"))).first()[0]
            clock = reached if reached is not None else last and last["clock_s"]
            self.positions.write(self.spark.createDataFrame([(extent.hi, clock, run)], self.positions.schema), run)
            return self.log.read(run)
        return self.log.read(run - 1)


def judged_readings(spark: SparkSession, data_dir: str, judged_dir: str, size_s: int = DAY_S, delay_s: int = 0) -> DataFrame:
    """All valid readings with clock_s, window_start and is_late; messages that an earlier
    run with the same ``judged_dir`` has seen are not parsed again."""
    return JudgedReadings(spark, judged_dir, size_s, delay_s).update(tables.messages(spark, data_dir))
