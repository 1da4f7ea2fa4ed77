"""Landing the raw message stream exactly once.

The stream is read with its declared schema from the earliest position and
written unchanged to a parquet landing table. The file sink records every
committed batch in its metadata log and the checkpoint records the read
position, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayclock.streaming.continuous import message_stream
from dayclock.streaming.runs import run_until_caught_up


def land_messages(spark: SparkSession, source: str | DataFrame, landing_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy everything ``source`` (a path or any streaming DataFrame) holds into
    ``landing_dir``; return the landing table."""
    stream = source if isinstance(source, DataFrame) else message_stream(spark, source, max_files_per_trigger)
    query = (stream.writeStream
             .format("parquet").option("path", f"{landing_dir}/data")
             .option("checkpointLocation", f"{landing_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.parquet(f"{landing_dir}/data").select("seq", "broker_ts", "line")
