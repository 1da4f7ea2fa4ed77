"""Places of rows in one overall order, without one task that sorts them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_in_order(spark: SparkSession, rows: DataFrame, by: list[str], path: str, place: str = "place") -> DataFrame:
    """Write ``rows`` to ``path`` in the order ``by`` (nulls first) and read them with
    ``place``: 0, 1 and so on without gaps. Equal rows get places next to each other.

    Two passes: tasks take ranges of ``by`` and number their own rows, then a small table
    with a row for each task tells where each of them begins.
    """
    numbered = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(place, F.monotonically_increasing_id())
    numbered.write.mode("overwrite").parquet(path)
    written = spark.read.schema(numbered.schema).parquet(path)
    # The upper bits of the id are the number of the task that wrote the row.
    task, number, first = F.shiftright(place, 33), f"{place}_task", f"{place}_first"
    before = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    firsts = written.groupBy(task.alias(number)).agg(F.count("*").alias("n")).select(
        number, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(first))
    return (written.join(F.broadcast(firsts), task == F.col(number))
            .withColumn(place, F.col(place).bitwiseAND(F.lit((1 << 33) - 1)) + F.col(first)).select(*numbered.columns))
