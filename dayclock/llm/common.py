"""Shared pieces of the corpus operators: intermediate tables and row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayclock.operators.ordering import write_in_order
from dayclock.storage import run_folder

#: Tables of at most this many narrow rows (a few numbers each, about 40 MB) may be
#: sent whole to every executor; larger ones are joined by shuffling.
BROADCAST_ROWS = 1_000_000


class Workspace:
    """Tables that one run writes under the session's shared checkpoint folder.

    Writing a table and reading it again cuts the lineage, survives lost executors
    and computes each step once.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and no longer reads."""
        for name in names:
            self.made.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sized(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A written table, marked for broadcast only if it has at most ``limit`` rows."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def number_rows(df: DataFrame, by: list[str], key: Column, name: str, n_rows: int) -> DataFrame:
    """Number the rows of each ``by`` group from 0 without gaps.

    Groups are cut into hash buckets of ``key``, so no task sorts a whole group:
    a small table of bucket sizes gives each bucket its first number.
    """
    buckets = max(1, round(n_rows / max(2000, math.isqrt(n_rows))))
    bucket = free_name(df, "bucket")
    first = free_name(df, "first_number")
    order = free_name(df, "order_key")
    rows = df.withColumn(order, key).withColumn(
        bucket, F.pmod(F.xxhash64(order, F.lit(7)), F.lit(buckets)))
    cuts = [*by, bucket]
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy(*cuts).count().select(
        *cuts, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first))
    inside = F.row_number().over(Window.partitionBy(*cuts).orderBy(order))
    return (rows.withColumn(name, inside.cast("long")).join(firsts, cuts)
            .withColumn(name, F.col(name) - 1 + F.col(first)).drop(bucket, first, order))


def place_in_order(work: Workspace, df: DataFrame, by: list[str], name: str, table: str) -> DataFrame:
    """Write ``df`` as ``table`` in the order ``by`` and add ``name``, the place of each row."""
    work.made.add(table)
    return write_in_order(work.spark, df, by, f"{work.folder}/{table}", name)
