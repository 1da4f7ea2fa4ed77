"""Where jobs write: a new run folder under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach. Jobs never pick a machine-local temporary folder themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session: the
    ``spark.checkpoint.dir`` setting, else the SparkContext's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job``, unique to this run."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
