"""Where jobs keep intermediate and output tables.

Jobs that need a place to write (a warehouse, a stream checkpoint) use a
folder under the cluster's shared ``spark.checkpoint.dir``.  A session
without one gets a fresh private folder only when it runs in local mode;
on a cluster the setting is required, because a machine-local folder is
not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local runs if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running revmart jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="revmart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/revmart/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written to a new folder under the shared checkpoint folder and read back.

    Later steps then read only the columns they need, and their plans start at the written table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
