"""Where jobs cut lineage and keep streaming state.

The cluster names a shared folder in ``spark.checkpoint.dir``; jobs read it
from the session and never invent a location on a cluster.  Only a local
session without the setting gets a fresh folder of its own.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
        return root
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet under the checkpoint root and returns the written copy.

    Used where several branches of one report read the same expensive
    intermediate (a day's sale-detail index, the alert documents): each
    branch then scans the written table instead of recomputing it, and a
    lost executor repeats only its share of that one write.
    """
    path = work_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
