"""Where jobs keep the tables they write.

Jobs write networks, quarantine tables and stream checkpoints under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only on a local
master with no such setting (tests, a laptop) do they make their own folder
and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set on local masters if unset)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkloom-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_parts(spark: SparkSession) -> int:
    """How many parts the session shuffles into.

    Given to ``repartition``, this number is kept.  Without a number Spark joins parts until
    they are large on disk, and rows that compress well then fill a task's memory.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def persist(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder.

    Reading it back cuts the lineage, survives the loss of executors, and is
    columnar and compressed (cheaper than ``checkpoint()``'s row files).
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
