"""Session-level helpers: shared scratch space and lineage cuts.

Long jobs cut their lineage by writing intermediate tables to the shared folder the cluster
names in ``spark.checkpoint.dir``, so that a lost executor costs one stage, not the whole job;
reports that write outputs put them in new folders there too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` or an earlier ``setCheckpointDir``. Only a
    local-mode session without either (a test or a laptop) gets a fresh temporary folder; a
    cluster session must name a shared folder, since a machine-local one would not survive
    the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="flowforest-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/flowforest/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later stages restart from the written table instead of recomputing shuffles when an
    executor is lost, and repeated passes (forest fits make several) read compressed
    columns, pruned to what they use. Unlike an eager ``checkpoint()``, which runs the
    plan's last stage twice (once to count, once to save), the write computes it once.
    Row order within files is kept, so a fixed seed still gives the same forest.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
