"""Where jobs write their intermediate and published tables.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`, so any executor can read
what another wrote and a lost executor never takes a result with it. Each run gets its own sub-folder;
nothing is ever deleted or overwritten outside it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. A cluster must name one; a local session without one
    (a single machine, where every task sees the same disk) gets a fresh folder of its own."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="martforge-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared root."""
    return f"{shared_root(spark)}/martforge/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write df once as Parquet in a fresh folder under the shared root and read it back: the lineage is
    cut in a single pass, and a lost executor re-reads the file instead of recomputing the plan."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
