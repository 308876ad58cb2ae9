"""Session settings the jobs rely on, and the shared work folder.

All report times are UTC, so every job pins the session time zone to UTC
before it parses or formats a time.  Jobs that must write intermediate
results (round trips, incremental state, streaming checkpoints) write under
the cluster's checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (report times carry no zone)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint dir).  Only a local-mode session without one gets a fresh
    folder of its own; a cluster session without one is an error, since a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="wakeline-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used where one intermediate result feeds several branches of a plan,
    so the branches read it instead of each recomputing its lineage, and a
    lost executor does not send the job back to the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store its path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
