"""Session-level helpers: table loading, shared work folders and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.graphmill.outputDir"
STATE_DIR_CONF = "spark.graphmill.stateDir"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster the setting must name shared storage. Only a local-mode session without the
    setting gets a fresh folder of its own, because there the driver and executors share a disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="graphmill-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the files a job writes.

    Uses spark.graphmill.outputDir when set, else a folder under the shared checkpoint folder.
    Each call returns a new sub-folder so concurrent or repeated runs never overwrite each other.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(checkpoint_dir(spark), "graphmill-output")
    return os.path.join(root, job, uuid.uuid4().hex[:12])


def state_dir(spark: SparkSession, job: str) -> str:
    """The folder in which a job keeps what its next run goes on with.

    It lies under spark.graphmill.stateDir. Without the setting, every run starts anew in a folder of its own.
    """
    root = spark.conf.get(STATE_DIR_CONF, None)
    return os.path.join(root, job) if root else output_dir(spark, job)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a result as Parquet under `path` and return the written table.

    Later steps (and the caller) read the files instead of recomputing the plan or holding a
    cached copy, and a lost executor never forces the whole lineage to rerun.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage once, so later steps read it instead of computing it again."""
    return written(df, output_dir(df.sparkSession, "steps"))
