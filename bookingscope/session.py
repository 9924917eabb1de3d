"""Session helpers: where shared working data goes."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a fresh folder
    is made and set; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    # The setting is fixed once the session starts; the context's folder is not.
    root = tempfile.mkdtemp(prefix="bookingscope-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's working data under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df, name: str):
    """Write ``df`` as Parquet to a new folder under the shared checkpoint root and read it back.

    A DataFrame that several actions use (a training set, predictions that
    are both scored and returned) is computed once: later actions read the
    written columns instead of re-running its lineage and shuffles, and a
    lost executor costs a re-read of files, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)
