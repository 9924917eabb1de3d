"""Idempotent micro-batch sinks for ``foreachBatch``.

Each batch is written to its own ``_batch=<id>`` folder with overwrite, so a
batch that Spark replays after a failure replaces its own earlier attempt
instead of adding to it. Readers combine the batch folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each micro-batch to ``path/_batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/_batch={batch_id}")

    return write


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows under ``path``; none if nothing has been written there yet. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    """Every batch folder's rows with their batch id as ``_batch``."""
    return read_or_empty(spark, path, schema + ", _batch bigint") if schema else spark.read.parquet(path)


def read_appended(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows of every batch."""
    return read_batches(spark, path, schema).drop("_batch")


def read_latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """For each key, the row of the latest batch that emitted it (an upsert log)."""
    df = read_batches(spark, path, schema)
    values = [c for c in df.columns if c not in keys and c != "_batch"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def read_latest_snapshot(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The rows of the newest batch only (a complete-mode sink)."""
    df = read_batches(spark, path, schema)
    last = df.agg(F.max("_batch")).first()[0]
    return df.where(F.col("_batch") == F.lit(last)).drop("_batch")


def read_summed(spark: SparkSession, path: str, keys: list[str], values: list[str],
                schema: str | None = None) -> DataFrame:
    """Per key, the sum of every batch's values (a delta log)."""
    df = read_batches(spark, path, schema)
    return df.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])
