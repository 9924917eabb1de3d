"""Counting operators. Each is one aggregate with map-side partial combine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, *keys, name: str = "n") -> DataFrame:
    """Rows per key, as a bigint column ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def merge_counts(counts: DataFrame, keys=("key",), value: str = "n") -> DataFrame:
    """Sum partial counts per key. Associative, so it also merges separate runs."""
    return counts.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def last_value_per_key(counts: DataFrame, keys, value: str, order_col: str) -> DataFrame:
    """Per key, the value of the row with the largest ``order_col``.

    A later row overwrites an earlier one instead of adding to it. The caller
    supplies an order that is unique within each key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return counts.groupBy(*keys).agg(F.max_by(value, order_col).alias(value))
