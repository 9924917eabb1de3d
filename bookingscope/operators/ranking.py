"""Sorting and top-k operators.

Ties are always broken by an explicit key order and cuts go through ties
(``row_number``, never ``rank``), so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def sort_by_key(df: DataFrame, *keys) -> DataFrame:
    """Order rows by key (binary string order for text ids), NULLs last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys])


def secondary_sort(df: DataFrame, key: str, value: str) -> DataFrame:
    """Key ascending, then value ascending; repeated rows all stay."""
    return df.orderBy(F.col(key).asc_nulls_last(), F.col(value).asc_nulls_last())


def partitioned_sort(df: DataFrame, key: str, value: str, n: int,
                     index_col: str = "file_index") -> DataFrame:
    """Hash rows into ``n`` partitions by key and sort each partition by key, value.

    All rows of a key land in one partition, whose number is ``index_col``;
    writing the result gives one sorted file per partition. One exchange.
    """
    return (
        df.repartition(n, key)
        .sortWithinPartitions(F.col(key).asc_nulls_last(), F.col(value).asc_nulls_last())
        .withColumn(index_col, F.spark_partition_id())
    )


def count_order(value: str, key) -> list[Column]:
    """Count descending, then key ascending."""
    return [F.col(value).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in _cols(key)]


def top_k(counts: DataFrame, k: int = 14, key="key", value: str = "n") -> DataFrame:
    """The first ``k`` rows by count descending then key; cuts through ties.

    Planned as a single ``TakeOrderedAndProject``: each task keeps only its own
    best ``k`` rows before the merge.
    """
    return counts.orderBy(*count_order(value, key)).limit(k)


def top_k_per_group(df: DataFrame, group, order: list[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 1, salt_key=None) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k.

    With ``k`` up to the window group-limit threshold Spark trims each group
    before the shuffle. ``salt_buckets > 1`` first ranks inside
    (group, hash(salt_key) mod salt_buckets) and keeps ``k`` per sub-group, so
    a group holding a large share of rows is ranked by many tasks; the final
    ranking then sees at most ``k * salt_buckets`` rows per group. The result
    is exact either way.
    """
    group = _cols(group)
    if salt_buckets > 1:
        salt_cols = _cols(salt_key) if salt_key is not None else [c for c in df.columns if c not in group]
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
        pre = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = salted.withColumn("_pre", F.row_number().over(pre)).where(F.col("_pre") <= k).drop("_salt", "_pre")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
