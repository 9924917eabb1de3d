"""Deal groups of rows that must be compared pair by pair to tasks of bounded size.

Small groups share tasks. A group too large for one task is cut into blocks,
and every pair of blocks becomes a task, so each pair of its rows still meets
exactly once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal(members: DataFrame, group: str, key: str, size: Column, task_size: int) -> DataFrame:
    """Add ``task``, ``left`` and ``right`` to rows (repeated once per block pair that they belong to).

    ``size`` weighs a row against ``task_size``. Rows of one task with equal
    group, left and right are to be compared: all of them with each other if
    left = right, else those of ``block`` left with those of ``block`` right.
    """
    totals = members.groupBy(group).agg(F.sum(size).alias("_total"))
    everything = totals.agg(F.sum("_total")).first()[0] or 0
    tasks = max(1, -(-int(everything) // task_size))
    totals = totals.select(group, F.ceil(F.col("_total") / (task_size / 2)).cast("int").alias("_blocks"))
    blocks = F.greatest(F.lit(1), "_blocks")
    rows = members.join(totals, group).withColumn("block", F.pmod(F.xxhash64(key), blocks).cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    left, right = F.least("block", "_other"), F.greatest("block", "_other")
    task = F.when(blocks <= 2, F.pmod(F.xxhash64(group), F.lit(tasks))).otherwise(F.xxhash64(group, left, right))
    return rows.select("*", left.alias("left"), right.alias("right"), task.alias("task")).drop("_blocks", "_other")


def smallest_reachable(links: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix of links, the smallest index that each row reaches."""
    label = np.arange(len(links))
    pending = np.ones(len(links), bool)
    for root in range(len(links)):
        if pending[root]:
            found = front = np.arange(len(links)) == root
            while front.any():
                front = links[front].any(0) & ~found
                found = found | front
            label[found], pending[found] = root, False
    return label
