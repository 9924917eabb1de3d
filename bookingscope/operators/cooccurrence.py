"""Co-occurrence counts of labels shared by the same entity, without emitting pairs.

For each entity (a user) the set of labels (hotel clusters) is collected with
a partially aggregated ``collect_set``. Each task then adds up the Gram
matrix ``X^T X`` of its entities' label-incidence rows with numpy, block by
block, and emits only the non-zero cells of its partial matrix; a final
aggregate sums the partial matrices. No per-entity pair list is ever built,
and a heavy entity costs one row of ``X``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 1024


def _gram_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    acc: dict[tuple[int, int], int] = {}
    for pdf in batches:
        sets = [np.asarray(s, dtype=np.int64) for s in pdf["labels"] if s is not None and len(s) > 1]
        if not sets:
            continue
        labels = np.unique(np.concatenate(sets))
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        cols = np.searchsorted(labels, np.concatenate(sets))
        for lo in range(0, len(labels), _BLOCK):
            for hi in range(lo, len(labels), _BLOCK):
                xa = np.zeros((len(sets), min(_BLOCK, len(labels) - lo)), dtype=np.int32)
                xb = np.zeros((len(sets), min(_BLOCK, len(labels) - hi)), dtype=np.int32)
                ina = (cols >= lo) & (cols < lo + xa.shape[1])
                inb = (cols >= hi) & (cols < hi + xb.shape[1])
                xa[rows[ina], cols[ina] - lo] = 1
                xb[rows[inb], cols[inb] - hi] = 1
                g = xa.T @ xb
                ia, ib = np.nonzero(g)
                for i, j in zip(ia, ib):
                    a, b = labels[lo + i], labels[hi + j]
                    if a < b:
                        acc[(a, b)] = acc.get((a, b), 0) + int(g[i, j])
    if acc:
        keys = np.array(list(acc.keys()), dtype=np.int64)
        yield pd.DataFrame({"label_a": keys[:, 0], "label_b": keys[:, 1],
                            "entities": np.fromiter(acc.values(), dtype=np.int64)})


def pair_cooccurrence(df: DataFrame, entity: str, label: str) -> DataFrame:
    """Per unordered label pair (label_a < label_b): entities whose label set holds both."""
    sets = df.groupBy(entity).agg(F.collect_set(F.col(label).cast("bigint")).alias("labels"))
    partial = sets.select("labels").mapInPandas(
        _gram_partition, "label_a bigint, label_b bigint, entities bigint")
    return partial.groupBy("label_a", "label_b").agg(F.sum("entities").cast("bigint").alias("entities"))
