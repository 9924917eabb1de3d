"""Nearest neighbours by cosine similarity, exact (block pairs) and approximate (LSH).

Neither form materialises all pairs. The exact form splits the points into
blocks and pairs every block with every other inside ``cogroup`` tasks; each
task multiplies two blocks with numpy and emits only its best ``k`` per
point, so the shuffle carries ``k`` rows per point and block. The
approximate form hashes points into buckets with random hyperplanes in
several tables and compares points only within a bucket, splitting any
oversized bucket into blocks the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.operators.ranking import top_k_per_group

NEIGHBOURS_SCHEMA = "id bigint, neighbor_id bigint, similarity double"


def _unit(vectors: list) -> np.ndarray:
    m = np.asarray([np.asarray(v, dtype=np.float64) for v in vectors])
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    return m / np.where(norms == 0, 1.0, norms)


def cosine(q: list, c: list) -> np.ndarray:
    """Cosine of every query vector with every candidate vector."""
    return np.clip(_unit(q) @ _unit(c).T, -1.0, 1.0)


EARTH_RADIUS_KM = 6371.0088


def nearness_km(q: list, c: list) -> np.ndarray:
    """Negated great-circle distance of every query (latitude, longitude) to every candidate, in km.

    Longitudes are compared the short way round, so -180 and 180 are the same.
    """
    (lat_q, lon_q), (lat_c, lon_c) = np.array(q, dtype=np.float64).T, np.array(c, dtype=np.float64).T
    turn = np.abs(lon_q[:, None] - lon_c[None, :])
    turn = np.radians(np.minimum(turn, 360.0 - turn))
    lat_q, lat_c = np.radians(lat_q)[:, None], np.radians(lat_c)[None, :]
    h = np.sin((lat_q - lat_c) / 2) ** 2 + np.cos(lat_q) * np.cos(lat_c) * np.sin(turn / 2) ** 2
    return -2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def _best_k(q_ids: np.ndarray, c_ids: np.ndarray, sims: np.ndarray, k: int) -> pd.DataFrame:
    """Top ``k`` candidates per query row (self excluded), ties by candidate id."""
    sims[q_ids[:, None] == c_ids[None, :]] = -np.inf
    order = np.lexsort((np.broadcast_to(c_ids, sims.shape), -sims), axis=1)[:, :k]
    rows = np.repeat(np.arange(len(q_ids)), order.shape[1])
    cols = order.ravel()
    sim = sims[rows, cols]
    keep = np.isfinite(sim)
    return pd.DataFrame({"id": q_ids[rows][keep], "neighbor_id": c_ids[cols][keep],
                         "similarity": sim[keep]})


def _block_pairs(k: int, score):
    """A ``cogroup`` function: the best ``k`` of a candidate block for each point of a query block."""

    def pair(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"id": pd.Series([], dtype="int64"), "neighbor_id": pd.Series([], dtype="int64"),
                                 "similarity": pd.Series([], dtype="float64")})
        return _best_k(left["id"].to_numpy(), right["id"].to_numpy(), score(list(left["vec"]), list(right["vec"])), k)

    return pair


def _blocked_best_k(pts: DataFrame, group: list[str], blocks, k: int, score=cosine) -> DataFrame:
    """Best ``k`` per point within each group, comparing the group's blocks pairwise.

    ``pts`` has ``id``, ``vec``, the ``group`` columns and an integer column
    ``blocks`` (the group's number of blocks). Each point is hashed to one
    block and copied once per block of its group, as a query and as a
    candidate, so every task holds two blocks, never a whole group.
    """
    b = pts.withColumn("_blk", F.pmod(F.xxhash64("id"), F.col(blocks).cast("bigint")))
    copies = b.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks).cast("bigint") - 1)))
    keys = [*group, "qb", "cb"]
    queries = copies.select(*group, F.col("_blk").alias("qb"), F.col("_other").alias("cb"), "id", "vec")
    cands = copies.select(*group, F.col("_other").alias("qb"), F.col("_blk").alias("cb"), "id", "vec")
    return queries.groupBy(*keys).cogroup(cands.groupBy(*keys)).applyInPandas(_block_pairs(k, score), NEIGHBOURS_SCHEMA)


def exact_neighbours(points: DataFrame, k: int = 5, block_size: int = 2048,
                     id_col: str = "id", vec_col: str = "vec", score=cosine) -> DataFrame:
    """The ``k`` other points of every point that ``score`` rates highest, by default their cosine."""
    n = points.count()
    blocks = max(1, math.ceil(n / block_size))
    pts = points.select(F.col(id_col).cast("bigint").alias("id"), F.col(vec_col).alias("vec"),
                        F.lit(0).alias("_all"), F.lit(blocks).alias("_blocks"))
    partial = _blocked_best_k(pts, ["_all"], "_blocks", k, score)
    order = [F.col("similarity").desc(), F.col("neighbor_id").asc()]
    return top_k_per_group(partial, "id", order, k)


def lsh_neighbours(points: DataFrame, k: int = 5, tables: int = 10, bucket_size: int = 256,
                   seed: int = 42, id_col: str = "id", vec_col: str = "vec", max_group: int = 2048) -> DataFrame:
    """Approximately the ``k`` most cosine-similar points, comparing only within LSH buckets.

    Vectors are normalised and centred on their mean first: on unit vectors
    Euclidean distance is monotone in cosine and unchanged by the shift, and
    centring lets random hyperplanes through the origin split the cloud.
    """
    pts = points.select(F.col(id_col).cast("bigint").alias("id"), F.col(vec_col).alias("vec"))
    n, dim = pts.select(F.count(F.lit(1)), F.max(F.size("vec"))).first()
    if not n:
        return pts.sparkSession.createDataFrame([], NEIGHBOURS_SCHEMA + ", rank int")
    bits = max(1, int(math.floor(math.log2(max(2, n / bucket_size)))))
    unit = F.transform("vec", lambda x: x / F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, y: a + y * y)))
    mean = pts.select(F.posexplode(unit).alias("i", "x")).groupBy("i").agg(F.avg("x").alias("m")) \
        .orderBy("i").collect()
    centre = np.array([r.m for r in mean])
    planes = np.random.default_rng(seed).standard_normal((tables, bits, int(dim)))
    weights = 1 << np.arange(bits)

    def hash_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            u = _unit(list(pdf["vec"])) - centre
            codes = ((np.einsum("tbd,nd->ntb", planes, u) > 0) * weights).sum(axis=2)
            yield pd.DataFrame({"id": np.repeat(pdf["id"].to_numpy(), tables),
                                "bucket": (np.tile(np.arange(tables), len(pdf)) * (1 << bits)
                                           + codes.ravel()).astype("int64"),
                                "vec": np.repeat(pdf["vec"].to_numpy(), tables)})

    hashed = pts.mapInPandas(hash_rows, "id bigint, bucket bigint, vec array<double>")
    # A bucket larger than ``max_group`` points is split into blocks compared pairwise,
    # so however the points fall, no task holds more than two blocks. Only oversized
    # buckets reach the driver: at most n * tables / max_group of them.
    big = hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > max_group)
    split = {r.bucket: math.ceil(r._size / max_group) for r in big.collect()}
    blocks = F.lit(1)
    if split:
        lookup = F.create_map(*[F.lit(x) for kv in sorted(split.items()) for x in kv])
        blocks = F.coalesce(F.element_at(lookup, F.col("bucket")), F.lit(1))
    sized = hashed.withColumn("_blocks", blocks)
    cand = _blocked_best_k(sized, ["bucket"], "_blocks", k).dropDuplicates(["id", "neighbor_id"])
    order = [F.col("similarity").desc(), F.col("neighbor_id").asc()]
    return top_k_per_group(cand, "id", order, k)
