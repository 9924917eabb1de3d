"""Find near-equal embeddings by Euclidean hashing, and check them by exact cosine.

Normalised vectors are projected on random Gaussian directions; the quantised
projections of a table form its bucket key. Near vectors share a bucket in at
least one of several tables with high probability. Inside each bucket all
cosines are computed exactly; a pair counts in the first table that it shares
only, so no pair list has to be made distinct. Equal vectors count as one until
the end. The more different vectors there are, the more projections make a key,
so that few unrelated vectors meet, and the more tables keep the recall.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.llm import words as W
from bookingscope.llm.blocks import deal, smallest_reachable
from bookingscope.operators.graphs import connected_components
from bookingscope.session import materialize

#: Width of a quantised step, and the share of pairs at the wanted cosine that share a bucket.
WIDTH, RECALL = 1.2, 0.9987
#: Unrelated vectors that a vector may meet in a bucket, on average. Buckets of one vector are never sent anywhere.
STRANGERS = 0.05
#: Vectors compared in one task, and rows of a bucket compared at once.
TASK_ROWS, ROWS = 20_000, 2_000


def agreement(distance: float, width: float) -> float:
    """The probability that two vectors so far apart fall into the same step of a random projection."""
    steps = width / distance
    return math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-steps**2 / 2))


def choose_tables(vectors: int, least: float, recall: float = RECALL, width: float = WIDTH) -> tuple[int, int]:
    """The fewest (tables, projections) with the wanted recall at a cosine of ``least`` and few unrelated vectors per bucket."""
    near, far = agreement(math.sqrt(2 - 2 * least), width), agreement(math.sqrt(2), width)
    projections = 1
    while True:
        if vectors * far**projections <= STRANGERS:
            return math.ceil(math.log(1 - recall) / math.log(1 - near**projections)), projections
        projections += 1


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalised vectors in double precision, and which rows have one.

    Null vectors, zero vectors and those with null or non-finite components
    have none. Vectors of the most frequent length of a batch are handled
    together; the caller groups rows by length.
    """
    sizes = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, int)
    width = int(sizes.max()) if len(sizes) else 0
    good = column.is_valid().to_numpy(zero_copy_only=False) & (sizes == width) & (width > 0)
    flat = column.filter(pa.array(good)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, max(1, width))
    # Scaling by the largest component first keeps squares in range.
    with np.errstate(all="ignore"):
        flat = flat / np.abs(flat).max(1, keepdims=True, initial=0)
        flat = flat / np.linalg.norm(flat, axis=1, keepdims=True)
    finite = np.isfinite(flat).all(1)
    good[np.flatnonzero(good)[~finite]] = False
    return flat[finite], good


def bucket_keys(vectors: np.ndarray, tables_: int, projections: int, width: float) -> np.ndarray:
    """The bucket of each vector in every table (vectors x tables)."""
    rng = np.random.default_rng(11)
    directions = rng.standard_normal((vectors.shape[1], tables_ * projections))
    shifts = rng.uniform(0, width, tables_ * projections)
    keys = np.zeros((len(vectors), tables_), np.uint64)
    for table in range(tables_):
        key = np.full(len(vectors), table + 1, np.uint64)
        own = slice(table * projections, (table + 1) * projections)
        cells = np.floor((vectors @ directions[:, own] + shifts[own]) / width).astype(np.int64).view(np.uint64)
        for cell in cells.T:
            key = W.mix(key * np.uint64(W.BASE) + cell)
        keys[:, table] = key
    return keys


def compare(least: float):
    """Check all pairs of every bucket dealt to a task: per vector, its links first met here and a component root."""
    def run(table: pa.Table) -> pa.Table:
        out = {"vec_id": [], "links": [], "root": []}
        table = table.combine_chunks()
        if len(table):
            rows = table.to_batches()[0]
            ids, copies, bucket, turn, block, left, right = (
                rows.column(c).to_numpy() for c in ("vec_id", "copies", "bucket", "turn", "block", "left", "right"))
            vectors = rows.column("vector").flatten().to_numpy().reshape(len(ids), -1)
            keys = rows.column("keys").flatten().to_numpy().reshape(len(ids), -1)
            order = np.lexsort((ids, right, left, bucket))
            same = np.stack([bucket[order], left[order], right[order]])
            cuts = np.flatnonzero(np.any(np.diff(same, axis=1, prepend=same[:, :1] - 1), axis=0))
            for a, b in zip(cuts, [*cuts[1:], len(order)]):
                at = order[a:b]
                if len(at) < 2:
                    continue
                links = vectors[at] @ vectors[at].T >= least
                np.fill_diagonal(links, False)
                if left[at[0]] != right[at[0]]:
                    links &= block[at][:, None] != block[at][None, :]
                for earlier in range(turn[at[0]]):
                    key = keys[at, earlier]
                    links &= key[:, None] != key[None, :]
                found = links.any(1)
                out["vec_id"].append(ids[at][found])
                out["links"].append((links @ copies[at])[found])
                out["root"].append(ids[at][smallest_reachable(links)][found])
        return pa.table({k: pa.array(np.concatenate([np.zeros(0, np.int64), *v])) for k, v in out.items()})
    return run


def similar_vectors(embeddings: DataFrame, least: float = 0.95, recall: float = RECALL, width: float = WIDTH,
                    task_rows: int = TASK_ROWS, rows: int = ROWS) -> DataFrame:
    """Link all vectors (vec_id, embedding) with a cosine of at least ``least``, whatever their other columns.

    Returns per row: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id that links reach, its own included) and
    kept (vec_id = component_id). Vectors that are null, zero, or hold null or
    non-finite components link with nothing, as do vectors of different
    lengths. Rows that repeat a vec_id link to each other like any others.
    """
    every = materialize(embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col("embedding").cast("array<double>").alias("embedding")), "vectors")
    # Vectors are told apart by two hashes of all their components; adding 0 makes -0 and 0 equal.
    plus = F.transform("embedding", lambda x: x + F.lit(0.0))
    same = F.struct(F.xxhash64(plus).alias("a"), F.xxhash64(F.size("embedding"), plus).alias("b"))
    # Hashes skip nulls, so a vector that holds one is left out here.
    every = every.withColumn("same", F.when(~F.exists("embedding", lambda x: x.isNull()), same))
    plain = materialize(every.where("same is not null").groupBy("same").agg(
        F.min("row").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")).withColumn("size", F.size("embedding")), "distinct-vectors")
    tables_, projections = choose_tables(plain.count(), least, recall, width)

    def hash_(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors, good = unit_vectors(part.column("embedding"))
                if not len(vectors):
                    continue
                keys = bucket_keys(vectors, tables_, projections, width)
                lists = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").filter(pa.array(good)), lists(vectors), lists((keys + np.uint64(size)).view(np.int64))],
                    ["vec_id", "vector", "keys"])

    hashed = materialize(plain.mapInArrow(hash_, "vec_id long, vector array<double>, keys array<long>"), "vector-keys")
    good = plain.select("same", "vec_id", "copies").join(hashed.select("vec_id"), "vec_id")
    places = hashed.select("vec_id", F.posexplode("keys").alias("turn", "bucket"))
    crowded = places.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = materialize(places.join(crowded, "bucket"), "vector-buckets")
    tasks = deal(members, "bucket", "vec_id", F.lit(1), min(task_rows, 2 * rows))
    checked = materialize(tasks.join(hashed, "vec_id").join(good.select("vec_id", "copies"), "vec_id").groupBy("task").applyInArrow(
        compare(least), "vec_id long, links long, root long"), "vector-links")
    labels = connected_components(checked, "vec_id", "root").withColumnRenamed("node", "vec_id")
    linked = checked.groupBy("vec_id").agg(F.sum("links").alias("links")).join(labels, "vec_id")
    # Copies of a usable vector link with each other; a row without one stays alone.
    linked = good.join(linked, "vec_id", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("label", "vec_id").alias("label"))
    found = materialize(every.select("id", "row", "same").join(linked, "same", "left").withColumn(
        "label", F.coalesce("label", -F.col("row") - 1)), "vector-components")
    first = found.groupBy("label").agg(F.min("id").alias("component_id"))
    return found.join(first, "label").select(
        F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal vectors of the whole table: links, components and which vector stays."""
    return similar_vectors(tables.read_table(spark, data_dir, "embeddings"))
