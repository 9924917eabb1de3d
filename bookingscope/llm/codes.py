"""Compress vectors to short codes by product quantisation, with an exact equal-average search.

A vector of integers is cut into equal parts, and each part is replaced by the
number of its nearest entry in the codebook of its position. Codebooks are
learned in rounds: assign every part, then move each entry to the mean of its
parts. The search visits entries by how near their component sum is to the
part's; by Cauchy-Schwarz the squared gap of the sums over the dimension is no
more than the squared distance, so once it exceeds the best distance no
further entry can be nearer.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Largest size of a scaled component; squared distances of parts of up to 64 components then fit 64 bits.
LARGEST = 1 << 27


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For integer rows, the index of the nearest entry (the lowest of equally near ones) and its squared distance."""
    width = entries.shape[1]
    order = np.argsort(entries.sum(1), kind="stable")
    sums, own = entries.sum(1)[order], parts.sum(1)
    right = np.searchsorted(sums, own)
    left = right - 1
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.full(len(parts), len(entries))
    active = np.arange(len(parts))
    while len(active):
        below, above = left[active], right[active]
        gap_below = np.where(below >= 0, own[active] - sums[below.clip(0)], LARGEST * width * 4)
        gap_above = np.where(above < len(sums), sums[above.clip(max=len(sums) - 1)] - own[active], LARGEST * width * 4)
        down = gap_below <= gap_above
        gap = np.where(down, gap_below, gap_above)
        # In floating point the bound is taken a little lower than it is, so rounding never ends a search early.
        go_on = (np.where(down, below >= 0, above < len(sums))) & (gap.astype(float)**2 / width * (1 - 1e-9) <= best[active])
        active, down, below, above = active[go_on], down[go_on], below[go_on], above[go_on]
        entry = order[np.where(down, below, above)]
        distance = ((parts[active] - entries[entry])**2).sum(1)
        nearer = (distance < best[active]) | ((distance == best[active]) & (entry < index[active]))
        best[active[nearer]], index[active[nearer]] = distance[nearer], entry[nearer]
        left[active[down]] -= 1
        right[active[~down]] += 1
    return index, best


def whole_vectors(column: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled and floored vectors of one length, and which rows have a usable one."""
    sizes = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    good = sizes == width
    flat = column.filter(pa.array(good)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, width)
    with np.errstate(invalid="ignore", over="ignore"):
        flat = np.floor(flat * scale)
        usable = (np.abs(flat) <= LARGEST).all(1)
    good[np.flatnonzero(good)[~usable]] = False
    return flat[usable].astype(np.int64), good


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE, parts: int = PARTS) -> DataFrame:
    """The rows of ``embeddings`` (embedding and other columns) that have a usable vector, with it as integers in ``vector``.

    A vector is unusable if it is null, holds null or non-finite components or
    such beyond 2**27 after scaling, or if its length isn't that of most
    vectors. That length must be a multiple of ``parts``.
    """
    rows = embeddings.drop("vector")
    common = rows.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    width = common["size"] if common else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")

    def scale_(batches):
        for batch in batches:
            vectors, good = whole_vectors(batch.column("embedding"), width, scale)
            kept = batch.filter(pa.array(good))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * width, pa.int32()), pa.array(vectors.ravel()))
            yield pa.RecordBatch.from_arrays([*(kept.column(c) for c in kept.schema.names if c != "embedding"), lists],
                                             [*(c for c in kept.schema.names if c != "embedding"), "vector"])

    others = [f for f in rows.schema.fields if f.name != "embedding"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "vector array<long>"])
    return rows.select(*(f"`{f.name}`" for f in others), "embedding").mapInArrow(scale_, schema)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def fit(vectors: DataFrame, key: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Learn codebooks (parts x entries x components) from all of ``vectors`` (``key``, vector).

    They start as the parts of the vectors with the smallest keys, nulls last
    and equal keys by their components; with fewer vectors than ``entries``
    there are fewer entries. An entry that no part is nearest to stays as it is.
    """
    first = vectors.select(key, "vector").orderBy(F.asc_nulls_last(key), "vector").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    size, width = books.shape[1:]
    for _ in range(rounds):
        def add_up(batches, books=books):
            counts, sums = np.zeros((parts, size), np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                found = matrix(batch.column("vector"), parts * width)
                for i in range(parts):
                    part = found[:, i * width:(i + 1) * width]
                    index, _ = nearest(part, books[i])
                    counts[i] += np.bincount(index, minlength=size)
                    np.add.at(sums[i], index, part)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(counts.size + sums.size)), pa.array(np.concatenate([counts.ravel(), sums.ravel()]))], ["slot", "total"])

        # A task gives as many rows as the codebooks have numbers, whatever the table's size.
        totals = dict(vectors.select("vector").mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect())
        flat = np.array([totals[i] for i in range(len(totals))], np.int64)
        counts, sums = flat[:parts * size].reshape(parts, size, 1), flat[parts * size:].reshape(books.shape)
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Replace ``vector`` by ``code`` (two hex digits per part) and ``error`` (its squared distance from the decoded vector)."""
    others = [f for f in vectors.schema.fields if f.name not in ("vector", "code", "error")]
    parts, _, width = books.shape
    digits = np.array([f"{i:02x}" for i in range(256)])

    def run(batches):
        for batch in batches:
            found = matrix(batch.column("vector"), parts * width)
            code, error = np.full(len(found), "", f"<U{2 * parts}"), np.zeros(len(found), np.int64)
            for i in range(parts):
                index, distance = nearest(found[:, i * width:(i + 1) * width], books[i])
                code, error = np.char.add(code, digits[index]), error + distance
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), pa.array(code.tolist(), pa.string()), pa.array(error)],
                                             [*(f.name for f in others), "code", "error"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "code string, error long"])
    return vectors.select(*(f"`{f.name}`" for f in others), "vector").mapInArrow(run, schema)


def decode(codes: list[str], books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The approximate vectors that codes stand for."""
    parts = len(books)
    index = np.array([list(bytes.fromhex(c)) for c in codes], np.int64).reshape(-1, parts)
    return np.concatenate([books[i][index[:, i]] for i in range(parts)], axis=1) / scale


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal text."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's code and error, with the total error of its label."""
    vectors = materialize(scaled_vectors(tables.read_table(spark, data_dir, "embeddings")), "code-vectors")
    books = fit(vectors)
    coded = materialize(encode(vectors, books), "codes")
    labels = materialize(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "code-labels")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(fingerprint(books)).alias("codebooks_sha256"))
