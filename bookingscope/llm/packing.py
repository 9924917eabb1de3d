"""Pack documents into training sequences of fixed length with a grouping genetic algorithm.

A document's tokens end with a separator token. Documents longer than a
sequence are cut into full sequences and a shorter first piece; every other
document stays whole. The pieces are then packed into as few sequences as
possible.

The search runs on bounded blocks of pieces. Several islands evolve each
block, every island in a task of its own. They start from loose packings of
pieces in random order. A crossover injects whole well-filled sequences of one
parent into the other, dissolves the sequences that hold the same pieces and
the loose ones, and puts the displaced pieces where they fit best.
Between epochs each island's best packing migrates to the next island of its
block. The loosely filled sequences of all blocks are taken apart and packed
again together, until one block holds them all.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.llm.tokens import TextTokenizer, load_ranks
from bookingscope.session import materialize

SEPARATOR = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, capacity: int = 2048, ranks_path: str | None = None) -> DataFrame:
    """The pieces of every document: its token ids and a separator, cut only when longer than ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, and the CRC-32 of its ids as little-endian unsigned 32-bit
    integers. Only the first piece of a cut document may be shorter than
    ``capacity``. A null or empty text is one piece holding the separator.
    Repeated rows and ids each give their own pieces.
    """
    ranks = load_ranks(documents.sparkSession, ranks_path)

    def cut(batches):
        tokenizer = TextTokenizer(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(SEPARATOR)).astype("<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b])))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit(pieces: np.ndarray, lengths: np.ndarray, packing: np.ndarray, capacity: int, longest_first: bool = True) -> None:
    """Put ``pieces``, longest first or in their order, each into the fullest sequence that has room; open new ones as needed.

    ``packing`` holds each piece's sequence number, -1 for pieces not placed,
    and is filled in place. Sequences by free room are lists under a bit mask,
    so the tightest one is found without a scan.
    """
    placed = packing >= 0
    loads = np.bincount(packing[placed], weights=lengths[placed]).astype(int).tolist() if placed.any() else []
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    for sequence, load in enumerate(loads):
        if 0 < load < capacity:
            free[capacity - load].append(sequence)
    mask = sum(1 << room for room, found in enumerate(free) if found)
    new = len(loads)
    pieces = pieces[np.argsort(-lengths[pieces], kind="stable")] if longest_first else pieces
    chosen = []
    for length in lengths[pieces].tolist():
        fitting = mask >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            found = free[room]
            sequence = found.pop()
            if not found:
                mask ^= 1 << room
        else:
            room, sequence, new = capacity, new, new + 1
        chosen.append(sequence)
        room -= length
        if room:
            free[room].append(sequence)
            mask |= 1 << room
    packing[pieces] = chosen


def crossover(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int, rng) -> np.ndarray:
    """A child of packing ``a`` that inherits whole well-filled sequences of ``b``; loose ones of ``a`` are packed anew."""
    loads = np.bincount(b, weights=lengths)
    full = np.flatnonzero(loads >= np.quantile(loads, 0.75))
    own = np.bincount(a, weights=lengths)
    injected = np.zeros(len(loads), bool)
    injected[rng.choice(full, max(1, len(full) // 2), replace=False)] = True
    inherited = injected[b]
    hit = own < np.quantile(own, 0.5)
    hit[a[inherited]] = True
    child = np.where(hit[a], -1, a)
    child[inherited] = b[inherited] + a.max() + 1
    displaced = np.flatnonzero(child < 0)
    kept = child >= 0
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    best_fit(displaced, lengths, child, capacity)
    return child


def fitness(packing: np.ndarray, lengths: np.ndarray, capacity: int) -> float:
    """Mean squared fill of the sequences: fewer and fuller ones score higher."""
    loads = np.bincount(packing, weights=lengths)
    return float(np.mean((loads[loads > 0] / capacity) ** 2))


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, size: int, generations: int, rng):
    """Evolve one island; a packing that reaches the least possible number of sequences ends the search."""
    least = -(-int(lengths.sum()) // capacity)
    while len(population) < size:
        packing = np.full(len(lengths), -1, np.int64)
        best_fit(rng.permutation(len(lengths)), lengths, packing, capacity, longest_first=False)
        population.append(packing)
    scores = [fitness(p, lengths, capacity) for p in population]
    for _ in range(generations):
        if min(int(p.max()) + 1 for p in population) <= least or len(population) < 2:
            break
        worst = int(np.argmin(scores))
        first, second = rng.choice(len(population), 2, replace=False)
        child = crossover(population[first], population[second], lengths, capacity, rng)
        score = fitness(child, lengths, capacity)
        if score > scores[worst]:
            population[worst], scores[worst] = child, score
    order = np.argsort(scores)[::-1][:size]
    return [population[i] for i in order], scores[order[0]]


def pack_blocks(blocks: DataFrame, capacity: int, islands: int, epochs: int, population: int, generations: int) -> DataFrame:
    """The best packing of each block (block, lengths array) found by its islands: block, packing array."""
    schema = "block long, island int, lengths array<int>, population array<array<int>>, best array<int>, fitness double"

    def epoch(number):
        def run(frames):
            for frame in frames:
                rows = []
                for row in frame.itertuples(index=False):
                    rng = np.random.default_rng([int(row.block), int(row.island), number])
                    lengths = np.asarray(row.lengths, np.int64)
                    start = [np.asarray(p, np.int64) for p in row.population]
                    found, score = evolve(lengths, start, capacity, population, generations, rng)
                    rows.append((row.block, row.island, lengths, found, found[0], score))
                yield pd.DataFrame(rows, columns=["block", "island", "lengths", "population", "best", "fitness"])
        return run

    state = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), "lengths",
                          F.array().cast("array<array<int>>").alias("population"))
    parts = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for number in range(epochs):
        state = materialize(state.repartition(parts, "block", "island").mapInPandas(epoch(number), schema), "packing-islands")
        if number + 1 < epochs:
            elites = state.select("block", ((F.col("island") + 1) % islands).alias("island"), F.col("best").alias("migrant"))
            state = state.join(elites, ["block", "island"]).select(
                "block", "island", "lengths", F.array_append("population", F.col("migrant")).alias("population"))
    return state.groupBy("block").agg(F.max_by("best", F.struct("fitness", "island")).alias("packing"))


def pack(pieces: DataFrame, capacity: int = 2048, block_pieces: int = 8192, islands: int = 2, epochs: int = 2,
         population: int = 4, generations: int = 40, loose: float = 0.97) -> DataFrame:
    """Pack pieces (a column ``length`` from 1 to ``capacity``) into as few sequences as possible.

    Returns the rows with ``sequence_id`` and ``offset``, the piece's place in
    its sequence; the pieces of a sequence follow each other without gaps.
    Other columns are carried along, but for such of these two names. A full
    piece is a sequence of its own.
    """
    numbered = materialize(pieces.drop("sequence_id", "offset").select("*", F.monotonically_increasing_id().alias("_piece")), "packing-pieces")
    full = numbered.where(F.col("length") >= capacity).select(
        "_piece", (-F.col("_piece") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left = numbered.where(F.col("length") < capacity).select("_piece", "length")
    placed, level, count = [full], 0, left.count()
    while count:
        n_blocks = max(1, round(count / block_pieces))
        blocks = left.groupBy(F.pmod(F.xxhash64("_piece", F.lit(level)), F.lit(n_blocks)).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("_piece", F.col("length").cast("int").alias("length")))).alias("members"))
        blocks = materialize(blocks, "packing-blocks")
        packed = pack_blocks(blocks.select("block", F.col("members.length").alias("lengths")), capacity,
                             islands, epochs, population, generations)
        rows = blocks.join(packed, "block").select("block", F.explode(F.arrays_zip(
            F.col("members._piece").alias("_piece"), F.col("members.length").alias("length"), "packing")).alias("m"))
        sequences = rows.groupBy("block", "m.packing").agg(
            F.sum("m.length").alias("load"), F.array_sort(F.collect_list("m")).alias("members"))
        sequences = materialize(sequences, "packing-sequences")
        again = F.lit(n_blocks > 1) & (F.col("load") < loose * capacity)
        # Level, block and number together name a sequence.
        name = F.lit(level << 58) + F.col("block") * F.lit(block_pieces * 16) + F.col("packing")
        members = sequences.where(~again).select(name.alias("sequence_id"), F.posexplode("members").alias("i", "m"), "members")
        placed.append(members.select(
            "m._piece", "sequence_id",
            F.aggregate(F.slice("members", 1, F.col("i")), F.lit(0).cast("long"), lambda n, m: n + m["length"]).alias("offset")))
        left = sequences.where(again).select(F.explode("members").alias("m")).select("m._piece", F.col("m.length").cast("long").alias("length"))
        count, before = (left.count() if n_blocks > 1 else 0), count
        if count > 0.7 * before:  # little was filled well: larger blocks cannot mend that, so accept these
            loose = loose * 0.9
        level += 1
    where = placed[0]
    for more in placed[1:]:
        where = where.unionByName(more)
    return numbered.join(where, "_piece").drop("_piece")


def pack_documents(documents: DataFrame, capacity: int = 2048, ranks_path: str | None = None) -> DataFrame:
    """Tokenize, cut and pack whole documents; see ``token_pieces`` and ``pack``."""
    return pack(token_pieces(documents, capacity, ranks_path), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 2,048."""
    return pack_documents(tables.read_table(spark, data_dir, "documents"))
