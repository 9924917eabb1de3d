"""Remove every passage of a given length that also stands elsewhere in the corpus.

Byte strings that repeat are found by sorting suffixes with bucket pointers:
suffixes fall into buckets by their first eight bytes; buckets are then refined
by sorting on the bucket identifiers of later offsets, and the refined
identifiers are reused, so the compared depth doubles each round.

Suffixes of a whole corpus don't fit one task, so texts are first cut into
regions. Every window of the passage length picks the smallest hash among its
short substrings as its anchor; successive windows with the same anchor are a
region. Equal windows have equal anchors, so only regions whose anchor occurs
more than once matter, and suffixes are sorted per anchor. Regions that are
equal as a whole need no sorting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookingscope import tables
from bookingscope.llm import words as W
from bookingscope.llm.blocks import deal
from bookingscope.llm.keyfilter import key_filter, maybe_in
from bookingscope.session import materialize

WINDOW = 200
#: Bytes of the substrings whose smallest hash anchors a window.
ANCHOR = 48
#: Bytes of text whose suffixes are sorted in one task.
TASK_BYTES = 1 << 20
RUN_BYTES = 1 << 18


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` successive values."""
    n = len(values)
    rows = np.concatenate([values, np.full(-n % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    before = np.minimum.accumulate(rows, 1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:n - width + 1], before[width - 1:n])


def cut_regions(data: np.ndarray, offsets: np.ndarray, window: int, anchor: int):
    """Regions of joined texts: text, start in it, number of windows, anchor hash, hash of all its bytes."""
    none = np.zeros(0, np.int64)
    if len(data) < window:
        return none, none, none, none, none
    sums = W.prefix_sums(data)
    place = np.arange(len(data) - anchor + 1)
    hashes = W.slice_hashes(sums, place, place + anchor)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    low = np.uint64((1 << len(data).bit_length()) - 1)
    picked = (window_minima(hashes & ~low | place.astype(np.uint64), window - anchor + 1) & low).astype(np.int64)
    starts = np.arange(len(picked))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(picked)]
    inside = starts + window <= offsets[text + 1]
    new = np.ones(len(picked) + 1, bool)
    new[1:-1] = (picked[1:] != picked[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    start, end = edges[:-1], edges[1:]
    start, end = start[inside[start]], end[inside[start]]
    return (text[start], start - offsets[text[start]], end - start, hashes[picked[start]].view(np.int64),
            W.slice_hashes(sums, start, end + window - 1).view(np.int64))


def regions(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """The regions of every text (key, text): key, start, windows, anchor, region."""
    def run(batches):
        for batch in batches:
            for part in W.runs(batch, size=RUN_BYTES):
                text, start, windows, anchors, region = cut_regions(*W.text_bytes(part.column("text")), window, anchor)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                     pa.array(anchors), pa.array(region)], ["key", "start", "windows", "anchor", "region"])

    return texts.mapInArrow(run, "key long, start int, windows int, anchor long, region long")


def repeated_windows(data: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Which positions of joined texts start a window that another position starts too.

    ``ends`` is the end of the text that each position belongs to. A bucket's
    identifier is the place of its first suffix in sorted order, so refining a
    bucket only renames suffixes within its own range.
    """
    depth = min(8, window)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.ndarray(len(data), ">u8", padded, 0, (1,)).astype(np.uint64) >> np.uint64(8 * (8 - depth))
    # A task's positions fit 32 bits, which halves its memory.
    ends = ends.astype(np.int32)
    pointer = np.zeros(len(data), np.int32)
    active = np.flatnonzero(np.arange(len(data), dtype=np.int32) + depth <= ends).astype(np.int32)
    keys, old = keys[active], np.zeros(len(active), np.int32)
    while True:
        order = np.argsort(keys, kind="stable")
        keys, active, old = keys[order], active[order], old[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(first, len(keys)))
        bucket = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]])) if len(keys) else first
        range_start = np.repeat(bucket, np.diff(np.append(bucket, len(keys))))
        pointer[active] = old + np.repeat(first, sizes) - range_start
        active = active[np.repeat(sizes > 1, sizes)]
        if depth == window:
            found = np.zeros(len(data), bool)
            found[active] = True
            return found
        step = min(depth, window - depth)
        active = active[active + depth + step <= ends[active]]
        old = pointer[active]
        keys = old.astype(np.uint64) << np.uint64(32) | pointer[active + step].astype(np.uint64)
        depth += step


def anchor_runs(anchors: np.ndarray, sizes: np.ndarray, size: int) -> list[np.ndarray]:
    """Rows in runs of whole anchors: each run has about ``size`` bytes, or those of its last anchor more."""
    rows = np.argsort(anchors, kind="stable")
    anchors, sizes = anchors[rows], sizes[rows]
    new = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    before = (np.cumsum(sizes) - sizes)[new]
    run = np.repeat(before // size, np.diff(np.append(np.flatnonzero(new), len(rows))))
    return np.split(rows, np.flatnonzero(np.diff(run)) + 1)


def compare_regions(window: int):
    """For the distinct regions dealt to a task, the runs of windows that stand in more than one of them.

    Only regions of one anchor can share a window, so a task sorts a few anchors
    at a time: its memory doesn't grow with the number of anchors dealt to it.
    """
    def run(table: pa.Table) -> pa.Table:
        out = [np.zeros((3, 0), np.int64)]
        if len(table):
            kept = np.unique(table["region"].to_numpy(), return_index=True)[1]
            sizes = pc.binary_length(table["bytes"]).to_numpy()[kept].astype(np.int64)
            for rows in anchor_runs(table["anchor"].to_numpy()[kept], sizes, RUN_BYTES):
                part = table.take(pa.array(kept[rows])).combine_chunks()
                data, offsets = W.text_bytes(part["bytes"].chunk(0).cast(pa.large_binary()).view(pa.large_string()))
                found = repeated_windows(data, np.repeat(offsets[1:].astype(np.int32), np.diff(offsets)), window)
                edge = np.diff(np.concatenate([[False], found, [False]]).astype(np.int8))
                a, b = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
                owner = np.searchsorted(offsets, a, "right") - 1
                start = part["start"].to_numpy()[owner] + a - offsets[owner]
                out.append(np.stack([part["key"].to_numpy()[owner], start, start + (b - a) + window - 1]))
        key, start, end = np.concatenate(out, axis=1)
        return pa.table({"key": pa.array(key), "start": pa.array(start), "end": pa.array(end)})
    return run


def repeated_spans(texts: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Byte spans (key, start, end) covered by windows that also start elsewhere; spans may overlap or repeat.

    ``texts`` has a long ``key`` and ``text``; rows that share a key must hold equal texts.
    """
    every = materialize(regions(texts, window, anchor), "suffix-regions")
    twice = every.groupBy("anchor").count().where("count > 1")
    likely = materialize(every.where(maybe_in(F.col("anchor"), key_filter(twice, "anchor"))), "suffix-likely")
    distinct = materialize(likely.groupBy("anchor", "region").agg(
        F.count("*").alias("copies"), F.first("key").alias("key"), F.first("start").alias("start"),
        F.first("windows").alias("windows")), "suffix-distinct")
    # Equal regions: all their windows stand elsewhere.
    whole = likely.join(distinct.where("copies > 1").select("anchor", "region"), ["anchor", "region"]).select(
        "key", F.col("start").cast("long").alias("start"), (F.col("start") + F.col("windows") + window - 1).cast("long").alias("end"))
    several = distinct.groupBy("anchor").count().where("count > 1").select("anchor")
    sorted_ = materialize(distinct.join(several, "anchor"), "suffix-compared")
    tasks = deal(sorted_, "anchor", "region", F.col("windows") + window - 1, task_bytes)
    piece = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("windows") + window - 1)
    # Copies of a text go before the join, within each partition first, so that no task's size depends on their number.
    needed = texts.where(maybe_in(F.col("key"), key_filter(sorted_, "key"))).dropDuplicates(["key"])
    pieces = needed.join(tasks, "key").select(
        "task", "anchor", "region", "key", F.col("start").cast("long").alias("start"), piece.alias("bytes"))
    partly = pieces.groupBy("task").applyInArrow(compare_regions(window), "key long, start long, end long")
    return whole.unionByName(partly)


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


@F.arrow_udf(SPANS)
def merge_spans(spans: pa.Array) -> pa.Array:
    """Join overlapping and touching spans of each row."""
    counts = pc.list_value_length(spans).fill_null(0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(spans)), counts)
    flat = spans.flatten()
    # With the row in the high bits, spans of all rows are merged in one pass and never across rows.
    high = row << 32
    start, end = (high + flat.field(name).to_numpy(zero_copy_only=False) for name in ("start", "end"))
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], (start[1:] > reach[:-1]) | (row[1:] != row[:-1])])[:len(row)]
    last = np.concatenate([new[1:], [True]])[:len(row)]
    offsets = np.searchsorted(row[new], np.arange(len(spans) + 1))
    low = (1 << 32) - 1
    runs = pa.StructArray.from_arrays([pa.array((start[new] & low).astype(np.int32)), pa.array((reach[last] & low).astype(np.int32))], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), runs)


def gaps(removed: Column, size: Column) -> Column:
    """What lies before, between and after the removed spans of ``size`` bytes: a list of (start, end)."""
    return F.zip_with(F.concat(F.array(F.lit(0)), removed["end"]), F.concat(removed["start"], F.array(size)),
                      lambda a, b: F.struct(a.alias("start"), b.alias("end")))


def remaining_text(text: Column, removed: Column) -> Column:
    """``text`` without its ``removed`` byte spans, as text again.

    Words beside a cut stay apart by a space, and a character that a cut has
    split goes as a whole. A text without removed spans stays as it is.
    """
    # As Latin-1 every byte is a character, so patterns can tell the halves of a split character.
    def whole(piece: Column) -> Column:
        begun = F.regexp_replace(F.decode(piece, "ISO-8859-1"), r"^[\x80-\xBF]+", "")
        return F.encode(F.regexp_replace(begun, r"(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})$", ""), "ISO-8859-1").cast("string")

    data = text.cast("binary")
    pieces = F.transform(gaps(removed, F.octet_length(text)), lambda gap: whole(F.substring(data, gap["start"] + 1, gap["end"] - gap["start"])))
    return F.when(F.size(removed) == 0, text).otherwise(F.array_join(F.filter(pieces, lambda piece: piece != ""), " "))


def remove_repeats(documents: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """Cut from every text each byte covered by a ``window``-byte string that also starts anywhere else.

    Adds ``removed``, the maximal spans cut (start and end in UTF-8 bytes), and
    ``kept``, the remaining bytes joined; all rows and columns stay. Repeats
    within one text count, overlapping ones too, and all are judged on the
    texts as given. A null text is empty. Equal rows count as repeats of each
    other. A document's own column named ``removed`` or ``kept`` is replaced.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # The length beside the hash in a key's making keeps chance collisions of texts out of reach.
    key = F.xxhash64(content, F.octet_length(content))
    spans = repeated_spans(documents.select(key.alias("key"), content.alias("text")), window)
    by_key = spans.select("key", F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end")).alias("span")).distinct().groupBy(
        F.col("key").alias("_key")).agg(F.collect_list("span").alias("_spans"))
    by_key = materialize(by_key.select("_key", merge_spans("_spans").alias("_removed")), "suffix-spans")
    none = F.array().cast(SPANS)
    rows = documents.drop("removed", "kept").withColumn("_text_key", key)
    # Most texts have nothing to remove; only the others are shuffled.
    touched = maybe_in(F.col("_text_key"), key_filter(by_key, "_key"))
    rows = rows.where(touched).join(by_key, F.col("_text_key") == F.col("_key"), "left").unionByName(
        rows.where(~touched).withColumns({"_key": F.lit(None).cast("long"), "_removed": F.lit(None).cast(SPANS)}))
    rows = rows.withColumn("removed", F.coalesce("_removed", none)).drop("_text_key", "_key", "_removed")
    data = content.cast("binary")
    # What is kept lies between the end of one removed span and the start of the next.
    kept = F.aggregate(gaps(F.col("removed"), F.octet_length(content)), F.lit("").cast("binary"), lambda out, gap: F.concat(
        out, F.substring(data, gap["start"] + 1, gap["end"] - gap["start"])))
    return rows.withColumn("kept", F.when(F.size("removed") == 0, data).otherwise(kept))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document as repeated passages of 200 bytes, and a digest of what stays."""
    rows = remove_repeats(tables.read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rows.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
