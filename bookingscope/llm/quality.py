"""Quality rules: repetition and length bounds, then a likelihood ratio against trusted texts.

Two multinomials over hashed word n-grams are counted, one over trusted texts
and one over the whole corpus. A document's score is the mean log-likelihood
ratio of its n-grams, so length doesn't matter; below a fixed score a document
is unlike the trusted texts and goes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.llm import words as W

SLOTS = 1 << 14
#: Trusted texts that the target multinomial is counted over, at most.
TRUSTED_ROWS = 20_000
#: Lowest mean log-likelihood ratio per n-gram (in nats) of a kept document.
LEAST_SCORE = -0.06
SYMBOLS = b"#*$%&|<>"


def gram_slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of all single words and word pairs, ignoring the case of A-Z, and the text of each."""
    words, first = W.word_hashes(column, lower=True)
    inside, text = W.within_texts(first, 2)
    single = np.repeat(np.arange(len(column)), np.diff(first))
    grams = np.concatenate([words, W.gram_hashes(words, 2)[inside]])
    return (grams >> np.uint64(50)).astype(np.int64), np.concatenate([single, text[inside]])


def fit(documents: DataFrame, trusted: DataFrame, trusted_rows: int = TRUSTED_ROWS):
    """Broadcast the log ratio of each slot: trusted texts against all of ``documents`` (doc_id, text).

    ``trusted`` lists doc_ids; at most ``trusted_rows`` of them, drawn by a hash
    of the id, are used. All documents count towards the corpus. Both
    multinomials are smoothed with one count per slot.
    """
    some = trusted.select(F.col("doc_id").alias("_trusted")).where("_trusted is not null").distinct().orderBy(
        F.xxhash64("_trusted"), "_trusted").limit(trusted_rows)
    # At most trusted_rows ids, so small enough to send to every task.
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(some), F.col("doc_id") == F.col("_trusted"), "left").select("text", F.col("_trusted").isNotNull().alias("good"))

    def count(batches):
        total = np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            for run in W.runs(batch):
                slots, text = gram_slots(run.column("text"))
                good = run.column("good").to_numpy(zero_copy_only=False)[text]
                total += np.stack([np.bincount(slots, minlength=SLOTS), np.bincount(slots[good], minlength=SLOTS)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS)), pa.array(total[0]), pa.array(total[1])], ["slot", "raw", "good"])

    counts = rows.mapInArrow(count, "slot long, raw long, good long").groupBy("slot").agg(F.sum("raw"), F.sum("good")).collect()
    table = np.ones((2, SLOTS))
    for slot, raw, good in counts:
        table[:, slot] += raw, good
    shares = np.log(table / table.sum(1, keepdims=True))
    return documents.sparkSession.sparkContext.broadcast(shares[1] - shares[0])


def repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashed items with their texts: how often each occurs in its text, and whether it is its first occurrence."""
    own = W.mix(hashes + text.astype(np.uint64) * np.uint64(W.BASE))
    _, first, item, times = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(own), bool)
    is_first[first] = True
    return times[item], is_first


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Per text: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, over the whole text.

    word_chars counts code points in words; n_dup_lines the lines with a word
    that equal an earlier line; n_repeat_words the words inside five-word
    windows that occur more than once in the text.
    """
    data, offsets = W.text_bytes(column)
    start, end, first = W.word_spans(data, offsets)
    texts = len(column)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(sums[offsets])

    word_byte = ~W.SPACES[data]
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    sums = W.prefix_sums(data)
    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_text = np.sort(np.concatenate([np.arange(texts), np.searchsorted(offsets, breaks, "right") - 1]))
    line_end = np.append(line_start[1:], len(data))
    # A line ends before its newline, or where its text ends.
    line_end = np.where(np.isin(line_end - 1, breaks) & (line_end > line_start), line_end - 1, line_end)
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end, line_text = line_start[worded], line_end[worded], line_text[worded]
    _, is_first = repeats(W.slice_hashes(sums, line_start, line_end), line_text)

    inside, text = W.within_texts(first, 5)
    times, _ = repeats(W.gram_hashes(W.slice_hashes(sums, start, end), 5)[inside], text[inside])
    again = np.flatnonzero(inside)[times > 1]
    cover = np.zeros(len(start) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + 5, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    return {"n_words": np.diff(first), "word_chars": per_text(word_byte & (data & 0xC0 != 0x80)), "n_symbols": per_text(symbol[data]),
            "n_dup_lines": np.bincount(line_text[~is_first], minlength=texts), "n_repeat_words": np.diff(covered[first])}


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(documents: DataFrame, ratios, least_score: float = LEAST_SCORE) -> DataFrame:
    """Measure and judge every document (doc_id, text); ``ratios`` comes from ``fit``.

    Returns doc_id, the counts of ``measure``, score, base_failed (fewer than 10
    words, or over a fifth of them in repeated windows) and kept (base rules
    passed and score at least ``least_score``). A null text has no words.
    """
    def run(batches):
        for batch in batches:
            for part in W.runs(batch):
                found = measure(part.column("text"))
                slots, text = gram_slots(part.column("text"))
                total = np.bincount(text, weights=ratios.value[slots], minlength=part.num_rows)
                score = total / np.maximum(1, np.bincount(text, minlength=part.num_rows))
                failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(found[c].astype(np.int64)) for c in COUNTS), pa.array(score), pa.array(failed),
                     pa.array(~failed & (score >= least_score))], ["doc_id", *COUNTS, "score", "base_failed", "kept"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", score double, base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; labelled good and not toxic texts are the trusted ones."""
    documents = tables.read_table(spark, data_dir, "documents")
    trusted = tables.read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return judge(documents, fit(documents, trusted))
