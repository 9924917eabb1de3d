"""Score texts with an n-gram language model held as a weighted backoff automaton.

A state is a run of words seen in training. From it, an arc per word seen after
it leads on; for any other word, the failure arc leads to the state without the
oldest word, at the cost of its weight. Scoring reads a text once from left to
right, carries the state, and adds up the weights of the arcs it takes.

The model grows with the corpus, so no task holds it. Documents are dealt to
blocks; each block asks for the corpus-wide counts of just the n-grams in its
texts, builds the part of the automaton that its texts can reach, and scores
them. The same exchange sums the training counts and answers the blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.llm import words as W
from bookingscope.llm.language import held_out
from bookingscope.session import materialize

#: Words per n-gram, and the weight (in counts) of the shorter n-gram's estimate.
ORDER, PRIOR = 2, 4.0
#: Bytes of text scored by one task.
BLOCK_BYTES = 6 << 20
#: Stands for the end of a text.
END = np.uint64(0x5851F42D4C957F2D)
#: Added to counts of single words; one more share is set aside for unseen words.
ADDED = 0.5


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased word hashes of each text with an end token after them, and each text's first token."""
    parts, sizes = [], [np.zeros(1, np.int64)]
    for run in W.runs(pa.RecordBatch.from_arrays([column], ["text"])):
        words, first = W.word_hashes(run.column("text"), lower=True)
        parts.append(np.insert(words, first[1:], END))
        sizes.append(np.diff(first) + 1)
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.cumsum(np.concatenate(sizes))


def text_grams(tokens: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the n-gram that ends at each token; 0 where its text is too short."""
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    grams = [tokens]
    for n in range(2, order + 1):
        ending = np.zeros(len(tokens), np.uint64)
        ending[n - 1:] = W.gram_hashes(tokens, n)
        grams.append(np.where(place >= n - 1, ending, np.uint64(0)))
    return grams


def index_grams(tokens: np.ndarray, first: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All distinct n-grams of the texts, sorted by hash, and which of them each length has at each token."""
    keys, item = np.unique(np.concatenate(text_grams(tokens, first, order)), return_inverse=True)
    return keys, item.reshape(order, -1)


def ask(order: int, buckets: int):
    """Per block and bucket of hashes: the distinct n-grams of the block's texts, and their counts in its training texts."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tokens, first = token_hashes(table["text"].chunk(0))
        keys, item = index_grams(tokens, first, order)
        learned = np.repeat(table["learned"].to_numpy(), np.diff(first))
        counts = np.bincount(item[:, learned].ravel(), minlength=len(keys)).astype(np.int32)
        counts[keys == 0] = 0  # stands for n-grams that would begin before their text
        singles = np.zeros(len(keys), bool)
        singles[item[0, learned]] = True
        # Sorted keys: every bucket is a range of hashes.
        edges = np.searchsorted(keys, np.arange(buckets, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // buckets))
        cut = list(zip(edges, [*edges[1:], len(keys)]))
        return pa.table({"block": pa.array([table["block"][0].as_py()] * buckets), "bucket": pa.array(range(buckets)),
                         "grams": pa.array([keys[a:b].tobytes() for a, b in cut], pa.binary()),
                         "counts": pa.array([counts[a:b].tobytes() for a, b in cut], pa.binary()),
                         "singles": pa.array([np.packbits(singles[a:b]).tobytes() for a, b in cut], pa.binary())})
    return run


def answer(table: pa.Table) -> pa.Table:
    """Sum the counts of one bucket over all blocks; return to each block the sums in its own order.

    ``tokens`` and ``types`` are the bucket's training tokens and distinct ones.
    """
    grams = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
    counts = [np.frombuffer(x, np.int32) for x in table["counts"].to_pylist()]
    single = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(g)).astype(bool) for x, g in zip(table["singles"].to_pylist(), grams)]
    keys, item = np.unique(np.concatenate(grams), return_inverse=True)
    sums = np.bincount(item, weights=np.concatenate(counts), minlength=len(keys)).astype(np.int64)
    words = np.zeros(len(keys), bool)
    words[item[np.concatenate(single)]] = True
    totals = np.split(sums[item], np.cumsum([len(g) for g in grams])[:-1])
    lead = np.arange(len(grams)) == 0
    return pa.table({"block": table["block"], "bucket": table["bucket"], "totals": pa.array([t.tobytes() for t in totals], pa.binary()),
                     "tokens": pa.array(np.where(lead, sums[words].sum(), 0)), "types": pa.array(np.where(lead, words.sum(), 0))})


@dataclass
class Automaton:
    """The part of the model that a block's texts can reach; state 0 has read nothing."""

    words: int
    arcs: np.ndarray  # state * words + word, sorted, and a last one that no text takes
    weight: np.ndarray  # of each arc
    target: np.ndarray
    failure: np.ndarray  # of each state, the one without its oldest word
    failure_weight: np.ndarray


def build_automaton(first: np.ndarray, item: np.ndarray, totals: np.ndarray, n_tokens: int, n_types: int, prior: float) -> Automaton:
    """States and arcs for the n-grams of a block, given their training counts ``totals`` and ``item`` of ``index_grams``.

    An arc weighs its n-gram's probability: the share of the state's count,
    mixed with the shorter n-gram's probability, which weighs ``prior`` counts.
    A failure arc weighs what that leaves for unseen words.
    """
    order, size = item.shape
    place = np.arange(size) - np.repeat(first[:-1], np.diff(first))
    share, state, states = np.zeros(len(totals)), np.zeros(len(totals), np.int64), 1
    arcs, weight, target = [], [], []
    failure, failure_weight = [np.zeros(1, np.int64)], [np.zeros(1)]
    for n in range(1, order + 1):
        whole = np.flatnonzero(place >= n - 1)
        seat = np.full(len(totals), -1)
        seat[item[n - 1, whole]] = whole
        where = seat[(seat >= 0) & ((totals > 0) | (n == 1))]  # one place of each n-gram
        gram, source, shorter = item[n - 1, where], np.zeros(len(where), np.int64), np.zeros(len(where), np.int64)
        if n == 1:
            share[gram] = (totals[gram] + ADDED) / (n_tokens + ADDED * (n_types + 1))
        else:
            context, suffix = item[n - 2, where - 1], item[n - 2, where]
            share[gram] = (totals[gram] + prior * share[suffix]) / (totals[context] + prior)
            source, shorter = state[context], state[suffix]
        if n < order:
            seen = totals[gram] > 0
            state[gram[seen]] = states + np.arange(seen.sum())
            states += int(seen.sum())
            failure.append(shorter[seen])
            failure_weight.append(np.log10(prior / (totals[gram[seen]] + prior)))
        arcs.append(source * len(totals) + item[0, where])
        weight.append(np.log10(share[gram]))
        target.append(state[gram] if n < order else shorter)
    arcs = np.concatenate(arcs)
    by_arc = np.argsort(arcs)
    return Automaton(len(totals), np.append(arcs[by_arc], np.iinfo(np.int64).max), np.concatenate(weight)[by_arc],
                     np.concatenate(target)[by_arc], np.concatenate(failure), np.concatenate(failure_weight))


def traverse(automaton: Automaton, first: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Log10 probability of each text, read once from left to right; all texts of a block take each step together."""
    a, sizes = automaton, np.diff(first)
    longest_first = np.argsort(-sizes, kind="stable")
    start, sizes = first[:-1][longest_first], sizes[longest_first]
    state, total = np.zeros(len(sizes), np.int64), np.zeros(len(sizes))
    for step, n in enumerate(np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))):
        read, now = word[start[:n] + step], state[:n]
        wanted = now * a.words + read
        arc = np.searchsorted(a.arcs, wanted)
        fails = np.flatnonzero(a.arcs[arc] != wanted)
        while len(fails):
            total[fails] += a.failure_weight[now[fails]]
            now[fails] = a.failure[now[fails]]
            wanted = now[fails] * a.words + read[fails]
            arc[fails] = found = np.searchsorted(a.arcs, wanted)
            fails = fails[a.arcs[found] != wanted]
        total[:n] += a.weight[arc]
        state[:n] = a.target[arc]
    scores = np.zeros(len(total))
    scores[longest_first] = total
    return scores


def score_block(order: int, prior: float, n_tokens: int, n_types: int):
    """Score the texts of a block, given the corpus-wide counts of its n-grams."""
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        if not len(texts):
            return pa.table({"doc_id": pa.array([], pa.int64()), "learned": pa.array([], pa.bool_()), "n_tokens": pa.array([], pa.int64()),
                             "n_known": pa.array([], pa.int64()), "base_score": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})
        tokens, first = token_hashes(texts["text"].chunk(0))
        found = sorted(zip(answers["bucket"].to_pylist(), answers["totals"].to_pylist()))
        totals, item = np.frombuffer(b"".join(t for _, t in found), np.int64), index_grams(tokens, first, order)[1]
        times = totals[item[0]]
        base = np.log10((times + ADDED) / (n_tokens + ADDED * (n_types + 1)))
        known = np.concatenate([[0], np.cumsum(times > 0)])
        return pa.table({"doc_id": texts["doc_id"], "learned": texts["learned"], "n_tokens": pa.array(np.diff(first)),
                         "n_known": pa.array(np.diff(known[first])), "base_score": pa.array(np.add.reduceat(base, first[:-1])),
                         "score": pa.array(traverse(build_automaton(first, item, totals, n_tokens, n_types, prior), first, item[0]))})
    return run


def score_texts(documents: DataFrame, order: int = ORDER, prior: float = PRIOR, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every document (doc_id, text, learned) with a model of those whose ``learned`` is true.

    Words are runs of other bytes than white space, with A-Z lower-cased; an end
    token closes every text. Returns doc_id, learned, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (log10 probability by single
    words) and score (by the model). A null text has only its end token; rows
    that repeat a doc_id are scored each. Without training texts, every word is
    unseen.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = documents.agg(F.sum(F.octet_length(text) + 8)).first()[0] or 0
    blocks = max(1, -(-int(size) // block_bytes))
    dealt = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.col("learned").cast("boolean").alias("learned"),
                             F.pmod(F.xxhash64("doc_id", text), F.lit(blocks)).alias("block"))
    questions = dealt.groupBy("block").applyInArrow(ask(order, blocks), "block long, bucket long, grams binary, counts binary, singles binary")
    answers = materialize(questions.groupBy("bucket").applyInArrow(
        answer, "block long, bucket long, totals binary, tokens long, types long"), "language-model")
    n_tokens, n_types = (int(x or 0) for x in answers.agg(F.sum("tokens"), F.sum("types")).first())
    scored = dealt.groupBy("block").cogroup(answers.select("block", "bucket", "totals").groupBy("block")).applyInArrow(
        score_block(order, prior, n_tokens, n_types),
        "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that a fifth of them, held out, had no part in."""
    out = held_out(F.col("doc_id"), 5, 1)
    documents = tables.read_table(spark, data_dir, "documents").select("doc_id", "text", (~out).alias("learned"))
    return score_texts(documents).select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                         "base_score", "score")
