"""Join documents whose sets of word n-grams are alike, by MinHash banding and exact checks.

Every text gets MinHash signatures cut into bands; band and row counts are
chosen for a target recall at the wanted similarity. Texts that share a band
are candidates. Candidates are linked to the smallest text of their band, the
components of those links are groups, and the full n-gram sets inside each
group are compared, so no pair list is ever written. A group that is a long
chain of loosely alike texts is compared band by band instead, so that only
texts that share a band meet. Copies of a text count as one until the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.llm import words as W
from bookingscope.llm.blocks import deal, smallest_reachable
from bookingscope.llm.keyfilter import key_filter, maybe_in
from bookingscope.operators.graphs import connected_components
from bookingscope.session import materialize

#: Words whose sets are compared in one task (about 6 MB of text), and how many texts of a group at most: every pair has a cell in a matrix.
TASK_WORDS, TASK_TEXTS = 1_000_000, 2_000
#: Bytes of text hashed at once.
RUN_BYTES = 1 << 18
#: Rows of a matrix of pairs that are worked on at once.
PAIR_ROWS = 256


def choose_bands(similarity: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """The most selective (bands, rows) that finds pairs of the given similarity with the given recall."""
    for rows in range(32, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall; allow more hashes")


def band_keys(grams: np.ndarray, text: np.ndarray, n_texts: int, bands: int, rows: int) -> np.ndarray:
    """Band hashes per text (texts x bands); ``text`` says in rising order whose n-gram each one is."""
    keys = np.zeros((n_texts, bands), np.uint64)
    if not len(grams):
        return keys
    start = np.flatnonzero(np.diff(text, prepend=-1))
    short = (grams >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(5).integers(0, 1 << 32, (bands, rows, 2), dtype=np.uint64).astype(np.uint32)
    found = np.zeros((len(start), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(start), band + 1, np.uint64)
        for a, b in factors[band]:
            least = np.minimum.reduceat(short * (a | np.uint32(1)) + b, start)
            key = W.mix(key * np.uint64(W.BASE) + least)
        found[:, band] = key
    keys[text[start]] = found
    return keys


def signatures(documents: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per document: doc_id, text_hash (of the exact text), text_id (of its words in order), n_words, bands."""
    def sign(batches):
        for batch in batches:
            for run in W.runs(batch, size=RUN_BYTES):
                grams, text, ids, sizes = W.shingles(run.column("text"), n)
                keys = band_keys(grams, text, len(ids), bands, rows)
                flat = pa.array(keys[sizes > 0].ravel().view(np.int64))
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))])
                yield pa.RecordBatch.from_arrays(
                    [run.column("doc_id"), run.column("text_hash"), pa.array(ids.view(np.int64)), pa.array(sizes),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                    ["doc_id", "text_hash", "text_id", "n_words", "bands"])

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        sign, "doc_id long, text_hash long, text_id long, n_words long, bands array<long>")


def shared_counts(sets: list[np.ndarray], columns: int = 1024) -> np.ndarray:
    """How many members each pair of sets has in common, by products of bounded slices of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)), np.int32)
    common += np.count_nonzero(times == len(sets))
    useful = (times > 1) & (times < len(sets))
    number = np.cumsum(useful) - 1
    keep = useful[member]
    owner, member = owner[keep], number[member[keep]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    for start in range(0, int(useful.sum()), columns):
        a, b = np.searchsorted(member, [start, start + columns])
        part = np.zeros((len(sets), columns), np.float32)
        part[owner[a:b], member[a:b] - start] = 1
        common += (part @ part.T).astype(np.int32)
    return common


def compare(n: int, similarity: float):
    """Check all pairs that a task was dealt: per text its links (with the copies of the other) and a component root."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks().to_batches()
        out = {"text_id": [], "links": [], "root": []}
        if rows:
            batch = rows[0]
            grams, ids = [], []
            for part in W.runs(batch, size=RUN_BYTES):
                found, text, part_ids, _ = W.shingles(part.column("text"), n)
                ends = np.searchsorted(text, np.arange(len(part_ids) + 1))
                grams += [np.unique(found[a:b]) for a, b in zip(ends, ends[1:])]
                ids.append(part_ids)
            ids = np.concatenate(ids)
            wanted, copies, group, turn, block, left, right = (
                batch.column(c).to_numpy() for c in ("text_id", "copies", "group", "turn", "block", "left", "right"))
            order = np.lexsort((wanted, right, left, group))
            # Another text under the same doc_id is not the one that was meant.
            order = order[ids[order].view(np.int64) == wanted[order]]
            same = np.stack([group[order], left[order], right[order]])
            cuts = np.flatnonzero(np.any(np.diff(same, axis=1, prepend=same[:, :1] - 1), axis=0)) if len(order) else []
            for a, b in zip(cuts, [*cuts[1:], len(order)]):
                at = order[a:b]
                at = at[np.unique(wanted[at], return_index=True)[1]]
                if len(at) < 2:
                    continue
                sets = [grams[i] for i in at]
                sizes = np.array([len(s) for s in sets])
                common = shared_counts(sets)
                links = np.concatenate([
                    shared / (sizes[i:i + PAIR_ROWS, None] + sizes - shared) >= similarity
                    for i in range(0, len(at), PAIR_ROWS) for shared in [common[i:i + PAIR_ROWS]]])
                del common
                np.fill_diagonal(links, False)
                if left[at[0]] != right[at[0]]:
                    links &= block[at][:, None] != block[at][None, :]
                if turn[at[0]] > 0:  # a pair counts in the first band that it shares
                    bands = np.array(batch.column("bands").take(pa.array(at)).to_pylist(), np.int64)
                    for earlier in bands.T[:turn[at[0]]]:
                        links &= earlier[:, None] != earlier[None, :]
                found = links.any(1)
                out["text_id"].append(wanted[at][found])
                out["links"].append(np.concatenate([links[i:i + PAIR_ROWS] @ copies[at] for i in range(0, len(at), PAIR_ROWS)])[found])
                out["root"].append(wanted[at][smallest_reachable(links)][found])
        return pa.table({k: pa.array(np.concatenate([np.zeros(0, np.int64), *v])) for k, v in out.items()})
    return run


def comparisons(texts: DataFrame, signed: DataFrame, places: DataFrame, task_words: int) -> DataFrame:
    """Which texts are to be compared with each other: those of equal ``group``.

    ``texts`` (text_id, group, n_words, ...) come back once with their
    candidate group. Groups that outgrow a task, but whose bands (``places``:
    text_id, band) hold fewer pairs than the group itself, are dealt by band:
    their texts come back once per shared band, with all ``bands`` and the
    band's ``turn`` among them; else these are null and 0.
    """
    whole = texts.withColumns({"turn": F.lit(0), "bands": F.lit(None).cast("array<long>")})
    wide = texts.groupBy("group").agg(F.count("*").alias("n"), F.sum("n_words").alias("words")).where(
        (F.col("n") > TASK_TEXTS) | (F.col("words") > task_words)).select("group", "n")
    mates = places.join(texts.select("text_id", "group"), "text_id").join(wide, "group").groupBy("group", "band").agg(
        F.count("*").cast("double").alias("size"), F.first("n").alias("n"))
    loose = materialize(mates.groupBy("group").agg(F.sum(F.col("size") * F.col("size")).alias("pairs"), F.first("n").cast("double").alias("n")).where(
        "pairs < n * n").select("group"), "jaccard-chains")
    if loose.isEmpty():
        return whole
    bands = signed.groupBy("text_id").agg(F.first("bands").alias("bands"))
    by_band = texts.join(loose, "group", "left_semi").join(bands, "text_id").join(places, "text_id").withColumns(
        {"group": F.col("band"), "turn": (F.array_position("bands", F.col("band")) - 1).cast("int")}).drop("band")
    return whole.join(loose, "group", "left_anti").unionByName(by_band)


def similar_documents(documents: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.995,
                      task_words: int = TASK_WORDS) -> DataFrame:
    """Group the documents linked by n-gram sets with a Jaccard similarity of at least ``similarity``.

    Returns per row of ``documents`` (doc_id, text): doc_id, text_hash,
    class_id (the smallest doc_id that links reach, its own included), n_links
    (other rows linked directly, copies included) and chosen (true for exactly
    one combination of doc_id and text_hash of each class).

    Texts of fewer than n words are compared as a single n-gram. Texts that are
    null or have no word link with nothing. Rows that repeat a doc_id are
    documents of their own.
    """
    bands, rows = choose_bands(similarity, recall)
    plain = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(signatures(plain, n, bands, rows), "jaccard-signatures")
    texts = signed.where("n_words > 0").groupBy("text_id").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.max("n_words").alias("n_words"))
    in_band = signed.select("text_id", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("text_id").alias("first"), F.max("text_id").alias("last")).where("first < last")
    places = materialize(in_band.join(shared, "band").distinct(), "jaccard-bands")
    candidates = places.where("text_id <> first").select("text_id", "first").distinct()
    groups = connected_components(candidates, "text_id", "first").select(F.col("node").alias("text_id"), F.col("label").alias("group"))
    members = materialize(texts.join(groups, "text_id"), "jaccard-members")
    weight = F.greatest("n_words", F.lit(task_words // TASK_TEXTS))
    tasks = deal(comparisons(members, signed, places.select("text_id", "band"), task_words), "group", "text_id", weight, task_words).withColumnRenamed(
        "doc_id", "member_id")
    wanted = key_filter(members.select(F.xxhash64("doc_id").alias("id")), "id")
    checked = materialize(
        plain.where(maybe_in(F.xxhash64("doc_id"), wanted)).join(tasks, F.col("doc_id").eqNullSafe(F.col("member_id")))
        .select("task", "group", "turn", "bands", "left", "right", "block", "text_id", "copies", "text")
        .groupBy("task").applyInArrow(compare(n, similarity), "text_id long, links long, root long"), "jaccard-links")
    labels = connected_components(checked, "text_id", "root").withColumnRenamed("node", "text_id")
    linked = checked.groupBy("text_id").agg(F.sum("links").alias("links")).join(labels, "text_id")
    classes = texts.join(linked, "text_id", "left").select(
        "text_id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("label", "text_id").alias("label"))
    found = materialize(signed.select("doc_id", "text_hash", "text_id", "n_words").join(classes, "text_id", "left"), "jaccard-classes")
    first = found.where("n_words > 0").groupBy("label").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    alone = F.col("n_words") == 0
    return found.join(first, "label", "left").select(
        "doc_id", "text_hash", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.when(alone, F.lit(0)).otherwise(F.col("links") + F.col("copies") - 1).cast("long").alias("n_links"),
        (alone | F.struct("doc_id", "text_hash").eqNullSafe(F.col("first"))).alias("chosen"))


def drop_similar(documents: DataFrame, similarity: float = 0.8, n: int = 5) -> DataFrame:
    """Keep one document of each class of ``similar_documents``: the one with the smallest doc_id.

    All columns are returned. Rows without words stay.
    """
    linked = materialize(similar_documents(documents, similarity, n).where("n_links > 0").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "chosen").distinct(), "jaccard-linked")
    # Most documents are like no other; only those that may be linked are shuffled.
    touched = maybe_in(F.xxhash64("_row_id", "_row_hash"), key_filter(linked.select(F.xxhash64("_id", "_hash").alias("row")), "row"))
    rows = documents.withColumns({"_row_id": F.col("doc_id").cast("long"), "_row_hash": F.xxhash64(F.col("text").cast("string"))})
    once = F.row_number().over(Window.partitionBy("_row_id", "_row_hash").orderBy("_row_hash"))
    kept = rows.where(touched).join(
        linked.withColumnRenamed("chosen", "_chosen"), F.col("_row_id").eqNullSafe(F.col("_id")) & (F.col("_row_hash") == F.col("_hash")), "left"
    ).withColumn("_copy", once).where("_chosen is null or (_chosen and _copy = 1)")
    return kept.select(*documents.columns).unionByName(rows.where(~touched).select(*documents.columns))


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return similar_documents(tables.read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")
