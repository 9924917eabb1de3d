"""Language identification by the nearest of several centroids per language.

A text is the normalised TF-IDF vector of its hashed letter trigrams. The
vectors of a bounded sample of labelled texts are clustered into a few
centroids per language by cosine; a text gets the language of its nearest
centroid. A text farther from every centroid than the sample's own texts of
like length ever are is rejected: it is written in none of the languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.llm import words as W

UNKNOWN = "und"
FEATURES = 4096
#: Labelled texts that a model learns from, shared equally by the languages, and the least of each language.
SAMPLE_ROWS, LEAST_TEXTS = 4000, 20
CENTROIDS = 4
#: Texts whose trigrams are counted at once, each taking 16 kB however short it is, and their bytes.
RUN_ROWS, RUN_BYTES = 250, 1 << 18
#: Trigram counts at which text lengths fall into classes with their own rejection distance.
LENGTHS = np.array([8, 32, 128, 512, 2048])


def trigram_counts(column: pa.Array) -> np.ndarray:
    """Per text, how often each hashed letter trigram occurs (texts x features).

    Trigrams are of lower-cased UTF-8 bytes; digits, punctuation and white
    space all count as one blank, and trigrams of blanks alone don't count.
    """
    data, offsets = W.text_bytes(column)
    table = np.zeros(256, np.uint8)
    table[97:123] = table[65:91] = np.arange(1, 27)
    table[128:] = np.arange(128, 256)
    letters = table[data].astype(np.uint32)
    counts = np.zeros((len(column), FEATURES), np.float32)
    if len(letters) < 3:
        return counts
    grams = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    slots = (grams * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
    slots[grams == 0] = -1
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        found = slots[a:max(a, b - 2)]
        counts[i] = np.bincount(found + 1, minlength=FEATURES + 1)[1:]
    return counts


@dataclass
class Centroids:
    """What a model has learned; a few hundred kB for a handful of languages."""

    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray  # per class of length, the similarity under which a text is rejected

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts, dtype=np.float32)
        x *= self.idf
        x /= np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-12)[:, None]
        return x

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, similarity to its centroid, and whether the text is near enough, for each text."""
        counts = trigram_counts(column)
        if not len(counts) or not self.languages:
            return [UNKNOWN] * len(counts), np.zeros(len(counts)), np.zeros(len(counts), bool)
        similar = self.vectors(counts) @ self.centroids.T
        best = similar.argmax(1)
        score = similar[np.arange(len(best)), best].clip(0, 1).astype(float)
        return [self.languages[i] for i in best], score, score >= self.least[np.searchsorted(LENGTHS, counts.sum(1))]


def cluster(x: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Centroids of unit vectors by cosine, started from the texts farthest from those taken before."""
    chosen = [int((x @ x.mean(0)).argmax())]
    while len(chosen) < min(k, len(x)):
        chosen.append(int((x @ x[chosen].T).max(1).argmin()))
    centroids = x[chosen]
    for _ in range(rounds):
        nearest = (x @ centroids.T).argmax(1)
        sums = np.stack([x[nearest == i].sum(0) if (nearest == i).any() else centroids[i] for i in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, per_language: int = CENTROIDS) -> Centroids:
    """Learn from the columns text and lang; rows without either, or without letters, teach nothing.

    About ``sample_rows`` texts are used, or ``LEAST_TEXTS`` of each language if
    that is more; a language with fewer texts gives all it has. They are drawn
    by a hash of their text, so the same table always gives the same model. A
    table without usable rows gives a model that knows no language.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where(
        "text is not null and lang is not null").withColumn(
        "drawn", F.xxhash64("text").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
    # The lowest draws of each language are always in, however many copies of a text its count holds.
    lowest = rows.select("lang", "drawn").distinct().withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("drawn"))).where(
        F.col("place") <= LEAST_TEXTS).groupBy("lang").agg(F.max("drawn").alias("least"))
    sizes = rows.groupBy("lang").count().join(lowest, "lang").collect()
    none = Centroids([], np.zeros((0, FEATURES), np.float32), np.ones(FEATURES, np.float32), np.zeros(len(LENGTHS) + 1))
    if not sizes:
        return none
    share = sample_rows // len(sizes)
    limits = labelled.sparkSession.createDataFrame([(r["lang"], share / r["count"], r["least"]) for r in sizes], "lang string, rate double, least double")
    wanted = rows.join(F.broadcast(limits), "lang").where("drawn < rate or drawn <= least").select("text", "lang")

    def count(batches):
        for batch in batches:
            for run in W.runs(batch, size=RUN_BYTES, rows=RUN_ROWS):
                counts = trigram_counts(run.column("text"))
                yield pa.RecordBatch.from_arrays([run.column("lang"), pa.array([c.astype("<u2").tobytes() for c in counts.clip(0, 65535)], pa.binary())], ["lang", "counts"])

    found = wanted.distinct().mapInArrow(count, "lang string, counts binary").groupBy().applyInArrow(
        lambda sample: learn(sample, per_language), "languages array<string>, centroids binary, idf binary, least array<double>").collect()
    if not found:
        return none
    model = found[0]
    return Centroids(model["languages"], np.frombuffer(model["centroids"], np.float32).reshape(-1, FEATURES),
                     np.frombuffer(model["idf"], np.float32), np.array(model["least"]))


def learn(sample: pa.Table, per_language: int) -> pa.Table:
    """The model of the sampled texts (lang, counts) as one row; none if no text has letters. Runs in a single task."""
    langs = np.array(sample["lang"].to_pylist())
    # Counts stay small integers where Arrow has put them, 8 kB a text; only one language's are copied at a time.
    counts = [np.frombuffer(c.as_buffer(), "<u2") for c in sample["counts"]]
    sizes = np.array([c.sum(dtype=np.int64) for c in counts])
    order = np.lexsort((*np.stack([c[:8] for c in counts]).T, sizes, langs))
    order = order[sizes[order] > 0]
    langs, counts = langs[order], [counts[i] for i in order]
    rows = []
    if len(order):
        used = np.zeros(FEATURES, np.int64)
        for c in counts:
            used += c > 0
        idf = np.log((1 + len(counts)) / (1 + used)).astype(np.float32) + np.float32(0.1)
        model = Centroids([], np.zeros((0, FEATURES), np.float32), idf, np.zeros(0))
        found = {str(lang): cluster(model.vectors(np.stack([counts[i] for i in np.flatnonzero(langs == lang)])), per_language) for lang in np.unique(langs)}
        model.languages = [lang for lang, c in found.items() for _ in c]
        model.centroids = np.concatenate(list(found.values())).astype(np.float32)
        rows.append({"languages": model.languages, "centroids": model.centroids.tobytes(), "idf": idf.tobytes(),
                     "least": rejection(model, counts).tolist()})
    return pa.Table.from_pylist(rows, pa.schema([("languages", pa.list_(pa.string())), ("centroids", pa.binary()), ("idf", pa.binary()),
                                                 ("least", pa.list_(pa.float64()))]))


def rejection(model: Centroids, counts: list[np.ndarray], slack: float = 0.4) -> np.ndarray:
    """Per class of text length, ``slack`` times the lowest similarity that pieces of the sample's texts have.

    Shorter texts are less like any centroid, so each class is measured on
    random draws of so many trigrams from the sample.
    """
    rng = np.random.default_rng(0)
    least = []
    for size in [2, *LENGTHS]:
        some = rng.choice(len(counts), min(500, len(counts)), replace=False)
        drawn = np.stack([rng.multinomial(size, counts[i] / counts[i].sum(dtype=float)).astype(np.float32) for i in some])
        least.append(slack * float(np.quantile((model.vectors(drawn) @ model.centroids.T).max(1), 0.001)))
    return np.array([0.0, *least[1:]])  # a few trigrams are too little to tell


def identify(text: Column, model) -> Column:
    """A struct (lang, score, accepted) for a text column, given a broadcast model.

    A text that is null or has no letter is ``und`` with score 0 and is not accepted.
    """
    @F.arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts.cast(pa.large_string())], ["text"])
        langs, scores, near = [], [np.zeros(0)], [np.zeros(0, bool)]
        for part in W.runs(batch, size=RUN_BYTES, rows=RUN_ROWS):
            found = model.value.predict(part.column("text"))
            langs += found[0]
            scores.append(found[1])
            near.append(found[2])
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(near))],
                                          ["lang", "score", "accepted"])

    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    return F.when(letters, run(text)).otherwise(unknown)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document's id falls into the given fold; a null id counts as an empty one."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones."""
    documents = tables.read_table(spark, data_dir, "documents")
    out = held_out(F.col("doc_id"), 5, 0)
    model = spark.sparkContext.broadcast(fit(documents.where(~out)))
    found = documents.select("doc_id", out.alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                        F.col("found.accepted").alias("accepted"))
