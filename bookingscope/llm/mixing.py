"""Sample documents so that their token weights meet target shares per source, language and topic.

The tokens available in every cell (source x language x topic) are raked:
each margin in turn is scaled to its targets, again and again, until all hold
at once. A cell can't give more than it has, so weights are capped there and
the other cells of its margins make up for it. A document then stays with its
cell's probability, weight over supply.

Topics are learned from the table: texts with like words, as clusters of hashed
TF-IDF vectors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.session import materialize

MARGINS = ("source", "lang", "topic")
#: Topics, slots that words are hashed to, and texts that the clusters are learned from.
TOPICS, FEATURES, SAMPLE_ROWS = 12, 1024, 3000
#: Words of fewer letters say little about a topic, and shorter texts are not learned from if there are longer ones.
LEAST_LETTERS, LEAST_CHARACTERS = 4, 200
#: What separates words: ASCII signs, digits and blanks. Other scripts' signs count as letters, which reads texts twice as fast.
NO_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Cells (source x language x topic) that one task rakes alone; more are shuffled by each margin in turn.
TASK_CELLS = 100_000


def learn_topics(documents: DataFrame, topics: int = TOPICS, features: int = FEATURES, sample_rows: int = SAMPLE_ROWS) -> PipelineModel | None:
    """A model that adds ``topic_number`` to rows with a string column ``topic_text``; None for a table without texts.

    How many texts have a word is counted over all of ``documents`` (text). The
    clusters are learned from at most ``sample_rows`` different texts, drawn by
    a hash, so the same table always gives the same topics.
    """
    texts = documents.select(F.col("text").cast("string").alias("topic_text")).where(F.col("topic_text").rlike(r"\p{L}"))
    # Texts of a few words are like nothing else; as clusters of their own they would hide the topics.
    longer = texts.where(F.length("topic_text") >= LEAST_CHARACTERS)
    texts = texts if longer.isEmpty() else longer
    draw = F.xxhash64("topic_text")
    # The lowest hashes are found first, so that only the drawn texts are moved.
    last = texts.select(draw.alias("draw")).distinct().orderBy("draw").limit(sample_rows).agg(F.max("draw")).first()[0]
    if last is None:
        return None
    sample = materialize(texts.where(draw <= last).distinct().orderBy(draw, "topic_text").coalesce(1), "topic-sample")
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="topic_text", outputCol="topic_words", pattern=NO_LETTERS, minTokenLength=LEAST_LETTERS),
        HashingTF(inputCol="topic_words", outputCol="topic_slots", numFeatures=features, binary=True),
        IDF(inputCol="topic_slots", outputCol="topic_weights"), Normalizer(inputCol="topic_weights", outputCol="topic_vector")]).fit(texts)
    # The block solver fails on fewer different texts than topics.
    clusters = KMeans(k=topics, seed=1, solver="row", initMode="random", featuresCol="topic_vector", predictionCol="topic_number").fit(words.transform(sample))
    return PipelineModel([words, clusters])


def with_topics(documents: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``topic``, the number of a text's cluster as text, in place of a column of that name; a null text counts as empty."""
    rows = documents.drop("topic")
    if model is None:
        return rows.withColumn("topic", F.lit("0"))
    # Kept apart in a struct, the table's own columns can't clash with the model's.
    found = model.transform(rows.select(F.struct(*rows.columns).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("topic_text")))
    return found.select("row.*", F.col("topic_number").cast("string").alias("topic"))


def token_weight(text: Column) -> Column:
    """About the number of words: one more than the spaces; 0 for a null text."""
    return F.coalesce(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1, F.lit(0)).cast("double")


def smoothed_shares(cells: DataFrame, exponent: float) -> dict[str, DataFrame]:
    """Target shares (value, share) of every margin: its present shares to a power, so small values gain."""
    values = F.explode(F.array(*(F.struct(F.lit(m).alias("margin"), F.col(m).alias("value")) for m in MARGINS))).alias("of")
    sizes = cells.select(values, "supply").groupBy("of.margin", "of.value").agg(F.pow(F.sum("supply"), F.lit(exponent)).alias("size"))
    total = F.sum("size").over(Window.partitionBy("margin"))
    shares = materialize(sizes.withColumn("share", F.when(total > 0, F.col("size") / total).otherwise(0.0)), "mixing-shares")
    return {m: shares.where(F.col("margin") == m).select("value", "share") for m in MARGINS}


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float, tolerance: float = 1e-4, rounds: int = 4,
         task_cells: int = TASK_CELLS) -> DataFrame:
    """Weights per cell that meet the targets of every margin and sum to ``budget``, as far as the supply allows.

    ``cells`` has a column per margin and ``supply``; ``targets`` holds a table
    (value, share) per margin. Adds ``weight``, at most the supply. Values
    without a target get none. Weights are written and compared every
    ``rounds`` rounds, until a round moves less than ``tolerance`` of the
    budget. Up to ``task_cells`` cells are raked in one task, without a
    shuffle; of more, a task holds the cells of some values of a margin.
    """
    state = cells
    for margin, shares in targets.items():
        state = state.join(shares.select(F.col("value").alias(margin), (F.col("share") * budget).alias(f"to_{margin}")), margin, "left")
    supply, count = cells.agg(F.sum("supply"), F.count("*")).first()
    total = F.lit(supply or 0.0)
    state = state.fillna(0.0).withColumn("weight", F.col("supply") * F.when(total > budget, budget / total).otherwise(1.0))
    moved = budget
    while moved > tolerance * budget:
        if count <= task_cells:
            state = state.coalesce(1)  # a single partition serves every window as it is
        for _ in range(rounds):
            state = state.withColumn("before", F.col("weight"))
            for margin in targets:
                state = state.withColumn("have", F.sum("weight").over(Window.partitionBy(margin))).withColumn("weight", F.when(
                    F.col("have") > 0, F.least("supply", F.col("weight") * F.col(f"to_{margin}") / F.col("have"))).otherwise(0.0))
        state = materialize(state, "raking")
        moved = state.agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0] or 0.0
    return state.select(*targets, "supply", "weight")


def mix(documents: DataFrame, keep: float = 0.9, exponent: float = 0.9, targets: dict[str, DataFrame] | None = None,
        tokens: Column | None = None, topics: PipelineModel | None = None) -> DataFrame:
    """Sample whole documents (text, source, lang) to target shares per source, language and topic.

    ``keep`` is the share of all tokens to keep. ``targets`` holds a table
    (value, share) per margin; without it, present shares are smoothed by
    ``exponent``. Without a model of ``topics``, one is learned. All columns stay; ``topic``, ``tokens`` and ``probability``
    are added, in place of columns of these names. A null source or language
    counts as an empty one. The draw is a hash of doc_id and text: a rerun
    keeps the same rows, and equal rows share their fate.
    """
    text = F.col("text").cast("string")
    # Written once, since finding a text's topic costs more than reading the text again.
    documents = materialize(with_topics(documents, topics or learn_topics(documents)), "mixing-documents")
    margin = {"source": F.coalesce(F.col("source").cast("string"), F.lit("")),
              "lang": F.coalesce(F.col("lang").cast("string"), F.lit("")), "topic": F.col("topic")}
    weight = token_weight(text) if tokens is None else tokens
    cells = materialize(documents.select(*(c.alias(k) for k, c in margin.items()), weight.alias("tokens"))
                        .groupBy(*MARGINS).agg(F.sum("tokens").alias("supply")), "mixing-cells")
    total = cells.agg(F.sum("supply")).first()[0] or 0.0
    targets = targets or smoothed_shares(cells, exponent)
    raked = rake(cells, targets, keep * total).select(
        *(F.col(m).alias(f"_{m}") for m in MARGINS),
        F.when(F.col("supply") > 0, F.col("weight") / F.col("supply")).otherwise(1.0).alias("probability"))
    rows = documents.drop("tokens", "probability").withColumns(
        {"tokens": weight, "_source_key": margin["source"], "_lang_key": margin["lang"]})
    draw = F.xxhash64("doc_id", text, F.lit("mix")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return rows.join(raked, (F.col("_source_key") == F.col("_source")) & (F.col("_lang_key") == F.col("_lang"))
                     & (F.col("topic") == F.col("_topic"))).where(draw < F.col("probability")).drop(
        "_source_key", "_lang_key", *(f"_{m}" for m in MARGINS))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for a mix with smoothed shares, and the probability each was drawn with."""
    return mix(tables.read_table(spark, data_dir, "documents")).select("doc_id", "source", "lang", "topic", "tokens", "probability")
