"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; it is
written as Parquet and read again as the next stage's docs. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.llm import jaccard, language, mixing, packing, suffixes
from bookingscope.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are written in none of the languages of the labelled ones."""
    model = spark.sparkContext.broadcast(language.fit(docs))
    return docs.where(language.identify(F.col("text"), model)["accepted"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word sets are alike to 0.8 or more."""
    return jaccard.drop_similar(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that stand more than once; documents of which no word is left go.

    Words beside a cut stay apart, and n_chars follows the text.
    """
    cut = suffixes.remove_repeats(docs)
    return cut.withColumn("text", suffixes.remaining_text(F.col("text"), F.col("removed"))).where(F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to smoothed shares of source, language and topic."""
    return mixing.mix(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of the remaining documents into sequences of 2,048."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = tables.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
