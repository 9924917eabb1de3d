"""Spread records over weighted shards by rendezvous hashing.

Every shard bids for a record with a hash of the record's key and the shard's
number, scaled by the shard's weight; the highest bid wins. A further shard
takes over only the records that it outbids the others for; no record moves
between the old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingscope import tables

#: Rows numbered together in one sort; a shard has as many such parts as it needs.
PART_ROWS = 10_000


def bid(key: Column, shard: int, weight: float) -> Column:
    """The shard's bid: -weight / ln(u) for a uniform hash u of key and shard."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / F.lit(float(1 << 53))
    return F.lit(-float(weight)) / F.ln(uniform)


def choose_shard(key: Column, weights: list[float]) -> Column:
    """The number of the shard with the highest bid; a shard's chance is its share of the weights."""
    return F.array_max(F.array(*(F.struct(bid(key, i, w).alias("bid"), F.lit(i).alias("shard")) for i, w in enumerate(weights))))["shard"]


def number_rows(rows: DataFrame, shard: str, key: str, name: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, though no task sorts a whole shard.

    Rows fall into small parts by a hash of their key; a part's first number is
    the size of the shard's parts before it.
    """
    n_parts = max(16, -(-rows.count() // part_rows))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(key, F.lit("part")), F.lit(n_parts)))
    sizes = rows.groupBy(F.col(shard).alias("_shard"), F.col("_part").alias("_of")).count()
    before = Window.partitionBy("_shard").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_shard", "_of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(key)) - 1
    return rows.withColumn(name, inside).join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_part") == F.col("_of"))).withColumn(
        name, (F.col(name) + F.col("_start")).cast("long")).drop("_part", "_of", "_shard", "_start")


def shard_records(records: DataFrame, weights: list[float], key: str = "doc_id", added: float = 1.0) -> DataFrame:
    """Add ``shard``, ``slot`` (place in the shard) and ``grown_shard`` (the shard if one of weight ``added`` joined).

    Only the key and the weights decide. Rows with equal or null keys share a
    shard and still have slots of their own. The three columns replace any of
    their names.
    """
    rows = records.drop("shard", "slot", "grown_shard")
    rows = rows.withColumns({"shard": choose_shard(F.col(key), weights), "grown_shard": choose_shard(F.col(key), [*weights, added])})
    return number_rows(rows, "shard", key, "slot")


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard among 40 equal ones, and where it would be among 41."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = tables.read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_records(rows, [1.0] * shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
