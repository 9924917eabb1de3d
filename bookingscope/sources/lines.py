"""Line-oriented sources: every log arrives as ``(file_name, line_offset, line)``.

The jobs never see paths. They take a DataFrame of lines, so the same job
runs on a landed Parquet table of lines or on raw text files read here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES_SCHEMA = "file_name string, line_offset bigint, line string"


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of log lines with columns file_name, line_offset, line."""
    return spark.read.parquet(path).select("file_name", "line_offset", "line")


def with_line_offsets(raw: DataFrame, relative_to: str | None = None) -> DataFrame:
    """Attach each line's byte offset within its file to a text scan.

    ``raw`` must come from ``spark.read.text`` (batch or a micro-batch of a
    file stream) with ``_metadata.file_path`` and ``_metadata.file_block_start``
    selected as ``file_path`` and ``block_start`` and a ``row_id`` taken from
    ``monotonically_increasing_id()`` right after the scan. Lines are assumed
    to end in a single ``\\n`` byte.

    Offsets are computed without moving a file through one task: a split's
    lines are numbered in scan order, a small per-split table of byte totals
    gives each split its starting offset by a running sum over the file's
    splits, and that offset is added to the bytes before each line within its
    split.
    """
    sized = raw.withColumn("nbytes", F.octet_length("line") + 1)
    in_split = Window.partitionBy("file_path", "block_start").orderBy("row_id")
    local = sized.withColumn(
        "local_offset",
        F.coalesce(F.sum("nbytes").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    split_bytes = sized.groupBy("file_path", "block_start").agg(F.sum("nbytes").alias("split_bytes"))
    over_file = Window.partitionBy("file_path").orderBy("block_start")
    split_start = split_bytes.withColumn(
        "split_start",
        F.coalesce(F.sum("split_bytes").over(over_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("split_bytes")
    out = local.join(split_start, ["file_path", "block_start"])
    name = F.col("file_path")
    if relative_to is not None:
        prefix = relative_to.rstrip("/") + "/"
        name = F.when(name.startswith(prefix), F.expr(f"substring(file_path, {len(prefix) + 1})")).otherwise(name)
    return out.select(
        name.alias("file_name"),
        (F.col("split_start") + F.col("local_offset")).cast("bigint").alias("line_offset"),
        F.col("line"),
    )


def scan_text_with_metadata(df: DataFrame) -> DataFrame:
    """Select the columns ``with_line_offsets`` needs from a text scan."""
    return df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )


def read_text_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Raw text files as ``(file_name, line_offset, line)``, like the landed tables.

    ``root``, when given, is stripped from the front of each file path so names
    are relative to the landing folder.
    """
    raw = scan_text_with_metadata(spark.read.option("recursiveFileLookup", "true").text(path))
    return with_line_offsets(raw, relative_to=_as_uri(root) if root else None)


def _as_uri(path: str) -> str:
    return path if ":" in path.split("/")[0] else "file:" + path
