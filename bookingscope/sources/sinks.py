"""Sinks: tab-separated result folders and unchanged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bookingscope.functions.columns import format_tsv_row


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write rows as tab-separated text with no header or quoting.

    Fails if ``path`` exists. Row order is kept: a sorted DataFrame is written
    as range-partitioned part files in order. ``single_file`` is meant for
    small results only.
    """
    out = df.select(format_tsv_row(*df.columns).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row, unchanged, one file per task."""
    df.select(df[column].alias("value")).write.mode("errorifexists").text(path)
