"""Log-line tables for tests."""

from __future__ import annotations


def lines_df(spark, files: dict[str, list[str]]):
    """A lines table built from {file_name: [line, ...]}, with byte offsets."""
    rows = []
    for name, content in files.items():
        offset = 0
        for line in content:
            rows.append((name, offset, line))
            offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "file_name string, line_offset bigint, line string")
