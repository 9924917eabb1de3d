"""Jobs over earlier runs' tab-separated ``key<TAB>count`` result files.

File names follow ``results/<kind>/<shard>/dt=<day>/attempt=<n>/part-r-NNNNN``;
a day re-run after a failure adds a higher attempt whose files replace the
earlier attempts' files wholesale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.functions.columns import format_tsv_row
from bookingscope.operators.aggregates import last_value_per_key, merge_counts
from bookingscope.operators.ranking import partitioned_sort, secondary_sort, top_k
from bookingscope.sources.logs import read_key_counts

CLUSTER_PREFIX = "results/clusters/"


def load_key_counts(lines: DataFrame) -> DataFrame:
    """Typed rows with run metadata; every non-empty line is data, first lines included."""
    return read_key_counts(lines)


def cluster_count_lines(lines: DataFrame) -> DataFrame:
    """Cluster count lines as the sorting program reads them: each file's first line dropped."""
    cl = lines.where(F.col("file_name").startswith(CLUSTER_PREFIX))
    return read_key_counts(cl, header=True).select(
        F.col("key").alias("hotel_cluster"), F.col("n").alias("bookings"))


def cluster_counts_sorted(lines: DataFrame) -> DataFrame:
    """Every cluster count line re-sorted by id (binary string), then count; no limit."""
    return secondary_sort(cluster_count_lines(lines), "hotel_cluster", "bookings")


def partitioned_cluster_sort(lines: DataFrame, files: int = 4) -> DataFrame:
    """The same rows spread over ``files`` outputs, each cluster wholly in one, each sorted."""
    return partitioned_sort(cluster_count_lines(lines), "hotel_cluster", "bookings", files)


def run_partitioned_cluster_sort(sorted_rows: DataFrame, out: str) -> DataFrame:
    """Write each partition of ``partitioned_cluster_sort`` as one sorted tab-separated file.

    The rows are written as they are partitioned, so file ``i`` holds exactly
    the rows with ``file_index = i``, in order. Returns the written rows with
    their file index, read back.
    """
    sorted_rows.select(format_tsv_row("hotel_cluster", "bookings", "file_index").alias("value")) \
        .write.mode("errorifexists").text(out)
    fields = F.split("value", "\t")
    return sorted_rows.sparkSession.read.text(out).select(
        fields[0].alias("hotel_cluster"), fields[1].cast("bigint").alias("bookings"),
        fields[2].cast("int").alias("file_index"))


def final_attempt_counts(lines: DataFrame) -> DataFrame:
    """Count rows from the highest attempt of each run (kind, shard, run_day) only.

    The per-run maximum is a small aggregate; joining it back lets adaptive
    execution broadcast it when its measured size is small and shuffle
    otherwise.
    """
    counts = read_key_counts(lines)
    runs = ["kind", "shard", "run_day"]
    last = counts.groupBy(*runs).agg(F.max("attempt").alias("attempt"))
    return counts.join(last, runs + ["attempt"], "left_semi")


def merge_count_runs(lines: DataFrame) -> DataFrame:
    """One total per (kind, key) over the final attempt of every run."""
    merged = merge_counts(final_attempt_counts(lines), keys=("kind", "key"), value="n")
    return merged.orderBy("kind", F.col("n").desc(), "key")


def top_clusters_from_count_runs(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clusters with the largest merged counts."""
    merged = merge_counts(final_attempt_counts(lines).where(F.col("kind") == "clusters"),
                          keys=("key",), value="n")
    return top_k(merged, k, key="key", value="n").select(
        F.col("key").alias("hotel_cluster"), F.col("n").alias("bookings"))


def last_count_per_key(lines: DataFrame) -> DataFrame:
    """Per (file, key) the count of the key's last line: later lines overwrite earlier ones."""
    counts = read_key_counts(lines)
    return last_value_per_key(counts, ["file_name", "key"], "n", "line_offset").orderBy("file_name", "key")


# ------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, over tables
# registered under their own names; the tests compare the jobs with them.

_PATH = r"'^results/([^/]+)/([^/]+)/dt=([^/]+)/attempt=([^/]+)/'"

_KEY_COUNTS = r"""
WITH s AS (
  SELECT file_name, line_offset,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM count_files WHERE line <> ''),
kc AS (
  SELECT file_name, line_offset,
         regexp_extract(file_name, """ + _PATH + r""", 1) AS kind,
         regexp_extract(file_name, """ + _PATH + r""", 2) AS shard,
         TRY_CAST(regexp_extract(file_name, """ + _PATH + r""", 3) AS DATE) AS run_day,
         TRY_CAST(regexp_extract(file_name, """ + _PATH + r""", 4) AS INTEGER) AS attempt,
         f[1] AS key,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
              THEN CAST(f[2] AS BIGINT) ELSE error('unparsable count') END AS n
  FROM s),
final AS (
  SELECT * FROM kc
  WHERE attempt = (SELECT max(attempt) FROM kc k2
                   WHERE k2.kind = kc.kind AND k2.shard = kc.shard AND k2.run_day = kc.run_day))
"""

LOAD_KEY_COUNTS_SQL = _KEY_COUNTS + "SELECT * FROM kc"

MERGE_COUNT_RUNS_SQL = _KEY_COUNTS + r"""
SELECT kind, key, CAST(sum(n) AS BIGINT) AS n FROM final GROUP BY 1, 2 ORDER BY kind, n DESC, key
"""

TOP_CLUSTERS_FROM_COUNT_RUNS_SQL = _KEY_COUNTS + r"""
SELECT key AS hotel_cluster, CAST(sum(n) AS BIGINT) AS bookings FROM final WHERE kind = 'clusters'
GROUP BY 1 ORDER BY bookings DESC, hotel_cluster LIMIT 10
"""

LAST_COUNT_PER_KEY_SQL = _KEY_COUNTS + r"""
SELECT file_name, key, arg_max(n, line_offset) AS n FROM kc GROUP BY 1, 2 ORDER BY 1, 2
"""

CLUSTER_COUNTS_SORTED_SQL = r"""
WITH s AS (
  SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM count_files
  WHERE starts_with(file_name, 'results/clusters/') AND line_offset <> 0 AND line <> '')
SELECT f[1] AS hotel_cluster,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
            THEN CAST(f[2] AS BIGINT) ELSE error('unparsable count') END AS bookings
FROM s ORDER BY hotel_cluster, bookings
"""
