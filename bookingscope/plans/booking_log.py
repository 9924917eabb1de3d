"""Jobs over the raw booking log.

Each takes the lines DataFrame ``(file_name, line_offset, line)`` and returns
a lazy DataFrame; the ``run_*`` functions write outputs. Ids stay exact text
throughout (``07`` and ``7`` are different clusters) and sort in binary
string order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.functions.columns import compute_once, field, is_integer_text, split_fields
from bookingscope.operators.aggregates import count_by_key
from bookingscope.operators.ranking import count_order, sort_by_key, top_k, top_k_per_group
from bookingscope.operators.sampling import capped_sample
from bookingscope.sources.logs import (
    BOOKING_FIELDS,
    BOOKING_LOG_COLUMNS,
    POS,
    bad_child_count,
    child_count,
    booked,
    booking_line_reason,
    family_booked_guarded,
    split_booking_lines,
    valid_booking_lines,
)
from bookingscope.sources.sinks import write_tsv

TOP_FAMILY_K = 14
TOP_CLUSTERS_K = 10


def booked_counts(lines: DataFrame, keys: dict[str, int]) -> DataFrame:
    """Booked valid lines per key, keys given as ``{column: position}``."""
    valid = valid_booking_lines(lines).where(booked())
    return count_by_key(valid.select(*[field("f", p).alias(n) for n, p in keys.items()]),
                        *keys, name="bookings")


def hotel_cluster_bookings(lines: DataFrame) -> DataFrame:
    """Booked lines per hotel cluster (field 23), in cluster id order."""
    return sort_by_key(booked_counts(lines, {"hotel_cluster": POS["hotel_cluster"]}), "hotel_cluster")


def state_bookings(lines: DataFrame, key: str = "user_location_region",
                   position: int | None = None) -> DataFrame:
    """Booked lines per user location region (field 4), or any other field."""
    pos = POS[key] if position is None else position
    return sort_by_key(booked_counts(lines, {key: pos}), key)


def family_lines(lines: DataFrame) -> DataFrame:
    """Valid lines that are bookings with children; an unreadable child count fails the job."""
    return valid_booking_lines(lines).where(family_booked_guarded())


def family_destination_counts(lines: DataFrame) -> DataFrame:
    """Family bookings per searched destination (field 16), in id order."""
    fam = family_lines(lines).select(field("f", POS["srch_destination_id"]).alias("destination_id"))
    return sort_by_key(count_by_key(fam, "destination_id", name="bookings"), "destination_id")


def top_family_destinations(lines: DataFrame, k: int = TOP_FAMILY_K) -> DataFrame:
    """The ``k`` destinations with most family bookings, over the whole input."""
    return top_k(family_destination_counts(lines), k, key="destination_id", value="bookings")


def top_hotel_clusters(lines: DataFrame, k: int = TOP_CLUSTERS_K) -> DataFrame:
    """The ``k`` most-booked clusters, count descending then id."""
    return top_k(hotel_cluster_bookings(lines), k, key="hotel_cluster", value="bookings")


def country_popular_destinations(lines: DataFrame, k: int = TOP_FAMILY_K) -> DataFrame:
    """Per hotel country (field 21), the ``k`` destinations with most bookings."""
    counts = booked_counts(lines, {"country_id": POS["hotel_country"],
                                   "destination_id": POS["srch_destination_id"]})
    ranked = top_k_per_group(counts, "country_id", count_order("bookings", "destination_id"), k,
                             rank_col="rank_in_country")
    return ranked.orderBy("country_id", "rank_in_country")


def top_family_destinations_per_file(lines: DataFrame, k: int = TOP_FAMILY_K) -> DataFrame:
    """Per input file, its ``k`` destinations with most family bookings."""
    fam = family_lines(lines).select(
        "file_name", field("f", POS["srch_destination_id"]).alias("destination_id"))
    counts = count_by_key(fam, "file_name", "destination_id", name="bookings")
    ranked = top_k_per_group(counts, "file_name", count_order("bookings", "destination_id"), k,
                             rank_col="rank_in_file")
    return ranked.orderBy("file_name", "rank_in_file")


def family_destination_counts_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Family counts that set aside lines with unreadable child counts instead of failing.

    Returns ``(counts, quarantine)``; the quarantine holds file_name,
    line_offset and line of every valid line whose child count is bad.
    """
    valid = valid_booking_lines(lines)
    quarantine = valid.where(bad_child_count()).select("file_name", "line_offset", "line")
    good = valid.where(booked() & (child_count() > 0))
    counts = count_by_key(good.select(field("f", POS["srch_destination_id"]).alias("destination_id")),
                          "destination_id", name="bookings")
    return sort_by_key(counts, "destination_id"), quarantine


def load_booking_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The named 24-column table of valid lines and the quarantine of the rest.

    Fields stay exact text. The quarantine carries the line and a reason:
    ``header``, ``blank`` or ``field_count``.
    """
    valid = valid_booking_lines(lines).select(
        "file_name", "line_offset", *[field("f", i).alias(n) for i, n in enumerate(BOOKING_LOG_COLUMNS)])
    quarantine = (lines.withColumn("reason", booking_line_reason())
                  .where(F.col("reason").isNotNull())
                  .select("file_name", "line_offset", "line", "reason"))
    return valid, quarantine


def booking_log_line_audit(lines: DataFrame) -> DataFrame:
    """Per file, line counts by validation outcome; header + blank + bad + valid = total."""
    lines = compute_once(lines, _f=split_fields("line"))
    f = F.col("_f")
    header = F.col("line_offset") == 0
    blank = ~header & (F.col("line") == "")
    bad = ~header & ~blank & (F.size(f) != BOOKING_FIELDS)
    valid = ~header & ~blank & ~bad
    flag = field(f, POS["is_booking"])
    child = field(f, POS["srch_children_cnt"])
    child_ok = is_integer_text(child) & child.try_cast("int").isNotNull()

    def n(cond):
        return F.count_if(cond).cast("bigint")

    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        n(header).alias("header_lines"),
        n(blank).alias("blank_lines"),
        n(bad).alias("bad_field_count"),
        n(valid).alias("valid_lines"),
        n(valid & (flag == "1")).alias("booked_lines"),
        n(valid & ~flag.isin("0", "1")).alias("odd_booking_flags"),
        n(valid & ~F.coalesce(child_ok, F.lit(False))).alias("bad_child_counts"),
    ).orderBy("file_name")


def downsample_booking_lines(lines: DataFrame, fraction: float = 0.5, cap: int = 10000,
                             seed: int = 42) -> DataFrame:
    """Each line kept with probability ``fraction``, then a uniform ``cap`` of those.

    Every line is a candidate (headers and junk too) and stays unchanged. The
    draw hashes (seed, file_name, line_offset), so the sample is repeatable
    and independent of partitioning.
    """
    return capped_sample(lines.select("file_name", "line_offset", "line"), fraction, cap, seed,
                         ["file_name", "line_offset"])


def downsample_per_file_cap(lines: DataFrame, fraction: float = 0.5, cap: int = 10000,
                            seed: int = 42) -> DataFrame:
    """As ``downsample_booking_lines`` with the cap applied to each file separately."""
    return capped_sample(lines.select("file_name", "line_offset", "line"), fraction, cap, seed,
                         ["file_name", "line_offset"], group_cols=["file_name"])


# ------------------------------------------------------------------ writers

def run_hotel_cluster_bookings(lines: DataFrame, out: str) -> None:
    write_tsv(hotel_cluster_bookings(lines), out)


def run_top_family_destinations(spark, lines: DataFrame, counts_out: str, top_out: str,
                                k: int = TOP_FAMILY_K) -> DataFrame:
    """Two stages: write family counts, then rank what was written; returns the top ``k``.

    Stage 2 starts only after stage 1 wrote its output; reading the written
    counts back cuts the lineage between the stages.
    """
    from bookingscope.sources.logs import read_key_counts

    write_tsv(family_destination_counts(lines), counts_out)
    stage1 = spark.read.text(counts_out).select(
        F.lit("stage1").alias("file_name"), F.lit(1).cast("bigint").alias("line_offset"),
        F.col("value").alias("line"))
    counts = read_key_counts(stage1).select(F.col("key").alias("destination_id"),
                                            F.col("n").alias("bookings"))
    top = top_k(counts, k, key="destination_id", value="bookings")
    write_tsv(top, top_out)
    return top


def run_downsample(lines: DataFrame, out: str, **kw) -> None:
    """Write the kept lines unchanged as a text folder."""
    from bookingscope.sources.sinks import write_lines
    write_lines(downsample_booking_lines(lines, **kw), out)


# ------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, over tables
# registered under their own names; the tests compare the jobs with them.

_VALID_BOOKING_LINES = r"""
WITH split AS (
  SELECT file_name, line_offset, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM booking_log_lines WHERE line_offset <> 0),
ok AS (SELECT * FROM split WHERE len(f) = 24)
"""

_BAD_CHILD = r"(NOT regexp_full_match(f[15], '[+-]?[0-9]+') OR TRY_CAST(f[15] AS INTEGER) IS NULL)"

_FAMILY = (r"CASE WHEN " + _BAD_CHILD + r" THEN error('unparsable child count') "
           r"ELSE f[19] = '1' AND TRY_CAST(f[15] AS INTEGER) > 0 END")

HOTEL_CLUSTER_BOOKINGS_SQL = _VALID_BOOKING_LINES + r"""
SELECT f[24] AS hotel_cluster, count(*) AS bookings
FROM ok WHERE f[19] = '1' GROUP BY 1 ORDER BY 1
"""

STATE_BOOKINGS_SQL = _VALID_BOOKING_LINES + r"""
SELECT f[5] AS user_location_region, count(*) AS bookings
FROM ok WHERE f[19] = '1' GROUP BY 1 ORDER BY 1
"""

TOP_HOTEL_CLUSTERS_SQL = _VALID_BOOKING_LINES + r"""
SELECT f[24] AS hotel_cluster, count(*) AS bookings
FROM ok WHERE f[19] = '1' GROUP BY 1 ORDER BY bookings DESC, hotel_cluster LIMIT 10
"""

FAMILY_DESTINATION_COUNTS_SQL = _VALID_BOOKING_LINES + r"""
SELECT f[17] AS destination_id, count(*) AS bookings
FROM ok WHERE """ + _FAMILY + r""" GROUP BY 1 ORDER BY 1
"""

TOP_FAMILY_DESTINATIONS_SQL = _VALID_BOOKING_LINES + r"""
SELECT f[17] AS destination_id, count(*) AS bookings
FROM ok WHERE """ + _FAMILY + r""" GROUP BY 1 ORDER BY bookings DESC, destination_id LIMIT 14
"""

FAMILY_DESTINATION_COUNTS_QUARANTINE_SQL = _VALID_BOOKING_LINES + r"""
SELECT f[17] AS destination_id, count(*) AS bookings
FROM ok WHERE NOT """ + _BAD_CHILD + r""" AND f[19] = '1' AND TRY_CAST(f[15] AS INTEGER) > 0
GROUP BY 1 ORDER BY 1
"""

COUNTRY_POPULAR_DESTINATIONS_SQL = _VALID_BOOKING_LINES + r"""
, c AS (SELECT f[22] AS country_id, f[17] AS destination_id, count(*) AS bookings
        FROM ok WHERE f[19] = '1' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country_id
                 ORDER BY bookings DESC, destination_id) AS INTEGER) AS rank_in_country FROM c)
SELECT country_id, destination_id, bookings, rank_in_country FROM r
WHERE rank_in_country <= 14 ORDER BY country_id, rank_in_country
"""

TOP_FAMILY_DESTINATIONS_PER_FILE_SQL = _VALID_BOOKING_LINES + r"""
, c AS (SELECT file_name, f[17] AS destination_id, count(*) AS bookings
        FROM ok WHERE """ + _FAMILY + r""" GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_name
                 ORDER BY bookings DESC, destination_id) AS INTEGER) AS rank_in_file FROM c)
SELECT file_name, destination_id, bookings, rank_in_file FROM r
WHERE rank_in_file <= 14 ORDER BY file_name, rank_in_file
"""

LOAD_BOOKING_LOG_SQL = _VALID_BOOKING_LINES + "SELECT file_name, line_offset, " + ", ".join(
    f"f[{i + 1}] AS {name}" for i, name in enumerate(BOOKING_LOG_COLUMNS)) + " FROM ok"

BOOKING_LOG_LINE_AUDIT_SQL = r"""
WITH s AS (
  SELECT file_name, line_offset, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM booking_log_lines),
t AS (
  SELECT *, line_offset = 0 AS is_header,
         line_offset <> 0 AND line = '' AS is_blank,
         line_offset <> 0 AND line <> '' AND len(f) <> 24 AS is_bad
  FROM s),
u AS (SELECT *, NOT is_header AND NOT is_blank AND NOT is_bad AS is_valid FROM t)
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE is_blank) AS blank_lines,
       count(*) FILTER (WHERE is_bad) AS bad_field_count,
       count(*) FILTER (WHERE is_valid) AS valid_lines,
       count(*) FILTER (WHERE is_valid AND f[19] = '1') AS booked_lines,
       count(*) FILTER (WHERE is_valid AND f[19] NOT IN ('0', '1')) AS odd_booking_flags,
       count(*) FILTER (WHERE is_valid AND """ + _BAD_CHILD + r""") AS bad_child_counts
FROM u GROUP BY file_name ORDER BY file_name
"""
