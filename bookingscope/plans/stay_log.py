"""Jobs over the raw stay log (50 comma fields, header first in every file)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.functions.columns import compute_once, field, is_integer_text, month_of_year, parse_decimal, weekend_indicators
from bookingscope.operators.quantiles import exact_quantiles
from bookingscope.session import materialize
from bookingscope.sources.logs import (
    STAY_POS,
    kept_stay_lines,
    read_stay_log,
    split_bad_flags,
    split_stay_lines,
    stay_standard_timestamp,
    stay_text,
    stay_timestamp,
)


def _weekend_split(stays: DataFrame, *keys) -> DataFrame:
    weekend, weekday = weekend_indicators("saturday_flag")
    return stays.groupBy(*keys).agg(
        F.sum(weekend).cast("bigint").alias("weekend_bookings"),
        F.sum(weekday).cast("bigint").alias("weekday_bookings"),
        F.count(F.lit(1)).alias("total_bookings"),
    )


def monthly_weekend_bookings(lines: DataFrame) -> DataFrame:
    """Per calendar month (years merged): flagged Saturday-night lines, the others, all.

    Every valid line counts; there is no booking filter. A flag equal to 1 is
    a weekend (``01`` too); any other integer is a weekday; an unreadable flag
    fails the job. Months without lines are absent.
    """
    stays = read_stay_log(lines).withColumn("month", month_of_year("event_ts"))
    return _weekend_split(stays, "month").orderBy("month")


def monthly_weekend_bookings_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same split over lines with a readable flag, and the lines without one."""
    stays, bad = split_bad_flags(lines)
    return _weekend_split(stays.withColumn("month", month_of_year("event_ts")), "month").orderBy("month"), bad


def weekend_split_by_year_month(lines: DataFrame) -> DataFrame:
    """The same split per (year, month) of the rolled-over date; years stay as written."""
    stays = read_stay_log(lines).select(
        F.year("event_ts").alias("year"), month_of_year("event_ts").alias("month"), "saturday_flag")
    return _weekend_split(stays, "year", "month").orderBy("year", "month")


def stay_log_line_audit(lines: DataFrame) -> DataFrame:
    """Per file, line counts by outcome, separating timestamps that parse only leniently."""
    from bookingscope.functions.columns import is_standard_timestamp, parse_lenient_timestamp, split_fields
    from bookingscope.sources.logs import STAY_FIELDS

    lines = compute_once(lines, _f=split_fields("line"))
    f = F.col("_f")
    header = F.col("line_offset") == 0
    blank = ~header & (F.col("line") == "")
    bad = ~header & ~blank & (F.size(f) != STAY_FIELDS)
    full = ~header & ~blank & ~bad
    ts_text = field(f, STAY_POS["date_time"])
    lines = compute_once(lines, _ts=F.when(full, parse_lenient_timestamp(ts_text)),
                         _std=F.coalesce(is_standard_timestamp(ts_text), F.lit(False)))
    parsed = full & F.col("_ts").isNotNull()
    standard = F.col("_std")

    def n(cond):
        return F.count_if(cond).cast("bigint")

    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        n(header).alias("header_lines"),
        n(blank).alias("blank_lines"),
        n(bad).alias("bad_field_count"),
        n(full & ~parsed).alias("bad_timestamp"),
        n(parsed & ~standard).alias("nonstandard_timestamp"),
        n(parsed & standard).alias("good_lines"),
    ).orderBy("file_name")


def property_price_summary(lines: DataFrame) -> DataFrame:
    """Per property: appearances, distinct searches, and min / median / max shown price."""
    kept = materialize(kept_stay_lines(lines).select(
        stay_text("prop_id").alias("prop_id"),
        stay_text("srch_id").alias("srch_id"),
        parse_decimal(stay_text("price_usd")).alias("price"),
    ), "shown-prices")
    base = kept.groupBy("prop_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_distinct("srch_id").alias("searches"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    med = exact_quantiles(kept.where(F.col("price").isNotNull()), ["prop_id"], "price", {"median_price": 0.5})
    med = med.select(F.col("prop_id").alias("_prop"), "median_price")
    return base.join(med, F.col("prop_id").eqNullSafe(F.col("_prop")), "left").select(
        "prop_id", "appearances", "searches", "min_price", "median_price", "max_price")


def competitor_rate_position(lines: DataFrame) -> DataFrame:
    """Per destination: lines, lines with a known competitor rate, cheaper everywhere, dearer somewhere."""
    rates = [field("f", STAY_POS[f"comp{i}_rate"]) for i in range(1, 9)]
    known = [r.isin("1", "0", "-1") for r in rates]
    any_known = F.greatest(*[k.cast("int") for k in known]) == 1
    any_higher = F.greatest(*[F.coalesce((r == "-1").cast("int"), F.lit(0)) for r in rates]) == 1
    any_lower = F.greatest(*[F.coalesce((r == "1").cast("int"), F.lit(0)) for r in rates]) == 1
    kept = kept_stay_lines(lines).select(
        stay_text("srch_destination_id").alias("srch_destination_id"),
        any_known.alias("k"), any_higher.alias("h"), any_lower.alias("l"))
    return kept.groupBy("srch_destination_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("k").cast("bigint").alias("lines_with_rates"),
        F.count_if(F.col("k") & ~F.col("h") & F.col("l")).cast("bigint").alias("cheaper_everywhere"),
        F.count_if("h").cast("bigint").alias("dearer_somewhere"),
    )


def destination_stay_profile(lines: DataFrame) -> DataFrame:
    """Per destination: searches, mean stay, mean booking window, share spanning a Saturday night.

    A search is a distinct srch_id; its first kept line by (file_name,
    line_offset) supplies its values, picked with ``min_by`` in one aggregate.
    """
    kept = kept_stay_lines(lines).select(
        stay_text("srch_id").alias("srch_id"),
        F.struct(
            "file_name", "line_offset",
            stay_text("srch_destination_id").alias("dest"),
            field("f", STAY_POS["srch_length_of_stay"]).alias("los"),
            field("f", STAY_POS["srch_booking_window"]).alias("bw"),
            field("f", STAY_POS["srch_saturday_night_bool"]).alias("sat"),
        ).alias("v"),
    )
    first = kept.groupBy("srch_id").agg(F.min("v").alias("v")).select("v.*")

    def as_int(c):
        return F.when(is_integer_text(c), c.try_cast("bigint"))

    return first.groupBy(F.col("dest").alias("srch_destination_id")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.avg(as_int(F.col("los"))).alias("mean_length_of_stay"),
        F.avg(as_int(F.col("bw"))).alias("mean_booking_window"),
        (F.count_if(F.coalesce(as_int(F.col("sat")) == 1, F.lit(False))) / F.count(F.lit(1))).alias("saturday_share"),
    )


def load_stay_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed stays and the quarantine of lines whose timestamp does not parse."""
    from bookingscope.sources.logs import load_stay_log as _load
    return _load(lines)


__all__ = [
    "monthly_weekend_bookings", "weekend_split_by_year_month", "stay_log_line_audit",
    "property_price_summary", "competitor_rate_position", "destination_stay_profile",
    "load_stay_log", "split_stay_lines", "stay_standard_timestamp", "stay_timestamp",
]


# ------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, over tables
# registered under their own names; the tests compare the jobs with them.

_TS = r"'^\s*(\d{1,4})/(\d{1,4})/(\d{1,4}) +(\d{1,4}):(\d{1,4})(\D|$)'"


def _part(i: int) -> str:
    return f"TRY_CAST(regexp_extract(f[2], {_TS}, {i}) AS BIGINT)"


_STAY_LINES = r"""
WITH split AS (
  SELECT file_name, line_offset, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM stay_log_lines WHERE line_offset <> 0 AND line <> ''),
full_lines AS (
  SELECT *,
    TRY_CAST(CASE WHEN regexp_full_match(f[23], '[+-]?[0-9]+') THEN f[23] END AS INTEGER) AS flag,
    CASE WHEN regexp_matches(f[2], """ + _TS + r""") THEN
      make_timestamp(""" + _part(3) + r""", 1, 1, 0, 0, 0)
      + to_months(CAST(""" + _part(1) + r""" - 1 AS INTEGER))
      + to_days(CAST(""" + _part(2) + r""" - 1 AS INTEGER))
      + to_hours(""" + _part(4) + r""") + to_minutes(""" + _part(5) + r""") END AS ts
  FROM split WHERE len(f) = 50),
stays AS (
  SELECT * FROM full_lines
  WHERE CASE WHEN flag IS NULL THEN error('unparsable saturday flag') ELSE ts IS NOT NULL END)
"""

MONTHLY_WEEKEND_BOOKINGS_SQL = _STAY_LINES + r"""
SELECT CAST(month(ts) AS INTEGER) AS month,
       count(*) FILTER (WHERE flag = 1) AS weekend_bookings,
       count(*) FILTER (WHERE flag <> 1) AS weekday_bookings,
       count(*) AS total_bookings
FROM stays GROUP BY 1 ORDER BY 1
"""

MONTHLY_WEEKEND_BOOKINGS_QUARANTINE_SQL = MONTHLY_WEEKEND_BOOKINGS_SQL.replace(
    "CASE WHEN flag IS NULL THEN error('unparsable saturday flag') ELSE ts IS NOT NULL END",
    "flag IS NOT NULL AND ts IS NOT NULL")

WEEKEND_SPLIT_BY_YEAR_MONTH_SQL = _STAY_LINES + r"""
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       count(*) FILTER (WHERE flag = 1) AS weekend_bookings,
       count(*) FILTER (WHERE flag <> 1) AS weekday_bookings,
       count(*) AS total_bookings
FROM stays GROUP BY 1, 2 ORDER BY 1, 2
"""

LOAD_STAY_LOG_SQL = _STAY_LINES + r"""
SELECT file_name, line_offset, f[1] AS srch_id, CAST(ts AS TIMESTAMP) AS event_ts, f[8] AS prop_id,
       f[17] AS srch_destination_id,
       CASE WHEN f[15] <> 'NULL' THEN TRY_CAST(f[15] AS DOUBLE) END AS price_usd,
       flag AS saturday_flag
FROM stays
"""

STAY_LOG_LINE_AUDIT_SQL = r"""
WITH s AS (
  SELECT file_name, line_offset, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM stay_log_lines),
t AS (
  SELECT *, line_offset = 0 AS is_header,
         line_offset <> 0 AND line = '' AS is_blank,
         line_offset <> 0 AND line <> '' AND len(f) <> 50 AS is_bad FROM s),
u AS (
  SELECT *, NOT is_header AND NOT is_blank AND NOT is_bad AS is_full,
    regexp_matches(f[2], """ + _TS + r""")
      AND TRY_CAST(make_timestamp(""" + _part(3) + r""", 1, 1, 0, 0, 0) AS TIMESTAMP) IS NOT NULL AS parses,
    regexp_full_match(f[2], '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
      AND TRY_CAST(substr(f[2], 7, 4) || '-' || substr(f[2], 1, 2) || '-' || substr(f[2], 4, 2) AS DATE) IS NOT NULL
      AND TRY_CAST(substr(f[2], 12, 2) AS INTEGER) <= 23
      AND TRY_CAST(substr(f[2], 15, 2) AS INTEGER) <= 59 AS standard
  FROM t)
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (WHERE is_header) AS header_lines,
       count(*) FILTER (WHERE is_blank) AS blank_lines,
       count(*) FILTER (WHERE is_bad) AS bad_field_count,
       count(*) FILTER (WHERE is_full AND NOT parses) AS bad_timestamp,
       count(*) FILTER (WHERE is_full AND parses AND NOT standard) AS nonstandard_timestamp,
       count(*) FILTER (WHERE is_full AND parses AND standard) AS good_lines
FROM u GROUP BY file_name ORDER BY file_name
"""

_KEPT_STAY_LINES = r"""
WITH split AS (
  SELECT file_name, line_offset, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM stay_log_lines WHERE line_offset <> 0 AND line <> ''),
kept AS (
  SELECT * FROM split
  WHERE len(f) = 50 AND regexp_matches(f[2], """ + _TS + r"""))
"""

PROPERTY_PRICE_SUMMARY_SQL = _KEPT_STAY_LINES + r"""
, p AS (SELECT CASE WHEN f[8] <> 'NULL' THEN f[8] END AS prop_id,
               CASE WHEN f[1] <> 'NULL' THEN f[1] END AS srch_id,
               CASE WHEN regexp_full_match(f[15], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(f[15] AS DOUBLE) END AS price FROM kept),
base AS (SELECT prop_id, count(*) AS appearances, count(DISTINCT srch_id) AS searches,
                min(price) AS min_price, max(price) AS max_price FROM p GROUP BY prop_id),
ranked AS (SELECT prop_id, price,
                  row_number() OVER (PARTITION BY prop_id ORDER BY price) AS rn,
                  count(*) OVER (PARTITION BY prop_id) AS n
           FROM p WHERE price IS NOT NULL),
med AS (SELECT prop_id, price AS median_price FROM ranked
        WHERE rn = CAST(ceil(CAST(0.5 AS DECIMAL(20, 10)) * n) AS BIGINT))
SELECT b.prop_id, appearances, searches, min_price, median_price, max_price
FROM base b LEFT JOIN med m ON b.prop_id IS NOT DISTINCT FROM m.prop_id
"""

COMPETITOR_RATE_POSITION_SQL = _KEPT_STAY_LINES + r"""
, r AS (SELECT CASE WHEN f[17] <> 'NULL' THEN f[17] END AS srch_destination_id,
               [f[27], f[30], f[33], f[36], f[39], f[42], f[45], f[48]] AS rates FROM kept),
k AS (SELECT srch_destination_id,
             len(list_filter(rates, lambda x: x IN ('1', '0', '-1'))) > 0 AS known,
             len(list_filter(rates, lambda x: x = '-1')) > 0 AS higher,
             len(list_filter(rates, lambda x: x = '1')) > 0 AS lower FROM r)
SELECT srch_destination_id, count(*) AS lines,
       count(*) FILTER (WHERE known) AS lines_with_rates,
       count(*) FILTER (WHERE known AND NOT higher AND lower) AS cheaper_everywhere,
       count(*) FILTER (WHERE higher) AS dearer_somewhere
FROM k GROUP BY srch_destination_id
"""

DESTINATION_STAY_PROFILE_SQL = _KEPT_STAY_LINES + r"""
, firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CASE WHEN f[1] <> 'NULL' THEN f[1] END
                                 ORDER BY file_name, line_offset) AS rn FROM kept) WHERE rn = 1),
v AS (SELECT CASE WHEN f[17] <> 'NULL' THEN f[17] END AS srch_destination_id,
             CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+') THEN TRY_CAST(f[18] AS BIGINT) END AS los,
             CASE WHEN regexp_full_match(f[19], '[+-]?[0-9]+') THEN TRY_CAST(f[19] AS BIGINT) END AS bw,
             CASE WHEN regexp_full_match(f[23], '[+-]?[0-9]+') THEN TRY_CAST(f[23] AS BIGINT) END AS sat
      FROM firsts)
SELECT srch_destination_id, count(*) AS searches, avg(los) AS mean_length_of_stay,
       avg(bw) AS mean_booking_window,
       CAST(count(*) FILTER (WHERE sat = 1) AS DOUBLE) / count(*) AS saturday_share
FROM v GROUP BY srch_destination_id
"""
