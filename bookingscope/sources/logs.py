"""Layouts of the three raw logs and their validation rules.

Every function takes a lines DataFrame ``(file_name, line_offset, line)`` and
returns a DataFrame; none reads a path. A log's first line in every file is
its header whatever it holds (``line_offset = 0``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingscope.functions.columns import (
    compute_once,
    field,
    is_standard_timestamp,
    parse_integer,
    parse_lenient_timestamp,
    split_fields,
)

# Field names of the 24-field booking log, in file order (its header line).
BOOKING_LOG_COLUMNS = [
    "date_time", "site_name", "posa_continent", "user_location_country",
    "user_location_region", "user_location_city", "orig_destination_distance",
    "user_id", "is_mobile", "is_package", "channel", "srch_ci", "srch_co",
    "srch_adults_cnt", "srch_children_cnt", "srch_rm_cnt", "srch_destination_id",
    "srch_destination_type_id", "is_booking", "cnt", "hotel_continent",
    "hotel_country", "hotel_market", "hotel_cluster",
]
BOOKING_FIELDS = len(BOOKING_LOG_COLUMNS)

# Field names of the 50-field stay log, in file order (its header line).
STAY_LOG_COLUMNS = [
    "srch_id", "date_time", "site_id", "visitor_location_country_id",
    "visitor_hist_starrating", "visitor_hist_adr_usd", "prop_country_id", "prop_id",
    "prop_starrating", "prop_review_score", "prop_brand_bool", "prop_location_score1",
    "prop_location_score2", "prop_log_historical_price", "price_usd", "promotion_flag",
    "srch_destination_id", "srch_length_of_stay", "srch_booking_window",
    "srch_adults_count", "srch_children_count", "srch_room_count",
    "srch_saturday_night_bool", "srch_query_affinity_score", "orig_destination_distance",
    "random_bool",
] + [f"comp{i}_{part}" for i in range(1, 9) for part in ("rate", "inv", "rate_percent_diff")]
STAY_FIELDS = len(STAY_LOG_COLUMNS)

# Positions used by the jobs (0-based).
POS = {name: i for i, name in enumerate(BOOKING_LOG_COLUMNS)}
STAY_POS = {name: i for i, name in enumerate(STAY_LOG_COLUMNS)}

COUNT_FILE_PATH = r"^results/([^/]+)/([^/]+)/dt=([^/]+)/attempt=([^/]+)/"


def _not_header() -> Column:
    return F.col("line_offset") != 0


# ---------------------------------------------------------------- booking log

def split_booking_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with their comma fields as ``f`` and a ``valid`` flag.

    The header test is a plain column comparison so it reaches the Parquet scan.
    """
    split = compute_once(lines.where(_not_header()), f=split_fields("line"))
    return split.withColumn("valid", F.size("f") == BOOKING_FIELDS)


def valid_booking_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not a header and have exactly 24 fields, with ``f``."""
    return split_booking_lines(lines).where(F.col("valid")).drop("valid")


def booked(f: str = "f") -> Column:
    """A line is a booking when field 18 is exactly the text ``1``."""
    return field(f, POS["is_booking"]) == "1"


def child_count(f: str = "f") -> Column:
    return parse_integer(field(f, POS["srch_children_cnt"]), "int")


def bad_child_count(f: str = "f") -> Column:
    return child_count(f).isNull()


def family_booked_guarded(f: str = "f") -> Column:
    """Booked with at least one child; raises if the child count is unreadable.

    The child count is parsed on every valid line, booked or not, and the
    check sits in the same CASE as the test so it cannot be reordered away.
    """
    return (
        F.when(F.size(f) != BOOKING_FIELDS, F.lit(False))
        .when(bad_child_count(f), F.raise_error(F.lit(
            "unparsable child count in booking log field 14")))
        .otherwise(booked(f) & (child_count(f) > 0))
    )


def booking_line_reason() -> Column:
    """Why a line is not loaded: 'header', 'blank', 'field_count', or NULL when valid."""
    return (
        F.when(F.col("line_offset") == 0, F.lit("header"))
        .when(F.col("line") == "", F.lit("blank"))
        .when(F.size(split_fields("line")) != BOOKING_FIELDS, F.lit("field_count"))
    )


# ------------------------------------------------------------------- stay log

def split_stay_lines(lines: DataFrame) -> DataFrame:
    """Non-header, non-empty lines with ``f`` and a 50-field ``valid`` flag."""
    split = compute_once(lines.where(_not_header() & (F.length("line") > 0)), f=split_fields("line"))
    return split.withColumn("valid", F.size("f") == STAY_FIELDS)


def saturday_flag(f: str = "f") -> Column:
    return parse_integer(field(f, STAY_POS["srch_saturday_night_bool"]), "int")


def stay_timestamp(f: str = "f") -> Column:
    return parse_lenient_timestamp(field(f, STAY_POS["date_time"]))


def _typed_stays(lines: DataFrame) -> DataFrame:
    """Valid stay lines with ``saturday_flag`` and ``event_ts`` parsed once each."""
    valid = split_stay_lines(lines).where("valid")
    return compute_once(valid, saturday_flag=saturday_flag(), event_ts=stay_timestamp())


def stay_kept_guarded(keep_parsed: bool = True) -> Column:
    """Keep lines whose timestamp parsed (or failed, with ``keep_parsed=False``).

    The Saturday flag is checked first in the same CASE, so a line with a bad
    flag fails the job even when its timestamp would drop it.
    """
    ts_ok = F.col("event_ts").isNotNull()
    return F.when(F.size("f") != STAY_FIELDS, F.lit(False)).when(F.col("saturday_flag").isNull(), F.raise_error(F.lit(
        "unparsable saturday flag in stay log field 22"))).otherwise(ts_ok if keep_parsed else ~ts_ok)


def read_stay_log(lines: DataFrame) -> DataFrame:
    """Typed stays: valid 50-field lines whose timestamp parses leniently.

    A bad Saturday flag on any valid line fails the job.
    """
    return _typed_stays(lines).where(stay_kept_guarded()).select(
        "file_name", "line_offset", "f", "saturday_flag", "event_ts")


def split_bad_flags(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed stays, and the valid lines whose Saturday flag is unreadable, set aside instead of failing the job."""
    typed = _typed_stays(lines)
    return (typed.where(F.col("saturday_flag").isNotNull() & F.col("event_ts").isNotNull()),
            typed.where(F.col("saturday_flag").isNull()).select("file_name", "line_offset", "line"))


def load_stay_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed stay table and its quarantine of lines with unreadable timestamps."""
    typed = _typed_stays(lines)
    price = field("f", STAY_POS["price_usd"])
    table = typed.where(stay_kept_guarded()).select(
        "file_name", "line_offset",
        field("f", STAY_POS["srch_id"]).alias("srch_id"),
        "event_ts",
        field("f", STAY_POS["prop_id"]).alias("prop_id"),
        field("f", STAY_POS["srch_destination_id"]).alias("srch_destination_id"),
        F.when(price != "NULL", price.try_cast("double")).alias("price_usd"),
        "saturday_flag",
    )
    quarantine = typed.where(stay_kept_guarded(keep_parsed=False)).select(
        "file_name", "line_offset", "line", F.lit("timestamp").alias("reason"))
    return table, quarantine


def kept_stay_lines(lines: DataFrame) -> DataFrame:
    """Valid stay lines whose timestamp parses; fields stay text in ``f``.

    No flag is parsed here: the profile jobs read field 22 as text.
    """
    valid = split_stay_lines(lines).where("valid")
    return compute_once(valid, event_ts=stay_timestamp()).where(F.col("event_ts").isNotNull())


def stay_text(name: str, f: str = "f") -> Column:
    """A stay-log field as text, with the text ``NULL`` read as missing."""
    v = field(f, STAY_POS[name])
    return F.when(v != "NULL", v)


def stay_standard_timestamp(f: str = "f") -> Column:
    return is_standard_timestamp(field(f, STAY_POS["date_time"]))


# ---------------------------------------------------------------- count files

def read_key_counts(lines: DataFrame, header: bool = False, fail_on_error: bool = True) -> DataFrame:
    """Tab-separated ``key<TAB>count`` lines as typed rows with run metadata.

    Every non-empty line is data unless ``header`` drops each file's first line.
    A missing or unparsable count fails the job (``fail_on_error``) or is
    dropped. Extra fields are ignored.
    """
    df = lines.where(F.length("line") > 0)
    if header:
        df = df.where(_not_header())
    df = compute_once(df, _f=split_fields("line", "\t"))
    f = F.col("_f")
    n = parse_integer(field(f, 1), "bigint")
    if fail_on_error:
        n = F.when(n.isNull(), F.raise_error(F.lit("unparsable count in count file"))).otherwise(n)
    typed = df.select(
        "file_name", "line_offset",
        F.regexp_extract("file_name", COUNT_FILE_PATH, 1).alias("kind"),
        F.regexp_extract("file_name", COUNT_FILE_PATH, 2).alias("shard"),
        F.try_to_date(F.regexp_extract("file_name", COUNT_FILE_PATH, 3), "yyyy-MM-dd").alias("run_day"),
        parse_integer(F.regexp_extract("file_name", COUNT_FILE_PATH, 4), "int").alias("attempt"),
        field(f, 0).alias("key"),
        n.alias("n"),
    )
    return typed if fail_on_error else typed.where(F.col("n").isNotNull())
