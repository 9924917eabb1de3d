"""Column expressions for delimited log lines.

Every function here returns a Spark ``Column`` built only from built-in
expressions, so it runs inside whole-stage codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict signed decimal integer: optional sign, then ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Lenient month/day/year hour:minute; each number has 1 to 4 digits and
# anything after the minutes is ignored.
LENIENT_TIMESTAMP = r"^\s*(\d{1,4})/(\d{1,4})/(\d{1,4}) +(\d{1,4}):(\d{1,4})(?!\d)"

# The canonical form MM/dd/yyyy HH:mm with nothing after it.
STANDARD_TIMESTAMP = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z"

# A calendar date written exactly yyyy-MM-dd.
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line, sep: str = ",") -> Column:
    """Split a line on every ``sep`` with no quoting or trimming.

    Trailing empty fields are discarded, as a plain string split does, so a
    row that ends in extra separators keeps its field count while a row whose
    last field is empty loses one.
    """
    escaped = "\\t" if sep == "\t" else "\\" + sep if sep in ".|+*?^$()[]{}\\" else sep
    stripped = F.regexp_replace(_col(line), f"(?:{escaped})+\\z", "")
    return F.split(stripped, escaped)


def field(fields, position: int) -> Column:
    """Field ``position`` (0-based) of a split array; NULL past the end."""
    return F.get(_col(fields), position)


def is_integer_text(text) -> Column:
    """True when ``text`` is a signed decimal integer (range not checked)."""
    return _col(text).rlike(INTEGER_TEXT)


def parse_integer(text, dtype: str = "int") -> Column:
    """Strict decimal parse: NULL for blanks, padding, decimals and overflow."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(dtype))


def parse_decimal(text) -> Column:
    """A double from digits with at most one point and an optional leading sign; NULL for any other text."""
    c = _col(text)
    return F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)\z"), c.try_cast("double"))


def parse_lenient_timestamp(text) -> Column:
    """Lenient ``M/D/Y H:Mi`` parse to ``timestamp_ntz``; NULL when it fails.

    Out-of-range parts roll over the way a lenient calendar does: month 13 is
    January of the next year, 02/30 is 2 March, day 0 is the last day of the
    previous month and hour 24 is the next day. Years stay as written, so a
    two-digit year 15 is the year 15.
    """
    c = _col(text)
    # One anchored match validates the shape; the numbers are then the first
    # five runs of digits, taken with a single split instead of five extracts.
    numbers = F.array_remove(F.split(c, "[^0-9]+", 7), "")
    month, day, year, hour, minute = [F.get(numbers, i).try_cast("int") for i in range(5)]
    start = F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    shift = F.try_make_interval(
        F.lit(0), month - 1, F.lit(0), day - 1, hour, minute, F.lit(0).cast("decimal(18,6)")
    )
    return F.when(c.rlike(LENIENT_TIMESTAMP), F.try_add(start, shift)).cast("timestamp_ntz")


def is_standard_timestamp(text) -> Column:
    """True when ``text`` is exactly ``MM/dd/yyyy HH:mm`` with every part in range."""
    c = _col(text)
    mm, dd, yyyy, hh, mi = [F.regexp_extract(c, STANDARD_TIMESTAMP, i).try_cast("int") for i in range(1, 6)]
    real_day = F.try_make_timestamp_ntz(yyyy, mm, dd, F.lit(0), F.lit(0), F.lit(0)).isNotNull()
    return (
        c.rlike(STANDARD_TIMESTAMP)
        & mm.between(1, 12)
        & real_day
        & hh.between(0, 23)
        & mi.between(0, 59)
    )


def parse_iso_date(text) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else NULL."""
    c = _col(text)
    y, m, d = (F.substring(c, 1, 4).try_cast("int"), F.substring(c, 6, 2).try_cast("int"),
               F.substring(c, 9, 2).try_cast("int"))
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_make_timestamp_ntz(
        y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def month_of_year(ts) -> Column:
    """Calendar month 1..12."""
    return F.month(_col(ts))


def weekend_indicators(flag) -> tuple[Column, Column]:
    """``(weekend, weekday)`` indicators: flag 1 is a weekend, any other value a weekday."""
    weekend = F.when(_col(flag) == 1, F.lit(1)).otherwise(F.lit(0))
    return weekend, 1 - weekend


def format_tsv_row(*cols) -> Column:
    """Join fields with tabs; NULL fields become empty so later fields keep their place."""
    return F.concat_ws("\t", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def uniform_draw(seed: int, *key_cols) -> Column:
    """A repeatable draw in [0, 1) from the seed and the row's key columns.

    The draw depends only on the key values, never on partitioning or row
    order, so every run with the same seed keeps the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in key_cols])
    # Keep 53 bits so the result is an exact double in [0, 1).
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def compute_once(df, **columns):
    """Add ``columns`` to ``df``, each evaluated exactly once per row.

    Catalyst pushes filters below projections by inlining their expressions,
    so a split line referenced by several filters and projections would be
    split again at every use. Producing the values through a one-row
    ``inline`` generator stops that: later operators read the generated
    columns instead of re-evaluating the expressions. The generator stays
    inside whole-stage codegen.
    """
    named = [c.alias(n) for n, c in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*named))))
