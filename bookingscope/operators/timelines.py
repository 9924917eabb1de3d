"""What was known of a key at a moment: as-of joins and point-in-time totals over skewed keys.

Rows that ask and rows that tell share one timeline per key. It is cut into
hours, totals run inside each (key, hour) bucket, and one row per bucket
carries them on to later hours. A busy key is spread over as many tasks as it
has hours, and no pair of rows is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour(time: Column) -> Column:
    return F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def known_at(rows: DataFrame, at: str, facts: DataFrame, since: str, keys: list[str], totals: dict[str, str],
             latest: dict[str, str] | None = None, inclusive: bool = True) -> DataFrame:
    """Add to each of ``rows`` what the ``facts`` of its ``keys`` said up to its time ``at``.

    ``since`` is the time from which a fact is known (``at`` and ``since`` are
    zone-free timestamps). ``totals`` maps new columns to fact columns that are
    summed, 0 without facts; ``latest`` maps new columns to fact columns of
    which the value of the latest fact counts, the greatest of equally late
    ones, null without facts. A fact known from exactly ``at`` on counts only
    if ``inclusive``. Keys that are null match each other.
    """
    latest = latest or {}
    key = F.struct(*keys).alias("_key")
    told = facts.select(key, F.col(since).alias("_t"), F.lit(0).alias("_turn"), *(F.col(c).cast("bigint").alias(f"_{new}") for new, c in totals.items()),
                        *(F.struct(F.col(since).alias("t"), F.col(c).alias("value")).alias(f"_{new}") for new, c in latest.items()))
    asked = rows.select(key, F.col(at).alias("_t"), F.lit(1 if inclusive else -1).alias("_turn"), F.struct(*rows.columns).alias("_row"))
    line = told.unionByName(asked, allowMissingColumns=True).withColumn("_hour", _hour(F.col("_t")))

    def add_up(new: str) -> Column:
        return F.max(f"_{new}") if new in latest else F.sum(f"_{new}")

    columns = [*totals, *latest]
    so_far = Window.partitionBy("_key", "_hour").orderBy("_t", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    inside = line.select("_key", "_hour", "_row", *(f"_{new}" for new in columns), *(add_up(new).over(so_far).alias(f"_{new}_here") for new in columns))
    # Grouped by the window's own keys, so the buckets are not shuffled again; a key has one row per hour here.
    before = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = inside.groupBy("_key", "_hour").agg(*(add_up(new).alias(f"_{new}") for new in columns)).select(
        "_key", "_hour", *(add_up(new).over(before).alias(f"_{new}_before") for new in columns))
    found = inside.where("_row is not null").select("_key", "_hour", "_row", *(f"_{new}_here" for new in columns)).join(hours, ["_key", "_hour"])
    zero = F.lit(0)
    return found.select(
        *(F.col("_row")[c].alias(c) for c in rows.columns if c not in columns),
        *((F.coalesce(f"_{new}_here", zero) + F.coalesce(f"_{new}_before", zero)).alias(new) for new in totals),
        *(F.coalesce(f"_{new}_here", f"_{new}_before")["value"].alias(new) for new in latest))
