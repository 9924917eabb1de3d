"""Per-key event sequences (previous event, sessions) that tolerate skewed keys.

A window over everything one user did puts a heavy user in one task. These
operators order events inside (key, day) buckets instead, and stitch the
buckets together through a small per-bucket summary: at most one row per key
and day, ranked per key by a window whose size is bounded by the number of
days, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def _bucketed(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(_B, F.to_date(F.col(ts)))


def with_previous(df: DataFrame, key: str, ts: str, tiebreak: str, values: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``values``: that column on the key's previous
    event in (ts, tiebreak) order, NULL for the key's first event."""
    if ts not in values:
        raise ValueError("values must include the ordering column")
    b = _bucketed(df, ts)
    w = Window.partitionBy(key, _B).orderBy(ts, tiebreak)
    local = b.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in values])
    last = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(F.col(ts), F.col(tiebreak)))
    summary = b.groupBy(key, _B).agg(last.alias("_last"))
    per_key = Window.partitionBy(key).orderBy(_B)
    summary = summary.select(key, _B, F.lag("_last").over(per_key).alias("_carry"))
    joined = local.join(summary, [key, _B])
    # Only the first event of a bucket has no previous event inside it.
    first_in_bucket = F.col(prefix + ts).isNull()
    return joined.select(
        *[c for c in df.columns],
        *[F.when(first_in_bucket, F.col(f"_carry.{c}")).otherwise(F.col(prefix + c)).alias(prefix + c)
          for c in values],
    )


def running_max(df: DataFrame, key: str, ts: str, tiebreak: str, value: str, out: str) -> DataFrame:
    """``out`` = max of ``value`` over the key's events up to and including this one."""
    b = _bucketed(df, ts)
    w = Window.partitionBy(key, _B).orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local_max", F.max(value).over(w))
    summary = b.groupBy(key, _B).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(key, _B, F.max("_bmax").over(before).alias("_carry"))
    joined = local.join(summary, [key, _B])
    return joined.withColumn(out, F.greatest("_local_max", "_carry")).drop("_local_max", "_carry", _B)


def gap_exceeds(later: Column, earlier: Column, gap_minutes: int) -> Column:
    """True when ``later`` is more than ``gap_minutes`` after ``earlier``."""
    return later > earlier + F.make_dt_interval(mins=F.lit(gap_minutes))


def assign_sessions(events: DataFrame, key: str = "user_id", ts: str = "date_time",
                    tiebreak: str = "event_id", gap_minutes: int = 30,
                    out: str = "session_start") -> DataFrame:
    """Tag each event with the start time of its session.

    Events of a key are ordered by (ts, tiebreak); a session starts at the
    first event and wherever the gap to the previous event exceeds
    ``gap_minutes`` (a gap of exactly ``gap_minutes`` stays in the session).
    """
    prev = with_previous(events, key, ts, tiebreak, [ts], prefix="_prev_")
    starts = F.col("_prev_" + ts).isNull() | gap_exceeds(F.col(ts), F.col("_prev_" + ts), gap_minutes)
    tagged = prev.withColumn("_start", F.when(starts, F.col(ts))).drop("_prev_" + ts)
    return running_max(tagged, key, ts, tiebreak, "_start", out).drop("_start")


def trailing_window(events: DataFrame, keys: list[str], ts: str, id_col: str, span: Column,
                    target: Column) -> DataFrame:
    """Per event where ``target`` holds: the key's events with ``ts`` in ``[its ts - span, its ts]``.

    Returns ``id_col``, ``keys``, ``ts`` (the target's), ``events`` (how
    many events fall in the range, ties at both ends and the target itself
    included) and ``first_ts`` (the earliest of them).

    No key is ever ordered whole. Each target adds two probe rows to its
    key's event stream, produced in the same pass as the event's own row: one
    at ``ts - span``, sorted before events of equal time, and one at ``ts``,
    sorted after them. A running count of events is kept inside (key, day)
    buckets and carried across days through a per-day summary whose window
    is bounded by the number of days, as in ``with_previous``; the range
    count is the difference of the two probes' running counts. The earliest
    event at or after the lower probe comes from the same buckets, read
    forwards.
    """
    def row(t: Column, kind: int, n: int) -> Column:
        return F.struct(t.alias("_t"), F.lit(kind).alias("_kind"), F.lit(n).alias("_n"))

    t = F.col(ts)
    kinds = F.when(target, F.array(row(t, 1, 1), row(t - span, 0, 0), row(t, 2, 0))).otherwise(
        F.array(row(t, 1, 1)))
    rows = events.select(*keys, id_col, F.inline(kinds)).withColumn(_B, F.to_date("_t"))

    in_bucket = Window.partitionBy(*keys, _B).orderBy("_t", "_kind")
    # The events from a row on are read in reverse, since a running minimum takes one pass.
    backwards = Window.partitionBy(*keys, _B).orderBy(F.desc("_t"), F.desc("_kind"))
    native_t = F.when(F.col("_n") == 1, F.col("_t"))
    local = rows.select(
        "*",
        F.sum("_n").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.min(native_t).over(backwards.rowsBetween(Window.unboundedPreceding, 0)).alias("_next"))
    # Grouped on the window's own partitioning keys, so the summary adds no shuffle of events.
    summary = local.groupBy(*keys, _B).agg(F.sum("_n").alias("_dn"), F.min(native_t).alias("_dmin"))
    per_key = Window.partitionBy(*keys).orderBy(_B)
    summary = summary.select(
        *keys, _B,
        F.coalesce(F.sum("_dn").over(per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_carry"),
        F.min("_dmin").over(Window.partitionBy(*keys).orderBy(F.desc(_B)).rowsBetween(
            Window.unboundedPreceding, -1)).alias("_later"))
    probes = local.where(F.col("_n") == 0).join(summary, [*keys, _B]).select(
        *keys, id_col, "_kind", "_t", (F.col("_cum") + F.col("_carry")).alias("_count"),
        F.coalesce("_next", "_later").alias("_first"))
    high, low = F.col("_kind") == 2, F.col("_kind") == 0
    out = probes.groupBy(id_col, *keys).agg(
        (F.sum(F.when(high, F.col("_count"))) - F.sum(F.when(low, F.col("_count")))).cast("bigint").alias("events"),
        F.max(F.when(high, F.col("_t"))).alias(ts),
        F.max(F.when(low, F.col("_first"))).alias("first_ts"))
    return out.select(id_col, *keys, ts, "events", "first_ts")
