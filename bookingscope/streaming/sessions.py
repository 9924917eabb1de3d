"""Live user sessions with state bounded by the lateness of the feed.

Users are hashed into buckets, and each bucket's state holds only the events
of its users' sessions that can still change: a session whose last event is
more than the gap plus the allowed lateness behind the watermark can no
longer grow or merge, so it leaves state. Every micro-batch re-cuts a
bucket's open events into sessions in one vectorised call and emits only what
changed, as an upsert log keyed by (user_id, session start):

* a new or changed session is written with ``deleted = 0``;
* a session that a late event merged into another (its start moved, or it
  joined an earlier one) is written with ``deleted = 1``.

The latest row per key, without deletions, is the session table. Times are
kept as microseconds of the zone-free ``date_time``, so the 30-minute rule
is exact in any session time zone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.streaming.sinks import read_batches

MICROS_PER_DAY = 86_400_000_000

STATE_SCHEMA = ("user array<bigint>, t array<bigint>, ids array<bigint>, booked array<bigint>, "
                "emitted_user array<bigint>, emitted_start array<bigint>, emitted_end array<bigint>, "
                "emitted_events array<bigint>, emitted_bookings array<bigint>")
# One int64 block per group builds the output frame fastest; ``deleted`` is 0 or 1.
UPDATE_SCHEMA = "user_id bigint, start_us bigint, end_us bigint, events bigint, bookings bigint, deleted bigint"
UPDATE_COLUMNS = ["user_id", "start_us", "end_us", "events", "bookings", "deleted"]
_KEY = ["user_id", "start_us"]
_VALUES = ["end_us", "events", "bookings"]


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros(ts: str):
    """Microseconds of a zone-free timestamp since 1970-01-01 00:00."""
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(ts))


def _cut(user: np.ndarray, t: np.ndarray, booked: np.ndarray, gap_us: int) -> pd.DataFrame:
    """Sessions of events sorted by (user, time): a new user or a gap over ``gap_us`` starts one."""
    first = np.flatnonzero(np.r_[True, (user[1:] != user[:-1]) | (np.diff(t) > gap_us)])
    after = np.r_[first[1:], len(t)]
    return pd.DataFrame({"user_id": user[first], "start_us": t[first], "end_us": t[after - 1],
                         "events": (after - first).astype(np.int64),
                         "bookings": np.add.reduceat(booked, first) if len(t) else booked[:0]})


def session_updates(gap_us: int, lateness_us: int):
    """The ``applyInPandasWithState`` function for one hash bucket of users."""

    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        old = state.get if state.exists else ([],) * 9
        parts = list(batches)

        def column(i: int, name: str, fn=None) -> np.ndarray:
            new = [(fn(b[name]) if fn else b[name].to_numpy(np.int64)) for b in parts]
            return np.concatenate([np.asarray(old[i], dtype=np.int64)] + new)

        user = column(0, "user_id")
        t = column(1, "t_us")
        ids = column(2, "event_id")
        booked = column(3, "is_booking", lambda c: (c.to_numpy() == 1).astype(np.int64))
        # One row per event id (state rows come first, so a copy never replaces its original),
        # then (user, time) order with the id breaking ties.
        _, first = np.unique(ids, return_index=True)
        idx = first[np.lexsort((ids[first], t[first], user[first]))]
        user, t, ids, booked = user[idx], t[idx], ids[idx], booked[idx]
        now = _cut(user, t, booked, gap_us)

        # Emit sessions that are new or changed, and delete those a late event merged away.
        before = pd.DataFrame({c: np.asarray(v, dtype=np.int64) for c, v in zip(_KEY + _VALUES, old[4:])})
        both = now.merge(before, on=_KEY, how="outer", suffixes=("", "_was"), indicator=True)
        changed = (both["_merge"] == "left_only") | (
            (both["_merge"] == "both")
            & np.any([both[c].to_numpy() != both[c + "_was"].to_numpy() for c in _VALUES], axis=0))
        gone = both[both["_merge"] == "right_only"]
        upserts = both.loc[changed, _KEY + _VALUES].to_numpy(np.int64)
        deletes = gone[_KEY + [c + "_was" for c in _VALUES]].to_numpy(np.int64)
        out = np.vstack([np.column_stack([upserts, np.zeros(len(upserts), dtype=np.int64)]),
                         np.column_stack([deletes, np.ones(len(deletes), dtype=np.int64)])])

        # Sessions this far behind the watermark can no longer change; a day of
        # margin covers the session time zone, which the watermark is read in.
        horizon = state.getCurrentWatermarkMs() * 1000 - lateness_us - gap_us - MICROS_PER_DAY
        is_open = now["end_us"].to_numpy() >= horizon
        if is_open.any():
            keep = np.repeat(is_open, now["events"].to_numpy())
            live = now[is_open]
            state.update((user[keep].tolist(), t[keep].tolist(), ids[keep].tolist(), booked[keep].tolist(),
                          *[live[c].tolist() for c in _KEY + _VALUES]))
            wake = (int(live["end_us"].max()) + gap_us + lateness_us + MICROS_PER_DAY) // 1000 + 1
            state.setTimeoutTimestamp(max(wake, state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        if len(out):
            yield pd.DataFrame(out, columns=UPDATE_COLUMNS, copy=False)

    return update


def sessionize_stream(events: DataFrame, gap_minutes: int = 30, lateness_days: int = 6,
                      buckets: int = 256) -> DataFrame:
    """Session upserts of a stream with ``user_id``, ``event_id``, ``date_time``, ``is_booking``
    and a watermarked ``event_time``.

    Users are hashed into ``buckets`` groups; each group's users are cut into
    sessions in one vectorised call, and its state holds only those users'
    open sessions. More buckets mean smaller state rows; fewer mean fewer
    Python calls per micro-batch.
    """
    fn = session_updates(gap_minutes * 60_000_000, lateness_days * MICROS_PER_DAY)
    return events.select(
        F.pmod(F.xxhash64("user_id"), F.lit(buckets)).alias("bucket"), "user_id", "event_id", "is_booking",
        "event_time", micros("date_time").alias("t_us"),
    ).groupBy("bucket").applyInPandasWithState(fn, UPDATE_SCHEMA, STATE_SCHEMA, "update", "EventTimeTimeout")


def read_sessions(spark, path: str) -> DataFrame:
    """The session table from an upsert log: latest row per key, deletions removed."""
    log = read_batches(spark, path, UPDATE_SCHEMA)
    latest = log.groupBy("user_id", "start_us").agg(
        F.max_by(F.struct("end_us", "events", "bookings", "deleted"), "_batch").alias("_v"))

    def ts(c):
        return F.timestamp_add("MICROSECOND", c, _epoch())

    return latest.where(F.col("_v.deleted") == 0).select(
        "user_id", ts(F.col("start_us")).alias("session_start"), ts(F.col("_v.end_us")).alias("session_end"),
        F.col("_v.events").alias("events"), F.col("_v.bookings").alias("bookings"))
