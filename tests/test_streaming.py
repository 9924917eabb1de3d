"""Streaming sessions against sessions cut in batch, with late, bridging and repeated events."""

import datetime as dt
import os
import tempfile

from bookingscope.streaming.feed_streams import stream_user_sessions

SCHEMA = "event_id long, user_id long, date_time timestamp_ntz, is_booking int"


def _batch_sessions(rows, gap=dt.timedelta(minutes=30)):
    by_user = {}
    for eid, user, t, b in {r[0]: r for r in rows}.values():
        by_user.setdefault(user, []).append((t, eid, b))
    out = set()
    for user, evs in by_user.items():
        evs.sort()
        start = prev = None
        n = nb = 0
        for t, _, b in evs:
            if prev is not None and t - prev > gap:
                out.add((user, start, prev, n, nb))
                start, n, nb = None, 0, 0
            start = start or t
            prev, n, nb = t, n + 1, nb + b
        out.add((user, start, prev, n, nb))
    return out


def test_stream_sessions_merge_late_events_and_match_batch(spark):
    t0 = dt.datetime(2015, 3, 1, 10, 0)
    m = dt.timedelta(minutes=1)
    # Made-up feed, one file per micro-batch in arrival order.
    files = [
        [(1, 7, t0, 0), (2, 7, t0 + 50 * m, 1), (3, 8, t0, 0), (4, 8, t0 + 30 * m, 0)],
        # A late event bridging user 7's two sessions, and a re-delivered copy of event 1.
        [(5, 7, t0 + 25 * m, 0), (1, 7, t0, 0), (6, 8, t0 + 61 * m, 1)],
        # A week later: the watermark passes the first sessions, which leave state.
        [(7, 7, t0 + dt.timedelta(days=8), 1), (8, 9, t0 + dt.timedelta(days=8, minutes=5), 0)],
        [(9, 7, t0 + dt.timedelta(days=8, minutes=31), 0), (10, 7, t0 + dt.timedelta(days=8, minutes=20), 1)],
    ]
    src = tempfile.mkdtemp(prefix="feed-")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    landing = tempfile.mkdtemp(prefix="landing-")
    for i in range(len(files)):
        # The stream reads one folder; files keep their arrival order through their names.
        spark.read.parquet(os.path.join(src, f"part{i}")).coalesce(1).write.mode("append").parquet(landing)
    schema = spark.read.parquet(landing).schema
    out = tempfile.mkdtemp(prefix="sessions-")
    got = {(r.user_id, r.session_start, r.session_end, r.events, r.bookings)
           for r in stream_user_sessions(spark, landing, out, schema, max_files_per_trigger=1).collect()}
    assert got == _batch_sessions([r for f in files for r in f])
    assert (7, t0, t0 + 50 * m, 3, 1) in got


def test_watermarked_hourly_counts_never_exceed_truth(spark, sf001):
    import duckdb

    from bookingscope import jobs

    con = duckdb.connect()
    truth = dict(((r[0], r[1]), r[2]) for r in con.execute(
        f"SELECT date_trunc('hour', date_time), hotel_continent, count(DISTINCT event_id) "
        f"FROM read_parquet('{sf001}/hotel_searches.parquet') WHERE is_booking = 1 GROUP BY 1, 2").fetchall())
    rows = jobs.stream_watermarked_hourly_bookings(spark, sf001).collect()
    keys = [(r.window_start, r.hotel_continent) for r in rows]
    assert rows and len(keys) == len(set(keys))
    # Windows close two hours after event time passes them; rows arriving later are dropped.
    assert all(0 < r.bookings <= truth[(r.window_start, r.hotel_continent)] for r in rows)
    assert sum(r.bookings for r in rows) >= 0.9 * sum(truth.values())
