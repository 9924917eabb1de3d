"""Merging ingest days into the daily cluster totals: idempotent, once per event, crash-safe."""

import datetime as dt
import os
import random
import tempfile

from bookingscope.streaming.upserts import daily_cluster_totals, merge_ingest_days, merged_days

SCHEMA = "event_id long, date_time timestamp_ntz, ingest_ts timestamp_ntz, is_booking int, hotel_cluster int"


def _events():
    rng = random.Random(5)
    t0 = dt.datetime(2015, 1, 1)
    rows = []
    for i in range(300):
        t = t0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 8))
        row = (i, t, t + dt.timedelta(minutes=rng.randint(1, 60 * 24 * 4)), int(rng.random() < 0.4),
               rng.randint(0, 5))
        rows.append(row)
        if rng.random() < 0.2:
            # A re-delivered copy, arriving up to five days after the event, often on a later ingest day.
            rows.append(row[:2] + (t + dt.timedelta(minutes=rng.randint(1, 60 * 24 * 5)),) + row[3:])
    return rows


def _expected(rows):
    per = {}
    for ids in {(r[0], r[1].date(), r[4]) for r in rows if r[3] == 1}:
        per[(ids[1], ids[2])] = per.get((ids[1], ids[2]), 0) + 1
    return per


def _table(df):
    return {(r.day, r.hotel_cluster): r.bookings for r in df.collect()}


def test_day_by_day_equals_catch_up_and_reruns_change_nothing(spark):
    rows = _events()
    df = spark.createDataFrame(rows, SCHEMA)
    days = sorted({r[2].date() for r in rows if r[3] == 1})
    stepwise = tempfile.mkdtemp(prefix="upsert-steps-")
    for d in days:
        merge_ingest_days(spark, df, stepwise, [d])
    merge_ingest_days(spark, df, stepwise, [days[3]])  # a rerun of a merged batch
    assert merged_days(spark, stepwise) == days
    assert _table(daily_cluster_totals(spark, stepwise)) == _expected(rows)

    catch_up = tempfile.mkdtemp(prefix="upsert-all-")
    assert _table(merge_ingest_days(spark, df, catch_up)) == _expected(rows)
    assert _table(merge_ingest_days(spark, df, catch_up)) == _expected(rows)


def test_run_without_marker_is_ignored_and_redone(spark):
    rows = _events()
    df = spark.createDataFrame(rows, SCHEMA)
    state = tempfile.mkdtemp(prefix="upsert-crash-")
    # A run that wrote its ledger and deltas but stopped before its marker.
    stray = df.where("is_booking = 1").selectExpr("event_id", "to_date(ingest_ts) AS batch_day",
                                                  "to_date(date_time) AS day", "hotel_cluster")
    stray.write.parquet(os.path.join(state, "ledger", "run=stopped"))
    stray.groupBy("day", "hotel_cluster", "batch_day").count().withColumnRenamed("count", "bookings") \
        .write.parquet(os.path.join(state, "deltas", "run=stopped"))
    assert _table(daily_cluster_totals(spark, state)) == {}
    assert _table(merge_ingest_days(spark, df, state)) == _expected(rows)
