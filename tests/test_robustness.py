"""Odd input that jobs must survive: stray line ends, null keys, empty feeds, late rows, long chains."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from bookingscope.functions.columns import parse_integer, split_fields
from bookingscope.operators.graphs import connected_components, pagerank
from bookingscope.operators.quantiles import exact_quantiles
from bookingscope.plans import events, graphs, models
from bookingscope.streaming.feed_streams import stream_cluster_booking_counts, stream_watermarked_hourly_bookings
from bookingscope.streaming.log_streams import incremental_cluster_bookings


def test_line_ends_are_text_like_any_other(spark):
    row = spark.createDataFrame([("12\r", "a,b,,\r")], "n string, line string").select(
        parse_integer("n").alias("n"), F.size(split_fields("line")).alias("fields")).first()
    assert row.n is None and row.fields == 4


def test_quantiles_keep_a_null_group(spark):
    rows = spark.createDataFrame([(None, float(i)) for i in range(1, 10)] + [("a", 1.0)], "k string, v double")
    found = {r.k: r.median for r in exact_quantiles(rows, "k", "v", {"median": 0.5}).collect()}
    assert found == {None: 5.0, "a": 1.0}


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = connected_components(edges).collect()
    assert len(labels) == 2001 and {r.label for r in labels} == {0}


def test_booking_filter_reaches_the_scan(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/hotel_searches.parquet")
    for job in (events.bookings_rollup_geo, events.stay_nights_histogram, events.market_monthly_share):
        plan = job(feed)._jdf.queryExecution().executedPlan().toString()
        assert "EqualTo(is_booking,1)" in plan


def test_empty_feeds_give_empty_results(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/hotel_searches.parquet").limit(0)
    assert graphs.destination_transition_rank(feed).count() == 0
    assert models.booking_propensity_model(feed)[0].count() == 0
    assert models.destination_recommendations(feed).count() == 0
    assert pagerank(spark.createDataFrame([], "src long, dst long, weight long")).count() == 0


FEED = "event_id long, date_time timestamp_ntz, is_booking int, hotel_continent int, hotel_cluster int"


def land(spark, folder, rows):
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(folder)


def test_late_rows_count_while_their_hour_is_open(spark):
    folder, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="hours-")
    at = lambda h, m: dt.datetime(2015, 3, 1, h, m)
    # Made-up feed, one file per arrival: 10:10 comes when its hour is still open, 8:00 after it closed.
    arrivals = [[(1, at(10, 5), 1, 2, 0), (2, at(10, 20), 1, 2, 0), (3, at(12, 31), 0, 2, 0)],
                [(4, at(10, 10), 1, 2, 0), (1, at(10, 5), 1, 2, 0), (5, at(8, 0), 1, 2, 0)], [(6, at(20, 0), 0, 2, 0)], [(7, at(21, 0), 0, 2, 0)]]
    for rows in arrivals:  # a restart per file: the stream resumes where it stopped
        land(spark, folder, rows)
        found = stream_watermarked_hourly_bookings(spark, folder, out, spark.read.parquet(folder).schema)
    assert [(r.window_start, r.bookings) for r in found.collect()] == [(at(10, 0), 3)]


def test_live_counts_resume_without_counting_copies(spark):
    folder, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="counts-")
    t = dt.datetime(2015, 3, 1)
    for rows in ([(1, t, 1, 2, 7), (2, t, 0, 2, 7)], [(1, t, 1, 2, 7), (3, t, 1, 2, 7), (4, t, 1, 2, 8)]):
        land(spark, folder, rows)
        found = stream_cluster_booking_counts(spark, folder, out, spark.read.parquet(folder).schema)
    assert {r.hotel_cluster: r.bookings for r in found.collect()} == {7: 2, 8: 1}


def test_log_files_may_lie_directly_in_the_landing_folder(spark):
    folder, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    line = ",".join(["x"] * 18 + ["1"] + ["x"] * 4 + ["5"])
    for name in ("a.csv", "b.csv"):  # the second file lands after a stop
        with open(os.path.join(folder, name), "w") as f:
            f.write(f"header\n{line}\n{line}\n")
        found = incremental_cluster_bookings(spark, folder, out)
    assert [(r.hotel_cluster, r.bookings) for r in found.collect()] == [("5", 4)]
