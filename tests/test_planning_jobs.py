"""Forecasts, text reports, quarantined flags and places across the date line."""

import os

import pytest
from line_tables import lines_df
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from bookingscope import jobs, tables
from bookingscope.plans import destinations, markets, stay_log
from bookingscope.plans.reports import run_text_reports


def test_forecast_beats_the_mean_of_the_last_four_weeks(spark, data_root):
    feed = tables.hotel_searches(spark, os.path.join(data_root, "sf0.1"))
    booked = feed.where("is_booking = 1").select("event_id", "hotel_market", "date_time").distinct()
    week = F.date_trunc("week", "date_time").cast("date")
    actual = booked.groupBy("hotel_market", week.alias("week_start")).agg(F.count("*").alias("n"))
    recent = booked.where("date_time >= '2015-09-07' and date_time < '2015-10-05'").groupBy("hotel_market").agg(
        (F.count("*") / 4).alias("base"))
    rows = markets.market_booking_forecast(feed).join(actual, ["hotel_market", "week_start"], "left").join(
        recent, "hotel_market", "left").fillna(0, ["n", "base"])
    found = rows.select(F.sum(F.pow(F.col("forecast") - F.col("n"), 2)).alias("error"),
                        F.sum(F.pow(F.col("base") - F.col("n"), 2)).alias("base"), F.sum("n").alias("n")).first()
    assert found.n >= 1000 and found.error <= 0.95 * found.base


def test_text_reports_read_back_as_the_jobs_results(spark, sf001, tmp_out):
    logs = [read(spark, sf001) for read in (tables.booking_log_lines, tables.stay_log_lines, tables.count_files)]
    found = {}
    for r in run_text_reports(*logs, f"{tmp_out}/reports").collect():
        found.setdefault(r.report, []).append(r.line)
    assert len(found) == 6
    for name, lines in found.items():
        rows = getattr(jobs, name)(spark, sf001).collect()
        assert sorted(lines) == sorted("\t".join("" if v is None else str(v) for v in row) for row in rows)
    with pytest.raises(AnalysisException):  # a report is never overwritten
        run_text_reports(*logs, f"{tmp_out}/reports")


def test_lines_with_bad_flags_are_set_aside(spark):
    def line(flag, when="03/07/2015 09:05"):
        return ",".join(["1", when] + ["x"] * 20 + [flag] + ["x"] * 27)

    lines = lines_df(spark, {"a": ["header", line("1"), line("01"), line("0"), line("NULL"), line("1.0", "never"),
                                   line("1", "never"), line("1") + ",extra"]})
    split, bad = stay_log.monthly_weekend_bookings_quarantine(lines)
    assert [tuple(r) for r in split.collect()] == [(3, 2, 1, 3)]
    assert sorted(r.line for r in bad.collect()) == sorted([line("NULL"), line("1.0", "never")])


def test_neighbours_are_found_across_the_date_line(spark):
    places = [(1, 0.0, 180.0), (2, 0.0, -180.0), (3, 0.0, 179.0), (4, 0.0, 0.0), (5, None, 1.0), (6, float("nan"), 1.0)]
    frame = spark.createDataFrame(places, "destination_id long, latitude double, longitude double")
    rows = destinations.nearest_destinations(frame, k=2).collect()
    nearest = {r.destination_id: (r.neighbor_id, round(r.distance_km, 1)) for r in rows if r["rank"] == 1}
    assert nearest == {1: (2, 0.0), 2: (1, 0.0), 3: (1, 111.2), 4: (3, 19903.9)}


def test_jobs_over_an_empty_feed_are_empty(spark, sf001):
    feed = tables.hotel_searches(spark, sf001).limit(0)
    for job in (markets.market_occupancy_calendar, markets.market_booking_forecast, markets.booking_channel_attribution):
        assert job(feed).count() == 0
