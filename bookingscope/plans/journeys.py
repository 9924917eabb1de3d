"""How users come to book: what they saw before, the order of their discoveries, first bookings and trips."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.functions.columns import field, parse_decimal, parse_iso_date
from bookingscope.operators.sequences import with_previous
from bookingscope.operators.timelines import known_at
from bookingscope.plans.events import _EVENTS, _ISO, booked, distinct_events
from bookingscope.plans.stay_log import _STAY_LINES
from bookingscope.session import materialize
from bookingscope.sources import logs


def price_known_at_search(searches: DataFrame, stay_lines: DataFrame) -> DataFrame:
    """Per event, the latest time up to then at which its destination was shown with a price, and the lowest price of that time.

    Shown prices are first reduced to one row per destination and minute.
    """
    text = field("f", logs.STAY_POS["srch_destination_id"])
    prices = logs.kept_stay_lines(stay_lines).select(
        text.try_cast("bigint").alias("srch_destination_id"), text.alias("text"), F.col("event_ts").alias("shown_at"),
        parse_decimal(field("f", logs.STAY_POS["price_usd"])).alias("price")).where(
        "price is not null and cast(srch_destination_id as string) = text")
    lowest = prices.groupBy("srch_destination_id", "shown_at").agg(F.min("price").alias("price")).withColumn("shown", F.struct("shown_at", "price"))
    events = distinct_events(searches, "srch_destination_id", "date_time")
    return known_at(events, "date_time", lowest, "shown_at", ["srch_destination_id"], {}, {"shown": "shown"}).select(
        "event_id", "shown.shown_at", F.col("shown.price").alias("lowest_price"))


def booking_training_set(searches: DataFrame) -> DataFrame:
    """Per event, whether it booked and the counts of what had arrived before it: of its user, of its destination, and of both.

    An event counts from its arrival on, not from its own time, so the counts
    are those that a live model would have had.
    """
    events = distinct_events(searches, "user_id", "srch_destination_id", "date_time", "ingest_ts", "is_booking").select(
        "event_id", "user_id", "srch_destination_id", "date_time", "ingest_ts", F.lit(1).alias("one"), booked().cast("int").alias("booked"))
    events = materialize(events, "training-events")
    found = events.drop("ingest_ts", "one")
    for keys, totals in ((["user_id"], {"user_events": "one", "user_bookings": "booked"}),
                         (["user_id", "srch_destination_id"], {"user_destination_events": "one"}),
                         (["srch_destination_id"], {"destination_events": "one", "destination_bookings": "booked"})):
        found = known_at(found, "date_time", events, "ingest_ts", keys, totals, inclusive=False)
    return found.drop("user_id", "srch_destination_id", "date_time")


def frequent_search_paths(searches: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Sequences of two or more destinations that at least ``least_share`` of all users discovered in that order.

    A user discovers a destination with their first event for it; others may
    lie in between. Only destinations that enough users discovered can be part
    of a path, so the others go before any user's discoveries are put in order.
    """
    first = materialize(searches.groupBy("user_id", "srch_destination_id").agg(F.min(F.struct("date_time", "event_id")).alias("at")), "discoveries")
    users = first.select("user_id").distinct().count()
    # The small part taken off keeps a whole number from being rounded up.
    least = max(1, math.ceil(users * least_share - 1e-9))
    common = first.groupBy("srch_destination_id").count().where(F.col("count") >= least).select("srch_destination_id")
    orders = first.join(common, "srch_destination_id").groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "srch_destination_id"))).alias("found")).where(F.size("found") > 1).select(
        F.transform("found", lambda x: F.array(x["srch_destination_id"])).alias("sequence"))
    orders = materialize(orders, "discovery-orders")
    rows = orders.count()
    if not rows:
        return searches.sparkSession.createDataFrame([], "path array<bigint>, users bigint")
    # Half a user less keeps the product of share and rows from rounding past the limit.
    miner = PrefixSpan(minSupport=min(1.0, (least - 0.5) / rows), maxPatternLength=(1 << 31) - 1)
    return miner.findFrequentSequentialPatterns(orders).select(F.flatten("sequence").alias("path"), F.col("freq").alias("users")).where(
        (F.size("path") > 1) & (F.col("users") >= least))


def first_booking_survival(searches: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per channel of users' first events, of the share that has not booked after so many days.

    Users who have not booked yet count as at risk until the feed ends.
    """
    users = materialize(searches.groupBy("user_id").agg(
        F.min(F.struct("date_time", "event_id", "channel")).alias("start"), F.min(F.when(booked(), F.col("date_time"))).alias("booked_at"),
        F.max("date_time").alias("last")), "first-bookings")
    end = users.agg(F.max("last").alias("end"))
    seconds = F.timestamp_diff("SECOND", F.col("start.date_time"), F.coalesce("booked_at", "end"))
    days = users.join(F.broadcast(end)).groupBy(F.col("start.channel").alias("channel"), F.floor(seconds / 86400).cast("int").alias("day")).agg(
        F.count("*").alias("users"), F.count("booked_at").alias("booked"))
    # One row per channel and day from here on.
    later = Window.partitionBy("channel").orderBy(F.desc("day"))
    at_risk = days.withColumn("at_risk", F.sum("users").over(later)).where("booked > 0")
    return at_risk.select("channel", "day", "at_risk", "booked", F.product(1 - F.col("booked") / F.col("at_risk")).over(
        Window.partitionBy("channel").orderBy("day")).alias("not_booked_share"))


def user_trips(searches: DataFrame) -> DataFrame:
    """Booked stays of a user that share a day, directly or through others, as one trip with the route travelled.

    Trips are cut on one row per user and check-in day, so many stays of one
    user are no burden. A stay at the destination of the stay before it is
    left out of the route before routes are gathered.
    """
    stays = materialize(distinct_events(searches.where(booked()), "user_id", "srch_destination_id", "srch_ci", "srch_co").select(
        "user_id", "event_id", "srch_destination_id", parse_iso_date("srch_ci").alias("ci"), parse_iso_date("srch_co").alias("co")).where("co > ci"), "booked-stays")
    by_day = Window.partitionBy("user_id").orderBy("ci")
    days = stays.groupBy("user_id", "ci").agg(F.max("co").alias("co")).withColumn(
        "before", F.max("co").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    days = days.withColumn("trip_start", F.max(F.when(F.col("before").isNull() | (F.col("ci") > F.col("before")), F.col("ci"))).over(by_day))
    placed = with_previous(stays, "user_id", "ci", "event_id", ["ci", "srch_destination_id"]).join(days.select("user_id", "ci", "trip_start"), ["user_id", "ci"])
    stayed = (F.col("prev_ci") >= F.col("trip_start")) & (F.col("prev_srch_destination_id") == F.col("srch_destination_id"))
    stop = F.when(~F.coalesce(stayed, F.lit(False)), F.struct("ci", "event_id", "srch_destination_id"))
    return placed.groupBy("user_id", "trip_start").agg(
        F.max("co").alias("trip_end"), F.count("*").alias("stays"), F.sort_array(F.collect_list(stop)).alias("route")).withColumn(
        "route", F.col("route.srch_destination_id"))


# ------------------------------------------------- reference SQL (DuckDB)

PRICE_KNOWN_AT_SEARCH_SQL = _STAY_LINES + r"""
, e AS (SELECT DISTINCT event_id, srch_destination_id, date_time FROM hotel_searches),
p AS (SELECT f[17] AS id, CAST(ts AS TIMESTAMP) AS shown_at, min(CAST(f[15] AS DOUBLE)) AS lowest_price FROM full_lines
      WHERE ts IS NOT NULL AND regexp_full_match(f[15], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') GROUP BY 1, 2)
SELECT event_id, shown_at, lowest_price
FROM e ASOF LEFT JOIN p ON CAST(e.srch_destination_id AS VARCHAR) = p.id AND e.date_time >= p.shown_at
"""

BOOKING_TRAINING_SET_SQL = _EVENTS + r"""
, u AS (SELECT a.event_id, count(*) AS n, count(*) FILTER (WHERE b.is_booking = 1) AS booked,
               count(*) FILTER (WHERE b.srch_destination_id = a.srch_destination_id) AS same
        FROM e a JOIN e b ON a.user_id = b.user_id AND b.ingest_ts < a.date_time GROUP BY 1),
d AS (SELECT a.event_id, count(*) AS n, count(*) FILTER (WHERE b.is_booking = 1) AS booked
      FROM e a JOIN e b ON a.srch_destination_id = b.srch_destination_id AND b.ingest_ts < a.date_time GROUP BY 1)
SELECT e.event_id, CAST(is_booking = 1 AS INTEGER) AS booked, coalesce(u.n, 0) AS user_events, coalesce(u.booked, 0) AS user_bookings,
       coalesce(u.same, 0) AS user_destination_events, coalesce(d.n, 0) AS destination_events, coalesce(d.booked, 0) AS destination_bookings
FROM e LEFT JOIN u USING (event_id) LEFT JOIN d USING (event_id)
"""

FIRST_BOOKING_SURVIVAL_SQL = _EVENTS + r"""
, s AS (SELECT user_id, arg_min(channel, (date_time, event_id)) AS channel, min(date_time) AS start,
               min(date_time) FILTER (WHERE is_booking = 1) AS booked_at FROM e GROUP BY 1),
t AS (SELECT channel, booked_at IS NOT NULL AS booked,
             CAST(date_diff('microsecond', start, coalesce(booked_at, (SELECT max(date_time) FROM e))) // 86400000000 AS INTEGER) AS day FROM s),
r AS (SELECT b.channel, b.day, (SELECT count(*) FROM t WHERE t.channel = b.channel AND t.day >= b.day) AS at_risk, count(*) AS booked
      FROM t b WHERE b.booked GROUP BY 1, 2)
SELECT channel, day, at_risk, booked, product(1 - booked / at_risk) OVER (PARTITION BY channel ORDER BY day) AS not_booked_share FROM r
"""

USER_TRIPS_SQL = _EVENTS + r"""
, s AS (SELECT user_id, event_id, srch_destination_id AS d, """ + _ISO.format(c="srch_ci") + " AS ci, " + _ISO.format(c="srch_co") + r""" AS co
        FROM e WHERE is_booking = 1),
b AS (SELECT *, max(co) OVER (PARTITION BY user_id ORDER BY ci, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last FROM s WHERE co > ci),
t AS (SELECT *, count(*) FILTER (WHERE last IS NULL OR ci > last) OVER (PARTITION BY user_id ORDER BY ci, event_id) AS trip FROM b),
r AS (SELECT *, lag(d) OVER (PARTITION BY user_id, trip ORDER BY ci, event_id) AS before FROM t)
SELECT user_id, min(ci) AS trip_start, max(co) AS trip_end, count(*) AS stays,
       list(d ORDER BY ci, event_id) FILTER (WHERE before IS DISTINCT FROM d) AS route
FROM r GROUP BY user_id, trip
"""
