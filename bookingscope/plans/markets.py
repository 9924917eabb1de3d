"""Jobs that plan ahead per hotel market and credit marketing channels, from the event feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.functions.columns import parse_iso_date
from bookingscope.plans.events import booked, distinct_events


def market_occupancy_calendar(searches: DataFrame) -> DataFrame:
    """Per hotel market and night: occupied rooms, stays in the house, and arrivals.

    A booking counts from its check-in night up to the night before check-out;
    bookings without two real dates in that order are left out. Stays are not
    spread over their nights: each adds a change on its first day and one on
    its last, summed per market and day. A running total per market, whose
    length is bounded by the calendar, then holds until the next change.
    """
    stays = distinct_events(searches.where(booked()), "hotel_market", "srch_ci", "srch_co", "srch_rm_cnt").select(
        "hotel_market", F.col("srch_rm_cnt").cast("bigint").alias("rooms"),
        parse_iso_date("srch_ci").alias("ci"), parse_iso_date("srch_co").alias("co")).where("co > ci")

    def change(day: str, sign: int):
        return F.struct(F.col(day).alias("day"), (F.col("rooms") * sign).alias("rooms"),
                        F.lit(sign).alias("stays"), F.lit(int(sign > 0)).alias("arrivals"))

    changes = stays.select("hotel_market", F.inline(F.array(change("ci", 1), change("co", -1)))) \
        .groupBy("hotel_market", "day").agg(*[F.sum(c).alias(c) for c in ("rooms", "stays", "arrivals")])
    by_day = Window.partitionBy("hotel_market").orderBy("day")
    levels = changes.select(
        "hotel_market", "day", "arrivals", F.sum("rooms").over(by_day).alias("rooms"),
        F.sum("stays").over(by_day).alias("stays"), F.lead("day").over(by_day).alias("next"))
    nights = levels.where("stays > 0").select(
        "*", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("night"))
    return nights.select("hotel_market", "night", "rooms", "stays",
                         F.when(F.col("night") == F.col("day"), F.col("arrivals")).otherwise(0).alias("arrivals"))


def market_booking_forecast(searches: DataFrame, first_week: dt.date = dt.date(2015, 10, 5), weeks: int = 12,
                            history_weeks: int = 52) -> DataFrame:
    """Expected bookings of each hotel market in each of the ``weeks`` from ``first_week`` on.

    The forecast is the market's mean over the ``history_weeks`` before. Most
    markets have a few bookings a month, so a long mean errs less than recent
    weeks do. Every market with an earlier booking gets a row for each week.
    """
    start = F.lit(first_week)
    before = distinct_events(searches.where(booked() & (F.col("date_time") < start.cast("timestamp_ntz"))),
                             "hotel_market", "date_time")
    recent = F.col("date_time") >= F.date_sub(start, 7 * history_weeks).cast("timestamp_ntz")
    means = before.groupBy("hotel_market").agg((F.count_if(recent) / F.lit(float(history_weeks))).alias("forecast"))
    return means.select("hotel_market", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"), "forecast") \
        .select("hotel_market", F.date_add(start, F.col("week") * 7).alias("week_start"), "forecast")


CREDIT_SCHEMA = "channel int, first_touch bigint, last_touch bigint, shared_credit double"


def booking_channel_attribution(searches: DataFrame, days: int = 30) -> DataFrame:
    """Bookings credited to channels by first touch, last touch and equal shares of the path.

    A booking's path is what its user did in the ``days`` before it, up to the
    booking. Counts per channel run inside (user, day) buckets and are carried
    over by a summary per day, so no user's events are ordered whole. A path's
    counts are the running counts at the booking less those at a probe row
    ``days`` earlier. The marketing channels are few and become columns.
    """
    channels = [r.channel for r in searches.select("channel").distinct().collect()]
    if not channels:
        return searches.sparkSession.createDataFrame([], CREDIT_SCHEMA)
    events = distinct_events(searches, "user_id", "date_time", "channel", "is_booking")
    event = F.struct(F.col("date_time").alias("t"), F.lit(1).alias("own"))
    probe = F.struct((F.col("date_time") - F.make_dt_interval(days=F.lit(days))).alias("t"), F.lit(0).alias("own"))
    rows = events.select("user_id", "event_id", "channel", "is_booking", F.inline(
        F.when(booked(), F.array(event, probe)).otherwise(F.array(event)))).withColumn("day", F.to_date("t"))

    own = F.col("own") == 1
    names = [f"n{i}" for i in range(len(channels))]
    hits = [F.when(own & F.col("channel").eqNullSafe(F.lit(c)), 1).otherwise(0) for c in channels]
    touch = F.when(own, F.struct("t", "event_id", "channel"))
    bucket, user = Window.partitionBy("user_id", "day"), Window.partitionBy("user_id")
    upto, earlier = (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1)
    forward = bucket.orderBy("t", "own", "event_id").rowsBetween(*upto)
    backward = bucket.orderBy(F.desc("t"), F.desc("own"), F.desc("event_id")).rowsBetween(*upto)
    local = rows.select("*", *[F.sum(h).over(forward).alias(n) for n, h in zip(names, hits)],
                        F.last(touch, ignorenulls=True).over(backward).alias("next"))
    per_day = rows.groupBy("user_id", "day").agg(*[F.sum(h).alias(n) for n, h in zip(names, hits)],
                                                 F.min(touch).alias("first"))
    past, future = user.orderBy("day").rowsBetween(*earlier), user.orderBy(F.desc("day")).rowsBetween(*earlier)
    carry = per_day.select("user_id", "day", *[F.coalesce(F.sum(n).over(past), F.lit(0)).alias(f"{n}_before") for n in names],
                           F.last("first", ignorenulls=True).over(future).alias("later"))

    sign = F.when(own, 1).otherwise(-1)
    paths = local.where(booked()).join(carry, ["user_id", "day"]).groupBy("event_id").agg(
        *[F.sum(sign * (F.col(n) + F.col(f"{n}_before"))).alias(n) for n in names],
        F.max(F.when(own, F.struct("channel"))).alias("last"),
        F.max(F.when(~own, F.coalesce("next", "later"))).alias("first"))
    length = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    credits = paths.select(F.inline(F.array(*[F.struct(
        F.lit(c).cast("int").alias("channel"), F.col(n).alias("n"), (F.col(n) / length).alias("share"),
        F.col("first.channel").eqNullSafe(F.lit(c)).alias("is_first"),
        F.col("last.channel").eqNullSafe(F.lit(c)).alias("is_last")) for n, c in zip(names, channels)])))
    return credits.where("n > 0").groupBy("channel").agg(
        F.count_if("is_first").alias("first_touch"), F.count_if("is_last").alias("last_touch"),
        F.sum("share").alias("shared_credit"))


# ------------------------------------------------- reference SQL (DuckDB)

MARKET_OCCUPANCY_CALENDAR_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM hotel_searches),
s AS (SELECT hotel_market, srch_rm_cnt,
        CASE WHEN regexp_full_match(srch_ci, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(srch_ci AS DATE) END AS ci,
        CASE WHEN regexp_full_match(srch_co, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(srch_co AS DATE) END AS co
      FROM e WHERE is_booking = 1),
n AS (SELECT *, CAST(unnest(generate_series(ci, co - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM s WHERE co > ci)
SELECT hotel_market, night, CAST(sum(srch_rm_cnt) AS BIGINT) AS rooms, count(*) AS stays,
       count(*) FILTER (WHERE ci = night) AS arrivals
FROM n GROUP BY 1, 2
"""

BOOKING_CHANNEL_ATTRIBUTION_SQL = r"""
WITH e AS (SELECT DISTINCT event_id, user_id, date_time, channel, is_booking FROM hotel_searches),
p AS (
  SELECT b.event_id AS booking, x.event_id, x.channel,
         row_number() OVER (PARTITION BY b.event_id ORDER BY x.date_time, x.event_id) AS place,
         count(*) OVER (PARTITION BY b.event_id) AS length
  FROM e b JOIN e x ON x.user_id = b.user_id AND x.date_time >= b.date_time - INTERVAL 30 DAY
   AND (x.date_time < b.date_time OR (x.date_time = b.date_time AND x.event_id <= b.event_id))
  WHERE b.is_booking = 1)
SELECT channel, count(*) FILTER (WHERE place = 1) AS first_touch,
       count(*) FILTER (WHERE event_id = booking) AS last_touch, sum(CAST(1 AS DOUBLE) / length) AS shared_credit
FROM p GROUP BY channel
"""
