"""One sheet per destination, joined from the event feed and both raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.functions.columns import field, parse_decimal
from bookingscope.plans.events import _trimmed, booked, distinct_events
from bookingscope.sources import logs


def destination_scorecard(destinations: DataFrame, searches: DataFrame, booking_lines: DataFrame,
                          stay_lines: DataFrame) -> DataFrame:
    """Per known destination: feed events and bookings, log bookings, hotels shown and their mean price.

    Each source is counted per destination before it is joined, so the joins
    carry one row per destination and no source multiplies another's rows.
    """
    feed = distinct_events(searches, "srch_destination_id", "is_booking").groupBy(
        F.col("srch_destination_id").alias("destination_id")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(booked()).alias("feed_bookings"))
    log = logs.valid_booking_lines(booking_lines).where(logs.booked()).groupBy(
        field("f", logs.POS["srch_destination_id"]).alias("id_text")).agg(F.count(F.lit(1)).alias("log_bookings"))
    price = parse_decimal(field("f", logs.STAY_POS["price_usd"]))
    shown = logs.kept_stay_lines(stay_lines).groupBy(
        field("f", logs.STAY_POS["srch_destination_id"]).alias("id_text")).agg(
        F.count(F.lit(1)).alias("hotels_shown"), F.avg(price).alias("mean_price"))
    known = destinations.select("destination_id", _trimmed(F.col("destination_name")).alias("destination_name"),
                                F.col("destination_id").cast("string").alias("id_text"))
    return known.join(feed, "destination_id", "left").join(log, "id_text", "left").join(shown, "id_text", "left").select(
        "destination_id", "destination_name",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "feed_bookings", "log_bookings", "hotels_shown")],
        "mean_price")


DESTINATION_SCORECARD_SQL = r"""
WITH feed AS (
  SELECT srch_destination_id AS id, count(DISTINCT event_id) AS events,
         count(DISTINCT event_id) FILTER (WHERE is_booking = 1) AS feed_bookings FROM hotel_searches GROUP BY 1),
b AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM booking_log_lines WHERE line_offset <> 0),
log AS (SELECT f[17] AS id, count(*) AS log_bookings FROM b WHERE len(f) = 24 AND f[19] = '1' GROUP BY 1),
s AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM stay_log_lines
      WHERE line_offset <> 0 AND line <> ''),
shown AS (
  SELECT f[17] AS id, count(*) AS hotels_shown,
         avg(CASE WHEN regexp_full_match(f[15], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(f[15] AS DOUBLE) END) AS mean_price
  FROM s WHERE len(f) = 50 AND regexp_matches(f[2], '^\s*\d{1,4}/\d{1,4}/\d{1,4} +\d{1,4}:\d{1,4}(\D|$)') GROUP BY 1)
SELECT d.destination_id, regexp_replace(d.destination_name, '^\s+|\s+$', '', 'g') AS destination_name,
       coalesce(events, 0) AS events, coalesce(feed_bookings, 0) AS feed_bookings,
       coalesce(log_bookings, 0) AS log_bookings, coalesce(hotels_shown, 0) AS hotels_shown, mean_price
FROM destinations d LEFT JOIN feed ON feed.id = d.destination_id
LEFT JOIN log ON log.id = CAST(d.destination_id AS VARCHAR)
LEFT JOIN shown ON shown.id = CAST(d.destination_id AS VARCHAR)
"""
