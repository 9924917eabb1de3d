"""Clicks matched live with the bookings that follow them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookingscope.streaming.feed_streams import LATENESS, _run, read_feed
from bookingscope.streaming.sessions import micros

PAIRS = "click_id bigint, booking_id bigint, user_id bigint, srch_destination_id bigint, seconds_to_booking bigint, same_cluster boolean"


def stream_click_to_booking(spark: SparkSession, source: str, out_dir: str, schema: StructType,
                            max_files_per_trigger: int | None = None, within_seconds: int = 86_400) -> DataFrame:
    """Pairs of a click and a booking of the same user and destination up to ``within_seconds`` after it.

    Both sides wait for each other in state, so either may arrive first. An
    event leaves state once the watermark shows that no partner can come any
    more. Pairs go to a file sink that commits every batch once: a stopped run
    is resumed by another one with the same ``out_dir``.

    Time is cut into periods of ``within_seconds``. A booking meets the clicks
    of its own period and the one before, so the work for a user who keeps
    searching one destination grows with their events, not with their square.
    """
    # Zone-free times are read as UTC, whatever the session's zone, so that a day has 86,400 seconds.
    events = read_feed(spark, source, schema, max_files_per_trigger).withColumn("event_time", F.timestamp_micros(micros("date_time")))

    def side(wanted: Column, name: str) -> DataFrame:
        rows = events.where(wanted).select("event_id", "event_time", "user_id", "srch_destination_id", "hotel_cluster")
        once = rows.withWatermark("event_time", LATENESS).dropDuplicatesWithinWatermark(["event_id"])
        return once.select(*(F.col(c).alias(f"{name}_{c}") for c in once.columns))

    def period(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / max(1, within_seconds))

    clicks = side(F.col("is_booking") != 1, "click").withColumn("click_period", period("click_event_time"))
    bookings = side(F.col("is_booking") == 1, "booking").withColumn(
        "booking_period", F.explode(F.array(period("booking_event_time") - 1, period("booking_event_time"))))
    pairs = clicks.join(bookings, (F.col("click_user_id") == F.col("booking_user_id"))
                        & (F.col("click_srch_destination_id") == F.col("booking_srch_destination_id"))
                        & (F.col("click_period") == F.col("booking_period"))
                        & (F.col("booking_event_time") >= F.col("click_event_time"))
                        & (F.col("booking_event_time") <= F.col("click_event_time") + F.make_dt_interval(secs=F.lit(within_seconds)))).select(
        F.col("click_event_id").alias("click_id"), F.col("booking_event_id").alias("booking_id"), F.col("click_user_id").alias("user_id"),
        F.col("click_srch_destination_id").alias("srch_destination_id"),
        F.timestamp_diff("SECOND", F.col("click_event_time"), F.col("booking_event_time")).alias("seconds_to_booking"),
        (F.col("click_hotel_cluster") == F.col("booking_hotel_cluster")).alias("same_cluster"))
    _run(pairs.writeStream.format("parquet").option("path", f"{out_dir}/pairs").outputMode("append"), out_dir, "pairs")
    return spark.read.schema(PAIRS).parquet(f"{out_dir}/pairs")


#: The final pairs of the stream, stated in batch.
STREAM_CLICK_TO_BOOKING_SQL = """
WITH e AS (SELECT DISTINCT * FROM hotel_searches)
SELECT c.event_id AS click_id, b.event_id AS booking_id, c.user_id, c.srch_destination_id,
       date_diff('microsecond', c.date_time, b.date_time) // 1000000 AS seconds_to_booking, c.hotel_cluster = b.hotel_cluster AS same_cluster
FROM e c JOIN e b ON c.user_id = b.user_id AND c.srch_destination_id = b.srch_destination_id
 AND b.date_time BETWEEN c.date_time AND c.date_time + INTERVAL 86400 SECOND
WHERE c.is_booking <> 1 AND b.is_booking = 1
"""
