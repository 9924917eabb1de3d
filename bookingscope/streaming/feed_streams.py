"""Streaming jobs over the event feed.

Every job reads Parquet files of ``hotel_searches`` rows as a stream, keeps
its progress in ``<out_dir>/checkpoint`` and writes results under
``<out_dir>``. ``run`` processes everything available and returns the
result table; starting it again with the same ``out_dir`` resumes where it
stopped, so nothing is lost or counted twice.

Watermarks need a ``TIMESTAMP`` event time, so ``date_time`` is cast from
``TIMESTAMP_NTZ`` with the session time zone and cast back on output; hour
windows follow wall-clock hours in any whole-hour time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookingscope.streaming.sinks import (
    batch_writer,
    read_appended,
    read_latest_per_key,
    read_latest_snapshot,
)

# Events arrive at most five days after their event time; state is kept a day longer.
LATENESS = "6 days"
SESSION_GAP = "30 minutes 1 microsecond"


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob."""
    if path.endswith(".parquet") and not path.endswith("/"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_feed(spark: SparkSession, source: str, schema: StructType,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream with ``event_time`` (TIMESTAMP) for watermarks."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(source)).withColumn(
        "event_time", F.col("date_time").cast("timestamp"))


def _run(writer, out_dir: str, name: str) -> None:
    q = (writer.option("checkpointLocation", f"{out_dir}/checkpoint/{name}")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _deduped(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    return events.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["event_id"])


DEDUP_COLUMNS = ["event_id", "date_time", "user_id", "srch_destination_id", "is_booking", "hotel_cluster",
                 "ingest_ts"]


def stream_dedup_events(spark: SparkSession, source: str, out_dir: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Land each event once in ``<out_dir>/events`` (a file sink with exactly-once commits)."""
    events = _deduped(read_feed(spark, source, schema, max_files_per_trigger)).select(*DEDUP_COLUMNS)
    _run(events.writeStream.format("parquet").option("path", f"{out_dir}/events").outputMode("append"),
         out_dir, "dedup")
    return spark.read.parquet(f"{out_dir}/events")


def stream_cluster_booking_counts(spark: SparkSession, source: str, out_dir: str, schema: StructType,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Live distinct booking counts per cluster; each batch upserts the clusters it changed."""
    events = _deduped(read_feed(spark, source, schema, max_files_per_trigger).where("is_booking = 1"))
    counts = events.groupBy("hotel_cluster").agg(F.count(F.lit(1)).alias("bookings"))
    _run(counts.writeStream.outputMode("update").foreachBatch(batch_writer(f"{out_dir}/counts")),
         out_dir, "counts")
    return read_latest_per_key(spark, f"{out_dir}/counts", ["hotel_cluster"],
                               "hotel_cluster int, bookings bigint").orderBy("hotel_cluster")


def stream_hourly_bookings(spark: SparkSession, source: str, out_dir: str, schema: StructType,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Bookings per event-time hour and hotel continent; windows stay open for late events."""
    events = _deduped(read_feed(spark, source, schema, max_files_per_trigger).where("is_booking = 1"))
    hourly = (events.groupBy(F.window("event_time", "1 hour"), "hotel_continent")
              .agg(F.count(F.lit(1)).alias("bookings"))
              .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"), "hotel_continent",
                      "bookings"))
    _run(hourly.writeStream.outputMode("update").foreachBatch(batch_writer(f"{out_dir}/hourly")),
         out_dir, "hourly")
    return read_latest_per_key(spark, f"{out_dir}/hourly", ["window_start", "hotel_continent"],
                               "window_start timestamp_ntz, hotel_continent int, bookings bigint")


def stream_watermarked_hourly_bookings(spark: SparkSession, source: str, out_dir: str, schema: StructType,
                                       max_files_per_trigger: int | None = None,
                                       delay: str = "2 hours") -> DataFrame:
    """Hourly booking counts emitted once, when event time passes the hour by ``delay``.

    Rows arriving after their window closed are dropped; a late row whose
    window is still open counts. Copies are told apart per window, so an event
    is forgotten only when its window closes. Clicks advance event time too.
    Only closed windows are written, so the last ``delay`` of event time stays
    in state until newer events arrive.
    """
    events = read_feed(spark, source, schema, max_files_per_trigger).withWatermark("event_time", delay).withColumn(
        "window", F.window("event_time", "1 hour")).dropDuplicates(["event_id", "window"])
    hourly = (events.where("is_booking = 1")
              .groupBy("window", "hotel_continent")
              .agg(F.count(F.lit(1)).alias("bookings"))
              .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"), "hotel_continent",
                      "bookings"))
    _run(hourly.writeStream.format("parquet").option("path", f"{out_dir}/closed").outputMode("append"),
         out_dir, "closed")
    return read_appended(spark, f"{out_dir}/closed",
                         "window_start timestamp_ntz, hotel_continent int, bookings bigint")


def stream_user_sessions(spark: SparkSession, source: str, out_dir: str, schema: StructType,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """User sessions (gaps over 30 minutes split them) kept exact as late events arrive.

    Each user's open sessions live in state until event time has passed
    them by the gap plus the allowed lateness; every micro-batch writes the
    sessions it created, changed or merged away as an upsert log, and the
    latest row per session (without deletions) is the table. State is bounded
    by the lateness window, not by the length of the stream.
    """
    from bookingscope.streaming.sessions import read_sessions, sessionize_stream

    events = read_feed(spark, source, schema, max_files_per_trigger).withWatermark("event_time", LATENESS)
    updates = sessionize_stream(events, gap_minutes=30, lateness_days=6)
    _run(updates.writeStream.outputMode("update").foreachBatch(batch_writer(f"{out_dir}/sessions")),
         out_dir, "sessions")
    return read_sessions(spark, f"{out_dir}/sessions")


# ------------------------------------------------- reference SQL (DuckDB)
# The final results of the streams equal these batch statements.

STREAM_DEDUP_EVENTS_SQL = """
SELECT DISTINCT event_id, date_time, user_id, srch_destination_id, is_booking, hotel_cluster, ingest_ts
FROM hotel_searches
"""

STREAM_CLUSTER_BOOKING_COUNTS_SQL = """
SELECT hotel_cluster, count(DISTINCT event_id) AS bookings FROM hotel_searches WHERE is_booking = 1
GROUP BY 1 ORDER BY 1
"""

STREAM_HOURLY_BOOKINGS_SQL = """
SELECT date_trunc('hour', date_time) AS window_start, hotel_continent, count(DISTINCT event_id) AS bookings
FROM hotel_searches WHERE is_booking = 1 GROUP BY 1, 2
"""

STREAM_USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM hotel_searches),
p AS (SELECT *, lag(date_time) OVER (PARTITION BY user_id ORDER BY date_time, event_id) AS prev FROM e),
s AS (SELECT *, max(CASE WHEN prev IS NULL OR date_time > prev + INTERVAL 30 MINUTE THEN date_time END)
                OVER (PARTITION BY user_id ORDER BY date_time, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM p)
SELECT user_id, session_start, max(date_time) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE is_booking = 1) AS bookings
FROM s GROUP BY 1, 2
"""

UPSERT_DAILY_CLUSTER_TOTALS_SQL = """
SELECT CAST(date_time AS DATE) AS day, hotel_cluster, count(DISTINCT event_id) AS bookings
FROM hotel_searches WHERE is_booking = 1 GROUP BY 1, 2
"""
