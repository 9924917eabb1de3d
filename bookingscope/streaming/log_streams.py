"""Jobs that follow landing folders of raw log files as files arrive.

A landing folder holds text files, either directly or under
``file_name=<name>`` partition folders (the file's logical name). The file
stream source records every file it has handed out in the checkpoint, so a
file is read once, whole, and never again after a restart. Each micro-batch
writes its results to its own batch folder with overwrite, so a replayed
batch replaces itself instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope.plans.booking_log import booked_counts, load_booking_log
from bookingscope.plans.stay_log import monthly_weekend_bookings
from bookingscope.sources.lines import with_line_offsets
from bookingscope.sources.logs import POS
from bookingscope.streaming.sinks import batch_writer, read_appended, read_summed

INGEST_COLUMNS = ["file_name", "line_offset", "hotel_cluster", "is_booking", "srch_destination_id",
                  "srch_children_cnt", "hotel_country", "user_location_region"]


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of text lines with their file's metadata."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Folder names are escaped once by the writer, and once more in the path's URI.
    name = F.regexp_extract(F.col("_metadata.file_path"), "/file_name=([^/]*)/", 1)
    for _ in range(2):
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return reader.text(landing).select(
        F.col("value").alias("line"), F.when(name != "", name).alias("logical_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"))


def batch_lines(batch: DataFrame) -> DataFrame:
    """A micro-batch of landed text as ``(file_name, line_offset, line)``.

    Offsets are computed from the bytes of each file; the logical name comes
    from the ``file_name=`` folder when there is one, else the file path.
    """
    numbered = batch.withColumn("row_id", F.monotonically_increasing_id())
    names = numbered.select("file_path", "logical_name").distinct()
    lines = with_line_offsets(numbered.select("line", "file_path", "block_start", "row_id"))
    return lines.join(names.withColumnRenamed("file_path", "file_name"), "file_name").select(
        F.coalesce("logical_name", "file_name").alias("file_name"), "line_offset", "line")


def _run(stream: DataFrame, fn, out_dir: str, name: str) -> None:
    q = (stream.writeStream.foreachBatch(fn)
         .option("checkpointLocation", f"{out_dir}/checkpoint/{name}")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_booking_log_ingest(spark: SparkSession, landing: str, out_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Load each new booking-log file's valid lines into ``<out_dir>/table``; quarantine the rest."""
    table_w, quarantine_w = batch_writer(f"{out_dir}/table"), batch_writer(f"{out_dir}/quarantine")

    def each(batch: DataFrame, batch_id: int) -> None:
        valid, quarantine = load_booking_log(batch_lines(batch))
        table_w(valid.select(*INGEST_COLUMNS), batch_id)
        quarantine_w(quarantine, batch_id)

    _run(read_landing(spark, landing, max_files_per_trigger), each, out_dir, "ingest")
    return read_appended(spark, f"{out_dir}/table", ", ".join(f"{c} {'bigint' if c == 'line_offset' else 'string'}"
                                                              for c in INGEST_COLUMNS))


def incremental_cluster_bookings(spark: SparkSession, landing: str, out_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-cluster booking counts kept current as booking-log files land.

    Each batch of new files adds its own counts as a delta; the table is the
    sum of the deltas.
    """
    deltas = batch_writer(f"{out_dir}/deltas")

    def each(batch: DataFrame, batch_id: int) -> None:
        deltas(booked_counts(batch_lines(batch), {"hotel_cluster": POS["hotel_cluster"]}), batch_id)

    _run(read_landing(spark, landing, max_files_per_trigger), each, out_dir, "clusters")
    return read_summed(spark, f"{out_dir}/deltas", ["hotel_cluster"], ["bookings"],
                       "hotel_cluster string, bookings bigint").orderBy("hotel_cluster")


def stream_monthly_weekend_split(spark: SparkSession, landing: str, out_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The monthly weekend/weekday split of the stay log, updated as stay-log files land."""
    deltas = batch_writer(f"{out_dir}/deltas")

    def each(batch: DataFrame, batch_id: int) -> None:
        deltas(monthly_weekend_bookings(batch_lines(batch)), batch_id)

    _run(read_landing(spark, landing, max_files_per_trigger), each, out_dir, "monthly")
    return read_summed(spark, f"{out_dir}/deltas", ["month"],
                       ["weekend_bookings", "weekday_bookings", "total_bookings"],
                       "month int, weekend_bookings bigint, weekday_bookings bigint, total_bookings bigint"
                       ).orderBy("month")
