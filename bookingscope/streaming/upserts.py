"""Daily booking totals maintained by merging ingest days' events.

Events arrive in batches by calendar day of ``ingest_ts``. Each merge run
takes every ingest day not merged yet (or the days it is given) and keeps
its state under one folder, one sub-folder per run:

* ``deltas/run=R``  - the counts the run added, per (day, hotel_cluster, batch_day);
* ``ledger/run=R``  - the events the run merged: id, the batch day that first saw it, day, cluster;
* ``runs/run=R``    - the run's marker, written last: the batch days it merged.

A run is committed once its marker exists; readers see committed runs only,
so a run that stopped half way leaves nothing behind that counts, and the
next run merges its days again. A batch day that a committed run recorded is
never merged again, so rerunning a batch changes nothing. An event merged by
an earlier batch is not counted again, however late its copy arrives: copies
share their event day, so the ledger rows of the new events' days are read.

Each run writes its deltas and ledger once, from the tasks that computed
them, whatever the number of days it covers: no day passes through one task
and no folder is made per day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope.streaming.sinks import read_or_empty

RUNS_SCHEMA = "batch_day date, run string"
DELTAS_SCHEMA = "day date, hotel_cluster int, bookings bigint, batch_day date, run string"
LEDGER_SCHEMA = "event_id bigint, batch_day date, day date, run string"


def merged_batches(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(batch_day, run)`` for every batch day a committed run merged."""
    return read_or_empty(spark, f"{state_dir}/runs", RUNS_SCHEMA)


def merged_days(spark: SparkSession, state_dir: str) -> list[dt.date]:
    """The batch days already merged, in order (one row per day reaches the driver)."""
    return sorted(r.batch_day for r in merged_batches(spark, state_dir).select("batch_day").distinct().collect())


def _committed(spark: SparkSession, state_dir: str, path: str, schema: str) -> DataFrame:
    runs = merged_batches(spark, state_dir).select("run").distinct()
    return read_or_empty(spark, f"{state_dir}/{path}", schema).join(runs, "run", "left_semi")


def daily_cluster_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current table: bookings per (event day, hotel_cluster)."""
    deltas = _committed(spark, state_dir, "deltas", DELTAS_SCHEMA)
    return deltas.groupBy("day", "hotel_cluster").agg(F.sum("bookings").cast("bigint").alias("bookings"))


def merge_ingest_days(spark: SparkSession, searches: DataFrame, state_dir: str,
                      days: list[dt.date] | None = None) -> DataFrame:
    """Merge the booking events of the given ingest days (all unmerged days when None).

    Several days can be merged in one run; each still counts as its own
    batch, and an event is credited to the first ingest day that saw it, as
    merging the days one by one in order would.
    """
    ev = searches.where(F.col("is_booking") == 1).select(
        "event_id", "date_time", "hotel_cluster", F.to_date("ingest_ts").alias("batch_day"))
    done = merged_batches(spark, state_dir)
    if days is None:
        todo_df = ev.select("batch_day").distinct().join(done, "batch_day", "left_anti")
        todo = sorted(r.batch_day for r in todo_df.collect())
    else:
        already = set(merged_days(spark, state_dir))
        todo = sorted(set(days) - already)
    if not todo:
        return daily_cluster_totals(spark, state_dir)
    run = uuid.uuid4().hex
    batch = ev.where(F.col("batch_day").isin(todo))
    first_day, last_day = batch.agg(F.min(F.to_date("date_time")), F.max(F.to_date("date_time"))).first()
    ledger = _committed(spark, state_dir, "ledger", LEDGER_SCHEMA).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    fresh = batch.join(ledger.select("event_id"), "event_id", "left_anti")
    first = fresh.groupBy("event_id").agg(
        F.min_by(F.struct("batch_day", F.to_date("date_time").alias("day"), "hotel_cluster"), "batch_day")
        .alias("e")).select("event_id", "e.*")
    first.write.mode("overwrite").parquet(f"{state_dir}/ledger/run={run}")
    # The deltas are counted from the ledger just written, so the dedup runs once.
    # They are bounded by days x clusters, whatever the number of events.
    written = spark.read.schema("event_id bigint, batch_day date, day date, hotel_cluster int").parquet(
        f"{state_dir}/ledger/run={run}")
    deltas = written.groupBy("day", "hotel_cluster", "batch_day").agg(F.count(F.lit(1)).alias("bookings"))
    deltas.coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/deltas/run={run}")
    marker = spark.createDataFrame([(d,) for d in todo], "batch_day date")
    marker.coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/runs/run={run}")
    return daily_cluster_totals(spark, state_dir)
