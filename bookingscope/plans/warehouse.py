"""Load the event feed into warehouse tables that agree with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.plans.events import VALIDATE_SEARCH_DATES_SQL, distinct_events, search_date_reason
from bookingscope.session import materialize


def run_feed_load(searches: DataFrame, destinations: DataFrame, out: str) -> DataFrame:
    """Write the feed to new tables under ``out`` and return their balance per arrival day.

    ``events`` holds each sound event once, partitioned by ``event_day``;
    ``quarantine`` the others with the first stay-date rule that they break;
    ``destinations`` all known ones and a placeholder, with null attributes,
    for each that only events name; ``balance`` what is returned. A table that
    exists already is an error, so a load never mixes with an earlier one; a
    repeated load into another folder gives the same tables.
    """
    spark = searches.sparkSession
    checked = materialize(distinct_events(searches).withColumn("reason", search_date_reason()), "checked-feed")
    loaded = checked.where("reason is null").drop("reason")
    # Small days share a task and large ones are split by their size, so no day gets many small files or one huge one.
    loaded.withColumn("event_day", F.to_date("date_time")).hint("rebalance", "event_day").write.partitionBy("event_day").parquet(f"{out}/events")
    checked.where("reason is not null").write.parquet(f"{out}/quarantine")
    unknown = loaded.select(F.col("srch_destination_id").alias("destination_id")).distinct().join(destinations, "destination_id", "left_anti")
    destinations.unionByName(unknown, allowMissingColumns=True).write.parquet(f"{out}/destinations")

    arrival = F.to_date("ingest_ts").alias("arrival_day")
    received = searches.groupBy(arrival).agg(F.count("*").alias("rows_received"))
    missing = unknown.select(F.col("destination_id").alias("srch_destination_id"), F.lit(True).alias("unknown"))
    sound, early = F.col("reason").isNull(), F.to_date("date_time") < F.to_date("ingest_ts")
    events = checked.select("srch_destination_id", "reason", "date_time", "ingest_ts").join(missing, "srch_destination_id", "left").groupBy(arrival).agg(
        F.count("*").alias("events"), F.count_if(~sound).alias("quarantined"), F.count_if(sound).alias("loaded"), F.count_if(sound & early).alias("backdated"),
        F.count_if(sound & F.col("unknown")).alias("unknown_destination"))
    received.join(events, "arrival_day").select(
        "arrival_day", "rows_received", (F.col("rows_received") - F.col("events")).alias("repeated_rows"), "quarantined", "loaded", "backdated",
        "unknown_destination").write.parquet(f"{out}/balance")
    return spark.read.parquet(f"{out}/balance")


#: The balance that a load returns (DuckDB).
FEED_BALANCE_SQL = f"""
WITH bad AS ({VALIDATE_SEARCH_DATES_SQL}),
u AS (SELECT DISTINCT h.event_id, date_time, ingest_ts, srch_destination_id, bad.event_id IS NULL AS sound
      FROM hotel_searches h LEFT JOIN bad ON bad.event_id = h.event_id),
r AS (SELECT CAST(ingest_ts AS DATE) AS arrival_day, count(*) AS n FROM hotel_searches GROUP BY 1)
SELECT arrival_day, any_value(r.n) AS rows_received, any_value(r.n) - count(*) AS repeated_rows, count(*) FILTER (WHERE NOT sound) AS quarantined,
       count(*) FILTER (WHERE sound) AS loaded, count(*) FILTER (WHERE sound AND CAST(date_time AS DATE) < arrival_day) AS backdated,
       count(*) FILTER (WHERE sound AND srch_destination_id NOT IN (SELECT destination_id FROM destinations)) AS unknown_destination
FROM u JOIN r ON CAST(u.ingest_ts AS DATE) = r.arrival_day GROUP BY arrival_day
"""
