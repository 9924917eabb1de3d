"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

A data folder holds one Parquet table per name (``booking_log_lines``,
``stay_log_lines``, ``count_files``, ``hotel_searches``, ``destinations``).
These functions only read the tables and call the plan functions, which do
all the work and never see paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope import tables as T
from bookingscope.plans import booking_log as B
from bookingscope.plans import count_files as C
from bookingscope.plans import events as E
from bookingscope.plans import journeys as J
from bookingscope.plans import markets as K
from bookingscope.plans import stay_log as S

# Outputs are written under a new folder of the shared checkpoint root for each
# run; each job returns the rows it wrote, read back, so the work runs once.


def _ordered(spark: SparkSession, result: DataFrame) -> DataFrame:
    """Compute ``result`` once into the shared checkpoint folder; its partitions keep their order, so nothing is sorted again."""
    from bookingscope.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return result.checkpoint()


def _as_tsv(spark: SparkSession, name: str, result: DataFrame) -> DataFrame:
    """Write ``result`` as a tab-separated text folder (no header; fails if it exists)."""
    from bookingscope.session import work_dir
    from bookingscope.sources.sinks import write_tsv

    kept = _ordered(spark, result)
    write_tsv(kept, f"{work_dir(spark, name)}/tsv")
    return kept


def _as_table(spark: SparkSession, name: str, result: DataFrame, **side: DataFrame) -> DataFrame:
    """Write ``result`` as a Parquet table, and each ``side`` output (a quarantine) beside it.

    Everything goes under one run folder: ``table`` and one folder per side output.
    """
    from bookingscope.session import work_dir

    folder = work_dir(spark, name)
    result.write.parquet(f"{folder}/table")
    for side_name, df in side.items():
        df.write.parquet(f"{folder}/{side_name}")
    return spark.read.parquet(f"{folder}/table")


# ----------------------------------------------------------- booking log


def hotel_cluster_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_tsv(spark, "hotel_cluster_bookings", B.hotel_cluster_bookings(T.booking_log_lines(spark, data_dir)))


def family_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_tsv(spark, "family_destination_counts",
                   B.family_destination_counts(T.booking_log_lines(spark, data_dir)))


def top_family_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 writes the family counts; stage 2 ranks what stage 1 wrote and writes the top 14."""
    from bookingscope.session import work_dir

    out = work_dir(spark, "top_family_destinations")
    return B.run_top_family_destinations(spark, T.booking_log_lines(spark, data_dir), f"{out}/counts", f"{out}/top")


def top_hotel_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_tsv(spark, "top_hotel_clusters", B.top_hotel_clusters(T.booking_log_lines(spark, data_dir)))


def state_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_tsv(spark, "state_bookings", B.state_bookings(T.booking_log_lines(spark, data_dir)))


def country_popular_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_tsv(spark, "country_popular_destinations",
                   B.country_popular_destinations(T.booking_log_lines(spark, data_dir)))


def top_family_destinations_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_family_destinations_per_file(T.booking_log_lines(spark, data_dir))


def family_destination_counts_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.session import work_dir

    counts, quarantine = B.family_destination_counts_quarantine(T.booking_log_lines(spark, data_dir))
    quarantine.write.parquet(f"{work_dir(spark, 'family_destination_counts_quarantine')}/quarantine")
    return _as_tsv(spark, "family_destination_counts_quarantine", counts)


def load_booking_log(spark: SparkSession, data_dir: str) -> DataFrame:
    table, quarantine = B.load_booking_log(T.booking_log_lines(spark, data_dir))
    return _as_table(spark, "load_booking_log", table, quarantine=quarantine)


def booking_log_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.booking_log_line_audit(T.booking_log_lines(spark, data_dir))


def _written_sample(spark: SparkSession, sample: DataFrame, name: str) -> DataFrame:
    """Write a sample's lines unchanged as a text folder; return the sample's rows as written."""
    from bookingscope.session import materialize, work_dir
    from bookingscope.sources.sinks import write_lines

    kept = materialize(sample, name)
    write_lines(kept, f"{work_dir(spark, name)}/lines")
    return kept


def downsample_booking_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_sample(spark, B.downsample_booking_lines(T.booking_log_lines(spark, data_dir)),
                           "downsample_booking_lines")


def downsample_per_file_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_sample(spark, B.downsample_per_file_cap(T.booking_log_lines(spark, data_dir)),
                           "downsample_per_file_cap")


# -------------------------------------------------------------- stay log


def monthly_weekend_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_tsv(spark, "monthly_weekend_bookings", S.monthly_weekend_bookings(T.stay_log_lines(spark, data_dir)))


def monthly_weekend_bookings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.session import work_dir

    split, bad = S.monthly_weekend_bookings_quarantine(T.stay_log_lines(spark, data_dir))
    bad.write.parquet(f"{work_dir(spark, 'monthly_weekend_bookings_quarantine')}/quarantine")
    return _as_tsv(spark, "monthly_weekend_bookings_quarantine", split)


def weekend_split_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.weekend_split_by_year_month(T.stay_log_lines(spark, data_dir))


def load_stay_log(spark: SparkSession, data_dir: str) -> DataFrame:
    table, quarantine = S.load_stay_log(T.stay_log_lines(spark, data_dir))
    return _as_table(spark, "load_stay_log", table, quarantine=quarantine)


def stay_log_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stay_log_line_audit(T.stay_log_lines(spark, data_dir))


def property_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.property_price_summary(T.stay_log_lines(spark, data_dir))


def competitor_rate_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.competitor_rate_position(T.stay_log_lines(spark, data_dir))


def destination_stay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.destination_stay_profile(T.stay_log_lines(spark, data_dir))


# ----------------------------------------------------------- count files


def cluster_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_tsv(spark, "cluster_counts_sorted", C.cluster_counts_sorted(T.count_files(spark, data_dir)))


def partitioned_cluster_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted tab-separated text file per file index; returns the rows with their index."""
    from bookingscope.session import work_dir

    return C.run_partitioned_cluster_sort(C.partitioned_cluster_sort(T.count_files(spark, data_dir)),
                                          f"{work_dir(spark, 'partitioned_cluster_sort')}/files")


def load_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_table(spark, "load_key_counts", C.load_key_counts(T.count_files(spark, data_dir)))


def merge_count_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ordered(spark, C.merge_count_runs(T.count_files(spark, data_dir)))


def last_count_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.last_count_per_key(T.count_files(spark, data_dir))


def top_clusters_from_count_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_clusters_from_count_runs(T.count_files(spark, data_dir))


def text_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all counting programs, each writing its text report; returns the written lines."""
    from bookingscope.plans.reports import run_text_reports
    from bookingscope.session import work_dir

    return run_text_reports(T.booking_log_lines(spark, data_dir), T.stay_log_lines(spark, data_dir),
                            T.count_files(spark, data_dir), work_dir(spark, "text_reports"))


# ------------------------------------------------------------ event feed


def _searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hotel_searches(spark, data_dir)


def dedup_search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_table(spark, "dedup_search_events", E.dedup_search_events(_searches(spark, data_dir)))


def cluster_bookings_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.cluster_bookings_events(_searches(spark, data_dir))


def destination_cluster_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.destination_cluster_leaderboard(_searches(spark, data_dir))


def booking_conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.booking_conversion_by_channel(_searches(spark, data_dir))


def bookings_rollup_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.bookings_rollup_geo(_searches(spark, data_dir))


def destination_bookings_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.destination_bookings_enriched(_searches(spark, data_dir), T.destinations(spark, data_dir))


def country_top_destinations_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.country_top_destinations_enriched(_searches(spark, data_dir), T.destinations(spark, data_dir))


def stay_nights_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.stay_nights_histogram(_searches(spark, data_dir))


def booking_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.booking_window_stats(_searches(spark, data_dir))


def family_share_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.family_share_by_destination(_searches(spark, data_dir))


def sessionize_user_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.sessionize_user_searches(_searches(spark, data_dir))


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.user_activity_features(_searches(spark, data_dir))


def daily_cluster_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.daily_cluster_running_totals(_searches(spark, data_dir))


def market_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.market_monthly_share(_searches(spark, data_dir))


def destination_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.destination_daily_anomalies(_searches(spark, data_dir))


def cluster_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.cluster_pair_cooccurrence(_searches(spark, data_dir))


def search_to_booking_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.search_to_booking_latency(_searches(spark, data_dir))


def repeat_search_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.repeat_search_detection(_searches(spark, data_dir))


def validate_search_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean events and the quarantine in one pass; returns the quarantine.

    The checked events are written once, partitioned by ``passed``: the
    ``passed=true`` folder is the clean table and the ``passed=false`` folder
    holds the failing events with their reason.
    """
    from bookingscope.session import work_dir

    out = f"{work_dir(spark, 'validate_search_dates')}/checked"
    checked = E.checked_search_dates(_searches(spark, data_dir))
    checked.write.partitionBy("passed").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).where(~F.col("passed")).select("event_id", "reason")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.late_arrival_report(_searches(spark, data_dir))


def distinct_users_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.distinct_users_per_destination(_searches(spark, data_dir))


def distinct_users_per_destination_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.distinct_users_per_destination_approx(_searches(spark, data_dir))


def distance_quantiles_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.distance_quantiles_per_cluster(_searches(spark, data_dir))


def distance_quantiles_per_cluster_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.distance_quantiles_per_cluster_approx(_searches(spark, data_dir))


def heavy_hitter_destinations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.heavy_hitter_destinations_approx(_searches(spark, data_dir))


def stratified_booking_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.stratified_booking_sample(_searches(spark, data_dir))


def sampled_monthly_bookings_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.sampled_monthly_bookings_estimate(_searches(spark, data_dir))


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the per-day sketches, then estimates days and weeks from the stored sketches alone."""
    from bookingscope.session import materialize

    stored = materialize(E.daily_user_sketches(_searches(spark, data_dir)), "daily_user_sketches")
    return E.daily_active_users_approx(None, sketches=stored)


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.user_cohort_retention(_searches(spark, data_dir))


def cluster_bookings_log_vs_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.cluster_bookings_log_vs_feed(T.booking_log_lines(spark, data_dir), _searches(spark, data_dir))


def market_occupancy_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.market_occupancy_calendar(_searches(spark, data_dir))


def market_booking_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.market_booking_forecast(_searches(spark, data_dir))


def booking_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.booking_channel_attribution(_searches(spark, data_dir))


def destination_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.plans.scorecard import destination_scorecard as scorecard
    return scorecard(T.destinations(spark, data_dir), _searches(spark, data_dir),
                     T.booking_log_lines(spark, data_dir), T.stay_log_lines(spark, data_dir))


def price_known_at_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.price_known_at_search(_searches(spark, data_dir), T.stay_log_lines(spark, data_dir))


def booking_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.booking_training_set(_searches(spark, data_dir))


def frequent_search_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.frequent_search_paths(_searches(spark, data_dir))


def first_booking_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.first_booking_survival(_searches(spark, data_dir))


def user_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.user_trips(_searches(spark, data_dir))


def market_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.plans.demand_shifts import market_demand_shifts as shifts
    return shifts(_searches(spark, data_dir))


def feed_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.plans.warehouse import run_feed_load
    from bookingscope.session import work_dir
    return run_feed_load(_searches(spark, data_dir), T.destinations(spark, data_dir), work_dir(spark, "feed_warehouse_load"))


# -------------------------------------------------- streaming and upserts
# Each run keeps its state in a new folder under the shared checkpoint root.


def _stream_args(spark: SparkSession, data_dir: str, name: str):
    from bookingscope.session import work_dir

    source = T.table_path(data_dir, "hotel_searches")
    return source, work_dir(spark, name), T.hotel_searches(spark, data_dir).schema


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.streaming import feed_streams as FS
    return FS.stream_dedup_events(spark, *_stream_args(spark, data_dir, "stream_dedup_events"))


def stream_cluster_booking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.streaming import feed_streams as FS
    return FS.stream_cluster_booking_counts(spark, *_stream_args(spark, data_dir, "stream_cluster_booking_counts"))


def stream_hourly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.streaming import feed_streams as FS
    return FS.stream_hourly_bookings(spark, *_stream_args(spark, data_dir, "stream_hourly_bookings"))


def stream_watermarked_hourly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.streaming import feed_streams as FS
    return FS.stream_watermarked_hourly_bookings(
        spark, *_stream_args(spark, data_dir, "stream_watermarked_hourly_bookings"))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.streaming import feed_streams as FS
    return FS.stream_user_sessions(spark, *_stream_args(spark, data_dir, "stream_user_sessions"))


def stream_click_to_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.streaming.conversions import stream_click_to_booking as stream
    return stream(spark, *_stream_args(spark, data_dir, "stream_click_to_booking"))


def upsert_daily_cluster_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.session import work_dir
    from bookingscope.streaming.upserts import merge_ingest_days
    return merge_ingest_days(spark, _searches(spark, data_dir), work_dir(spark, "upsert_daily_cluster_totals"))


# ------------------------------------------------ destinations, graphs, models


def similar_destinations_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.plans import destinations as D
    return D.similar_destinations_exact(T.destinations(spark, data_dir))


def similar_destinations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.plans import destinations as D
    return D.similar_destinations_approx(T.destinations(spark, data_dir))


def nearest_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.plans import destinations as D
    return D.nearest_destinations(T.destinations(spark, data_dir))


def destination_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.plans import destinations as D
    from bookingscope.session import work_dir
    return D.destination_kmeans(T.destinations(spark, data_dir),
                                centroids_out=f"{work_dir(spark, 'destination_kmeans')}/centroids")


def destination_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.plans import graphs as G
    return G.destination_transition_rank(_searches(spark, data_dir))


def cosearch_destination_components(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.plans import graphs as G
    return G.cosearch_destination_components(_searches(spark, data_dir))


def hotel_cluster_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.plans import models as M
    from bookingscope.session import work_dir
    out = work_dir(spark, "hotel_cluster_prediction")
    preds, report = M.hotel_cluster_prediction(_searches(spark, data_dir), model_out=f"{out}/model")
    report.write.mode("errorifexists").parquet(f"{out}/report")
    return preds


def booking_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.plans import models as M
    from bookingscope.session import work_dir
    out = work_dir(spark, "booking_propensity_model")
    scores, report = M.booking_propensity_model(_searches(spark, data_dir), model_out=f"{out}/model")
    report.write.mode("errorifexists").parquet(f"{out}/report")
    return scores


def destination_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    from bookingscope.plans import models as M
    return M.destination_recommendations(_searches(spark, data_dir))
