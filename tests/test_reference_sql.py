"""Each job against its DuckDB reference SQL on the sf0.01 tables."""

import math

import duckdb
import pytest

from bookingscope import jobs
from bookingscope.plans import booking_log as B
from bookingscope.plans import count_files as C
from bookingscope.plans import destinations as D
from bookingscope.plans import events as E
from bookingscope.plans import graphs as G
from bookingscope.plans import journeys as J
from bookingscope.plans import markets as K
from bookingscope.plans import scorecard, warehouse
from bookingscope.plans import stay_log as S
from bookingscope.streaming import conversions, feed_streams

TABLES = ["booking_log_lines", "stay_log_lines", "count_files", "hotel_searches", "destinations"]

CASES = {
    "hotel_cluster_bookings": B.HOTEL_CLUSTER_BOOKINGS_SQL,
    "family_destination_counts": B.FAMILY_DESTINATION_COUNTS_SQL,
    "top_family_destinations": B.TOP_FAMILY_DESTINATIONS_SQL,
    "top_hotel_clusters": B.TOP_HOTEL_CLUSTERS_SQL,
    "state_bookings": B.STATE_BOOKINGS_SQL,
    "country_popular_destinations": B.COUNTRY_POPULAR_DESTINATIONS_SQL,
    "top_family_destinations_per_file": B.TOP_FAMILY_DESTINATIONS_PER_FILE_SQL,
    "family_destination_counts_quarantine": B.FAMILY_DESTINATION_COUNTS_QUARANTINE_SQL,
    "load_booking_log": B.LOAD_BOOKING_LOG_SQL,
    "booking_log_line_audit": B.BOOKING_LOG_LINE_AUDIT_SQL,
    "monthly_weekend_bookings": S.MONTHLY_WEEKEND_BOOKINGS_SQL,
    "weekend_split_by_year_month": S.WEEKEND_SPLIT_BY_YEAR_MONTH_SQL,
    "load_stay_log": S.LOAD_STAY_LOG_SQL,
    "stay_log_line_audit": S.STAY_LOG_LINE_AUDIT_SQL,
    "property_price_summary": S.PROPERTY_PRICE_SUMMARY_SQL,
    "competitor_rate_position": S.COMPETITOR_RATE_POSITION_SQL,
    "destination_stay_profile": S.DESTINATION_STAY_PROFILE_SQL,
    "cluster_counts_sorted": C.CLUSTER_COUNTS_SORTED_SQL,
    "load_key_counts": C.LOAD_KEY_COUNTS_SQL,
    "merge_count_runs": C.MERGE_COUNT_RUNS_SQL,
    "last_count_per_key": C.LAST_COUNT_PER_KEY_SQL,
    "top_clusters_from_count_runs": C.TOP_CLUSTERS_FROM_COUNT_RUNS_SQL,
    "dedup_search_events": E.DEDUP_SEARCH_EVENTS_SQL,
    "cluster_bookings_events": E.CLUSTER_BOOKINGS_EVENTS_SQL,
    "destination_cluster_leaderboard": E.DESTINATION_CLUSTER_LEADERBOARD_SQL,
    "booking_conversion_by_channel": E.BOOKING_CONVERSION_BY_CHANNEL_SQL,
    "bookings_rollup_geo": E.BOOKINGS_ROLLUP_GEO_SQL,
    "destination_bookings_enriched": E.DESTINATION_BOOKINGS_ENRICHED_SQL,
    "country_top_destinations_enriched": E.COUNTRY_TOP_DESTINATIONS_ENRICHED_SQL,
    "stay_nights_histogram": E.STAY_NIGHTS_HISTOGRAM_SQL,
    "booking_window_stats": E.BOOKING_WINDOW_STATS_SQL,
    "family_share_by_destination": E.FAMILY_SHARE_BY_DESTINATION_SQL,
    "sessionize_user_searches": E.SESSIONIZE_USER_SEARCHES_SQL,
    "user_activity_features": E.USER_ACTIVITY_FEATURES_SQL,
    "daily_cluster_running_totals": E.DAILY_CLUSTER_RUNNING_TOTALS_SQL,
    "market_monthly_share": E.MARKET_MONTHLY_SHARE_SQL,
    "destination_daily_anomalies": E.DESTINATION_DAILY_ANOMALIES_SQL,
    "cluster_pair_cooccurrence": E.CLUSTER_PAIR_COOCCURRENCE_SQL,
    "search_to_booking_latency": E.SEARCH_TO_BOOKING_LATENCY_SQL,
    "repeat_search_detection": E.REPEAT_SEARCH_DETECTION_SQL,
    "validate_search_dates": E.VALIDATE_SEARCH_DATES_SQL,
    "late_arrival_report": E.LATE_ARRIVAL_REPORT_SQL,
    "distinct_users_per_destination": E.DISTINCT_USERS_PER_DESTINATION_SQL,
    "distance_quantiles_per_cluster": E.DISTANCE_QUANTILES_PER_CLUSTER_SQL,
    "user_cohort_retention": E.USER_COHORT_RETENTION_SQL,
    "cluster_bookings_log_vs_feed": E.CLUSTER_BOOKINGS_LOG_VS_FEED_SQL,
    "similar_destinations_exact": D.SIMILAR_DESTINATIONS_EXACT_SQL,
    "nearest_destinations": D.NEAREST_DESTINATIONS_SQL,
    "monthly_weekend_bookings_quarantine": S.MONTHLY_WEEKEND_BOOKINGS_QUARANTINE_SQL,
    "market_occupancy_calendar": K.MARKET_OCCUPANCY_CALENDAR_SQL,
    "booking_channel_attribution": K.BOOKING_CHANNEL_ATTRIBUTION_SQL,
    "destination_scorecard": scorecard.DESTINATION_SCORECARD_SQL,
    "price_known_at_search": J.PRICE_KNOWN_AT_SEARCH_SQL,
    "booking_training_set": J.BOOKING_TRAINING_SET_SQL,
    "first_booking_survival": J.FIRST_BOOKING_SURVIVAL_SQL,
    "user_trips": J.USER_TRIPS_SQL,
    "feed_warehouse_load": warehouse.FEED_BALANCE_SQL,
    "stream_click_to_booking": conversions.STREAM_CLICK_TO_BOOKING_SQL,
    "stream_dedup_events": feed_streams.STREAM_DEDUP_EVENTS_SQL,
    "stream_hourly_bookings": feed_streams.STREAM_HOURLY_BOOKINGS_SQL,
    "cosearch_destination_components": G.COSEARCH_DESTINATION_COMPONENTS_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x) for x in r))


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck, name):
    got = _rows(getattr(jobs, name)(spark, sf001).collect())
    expected = _rows(duck.execute(CASES[name]).fetchall())
    assert got == expected


@pytest.mark.parametrize("name", ["hotel_cluster_bookings", "top_family_destinations", "monthly_weekend_bookings",
                                  "cluster_counts_sorted", "merge_count_runs", "top_hotel_clusters",
                                  "country_popular_destinations"])
def test_row_order_matches(spark, sf001, duck, name):
    """The comparison above ignores order; outputs whose order is part of the result are checked here."""
    got = [tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, sf001).collect()]
    expected = [tuple(_norm(x) for x in r) for r in duck.execute(CASES[name]).fetchall()]
    assert got == expected
