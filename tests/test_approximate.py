"""Approximate and sampled jobs against exact answers computed by DuckDB on the sf0.01 tables.

These jobs have no single right output, so each test checks the error bound
the job promises instead of comparing rows.
"""

import math

import duckdb
import pytest

from bookingscope import jobs

EVENTS = "(SELECT DISTINCT * FROM hotel_searches)"


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW hotel_searches AS SELECT * FROM read_parquet('{sf001}/hotel_searches.parquet')")
    return con


def test_distinct_users_within_five_percent(spark, sf001, duck):
    exact = dict(duck.execute(
        "SELECT srch_destination_id, count(DISTINCT user_id) FROM hotel_searches GROUP BY 1").fetchall())
    got = {r.srch_destination_id: r.users_estimate
           for r in jobs.distinct_users_per_destination_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n, (d, got[d], n)


def test_distance_quantiles_rank_error(spark, sf001, duck):
    values = {}
    for c, v in duck.execute(f"SELECT hotel_cluster, orig_destination_distance FROM {EVENTS} "
                             "WHERE orig_destination_distance IS NOT NULL").fetchall():
        values.setdefault(c, []).append(v)
    rows = jobs.distance_quantiles_per_cluster_approx(spark, sf001).collect()
    assert {r.hotel_cluster for r in rows} == {c for (c,) in duck.execute(
        f"SELECT DISTINCT hotel_cluster FROM {EVENTS}").fetchall()}
    for r in rows:
        vs = sorted(values.get(r.hotel_cluster, []))
        assert r.events_with_distance == len(vs)
        for q, got in (("p50", r.p50), ("p90", r.p90), ("p99", r.p99)):
            if not vs:
                assert got is None
                continue
            target = math.ceil({"p50": 0.5, "p90": 0.9, "p99": 0.99}[q] * len(vs))
            # Positions (1-based) that hold the returned value; one must be near the exact rank.
            first = vs.index(got) + 1
            last = len(vs) - vs[::-1].index(got)
            slack = 0.01 * len(vs)
            assert first - slack <= target <= last + slack, (r.hotel_cluster, q)


def test_heavy_hitters_bounds(spark, sf001, duck):
    total = duck.execute(f"SELECT count(*) FROM {EVENTS}").fetchone()[0]
    share = {d: n / total for d, n in duck.execute(
        f"SELECT srch_destination_id, count(*) FROM {EVENTS} GROUP BY 1").fetchall()}
    got = {r.srch_destination_id: r.share_estimate
           for r in jobs.heavy_hitter_destinations_approx(spark, sf001).collect()}
    assert {d for d, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[d] >= 0.009 for d in got)
    assert all(abs(got[d] - share[d]) <= 0.001 for d in got)


def test_daily_and_weekly_users_within_five_percent(spark, sf001, duck):
    day = dict(duck.execute(
        "SELECT CAST(date_time AS DATE), count(DISTINCT user_id) FROM hotel_searches GROUP BY 1").fetchall())
    week = dict(duck.execute(
        "SELECT CAST(date_trunc('week', date_time) AS DATE), count(DISTINCT user_id) "
        "FROM hotel_searches GROUP BY 1").fetchall())
    rows = jobs.daily_active_users_approx(spark, sf001).collect()
    got = {(r.period, r.period_start): r.users_estimate for r in rows}
    assert set(got) == {("day", d) for d in day} | {("week", w) for w in week}
    for (period, start), est in got.items():
        exact = (day if period == "day" else week)[start]
        assert abs(est - exact) <= 0.05 * exact


def test_stratified_sample_counts_and_repeatability(spark, sf001, duck):
    sizes = dict(duck.execute(
        f"SELECT hotel_cluster, count(*) FROM {EVENTS} WHERE is_booking = 1 GROUP BY 1").fetchall())
    events = {r[0]: r[1:] for r in duck.execute(
        f"SELECT event_id, hotel_cluster, user_id, srch_destination_id, date_time FROM {EVENTS} "
        "WHERE is_booking = 1").fetchall()}
    first = jobs.stratified_booking_sample(spark, sf001).collect()
    ids = [r.event_id for r in first]
    assert len(ids) == len(set(ids))
    per = {}
    for r in first:
        assert events[r.event_id] == (r.hotel_cluster, r.user_id, r.srch_destination_id, r.date_time)
        per[r.hotel_cluster] = per.get(r.hotel_cluster, 0) + 1
    assert per == {c: min(200, n) for c, n in sizes.items()}
    again = spark.read.parquet(f"{sf001}/hotel_searches.parquet").repartition(7)
    from bookingscope.plans.events import stratified_booking_sample
    assert {r.event_id for r in stratified_booking_sample(again).collect()} == set(ids)


def test_sampled_monthly_estimate_covers_truth(spark, sf001, duck):
    truth = dict(duck.execute(
        f"SELECT CAST(date_trunc('month', date_time) AS DATE), count(*) FROM {EVENTS} "
        "WHERE is_booking = 1 GROUP BY 1").fetchall())
    rows = jobs.sampled_monthly_bookings_estimate(spark, sf001).collect()
    assert rows
    covered = 0
    for r in rows:
        t = truth[r.month]
        assert r.estimate == r.sampled_bookings * 100
        assert abs(r.estimate - t) <= 4 * math.sqrt(t * 100)
        covered += r.ci_low <= t <= r.ci_high
    assert covered >= 0.9 * len(rows)


def test_similar_destinations_recall_and_true_cosines(spark, sf001):
    import numpy as np

    vecs = {r.destination_id: np.asarray(r.descriptors) for r in
            spark.read.parquet(f"{sf001}/destinations.parquet").select("destination_id", "descriptors").collect()}
    exact = {(r.destination_id, r.neighbor_id) for r in jobs.similar_destinations_exact(spark, sf001).collect()}
    rows = jobs.similar_destinations_approx(spark, sf001).collect()
    got = {(r.destination_id, r.neighbor_id) for r in rows}
    assert len(got & exact) / len(exact) >= 0.9
    for r in rows:
        a, b = vecs[r.destination_id], vecs[r.neighbor_id]
        assert r.destination_id != r.neighbor_id and 1 <= r.rank <= 5
        assert abs(r.similarity - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-9
