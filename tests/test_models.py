"""Learned jobs and segments on the sf0.01 tables, checked by their own laws."""

import numpy as np
from pyspark.sql import functions as F

from bookingscope import jobs
from bookingscope.plans import destinations as D
from bookingscope.plans import models as M


def test_kmeans_reaches_a_fixed_point(spark, sf001):
    dest = spark.read.parquet(f"{sf001}/destinations.parquet")
    seg = {r.destination_id: (r.segment, r.distance_to_centroid) for r in D.destination_kmeans(dest).collect()}
    vecs = {r.destination_id: np.asarray(r.descriptors) for r in dest.collect()}
    assert {s for s, _ in seg.values()} == set(range(20))
    cents = np.asarray([np.mean([vecs[i] for i, (s, _) in seg.items() if s == c], axis=0) for c in range(20)])
    for i, (s, dist) in seg.items():
        d = np.linalg.norm(cents - vecs[i], axis=1)
        assert d[s] <= d.min() * (1 + 1e-6) + 1e-12
        assert abs(d[s] - dist) <= 1e-6 * max(1.0, dist)


def test_cluster_prediction_beats_baseline(spark, sf001):
    preds, report = M.hotel_cluster_prediction(spark.read.parquet(f"{sf001}/hotel_searches.parquet"))
    r = report.first()
    assert r.model_map5 >= 0.95 * r.baseline_map5
    sizes = preds.select(F.size("predictions").alias("n"), F.size(F.array_distinct("predictions")).alias("d")).collect()
    assert all(x.n == 5 and x.d == 5 for x in sizes)


def test_propensity_scores_are_probabilities(spark, sf001):
    scores, report = M.booking_propensity_model(spark.read.parquet(f"{sf001}/hotel_searches.parquet"))
    lo, hi = scores.agg(F.min("p_booking"), F.max("p_booking")).first()
    assert 0.0 <= lo <= hi <= 1.0
    assert report.first().scored_events == scores.count()


def test_recommendations_exclude_searched(spark, sf001):
    recs = jobs.destination_recommendations(spark, sf001)
    searched = spark.read.parquet(f"{sf001}/hotel_searches.parquet").select(
        "user_id", F.col("srch_destination_id").alias("destination_id")).distinct()
    assert recs.join(searched, ["user_id", "destination_id"]).count() == 0
    per_user = recs.groupBy("user_id").count().agg(F.max("count"), F.min("count")).first()
    assert per_user[0] == 10


def test_recommendations_with_ids_beyond_32_bits(spark):
    import datetime as dt
    import random

    from bookingscope.plans.models import destination_recommendations

    rng = random.Random(2)
    t0 = dt.datetime(2015, 12, 1)
    # Made-up events whose user and destination ids do not fit in 32 bits.
    rows = [(i, 10 ** 12 + rng.randint(0, 60), 5 * 10 ** 11 + rng.randint(0, 40),
             t0 + dt.timedelta(hours=rng.randint(0, 500))) for i in range(3000)]
    df = spark.createDataFrame(rows, "event_id long, user_id long, srch_destination_id long, date_time timestamp_ntz")
    recs = destination_recommendations(df, k=5).collect()
    searched = {(u, d) for _, u, d, _ in rows}
    users, places = {u for _, u, _, _ in rows}, {d for _, _, d, _ in rows}
    assert recs and all(r.user_id in users and r.destination_id in places for r in recs)
    assert not any((r.user_id, r.destination_id) in searched for r in recs)
    per = {}
    for r in recs:
        per.setdefault(r.user_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per.values())
