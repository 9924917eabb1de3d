"""Search paths, demand levels, live pairs and feed loads against plain versions on small made-up feeds."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.operators.timelines import known_at
from bookingscope.plans import demand_shifts, journeys, warehouse
from bookingscope.streaming.conversions import stream_click_to_booking

T0 = dt.datetime(2015, 3, 1)


def followed_paths(rows, share):
    """Every path that enough users follow, grown one destination at a time."""
    orders = {}
    for event, user, place, time in sorted(rows, key=lambda r: (r[3], r[0])):
        orders.setdefault(user, {}).setdefault(place, len(orders.get(user, ())))
    orders = [list(o) for o in orders.values()]

    def follows(order, path):
        rest = iter(order)
        return all(p in rest for p in path)

    places, level, found = {p for o in orders for p in o}, [()], {}
    while level:
        level = [p + (x,) for p in level for x in places if x not in p]
        counts = {p: sum(follows(o, p) for o in orders) for p in level}
        level = [p for p in level if counts[p] >= share * len(orders)]
        found |= {p: counts[p] for p in level if len(p) > 1}
    return found


@pytest.mark.parametrize("share", [0.05, 0.2, 0.5])
def test_paths_equal_growing_them_one_by_one(spark, share):
    rng = random.Random(2)
    rows = [(i, rng.randrange(40), rng.choice([1, 2, 3, 4, 5, 6, 7, 7, 7]), T0 + dt.timedelta(minutes=rng.randrange(60))) for i in range(200)]
    feed = spark.createDataFrame(rows + rows[:9], "event_id long, user_id long, srch_destination_id long, date_time timestamp_ntz")
    found = {tuple(r.path): r.users for r in journeys.frequent_search_paths(feed, share).collect()}
    assert found == followed_paths(rows, share) and bool(found) == (share < 0.5)


def test_paths_of_the_feed_shrink_to_paths(spark, sf001):
    found = {tuple(r.path): r.users for r in journeys.frequent_search_paths(tables.hotel_searches(spark, sf001)).collect()}
    assert found
    for path, users in found.items():
        for i in range(len(path)) if len(path) > 2 else ():
            assert found[path[:i] + path[i + 1:]] >= users


def cheapest_cut(counts, least):
    """The cheapest levels by trying every cut."""
    weeks, best = len(counts), None
    for n in range(weeks // least):
        for cuts in itertools.combinations(range(least, weeks - least + 1), n):
            edges = [0, *cuts, weeks]
            if min(b - a for a, b in zip(edges, edges[1:])) >= least:
                cost = sum(2 * math.log(weeks) - 2 * (s * math.log(s / (b - a)) if (s := sum(counts[a:b])) else 0) for a, b in zip(edges, edges[1:]))
                key = (round(cost, 5), edges[:-1][::-1])
                best = min(best or key, key)
    return best[1][::-1]


def test_levels_equal_trying_every_cut():
    rng = np.random.default_rng(4)
    rows = np.stack([np.concatenate([rng.poisson(a, 8), rng.poisson(b, 9)]) for a in (0, 1, 6) for b in (0, 1, 9) for _ in range(4)] + [np.ones(17, int)])
    assert demand_shifts.best_levels(rows, 4) == [cheapest_cut(r.tolist(), 4) for r in rows]


def test_levels_cover_all_weeks(spark, sf001):
    feed = tables.hotel_searches(spark, sf001)
    rows = demand_shifts.market_demand_shifts(feed).groupBy("hotel_market").agg(F.sum("weeks").alias("weeks"), F.sum("bookings").alias("n")).collect()
    booked = feed.where("is_booking = 1 and date_time >= '2014-01-06' and date_time < '2015-12-28'")
    assert {r.weeks for r in rows} == {103} and sum(r.n for r in rows) == booked.select("event_id").distinct().count()


def test_pairs_are_found_once_whatever_arrives_first(spark, tmp_out):
    """A made-up feed in six landings, stopped and resumed between them."""
    rng = random.Random(7)
    rows = []
    for i in range(600):
        time = T0 + dt.timedelta(hours=rng.randrange(24 * 20), seconds=rng.choice([0, 0, 1]))
        rows.append((i, time, time + dt.timedelta(hours=rng.choice([1, 1, 30, 119])), rng.randrange(8), rng.randrange(3), int(rng.random() < 0.3), rng.randrange(2)))
    rows.sort(key=lambda r: r[2])
    schema = "event_id long, date_time timestamp_ntz, ingest_ts timestamp_ntz, user_id long, srch_destination_id long, is_booking int, hotel_cluster int"
    want = {(c[0], b[0]): (c[3], c[4], int((b[1] - c[1]).total_seconds()), c[6] == b[6]) for c in rows for b in rows
            if not c[5] and b[5] and c[3:5] == b[3:5] and dt.timedelta(0) <= b[1] - c[1] <= dt.timedelta(days=1)}
    os.makedirs(f"{tmp_out}/feed")
    for i in range(0, 600, 100):
        part = rows[i:i + 100]
        spark.createDataFrame(part + part[-3:] + rows[max(0, i - 2):i], schema).coalesce(1).write.mode("append").parquet(f"{tmp_out}/feed")
        found = stream_click_to_booking(spark, f"{tmp_out}/feed", f"{tmp_out}/out", spark.read.parquet(f"{tmp_out}/feed").schema).collect()
    assert len(found) == len(want) and {(r.click_id, r.booking_id): tuple(r)[2:] for r in found} == want


def test_a_busy_user_of_one_destination_does_not_stay_in_one_task(spark, tmp_out):
    """Made-up events of one user: clicks that wait for a booking are spread by time, and pairs across a period's edge are found."""
    rows = [(i, T0 + dt.timedelta(hours=i), 1, 1, int(i % 12 == 0), 0) for i in range(24 * 5)]
    frame = spark.createDataFrame(rows, "event_id long, date_time timestamp_ntz, user_id long, srch_destination_id long, is_booking int, hotel_cluster int")
    frame.coalesce(1).write.parquet(f"{tmp_out}/feed")
    found = stream_click_to_booking(spark, f"{tmp_out}/feed", f"{tmp_out}/out", frame.schema)
    want = {(c, b) for c in range(24 * 5) for b in range(0, 24 * 5, 12) if c % 12 and 0 <= b - c <= 24}
    assert sorted((r.click_id, r.booking_id) for r in found.collect()) == sorted(want)
    waiting = spark.read.format("statestore").option("joinSide", "left").load(f"{tmp_out}/out/checkpoint/pairs")
    assert waiting.select("partition_id").distinct().count() > 1


def test_loads_agree_and_never_overwrite(spark, sf001, tmp_out):
    feed, places = tables.hotel_searches(spark, sf001), tables.destinations(spark, sf001)
    balance = warehouse.run_feed_load(feed, places, f"{tmp_out}/a").agg(F.sum("loaded"), F.sum("quarantined")).first()
    warehouse.run_feed_load(feed.orderBy(F.desc("event_id")), places, f"{tmp_out}/b")
    read = lambda name, run="a": spark.read.parquet(f"{tmp_out}/{run}/{name}")
    assert (read("events").count(), read("quarantine").count()) == tuple(balance)
    assert read("events").join(read("destinations"), F.col("srch_destination_id") == F.col("destination_id")).count() == balance[0]
    for name in ("events", "quarantine", "destinations", "balance"):
        assert read(name).exceptAll(read(name, "b")).isEmpty() and read(name, "b").exceptAll(read(name)).isEmpty()
    with pytest.raises(AnalysisException):
        warehouse.run_feed_load(feed, places, f"{tmp_out}/a")


def test_known_facts_at_equal_times_and_null_keys(spark):
    hour = dt.timedelta(hours=1)
    rows = spark.createDataFrame([(1, "a", T0), (2, "a", T0 + 5 * hour), (3, None, T0 + hour), (4, "b", T0)], "id int, k string, at timestamp_ntz")
    facts = spark.createDataFrame([("a", T0, 5), ("a", T0, 3), ("a", T0 - 48 * hour, 9), (None, T0, 7), ("b", T0 + hour, 1)], "k string, since timestamp_ntz, v int")
    for inclusive, want in ((True, {1: (17, 5), 2: (17, 5), 3: (7, 7), 4: (0, None)}), (False, {1: (9, 9), 2: (17, 5), 3: (7, 7), 4: (0, None)})):
        found = known_at(rows, "at", facts, "since", ["k"], {"total": "v"}, {"last": "v"}, inclusive).collect()
        assert {r.id: (r.total, r["last"]) for r in found} == want


def test_an_empty_feed_gives_empty_results(spark, sf001):
    feed = tables.hotel_searches(spark, sf001).limit(0)
    for job in (journeys.booking_training_set, journeys.frequent_search_paths, journeys.first_booking_survival, journeys.user_trips,
                demand_shifts.market_demand_shifts):
        assert job(feed).count() == 0
    assert journeys.price_known_at_search(feed, tables.stay_log_lines(spark, sf001)).count() == 0
