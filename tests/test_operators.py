"""Operators checked against brute-force Python on small built inputs."""

import datetime as dt
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from bookingscope.operators.cooccurrence import pair_cooccurrence
from bookingscope.operators.graphs import connected_components, pagerank
from bookingscope.operators.quantiles import exact_quantiles, exact_quantiles_discrete
from bookingscope.operators.sampling import cap_rows, capped_sample
from bookingscope.operators.sequences import assign_sessions, trailing_window
from bookingscope.operators.similarity import exact_neighbours, lsh_neighbours
from bookingscope.sources.lines import read_text_lines
from bookingscope.sources.sinks import write_tsv


def test_exact_quantiles_match_sorted_position(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)] + \
           [("a", float(x)) for x in (5, 1, 3)] + [("b", 2.0)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p50, r.p90, r.p99) for r in exact_quantiles(df, ["g"], "v", {"p50": .5, "p90": .9, "p99": .99}).collect()}
    for g in ("hot", "a", "b"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        want = tuple(vals[math.ceil(q * len(vals)) - 1] for q in (0.5, 0.9, 0.99))
        assert got[g] == want
    disc = {r.g: (r.p50, r.p90, r.p99) for r in exact_quantiles_discrete(
        df, "g", "v", {"p50": .5, "p90": .9, "p99": .99}).collect()}
    assert {g: disc[g] for g in ("hot", "a", "b")} == {g: got[g] for g in ("hot", "a", "b")}
    assert "c" not in disc
    assert "c" not in got


def test_capped_sample_is_exact_subset_within_caps(spark):
    rows = [("big", i) for i in range(5000)] + [("small", i) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, i long")
    out = capped_sample(df, 0.5, 100, 3, ["g", "i"], group_cols=["g"]).collect()
    per = {}
    for r in out:
        per.setdefault(r.g, []).append(r.i)
    assert len(per["big"]) == 100 and len(set(per["big"])) == 100
    assert 5 <= len(per["small"]) <= 25
    again = capped_sample(df.repartition(7), 0.5, 100, 3, ["g", "i"], group_cols=["g"]).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))
    total = capped_sample(df, 0.5, 40, 3, ["g", "i"]).count()
    assert total == 40


def test_sessions_cross_midnight_and_gap_rule(spark):
    t0 = dt.datetime(2015, 1, 1, 23, 40)
    times = [t0, t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(minutes=61),
             t0 + dt.timedelta(minutes=91), t0 + dt.timedelta(minutes=200)]
    rows = [(1, i, t) for i, t in enumerate(times)] + [(2, 9, t0)]
    df = spark.createDataFrame(rows, "user_id long, event_id long, date_time timestamp_ntz")
    got = {(r.user_id, r.event_id): r.session_start for r in assign_sessions(df).collect()}
    assert got[(1, 1)] == t0  # exactly 30 minutes stays, across midnight
    assert got[(1, 2)] == times[2] and got[(1, 3)] == times[2]
    assert got[(1, 4)] == times[4] and got[(2, 9)] == t0


def test_text_offsets_and_tsv_round_trip(spark, tmp_out):
    folder = os.path.join(tmp_out, "landing")
    os.makedirs(folder)
    content = ["header,x", "a,1", "", "ü,2", "b,3"]
    with open(os.path.join(folder, "f.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(content) + "\n")
    got = sorted((r.line_offset, r.line) for r in read_text_lines(spark, folder, root=folder).collect())
    offsets, pos = [], 0
    for line in content:
        offsets.append(pos)
        pos += len(line.encode("utf-8")) + 1
    assert got == list(zip(offsets, content))
    df = spark.createDataFrame([("x", 1), ("y", None)], "k string, n long").orderBy("k")
    write_tsv(df, os.path.join(tmp_out, "out"))
    back = sorted(r.value for r in spark.read.text(os.path.join(tmp_out, "out")).collect())
    assert back == ["x\t1", "y\t"]


def _brute_neighbours(ids, vecs, k):
    m = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    s = m @ m.T
    np.fill_diagonal(s, -np.inf)
    return {(int(ids[i]), int(ids[j])) for i in range(len(ids)) for j in np.lexsort((ids, -s[i]))[:k]}


def test_neighbours_exact_and_lsh_recall(spark):
    rng = np.random.default_rng(1)
    vecs = -np.abs(rng.standard_normal((400, 16))) - 1.0
    ids = np.arange(400) * 3 + 1
    df = spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in zip(ids, vecs)], "id long, vec array<double>")
    want = _brute_neighbours(ids, vecs, 5)
    exact = {(r.id, r.neighbor_id) for r in exact_neighbours(df, 5, block_size=64).collect()}
    assert exact == want
    approx = {(r.id, r.neighbor_id) for r in lsh_neighbours(df, 5).collect()}
    assert len(approx & want) / len(want) >= 0.9
    # Oversized buckets split into blocks give the same answer as whole buckets.
    split = {(r.id, r.neighbor_id) for r in lsh_neighbours(df, 5, max_group=8).collect()}
    assert split == approx


def test_lsh_one_crowded_bucket_is_split_and_exact(spark):
    rng = np.random.default_rng(4)
    # 300 near-copies of one vector among 100 others: after centring on the mean the
    # copies still point one way, so every table puts them all in one bucket.
    base = rng.standard_normal(16)
    copies = base + 1e-3 * rng.standard_normal((300, 16))
    others = rng.standard_normal((100, 16))
    vecs = np.vstack([copies, others])
    ids = np.arange(400)
    df = spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in zip(ids, vecs)], "id long, vec array<double>")
    got = {(r.id, r.neighbor_id) for r in lsh_neighbours(df, 5, max_group=32).collect() if r.id < 300}
    assert got == {p for p in _brute_neighbours(ids, vecs, 5) if p[0] < 300}


def test_pagerank_sums_to_one_and_matches_power_iteration(spark):
    edges = [(1, 2, 2.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 1.0), (3, 4, 1.0)]
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.node: r.rank for r in pagerank(df, tol=1e-13).collect()}
    nodes = [1, 2, 3, 4]
    r = np.full(4, 0.25)
    out = {n: sum(w for s, d, w in edges if s == n) for n in nodes}
    for _ in range(500):
        new = np.full(4, 0.15 / 4) + 0.85 * sum(r[i] for i, n in enumerate(nodes) if out[n] == 0) / 4
        for s, d, w in edges:
            new[nodes.index(d)] += 0.85 * r[nodes.index(s)] * w / out[s]
        r = new
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[n] - r[i]) < 1e-9 for i, n in enumerate(nodes))


def test_connected_components(spark):
    df = spark.createDataFrame([(5, 3), (3, 9), (7, 7), (10, 11)], "a long, b long")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == {3: 3, 5: 3, 9: 3, 7: 7, 10: 10, 11: 10}


def test_pair_cooccurrence_matches_pairs(spark):
    rng = random.Random(3)
    rows = [(u, rng.randint(0, 12)) for u in range(300) for _ in range(rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "u long, c long")
    got = {(r.label_a, r.label_b): r.entities for r in pair_cooccurrence(df, "u", "c").collect()}
    sets = {}
    for u, c in rows:
        sets.setdefault(u, set()).add(c)
    want = {}
    for s in sets.values():
        for a in s:
            for b in s:
                if a < b:
                    want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_trailing_window_matches_brute_force(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2015, 3, 1)
    span = dt.timedelta(days=2)
    rows = []
    for i in range(400):
        key = rng.choice([1, 1, 1, 2, 3])
        rows.append((key, i, t0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 9)), rng.random() < 0.3))
    # Odd rows: ties exactly at both ends of a range, and a lone event far from the others.
    edge = t0 + dt.timedelta(days=5)
    rows += [(4, 1000, edge - span, False), (4, 1001, edge, True), (4, 1002, edge, False),
             (4, 1003, edge - span - dt.timedelta(microseconds=1), False), (5, 1004, t0, True)]
    df = spark.createDataFrame(rows, "k long, id long, ts timestamp_ntz, target boolean")
    got = {r.id: (r.k, r.ts, r.events, r.first_ts) for r in trailing_window(
        df, ["k"], "ts", "id", F.make_dt_interval(days=F.lit(2)), F.col("target")).collect()}
    want = {}
    for k, i, t, target in rows:
        if target:
            inside = [u for kk, _, u, _ in rows if kk == k and t - span <= u <= t]
            want[i] = (k, t, len(inside), min(inside))
    assert got == want


def test_cap_rows_per_group_keeps_first_by_order(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(3)] + [("hot", 7)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = sorted((r.g, r.v) for r in cap_rows(df, 20, [F.col("v").desc()], group="g").collect())
    assert got == sorted([("hot", v) for v in range(480, 500)] + [("cold", v) for v in range(3)])
    counts = {r.g: r["count"] for r in cap_rows(df, 20, group="g").groupBy("g").count().collect()}
    assert counts == {"hot": 20, "cold": 3}
