"""Graph jobs on the sf0.01 feed against brute force: moves cut by DuckDB, PageRank by numpy."""

import duckdb
import numpy as np

from bookingscope import jobs

MOVES_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, date_time, srch_destination_id FROM hotel_searches),
p AS (SELECT srch_destination_id AS dst,
             lag(srch_destination_id) OVER (PARTITION BY user_id ORDER BY date_time, event_id) AS src FROM e)
SELECT src, dst, count(*) FROM p WHERE src IS NOT NULL AND src <> dst GROUP BY 1, 2
"""


def test_transition_rank_matches_power_iteration(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW hotel_searches AS SELECT * FROM read_parquet('{sf001}/hotel_searches.parquet')")
    moves = con.execute(MOVES_SQL).fetchall()
    nodes = sorted({s for s, _, _ in moves} | {d for _, d, _ in moves})
    pos = {n: i for i, n in enumerate(nodes)}
    out_w = np.zeros(len(nodes))
    for s, _, w in moves:
        out_w[pos[s]] += w
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        new = np.full(len(nodes), 0.15 / len(nodes)) + 0.85 * r[out_w == 0].sum() / len(nodes)
        for s, d, w in moves:
            new[pos[d]] += 0.85 * r[pos[s]] * w / out_w[pos[s]]
        done = np.abs(new - r).max() < 1e-15
        r = new
        if done:
            break
    got = {x.destination_id: x for x in jobs.destination_transition_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(x.rank for x in got.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(got[n].rank - r[pos[n]]) < 1e-9
        assert got[n].in_moves == sum(w for _, d, w in moves if d == n)
        assert got[n].out_moves == sum(w for s, _, w in moves if s == n)
