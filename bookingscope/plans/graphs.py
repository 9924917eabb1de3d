"""Graph jobs over users' search paths: destination flow rank and co-search groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.operators.graphs import connected_components, pagerank
from bookingscope.operators.sequences import assign_sessions, with_previous
from bookingscope.plans.events import distinct_events
from bookingscope.session import materialize


def destination_moves(searches: DataFrame) -> DataFrame:
    """Weighted moves (src, dst, weight) between consecutive different destinations of a user."""
    ev = distinct_events(searches, "user_id", "date_time", "srch_destination_id")
    prev = with_previous(ev, "user_id", "date_time", "event_id", ["date_time", "srch_destination_id"])
    moves = prev.where(F.col("prev_srch_destination_id").isNotNull()
                       & (F.col("prev_srch_destination_id") != F.col("srch_destination_id")))
    return moves.groupBy(F.col("prev_srch_destination_id").alias("src"),
                         F.col("srch_destination_id").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))


def destination_transition_rank(searches: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of destinations over users' moves, with their in- and out-move counts."""
    # The moves feed both the ranking and the move counts: computed once.
    edges = materialize(destination_moves(searches), "destination-moves")
    ranks = pagerank(edges, damping=damping)
    ins = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").cast("bigint").alias("in_moves"))
    outs = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").cast("bigint").alias("out_moves"))
    return ranks.join(ins, "node", "left").join(outs, "node", "left").select(
        F.col("node").alias("destination_id"), "rank",
        F.coalesce("in_moves", F.lit(0)).cast("bigint").alias("in_moves"),
        F.coalesce("out_moves", F.lit(0)).cast("bigint").alias("out_moves"))


def cosearch_destination_components(searches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Groups of destinations linked by being searched in the same user session.

    A session links each of its destinations to its smallest one (a star, not
    all pairs); the components of that graph are the groups.
    """
    ev = distinct_events(searches, "user_id", "date_time", "srch_destination_id")
    sessions = assign_sessions(ev, "user_id", "date_time", "event_id", gap_minutes).select(
        "user_id", "session_start", F.col("srch_destination_id").alias("d")).distinct()
    roots = sessions.groupBy("user_id", "session_start").agg(F.min("d").alias("root"))
    edges = sessions.join(roots, ["user_id", "session_start"]).select(
        F.col("d").alias("a"), F.col("root").alias("b")).distinct()
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("destination_id"), F.col("label").alias("component_id"), "component_size")


# ------------------------------------------------- reference SQL (DuckDB)
# Independent statement of the component labels, by recursive reachability.

COSEARCH_DESTINATION_COMPONENTS_SQL = r"""
WITH RECURSIVE e AS (SELECT DISTINCT * FROM hotel_searches),
p AS (SELECT *, lag(date_time) OVER (PARTITION BY user_id ORDER BY date_time, event_id) AS prev FROM e),
s AS (SELECT *, max(CASE WHEN prev IS NULL OR date_time > prev + INTERVAL 30 MINUTE THEN date_time END)
                OVER (PARTITION BY user_id ORDER BY date_time, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM p),
sd AS (SELECT DISTINCT user_id, session_start, srch_destination_id AS d FROM s),
links AS (SELECT DISTINCT a.d AS u, b.d AS v FROM sd a JOIN sd b USING (user_id, session_start)),
reach(u, v) AS (SELECT u, v FROM links UNION SELECT r.u, l.v FROM reach r JOIN links l ON r.v = l.u),
comp AS (SELECT u AS destination_id, min(v) AS component_id FROM reach GROUP BY u)
SELECT destination_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
