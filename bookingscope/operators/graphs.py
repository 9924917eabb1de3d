"""Iterative graph algorithms as DataFrame loops: PageRank and connected components.

Only scalars reach the driver: how far ranks moved, or a checksum of the
links. State is written to the shared checkpoint folder every round, so
planning does not grow with the rounds and a lost executor costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.session import ensure_checkpoint_dir, materialize


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_rounds: int = 200,
             src: str = "src", dst: str = "dst", weight: str = "weight", partitions: int | None = None) -> DataFrame:
    """PageRank of every node in a weighted directed graph; ranks sum to 1.

    A node passes ``damping`` of its rank along its out-edges in proportion
    to their weight; the rank of nodes without out-edges is spread evenly over
    all nodes; every node also gets ``(1 - damping) / N``.

    The edges are hash-partitioned by source once, and the ranks by node into
    the same number of partitions, so each round's edge-rank join reads both
    sides in place: only the per-task partial in-flows are shuffled.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    e = (e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
         .repartition(parts, "src").checkpoint().cache())
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    nodes = nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out")).repartition(parts, "node").checkpoint()
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).cache()
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for i in range(max_rounds):
        flow = e.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("p") * F.col("rank")).alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", "has_out", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"))
        # Written to the shared folder each round: later rounds plan and recompute from it alone.
        new = new.checkpoint()
        # One pass gives both the largest change and the next round's dangling mass.
        delta, dangling = new.agg(F.max(F.abs(F.col("rank") - F.col("old"))),
                                  F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()
        dangling = dangling or 0.0
        ranks.unpersist()
        ranks = new.drop("old")
        if delta < tol:
            break
    e.unpersist()
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node with the smallest node id reachable from it (undirected edges).

    Alternates two steps until nothing changes. In the first, every node links
    its larger neighbours to the smallest id it knows; in the second, it links
    itself and its smaller neighbours to that id. Chains at least halve each
    time, so a component with a long diameter needs few rounds. Both steps are
    a minimum per node, combined before the shuffle, and a join that Spark can
    split where a node has very many edges.

    Edges with a null end are ignored. Each round's edges are written to the
    shared checkpoint folder, so the lineage stays one round long.
    """
    links = materialize(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct(), "component-edges")
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    links = links.where("u <> v")
    before = None
    while before != (now := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())):
        before = now
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = links.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select(
            "e.*").where("u <> v").distinct()
        links = materialize(links, "component-edges")
    return nodes.join(links.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("label"))
