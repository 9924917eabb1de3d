"""Jobs over the destination lookup's descriptor vectors: similar destinations and segments."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookingscope.operators.similarity import exact_neighbours, lsh_neighbours, nearness_km


def _points(destinations: DataFrame) -> DataFrame:
    return destinations.select(F.col("destination_id").alias("id"), F.col("descriptors").alias("vec"))


def _shape(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").alias("destination_id"), F.col("rank").cast("int").alias("rank"),
                     "neighbor_id", "similarity")


def similar_destinations_exact(destinations: DataFrame, k: int = 5) -> DataFrame:
    """For each destination, the ``k`` others with the highest descriptor cosine (ties by id)."""
    return _shape(exact_neighbours(_points(destinations), k))


def similar_destinations_approx(destinations: DataFrame, k: int = 5, tables: int = 10,
                                seed: int = 42) -> DataFrame:
    """Approximately the ``k`` most similar destinations, from LSH buckets; similarities are exact."""
    return _shape(lsh_neighbours(_points(destinations), k, tables=tables, seed=seed))


def nearest_destinations(destinations: DataFrame, k: int = 5) -> DataFrame:
    """For each destination, the ``k`` geographically nearest others (ties by id).

    Destinations without both coordinates take no part.
    """
    located = destinations.select(F.col("destination_id").alias("id"), F.array("latitude", "longitude").alias("vec")) \
        .where("latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)")
    return exact_neighbours(located, k, score=nearness_km).select(
        F.col("id").alias("destination_id"), F.col("rank").cast("int").alias("rank"), "neighbor_id",
        F.abs("similarity").alias("distance_km"))


def _assign(centroids: np.ndarray):
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.asarray([np.asarray(v, dtype=np.float64) for v in pdf["vec"]])
            d2 = ((x[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
            seg = d2.argmin(axis=1)  # the first minimum is the lowest segment number
            yield pd.DataFrame({"id": pdf["id"].to_numpy(), "segment": seg.astype("int32"),
                                "distance": np.sqrt(d2[np.arange(len(seg)), seg]), "vec": pdf["vec"]})
    return run


def destination_kmeans(destinations: DataFrame, k: int = 20, seed: int = 42, max_rounds: int = 200,
                       centroids_out: str | None = None) -> DataFrame:
    """Segment destinations into ``k`` groups by Lloyd iterations run to a fixed point.

    Spark ML's k-means|| picks the starting centroids. Each round assigns every
    point to its nearest centroid in a vectorised task and recomputes the
    centroids as segment means with one aggregate; only the ``k`` centroids
    reach the driver. Rounds stop when no point changes segment. A segment
    that empties takes the point farthest from its centroid, so all ``k``
    stay in use.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    from bookingscope.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(destinations.sparkSession)
    pts = _points(destinations).select("id", F.col("vec").cast("array<double>").alias("vec"))
    start = KMeans(k=k, seed=seed, maxIter=20, featuresCol="features").fit(
        pts.select(array_to_vector("vec").alias("features")))
    centroids = np.asarray([np.asarray(c, dtype=np.float64) for c in start.clusterCenters()])
    dim = centroids.shape[1]
    schema = "id bigint, segment int, distance double, vec array<double>"
    previous = None
    for _ in range(max_rounds):
        # One vectorised assignment pass per round, written to the shared folder: the
        # centroid means and the count of moved points both read it.
        assigned = pts.mapInPandas(_assign(centroids), schema).checkpoint()
        stats = assigned.groupBy("segment").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(F.col("vec")[i]).alias(f"m{i}") for i in range(dim)]).collect()
        new = centroids.copy()
        seen = set()
        for r in stats:
            new[r.segment] = [r[f"m{i}"] for i in range(dim)]
            seen.add(r.segment)
        missing = [s for s in range(k) if s not in seen]
        if missing:
            far = assigned.orderBy(F.col("distance").desc(), "id").limit(len(missing)).collect()
            for s, r in zip(missing, far):
                new[s] = np.asarray(r.vec, dtype=np.float64)
        labels = assigned.select("id", "segment")
        changed = None if previous is None else labels.join(previous, "id").where(
            F.col("segment") != F.col("previous_segment")).count()
        centroids = new
        if changed == 0 and not missing:
            break
        previous = labels.withColumnRenamed("segment", "previous_segment")
    else:
        raise RuntimeError(f"points still change segments after {max_rounds} rounds")
    final = pts.mapInPandas(_assign(centroids), schema)
    if centroids_out:
        spark = destinations.sparkSession
        spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centroids)],
                              "segment int, centroid array<double>").write.mode("errorifexists").parquet(centroids_out)
    return final.select(F.col("id").alias("destination_id"), "segment",
                        F.col("distance").alias("distance_to_centroid"))


# ------------------------------------------------- reference SQL (DuckDB)
# An independent statement of the exact neighbours: every ordered pair's cosine,
# ranked per destination. Fine as a check on small tables; the job never forms pairs.

SIMILAR_DESTINATIONS_EXACT_SQL = r"""
WITH d AS (SELECT destination_id, descriptors FROM destinations),
p AS (SELECT a.destination_id, b.destination_id AS neighbor_id,
             list_cosine_similarity(a.descriptors, b.descriptors) AS similarity
      FROM d a JOIN d b ON a.destination_id <> b.destination_id),
r AS (SELECT *, row_number() OVER (PARTITION BY destination_id ORDER BY similarity DESC, neighbor_id) AS rank
      FROM p)
SELECT destination_id, CAST(rank AS INTEGER) AS rank, neighbor_id, similarity FROM r WHERE rank <= 5
"""

NEAREST_DESTINATIONS_SQL = r"""
WITH d AS (SELECT destination_id AS id, radians(latitude) AS lat, longitude AS lon FROM destinations
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
p AS (SELECT a.id, b.id AS other, 2 * 6371.0088 * asin(sqrt(least(1, pow(sin((a.lat - b.lat) / 2), 2)
             + cos(a.lat) * cos(b.lat) * pow(sin(radians(least(abs(a.lon - b.lon), 360 - abs(a.lon - b.lon))) / 2), 2)))) AS km
      FROM d a JOIN d b ON a.id <> b.id),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY km, other) AS place FROM p)
SELECT id AS destination_id, CAST(place AS INTEGER) AS rank, other AS neighbor_id, km AS distance_km
FROM r WHERE place <= 5
"""
