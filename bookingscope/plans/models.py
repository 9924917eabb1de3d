"""Learned jobs over the event feed: cluster prediction, booking propensity, recommendations.

Training and scoring are Spark jobs end to end: counts and rankings are
aggregates and windows, the propensity model and the recommender are Spark
ML estimators. Only model summaries (a few numbers) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.operators.ranking import top_k_per_group
from bookingscope.plans.events import distinct_events
from bookingscope.session import materialize

SPLIT_DAY = "2015-07-01"


def _split(ev: DataFrame, split_day: str) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(split_day).cast("timestamp_ntz")
    return ev.where(F.col("date_time") < cut), ev.where(F.col("date_time") >= cut)


# ------------------------------------------------------- cluster prediction

CLICK_WEIGHT = 0.15


def _ranked_clusters(train: DataFrame, keys: list[str], score: Column, k: int) -> DataFrame:
    counts = train.groupBy(*keys, "hotel_cluster").agg(F.sum(score).alias("score"))
    order = [F.col("score").desc(), F.col("hotel_cluster").asc()]
    if not keys:
        return counts.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return top_k_per_group(counts, keys, order, k)


def _predict(test: DataFrame, levels: list[tuple[list[str], DataFrame]], k: int) -> DataFrame:
    """Fill each event's ``k`` slots from the levels in order, skipping repeats."""
    cands = None
    for lvl, (keys, table) in enumerate(levels):
        t = table.select(*keys, "hotel_cluster", "rank")
        if keys:
            c = test.select("event_id", *keys).join(t, keys)
        else:
            # The last level is the same short list for everyone: k literal rows per event.
            fill = [F.struct(F.lit(r.hotel_cluster).alias("hotel_cluster"), F.lit(r.rank).alias("rank"))
                    for r in t.collect()]
            c = test.select("event_id", F.explode(F.array(*fill)).alias("x")).select("event_id", "x.*") if fill \
                else test.select("event_id", F.lit(None).cast("int").alias("hotel_cluster"), F.lit(0).alias("rank"))
        c = c.select("event_id", "hotel_cluster", (F.lit(lvl) * 100 + F.col("rank")).alias("prio"))
        cands = c if cands is None else cands.unionByName(c)
    best = cands.where(F.col("hotel_cluster").isNotNull()).groupBy("event_id", "hotel_cluster").agg(
        F.min("prio").alias("prio"))
    top = top_k_per_group(best, "event_id", [F.col("prio").asc(), F.col("hotel_cluster").asc()], k, rank_col="pos")
    return top.groupBy("event_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "hotel_cluster"))),
                    lambda s: s["hotel_cluster"]).alias("predictions"))


def _map_at_k() -> Column:
    pos = F.array_position("predictions", F.col("hotel_cluster"))
    return F.avg(F.when(pos > 0, 1.0 / pos).otherwise(0.0))


def hotel_cluster_prediction(searches: DataFrame, split_day: str = SPLIT_DAY, k: int = 5,
                             model_out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Predict the ``k`` clusters each later booking will be in; returns (predictions, report).

    The model ranks clusters by weighted counts of past events (a booking 1,
    a click ``CLICK_WEIGHT``) at the most specific level with data: the
    destination within the hotel market, the destination, the market, and
    finally over everything. The report holds the mean average precision at
    ``k`` of the model and of the destination-bookings baseline.
    """
    ev = materialize(distinct_events(searches, "date_time", "is_booking", "srch_destination_id", "hotel_market",
                                     "hotel_cluster"), "cluster_prediction_events")
    train, later = _split(ev, split_day)
    test = later.where(F.col("is_booking") == 1)
    score = F.when(F.col("is_booking") == 1, F.lit(1.0)).otherwise(F.lit(CLICK_WEIGHT))
    levels = [(keys, _ranked_clusters(train, keys, score, k))
              for keys in (["srch_destination_id", "hotel_market"], ["srch_destination_id"], ["hotel_market"], [])]
    features = test.select("event_id", "srch_destination_id", "hotel_market")
    preds = _predict(features, levels, k)
    booked = train.where(F.col("is_booking") == 1)
    base_levels = [(keys, _ranked_clusters(booked, keys, F.lit(1.0), k)) for keys in (["srch_destination_id"], [])]
    base = _predict(features, base_levels, k)
    if model_out:
        for i, (keys, table) in enumerate(levels):
            table.write.mode("errorifexists").parquet(f"{model_out}/level{i}")
    # Predictions are scored and returned: write them once.
    preds = materialize(preds, "cluster_predictions")
    truth = test.select("event_id", "hotel_cluster")
    model_map = preds.join(truth, "event_id").agg(_map_at_k()).first()[0]
    base_map = base.join(truth, "event_id").agg(_map_at_k()).first()[0]
    report = searches.sparkSession.createDataFrame(
        [(model_map, base_map)], "model_map5 double, baseline_map5 double")
    return preds.select("event_id", F.col("predictions").cast("array<int>")), report


# ------------------------------------------------------- booking propensity

CATEGORICAL = ["channel", "site_name", "posa_continent", "srch_destination_type_id", "hotel_continent"]
NUMERIC = ["is_mobile", "is_package", "srch_adults_cnt", "srch_children_cnt", "srch_rm_cnt"]


def _propensity_features(ev: DataFrame) -> DataFrame:
    from bookingscope.functions.columns import parse_iso_date

    ci, co = parse_iso_date(F.col("srch_ci")), parse_iso_date(F.col("srch_co"))
    lead = F.datediff(ci, F.to_date("date_time"))
    nights = F.when(co > ci, F.datediff(co, ci))
    dist = F.col("orig_destination_distance")
    return ev.select(
        "event_id", "date_time", F.col("is_booking").cast("double").alias("label"), *CATEGORICAL,
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        F.coalesce(F.log1p(F.greatest(lead, F.lit(0)).cast("double")), F.lit(0.0)).alias("log_lead"),
        lead.isNull().cast("double").alias("lead_missing"),
        F.coalesce(F.least(nights, F.lit(30)).cast("double"), F.lit(0.0)).alias("nights"),
        nights.isNull().cast("double").alias("nights_missing"),
        F.coalesce(F.log1p(dist), F.lit(0.0)).alias("log_distance"),
        dist.isNull().cast("double").alias("distance_missing"),
        F.hour("date_time").cast("double").alias("hour"),
        ((F.dayofweek("date_time") == 1) | (F.dayofweek("date_time") == 7)).cast("double").alias("weekend"),
    )


def booking_propensity_model(searches: DataFrame, split_day: str = SPLIT_DAY,
                             model_out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Chance that an event is a booking, learned before ``split_day`` and scored after it.

    Returns (scores, report); the report holds the area under the ROC curve
    and the mean predicted versus observed booking share on the scored events.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cols = ["date_time", "is_booking", "srch_ci", "srch_co", "orig_destination_distance", *CATEGORICAL, *NUMERIC]
    ev = materialize(_propensity_features(distinct_events(searches, *cols)), "propensity_features")
    train, later = _split(ev, split_day)
    if train.isEmpty():  # nothing to learn from, so nothing is scored
        spark = searches.sparkSession
        return (spark.createDataFrame([], "event_id bigint, p_booking double"), spark.createDataFrame(
            [(0, None, None, None)], "scored_events bigint, mean_p_booking double, observed_share double, auc double"))
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    dense = [c for c in ev.columns if c not in ("event_id", "date_time", "label", *CATEGORICAL)]
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=CATEGORICAL, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + dense, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=100),
    ])
    model = pipeline.fit(train)
    if model_out:
        model.write().save(model_out)
    scored = model.transform(later)
    scores = scored.select("event_id", vector_to_array("probability")[1].alias("p_booking"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    report = scored.agg(F.count(F.lit(1)).alias("scored_events"),
                        F.avg(vector_to_array("probability")[1]).alias("mean_p_booking"),
                        F.avg("label").alias("observed_share")).withColumn("auc", F.lit(auc))
    return scores, report


# -------------------------------------------------- destination recommendations


def _int_ids(df: DataFrame, col: str, name: str) -> tuple[DataFrame, DataFrame | None]:
    """``df`` with a 32-bit id ``name`` for ``col``, and the index used (None when ids already fit).

    ALS needs 32-bit ids. Ids outside that range get dense indexes 0..n-1,
    numbered by a distributed ``zipWithIndex`` over the distinct ids, so no id
    list passes through the driver.
    """
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None or (-2 ** 31 <= lo and hi < 2 ** 31):
        return df.withColumn(name, F.col(col).cast("int")), None
    numbered = df.select(col).distinct().rdd.zipWithIndex().map(lambda p: (p[0][0], p[1]))
    index = df.sparkSession.createDataFrame(numbered, f"{col} bigint, _idx bigint")
    checked = F.when(F.col("_idx") < 2 ** 31, F.col("_idx").cast("int")).otherwise(
        F.raise_error(F.lit(f"more than 2^31 distinct {col} values for ALS")))
    index = materialize(index.select(col, checked.alias(name)), f"{name}_index")
    return df.join(index, col), index


def _original_ids(df: DataFrame, index: DataFrame | None, name: str, col: str) -> DataFrame:
    """Replace the 32-bit id ``name`` by the original id, as ``col``."""
    if index is None:
        return df.withColumn(col, F.col(name).cast("bigint")).drop(name)
    original = index.columns[0]
    return df.join(index, name).withColumnRenamed(original, col).drop(name)


def destination_recommendations(searches: DataFrame, k: int = 10, active_days: int = 90, rank: int = 16,
                                seed: int = 42) -> DataFrame:
    """Ten destinations each active user has not searched, from implicit-feedback ALS.

    Users active in the last ``active_days`` days of the feed get
    recommendations. The model scores every destination; asking it, for each
    user, for ``k`` plus a bound on the destinations that user searched
    guarantees ``k`` unsearched ones after removing what they searched, so no
    recommendation is lost to the cut.
    """
    from pyspark.ml.recommendation import ALS

    ev = materialize(distinct_events(searches, "user_id", "srch_destination_id", "date_time"),
                     "recommendation_events")
    if ev.isEmpty():
        return searches.sparkSession.createDataFrame([], "user_id bigint, rank int, destination_id bigint, score double")
    ev, users = _int_ids(ev, "user_id", "u")
    ev, places = _int_ids(ev, "srch_destination_id", "d")
    pairs = ev.groupBy("u", "d").agg(F.count(F.lit(1)).cast("float").alias("n"))
    model = ALS(userCol="u", itemCol="d", ratingCol="n", implicitPrefs=True, rank=rank, seed=seed, maxIter=10,
                regParam=0.05, coldStartStrategy="drop").fit(pairs)
    last = ev.agg(F.max("date_time")).first()[0]
    active = ev.where(F.col("date_time") >= F.lit(last) - F.expr(f"INTERVAL {active_days} DAYS")).select(
        "u").distinct()
    searched = pairs.join(active, "u")
    # Users are scored in tiers by how many destinations they searched (up to 2^t in tier t),
    # each tier asking for k + 2^t: enough for k unsearched ones per user, while a user who
    # searched thousands of destinations does not widen everyone else's list.
    tiered = searched.groupBy("u").agg(F.count(F.lit(1)).alias("m")).select(
        "u", F.length(F.bin(F.col("m") - 1)).alias("tier"))
    tiers = sorted(r.tier for r in tiered.select("tier").distinct().collect())
    parts = [model.recommendForUserSubset(tiered.where(F.col("tier") == t).select("u"), k + 2 ** t) for t in tiers]
    recs = parts[0] if parts else model.recommendForUserSubset(active.limit(0), k)
    for part in parts[1:]:
        recs = recs.unionByName(part)
    recs = recs.select("u", F.explode("recommendations").alias("r")).select(
        "u", F.col("r.d").alias("d"), F.col("r.rating").alias("score"))
    fresh = recs.join(searched.select("u", "d"), ["u", "d"], "left_anti")
    top = top_k_per_group(fresh, "u", [F.col("score").desc(), F.col("d").asc()], k)
    top = _original_ids(_original_ids(top, users, "u", "user_id"), places, "d", "destination_id")
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "destination_id",
                      F.col("score").cast("double").alias("score"))
