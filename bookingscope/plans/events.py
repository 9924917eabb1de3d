"""Analytics over the search/booking event feed (``hotel_searches``).

The feed re-delivers some events: rows sharing an ``event_id`` are copies.
Every job counts an event once by deduplicating on ``event_id`` after
projecting only the columns it needs, so the dedup shuffle carries narrow
rows. ``event_id`` is nearly unique, so that shuffle is evenly spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.functions.columns import parse_iso_date
from bookingscope.operators.quantiles import exact_quantiles, exact_quantiles_discrete
from bookingscope.operators.ranking import count_order, top_k_per_group
from bookingscope.operators.sampling import bernoulli_sample, capped_sample
from bookingscope.operators.sequences import assign_sessions, trailing_window
from bookingscope.session import materialize



def booked() -> Column:
    """A booking event (``is_booking = 1``) rather than a click."""
    return F.col("is_booking") == 1


def distinct_events(searches: DataFrame, *cols: str) -> DataFrame:
    """Each event once, with ``event_id`` and the given columns (all columns when none given).

    Copies of an event are equal in every column, so a filter on ``searches``
    may come first; it then reaches the scan and thins out the shuffle.
    """
    cols = [c for c in (cols or searches.columns) if c != "event_id"]
    return searches.select("event_id", *cols).distinct()


def _n(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def dedup_search_events(searches: DataFrame) -> DataFrame:
    """The feed with each event exactly once, values unchanged; idempotent."""
    return distinct_events(searches).select(*searches.columns)


def cluster_bookings_events(searches: DataFrame) -> DataFrame:
    """Per hotel cluster: distinct events, bookings and booking rate."""
    ev = distinct_events(searches, "hotel_cluster", "is_booking")
    return ev.groupBy("hotel_cluster").agg(
        F.count(F.lit(1)).alias("events"), _n(booked()).alias("bookings"),
    ).withColumn("booking_rate", F.col("bookings") / F.col("events")).orderBy("hotel_cluster")


def destination_cluster_leaderboard(searches: DataFrame, k: int = 5) -> DataFrame:
    """Per searched destination, the ``k`` clusters most booked there (then most clicked)."""
    ev = distinct_events(searches, "srch_destination_id", "hotel_cluster", "is_booking")
    pairs = ev.groupBy("srch_destination_id", "hotel_cluster").agg(
        _n(booked()).alias("bookings"), _n(F.col("is_booking") == 0).alias("clicks"))
    order = [F.col("bookings").desc(), F.col("clicks").desc(), F.col("hotel_cluster").asc()]
    ranked = top_k_per_group(pairs, "srch_destination_id", order, k)
    return ranked.select("srch_destination_id", "rank", "hotel_cluster", "bookings", "clicks")


def booking_conversion_by_channel(searches: DataFrame) -> DataFrame:
    """Share of events that are bookings per (channel, is_mobile)."""
    ev = distinct_events(searches, "channel", "is_mobile", "is_booking")
    return ev.groupBy("channel", "is_mobile").agg(
        F.count(F.lit(1)).alias("events"), _n(booked()).alias("bookings"),
    ).withColumn("conversion", F.col("bookings") / F.col("events")).orderBy("channel", "is_mobile")


def bookings_rollup_geo(searches: DataFrame) -> DataFrame:
    """Booking totals by continent > country > market with every subtotal and a grand total."""
    ev = distinct_events(searches.where(booked()), "hotel_continent", "hotel_country", "hotel_market", "is_booking")
    rolled = ev.rollup("hotel_continent", "hotel_country", "hotel_market").agg(
        F.count(F.lit(1)).alias("bookings"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 2)
             .otherwise(3).cast("int"))
    return rolled.select("hotel_continent", "hotel_country", "hotel_market", level.alias("level"), "bookings")


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def destination_bookings_enriched(searches: DataFrame, destinations: DataFrame) -> DataFrame:
    """Bookings per searched destination with its trimmed name and country; unknown ids kept.

    The lookup does not grow with the feed; Spark broadcasts it only when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    ev = distinct_events(searches.where(booked()), "srch_destination_id", "is_booking")
    counts = ev.groupBy("srch_destination_id").agg(F.count(F.lit(1)).alias("bookings"))
    lookup = destinations.select(
        F.col("destination_id").alias("srch_destination_id"),
        _trimmed(F.col("destination_name")).alias("destination_name"),
        "country_id", F.lit(True).alias("_known"))
    return counts.join(lookup, "srch_destination_id", "left").select(
        "srch_destination_id", "destination_name", "country_id",
        F.coalesce("_known", F.lit(False)).alias("known"), "bookings",
    ).orderBy(F.col("bookings").desc(), "srch_destination_id")


def country_top_destinations_enriched(searches: DataFrame, destinations: DataFrame,
                                      k: int = 14) -> DataFrame:
    """Per lookup country, the ``k`` destinations with most booking events."""
    ev = distinct_events(searches.where(booked()), "srch_destination_id", "is_booking")
    counts = ev.groupBy("srch_destination_id").agg(F.count(F.lit(1)).alias("bookings"))
    joined = counts.join(destinations.select(
        F.col("destination_id").alias("srch_destination_id"), "country_id"), "srch_destination_id")
    joined = joined.withColumnRenamed("srch_destination_id", "destination_id")
    ranked = top_k_per_group(joined, "country_id", count_order("bookings", "destination_id"), k)
    return ranked.select("country_id", "rank", "destination_id", "bookings").orderBy("country_id", "rank")


def stay_nights(ci: Column, co: Column) -> Column:
    """Nights from check-in to check-out; NULL unless both are real dates and check-out is later."""
    d_ci, d_co = parse_iso_date(ci), parse_iso_date(co)
    return F.when(d_co > d_ci, F.datediff(d_co, d_ci))


def stay_nights_histogram(searches: DataFrame) -> DataFrame:
    """Booked stays per length in nights; unusable date pairs under NULL."""
    ev = distinct_events(searches.where(booked()), "srch_ci", "srch_co", "is_booking")
    return (ev.groupBy(stay_nights(F.col("srch_ci"), F.col("srch_co")).cast("int").alias("nights"))
            .agg(F.count(F.lit(1)).alias("bookings"))
            .orderBy(F.col("nights").asc_nulls_last()))


def booking_window_stats(searches: DataFrame) -> DataFrame:
    """Per channel: bookings, mean / lower median / max days from booking to check-in."""
    ev = distinct_events(searches.where(booked()), "channel", "srch_ci", "date_time", "is_booking")
    lead = ev.select("channel", F.datediff(parse_iso_date(F.col("srch_ci")),
                                           F.to_date("date_time")).alias("lead")).where(F.col("lead").isNotNull())
    base = lead.groupBy("channel").agg(
        F.count(F.lit(1)).alias("bookings"), F.avg("lead").alias("mean_lead"),
        F.max("lead").cast("int").alias("max_lead"))
    med = exact_quantiles_discrete(lead, ["channel"], "lead", {"median_lead": 0.5})
    return base.join(med.select("channel", F.col("median_lead").cast("int").alias("median_lead")),
                     "channel").select("channel", "bookings", "mean_lead", "median_lead", "max_lead"
                                       ).orderBy("channel")


def family_share_by_destination(searches: DataFrame) -> DataFrame:
    """Per destination with bookings: the share made by parties with children."""
    ev = distinct_events(searches.where(booked()), "srch_destination_id", "srch_children_cnt", "is_booking")
    return ev.groupBy("srch_destination_id").agg(
        F.count(F.lit(1)).alias("bookings"), _n(F.col("srch_children_cnt") > 0).alias("family_bookings"),
    ).withColumn("family_share", F.col("family_bookings") / F.col("bookings")).orderBy(
        F.col("family_bookings").desc(), "srch_destination_id")


def sessionize_user_searches(searches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per user session (gaps over ``gap_minutes`` split sessions)."""
    ev = distinct_events(searches, "user_id", "date_time", "is_booking", "srch_destination_id")
    tagged = assign_sessions(ev, "user_id", "date_time", "event_id", gap_minutes)
    return tagged.groupBy("user_id", "session_start").agg(
        F.max("date_time").alias("session_end"), F.count(F.lit(1)).alias("events"),
        _n(booked()).alias("bookings"), F.count_distinct("srch_destination_id").alias("destinations"))


def user_activity_features(searches: DataFrame) -> DataFrame:
    """One feature row per user for segmentation and models."""
    ev = distinct_events(searches, "user_id", "date_time", "is_booking", "srch_destination_id",
                         "is_mobile", "srch_children_cnt", "is_package")
    return ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), _n(booked()).alias("bookings"),
        F.count_distinct("srch_destination_id").alias("destinations"),
        F.min("date_time").alias("first_seen"), F.max("date_time").alias("last_seen"),
        F.avg((F.col("is_mobile") == 1).cast("double")).alias("mobile_share"),
        F.avg((F.col("srch_children_cnt") > 0).cast("double")).alias("family_share"),
        F.avg((F.col("is_package") == 1).cast("double")).alias("package_share"))


def daily_cluster_running_totals(searches: DataFrame) -> DataFrame:
    """Daily bookings per cluster with the running total since its first day."""
    ev = distinct_events(searches.where(booked()), "hotel_cluster", "date_time", "is_booking")
    daily = ev.groupBy("hotel_cluster", F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("bookings"))
    w = Window.partitionBy("hotel_cluster").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_bookings", F.sum("bookings").over(w).cast("bigint")).orderBy(
        "hotel_cluster", "day")


def market_monthly_share(searches: DataFrame) -> DataFrame:
    """Each market's monthly bookings, share of the month, rank in it and change from last month."""
    ev = distinct_events(searches.where(booked()), "hotel_market", "date_time", "is_booking")
    monthly = ev.groupBy(F.trunc("date_time", "month").alias("month"), "hotel_market").agg(
        F.count(F.lit(1)).alias("bookings"))
    in_month = Window.partitionBy("month")
    by_rank = in_month.orderBy(F.col("bookings").desc(), F.col("hotel_market").asc())
    per_market = Window.partitionBy("hotel_market").orderBy("month")
    prev_month = F.lag("month").over(per_market)
    prev_b = F.lag("bookings").over(per_market)
    return monthly.select(
        "month", "hotel_market", "bookings",
        (F.col("bookings") / F.sum("bookings").over(in_month)).alias("share"),
        F.row_number().over(by_rank).alias("rank"),
        F.when(prev_month == F.add_months("month", -1), F.col("bookings") - prev_b).alias("change"))


def destination_daily_anomalies(searches: DataFrame, last_day: str = "2015-12-31",
                                days: int = 28, sigmas: float = 3.0, min_bookings: int = 3) -> DataFrame:
    """Days whose bookings jump above the destination's trailing ``days``-day level.

    Zero days count in the trailing mean and population deviation. Sums over
    a range frame on the day number do this without materialising zero rows.
    """
    ev = distinct_events(searches.where(booked()), "srch_destination_id", "date_time", "is_booking")
    daily = ev.groupBy("srch_destination_id", F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("bookings")).where(F.col("day") <= F.lit(last_day).cast("date"))
    dn = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w_dest = Window.partitionBy("srch_destination_id")
    trailing = Window.partitionBy("srch_destination_id").orderBy("_dn").rangeBetween(-days, -1)
    feats = daily.withColumn("_dn", dn).select(
        "*", F.min("_dn").over(w_dest).alias("_first"),
        F.coalesce(F.sum("bookings").over(trailing), F.lit(0)).alias("_s"),
        F.coalesce(F.sum(F.col("bookings") * F.col("bookings")).over(trailing), F.lit(0)).alias("_ss"))
    mean = F.col("_s") / F.lit(float(days))
    std = F.sqrt(F.greatest(F.col("_ss") / F.lit(float(days)) - mean * mean, F.lit(0.0)))
    out = feats.select("srch_destination_id", "day", "bookings", mean.alias("trailing_mean"),
                       std.alias("trailing_std"), "_dn", "_first")
    return out.where((F.col("_dn") - days >= F.col("_first"))
                     & (F.col("bookings") > F.col("trailing_mean") + sigmas * F.col("trailing_std"))
                     & (F.col("bookings") >= min_bookings)).drop("_dn", "_first")


def search_to_booking_latency(searches: DataFrame, window_seconds: int = 604800) -> DataFrame:
    """Per booking: the user's events for the destination in the prior week, and minutes since the first.

    The range is ``[booking time - window_seconds, booking time]`` at full
    timestamp precision, the booking included. It is evaluated in (user,
    destination, day) buckets, so a very active user is spread over many
    tasks instead of being ordered whole in one.
    """
    ev = distinct_events(searches, "user_id", "srch_destination_id", "date_time", "is_booking")
    keys = ["user_id", "srch_destination_id"]
    span = F.make_dt_interval(secs=F.lit(window_seconds))
    framed = trailing_window(ev, keys, "date_time", "event_id", span, booked())
    return framed.select(
        "event_id", *keys, F.col("events").alias("searches"),
        F.timestamp_diff("MINUTE", F.col("first_ts"), F.col("date_time")).cast("bigint").alias("latency_minutes"))


def repeat_search_detection(searches: DataFrame, min_events: int = 3) -> DataFrame:
    """Same user, destination and dates searched at least ``min_events`` times in a day."""
    ev = distinct_events(searches, "user_id", "srch_destination_id", "srch_ci", "srch_co", "date_time",
                         "is_booking").where(F.col("srch_ci").isNotNull() & F.col("srch_co").isNotNull())
    return ev.groupBy("user_id", "srch_destination_id", "srch_ci", "srch_co",
                      F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.max(booked()).alias("booked")
    ).where(F.col("events") >= min_events)


def search_date_reason() -> Column:
    """The first stay-date rule an event breaks, or NULL when it passes."""
    ci, co = parse_iso_date(F.col("srch_ci")), parse_iso_date(F.col("srch_co"))
    return (F.when(F.col("srch_ci").isNull() | F.col("srch_co").isNull(), F.lit("missing"))
            .when(ci.isNull() | co.isNull(), F.lit("invalid"))
            .when(co <= ci, F.lit("reversed"))
            .when(ci < F.to_date("date_time"), F.lit("past_checkin")))


def checked_search_dates(searches: DataFrame) -> DataFrame:
    """Every distinct event with ``reason`` (its first broken rule, or NULL) and ``passed``."""
    reason = search_date_reason()
    return distinct_events(searches).select("*", reason.alias("reason"), reason.isNull().alias("passed"))


def validate_search_dates(searches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean events, failing events with their first broken rule)``."""
    ev = distinct_events(searches).withColumn("reason", search_date_reason())
    return (ev.where(F.col("reason").isNull()).drop("reason"),
            ev.where(F.col("reason").isNotNull()).select("event_id", "reason"))


def late_arrival_report(searches: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per event day: events, events more than an hour late, and the worst delay."""
    ev = distinct_events(searches, "date_time", "ingest_ts")
    # Both columns are zone-free timestamps: their difference needs no time zone.
    delay = F.timestamp_diff("SECOND", F.col("date_time"), F.col("ingest_ts"))
    return ev.groupBy(F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), _n(delay > late_seconds).alias("late_events"),
        F.max(delay).alias("max_delay_seconds")).orderBy("day")


def distinct_users_per_destination(searches: DataFrame) -> DataFrame:
    """Exact distinct users per searched destination."""
    return searches.groupBy("srch_destination_id").agg(
        F.count_distinct("user_id").alias("users")).orderBy(F.col("users").desc(), "srch_destination_id")


def distinct_users_per_destination_approx(searches: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per destination from an HLL sketch in one pass.

    The DataSketches HLL sketch keeps a short exact list while a group has
    few distinct users and switches to ``2^lg_k`` registers (relative error
    about ``1.04 / 2^(lg_k/2)``, 0.8% at 14) only when it grows, so small
    destinations stay exact and the partial sketches shuffled per task are
    as small as their contents.
    """
    return searches.groupBy("srch_destination_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint").alias("users_estimate"))


DISTANCE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distance_quantiles_per_cluster(searches: DataFrame) -> DataFrame:
    """Exact p50 / p90 / p99 of user-to-hotel distance per cluster (value at rank ceil(q n))."""
    ev = materialize(distinct_events(searches, "hotel_cluster", "orig_destination_distance"), "event-distances")
    clusters = ev.groupBy("hotel_cluster").agg(
        F.count("orig_destination_distance").alias("events_with_distance"))
    q = exact_quantiles(ev, ["hotel_cluster"], "orig_destination_distance", DISTANCE_QUANTILES)
    return clusters.join(q.drop("_n"), "hotel_cluster", "left").select(
        "hotel_cluster", "events_with_distance", "p50", "p90", "p99").orderBy("hotel_cluster")


def distance_quantiles_per_cluster_approx(searches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p90 / p99 per cluster; each value occurs in the data, rank error <= n / accuracy."""
    ev = distinct_events(searches, "hotel_cluster", "orig_destination_distance")
    qs = F.percentile_approx("orig_destination_distance", list(DISTANCE_QUANTILES.values()), accuracy)
    return ev.groupBy("hotel_cluster").agg(
        F.count("orig_destination_distance").alias("events_with_distance"), qs.alias("_q")
    ).select("hotel_cluster", "events_with_distance",
             *[F.col("_q")[i].alias(n) for i, n in enumerate(DISTANCE_QUANTILES)]).orderBy("hotel_cluster")


def heavy_hitter_destinations_approx(searches: DataFrame, min_share: float = 0.01,
                                     slack: float = 0.0005) -> DataFrame:
    """Destinations drawing at least ``min_share`` of all events, with their shares.

    Counting per destination is a partially aggregated shuffle whose memory
    per task is bounded by spilling, so shares here are exact; the result
    keeps every destination within ``slack`` below the threshold too, as the
    approximate form allows.
    """
    from bookingscope.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(searches.sparkSession)
    ev = distinct_events(searches, "srch_destination_id")
    # One row per destination, written once: the total and the shares both read it.
    counts = ev.groupBy("srch_destination_id").agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    total = counts.agg(F.sum("_c")).first()[0] or 0
    if total == 0:
        return counts.select("srch_destination_id", F.lit(0.0).alias("share_estimate")).limit(0)
    # Only destinations above the count threshold are kept; the total is one number.
    shares = counts.where(F.col("_c") >= F.lit((min_share - slack) * total)).select(
        "srch_destination_id", (F.col("_c") / F.lit(float(total))).alias("share_estimate"))
    return shares


def stratified_booking_sample(searches: DataFrame, per_cluster: int = 200, seed: int = 42) -> DataFrame:
    """Up to ``per_cluster`` booking events per cluster, uniformly at random, repeatable."""
    ev = distinct_events(searches.where(booked()), "hotel_cluster", "user_id", "srch_destination_id", "date_time",
                         "is_booking")
    picked = capped_sample(ev, 1.0, per_cluster, seed, ["event_id"], group_cols=["hotel_cluster"])
    return picked.select("event_id", "hotel_cluster", "user_id", "srch_destination_id", "date_time")


def sampled_monthly_bookings_estimate(searches: DataFrame, fraction: float = 0.01, seed: int = 42,
                                      z: float = 1.959963984540054) -> DataFrame:
    """Monthly bookings estimated from a ``fraction`` sample of events with a 95% interval.

    The sample is drawn per ``event_id``, so copies of an event share a draw.
    The interval is the score interval for a Poisson count, scaled up.
    """
    sampled = bernoulli_sample(searches.select("event_id", "date_time", "is_booking"), fraction, seed,
                               ["event_id"])
    ev = sampled.where(booked()).dropDuplicates(["event_id"])
    s = F.col("sampled_bookings").cast("double")
    half = F.lit(z) * F.sqrt(s + F.lit(z * z / 4))
    scale = F.lit(1.0 / fraction)
    return ev.groupBy(F.trunc("date_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sampled_bookings")
    ).select("month", "sampled_bookings", (s * scale).alias("estimate"),
             ((s + F.lit(z * z / 2) - half) * scale).alias("ci_low"),
             ((s + F.lit(z * z / 2) + half) * scale).alias("ci_high")).orderBy("month")


def daily_user_sketches(searches: DataFrame, lg_k: int = 14) -> DataFrame:
    """Mergeable per-day HyperLogLog sketches of user ids (store these)."""
    return searches.groupBy(F.to_date("date_time").alias("day")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch"))


def daily_active_users_approx(searches: DataFrame, sketches: DataFrame | None = None) -> DataFrame:
    """Approximate distinct users per day and per Monday-start week.

    Weeks come from merging the stored day sketches, without rereading events.
    """
    days = sketches if sketches is not None else daily_user_sketches(searches)
    day_rows = days.select(F.lit("day").alias("period"), F.col("day").alias("period_start"),
                           F.hll_sketch_estimate("sketch").alias("users_estimate"))
    weeks = days.groupBy(F.date_trunc("week", "day").cast("date").alias("period_start")).agg(
        F.hll_union_agg("sketch").alias("sketch"))
    week_rows = weeks.select(F.lit("week").alias("period"), "period_start",
                             F.hll_sketch_estimate("sketch").alias("users_estimate"))
    return day_rows.unionByName(week_rows)


def user_cohort_retention(searches: DataFrame) -> DataFrame:
    """Share of each first-month cohort active in each later month."""
    active = searches.select("user_id", F.trunc("date_time", "month").alias("month")).distinct()
    cohort = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    joined = active.join(cohort, "user_id").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_after"))
    counts = joined.groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(sizes, "cohort").select(
        "cohort", "months_after", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention")).orderBy("cohort", "months_after")


def cluster_bookings_log_vs_feed(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Per-cluster bookings of the raw log beside distinct booking events of the feed."""
    from bookingscope.plans.booking_log import hotel_cluster_bookings

    log = hotel_cluster_bookings(lines).withColumnRenamed("bookings", "log_bookings")
    feed = distinct_events(searches.where(booked()), "hotel_cluster", "is_booking").groupBy(
        F.col("hotel_cluster").cast("string").alias("hotel_cluster")).agg(
        F.count(F.lit(1)).alias("feed_bookings"))
    both = log.join(feed, "hotel_cluster", "full")
    lb, fb = F.coalesce("log_bookings", F.lit(0)), F.coalesce("feed_bookings", F.lit(0))
    return both.select("hotel_cluster", lb.cast("bigint").alias("log_bookings"),
                       fb.cast("bigint").alias("feed_bookings"), (lb - fb).cast("bigint").alias("difference")
                       ).orderBy("hotel_cluster")


def cluster_pair_cooccurrence(searches: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` cluster pairs booked by the most users (pairs a < b)."""
    from bookingscope.operators.cooccurrence import pair_cooccurrence

    ev = distinct_events(searches.where(booked()), "user_id", "hotel_cluster", "is_booking")
    pairs = pair_cooccurrence(ev, "user_id", "hotel_cluster").select(
        F.col("label_a").cast("int").alias("cluster_a"), F.col("label_b").cast("int").alias("cluster_b"),
        F.col("entities").alias("users"))
    return pairs.orderBy(F.col("users").desc(), "cluster_a", "cluster_b").limit(k)


# ------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, over tables
# registered under their own names; the tests compare the jobs with them.
# Copies of an event are identical rows, so SELECT DISTINCT keeps one of each.

_EVENTS = "WITH e AS (SELECT DISTINCT * FROM hotel_searches)\n"

_ISO = r"""(CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST({c} AS DATE) END)"""

DEDUP_SEARCH_EVENTS_SQL = _EVENTS + "SELECT * FROM e"

CLUSTER_BOOKINGS_EVENTS_SQL = _EVENTS + r"""
SELECT hotel_cluster, count(*) AS events, count(*) FILTER (WHERE is_booking = 1) AS bookings,
       CAST(count(*) FILTER (WHERE is_booking = 1) AS DOUBLE) / count(*) AS booking_rate
FROM e GROUP BY 1 ORDER BY 1
"""

DESTINATION_CLUSTER_LEADERBOARD_SQL = _EVENTS + r"""
, p AS (SELECT srch_destination_id, hotel_cluster,
               count(*) FILTER (WHERE is_booking = 1) AS bookings,
               count(*) FILTER (WHERE is_booking = 0) AS clicks FROM e GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY srch_destination_id
               ORDER BY bookings DESC, clicks DESC, hotel_cluster) AS INTEGER) AS rank FROM p)
SELECT srch_destination_id, rank, hotel_cluster, bookings, clicks FROM r WHERE rank <= 5
"""

BOOKING_CONVERSION_BY_CHANNEL_SQL = _EVENTS + r"""
SELECT channel, is_mobile, count(*) AS events, count(*) FILTER (WHERE is_booking = 1) AS bookings,
       CAST(count(*) FILTER (WHERE is_booking = 1) AS DOUBLE) / count(*) AS conversion
FROM e GROUP BY 1, 2 ORDER BY 1, 2
"""

BOOKINGS_ROLLUP_GEO_SQL = _EVENTS + r"""
SELECT hotel_continent, hotel_country, hotel_market,
       CAST(CASE grouping(hotel_continent, hotel_country, hotel_market)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       count(*) AS bookings
FROM e WHERE is_booking = 1
GROUP BY ROLLUP (hotel_continent, hotel_country, hotel_market)
"""

DESTINATION_BOOKINGS_ENRICHED_SQL = _EVENTS + r"""
, c AS (SELECT srch_destination_id, count(*) AS bookings FROM e WHERE is_booking = 1 GROUP BY 1)
SELECT c.srch_destination_id, trim(d.destination_name) AS destination_name, d.country_id,
       d.destination_id IS NOT NULL AS known, c.bookings
FROM c LEFT JOIN destinations d ON c.srch_destination_id = d.destination_id
ORDER BY bookings DESC, srch_destination_id
"""

COUNTRY_TOP_DESTINATIONS_ENRICHED_SQL = _EVENTS + r"""
, c AS (SELECT d.country_id, d.destination_id, count(*) AS bookings
        FROM e JOIN destinations d ON e.srch_destination_id = d.destination_id
        WHERE is_booking = 1 GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country_id ORDER BY bookings DESC, destination_id)
               AS INTEGER) AS rank FROM c)
SELECT country_id, rank, destination_id, bookings FROM r WHERE rank <= 14 ORDER BY country_id, rank
"""

STAY_NIGHTS_HISTOGRAM_SQL = _EVENTS + r"""
, n AS (SELECT """ + _ISO.format(c="srch_ci") + " AS ci, " + _ISO.format(c="srch_co") + r""" AS co
        FROM e WHERE is_booking = 1)
SELECT CAST(CASE WHEN co > ci THEN date_diff('day', ci, co) END AS INTEGER) AS nights, count(*) AS bookings
FROM n GROUP BY 1 ORDER BY 1 NULLS LAST
"""

BOOKING_WINDOW_STATS_SQL = _EVENTS + r"""
, l AS (SELECT channel, date_diff('day', CAST(date_time AS DATE), """ + _ISO.format(c="srch_ci") + r""") AS lead
        FROM e WHERE is_booking = 1),
k AS (SELECT * FROM l WHERE lead IS NOT NULL),
r AS (SELECT channel, lead, row_number() OVER (PARTITION BY channel ORDER BY lead) AS rn,
             count(*) OVER (PARTITION BY channel) AS n FROM k)
SELECT channel, count(*) AS bookings, avg(lead) AS mean_lead,
       CAST(max(lead) FILTER (WHERE rn = CAST(ceil(CAST(0.5 AS DECIMAL(20, 10)) * n) AS BIGINT)) AS INTEGER)
         AS median_lead,
       CAST(max(lead) AS INTEGER) AS max_lead
FROM r GROUP BY 1 ORDER BY 1
"""

FAMILY_SHARE_BY_DESTINATION_SQL = _EVENTS + r"""
SELECT srch_destination_id, count(*) AS bookings,
       count(*) FILTER (WHERE srch_children_cnt > 0) AS family_bookings,
       CAST(count(*) FILTER (WHERE srch_children_cnt > 0) AS DOUBLE) / count(*) AS family_share
FROM e WHERE is_booking = 1 GROUP BY 1 ORDER BY family_bookings DESC, srch_destination_id
"""

SESSIONIZE_USER_SEARCHES_SQL = _EVENTS + r"""
, p AS (SELECT *, lag(date_time) OVER (PARTITION BY user_id ORDER BY date_time, event_id) AS prev FROM e),
s AS (SELECT *, max(CASE WHEN prev IS NULL OR date_time > prev + INTERVAL 30 MINUTE THEN date_time END)
                OVER (PARTITION BY user_id ORDER BY date_time, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM p)
SELECT user_id, session_start, max(date_time) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE is_booking = 1) AS bookings,
       count(DISTINCT srch_destination_id) AS destinations
FROM s GROUP BY 1, 2
"""

USER_ACTIVITY_FEATURES_SQL = _EVENTS + r"""
SELECT user_id, count(*) AS events, count(*) FILTER (WHERE is_booking = 1) AS bookings,
       count(DISTINCT srch_destination_id) AS destinations,
       min(date_time) AS first_seen, max(date_time) AS last_seen,
       avg(CASE WHEN is_mobile = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS mobile_share,
       avg(CASE WHEN srch_children_cnt > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS family_share,
       avg(CASE WHEN is_package = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS package_share
FROM e GROUP BY 1
"""

DAILY_CLUSTER_RUNNING_TOTALS_SQL = _EVENTS + r"""
, d AS (SELECT hotel_cluster, CAST(date_time AS DATE) AS day, count(*) AS bookings
        FROM e WHERE is_booking = 1 GROUP BY 1, 2)
SELECT hotel_cluster, day, bookings,
       CAST(sum(bookings) OVER (PARTITION BY hotel_cluster ORDER BY day) AS BIGINT) AS cumulative_bookings
FROM d ORDER BY 1, 2
"""

MARKET_MONTHLY_SHARE_SQL = _EVENTS + r"""
, m AS (SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, hotel_market, count(*) AS bookings
        FROM e WHERE is_booking = 1 GROUP BY 1, 2)
SELECT a.month, a.hotel_market, a.bookings,
       a.bookings / sum(a.bookings) OVER (PARTITION BY a.month) AS share,
       CAST(row_number() OVER (PARTITION BY a.month ORDER BY a.bookings DESC, a.hotel_market) AS INTEGER) AS rank,
       a.bookings - b.bookings AS change
FROM m a LEFT JOIN m b
  ON b.hotel_market = a.hotel_market AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

DESTINATION_DAILY_ANOMALIES_SQL = _EVENTS + r"""
, d AS (SELECT srch_destination_id, CAST(date_time AS DATE) AS day, count(*) AS b
        FROM e WHERE is_booking = 1 GROUP BY 1, 2),
f AS (SELECT srch_destination_id, min(day) AS first_day FROM d GROUP BY 1),
cal AS (SELECT f.srch_destination_id, CAST(g.day AS DATE) AS day, f.first_day
        FROM f, LATERAL generate_series(CAST(f.first_day AS TIMESTAMP), TIMESTAMP '2015-12-31', INTERVAL 1 DAY)
             AS g(day)),
dense AS (SELECT c.srch_destination_id, c.day, c.first_day, coalesce(d.b, 0) AS b
          FROM cal c LEFT JOIN d USING (srch_destination_id, day)),
w AS (SELECT *, avg(b) OVER t AS m, stddev_pop(b) OVER t AS s, count(*) OVER t AS n
      FROM dense WINDOW t AS (PARTITION BY srch_destination_id ORDER BY day
                              ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT srch_destination_id, day, b AS bookings, m AS trailing_mean, s AS trailing_std
FROM w WHERE n = 28 AND b > m + 3 * s AND b >= 3
"""

SEARCH_TO_BOOKING_LATENCY_SQL = _EVENTS + r"""
SELECT b.event_id, b.user_id, b.srch_destination_id, count(*) AS searches,
       CAST(floor(date_diff('second', min(x.date_time), b.date_time) / 60) AS BIGINT) AS latency_minutes
FROM e b JOIN e x
  ON x.user_id = b.user_id AND x.srch_destination_id = b.srch_destination_id
 AND x.date_time <= b.date_time AND x.date_time >= b.date_time - INTERVAL 604800 SECOND
WHERE b.is_booking = 1
GROUP BY b.event_id, b.user_id, b.srch_destination_id, b.date_time
"""

REPEAT_SEARCH_DETECTION_SQL = _EVENTS + r"""
SELECT user_id, srch_destination_id, srch_ci, srch_co, CAST(date_time AS DATE) AS day,
       count(*) AS events, bool_or(is_booking = 1) AS booked
FROM e WHERE srch_ci IS NOT NULL AND srch_co IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 3
"""

VALIDATE_SEARCH_DATES_SQL = _EVENTS + r"""
, v AS (SELECT event_id, srch_ci, srch_co, CAST(date_time AS DATE) AS d,
               """ + _ISO.format(c="srch_ci") + " AS ci, " + _ISO.format(c="srch_co") + r""" AS co FROM e),
r AS (SELECT event_id, CASE WHEN srch_ci IS NULL OR srch_co IS NULL THEN 'missing'
                            WHEN ci IS NULL OR co IS NULL THEN 'invalid'
                            WHEN co <= ci THEN 'reversed'
                            WHEN ci < d THEN 'past_checkin' END AS reason FROM v)
SELECT * FROM r WHERE reason IS NOT NULL
"""

LATE_ARRIVAL_REPORT_SQL = _EVENTS + r"""
SELECT CAST(date_time AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE date_diff('second', date_time, ingest_ts) > 3600) AS late_events,
       max(date_diff('second', date_time, ingest_ts)) AS max_delay_seconds
FROM e GROUP BY 1 ORDER BY 1
"""

DISTINCT_USERS_PER_DESTINATION_SQL = r"""
SELECT srch_destination_id, count(DISTINCT user_id) AS users FROM hotel_searches
GROUP BY 1 ORDER BY users DESC, srch_destination_id
"""

DISTANCE_QUANTILES_PER_CLUSTER_SQL = _EVENTS + r"""
, r AS (SELECT hotel_cluster, orig_destination_distance AS v,
               row_number() OVER (PARTITION BY hotel_cluster ORDER BY orig_destination_distance) AS rn,
               count(*) OVER (PARTITION BY hotel_cluster) AS n
        FROM e WHERE orig_destination_distance IS NOT NULL),
q AS (SELECT hotel_cluster,
             max(v) FILTER (WHERE rn = CAST(ceil(CAST(0.5 AS DECIMAL(20, 10)) * n) AS BIGINT)) AS p50,
             max(v) FILTER (WHERE rn = CAST(ceil(CAST(0.9 AS DECIMAL(20, 10)) * n) AS BIGINT)) AS p90,
             max(v) FILTER (WHERE rn = CAST(ceil(CAST(0.99 AS DECIMAL(20, 10)) * n) AS BIGINT)) AS p99
      FROM r GROUP BY 1),
c AS (SELECT hotel_cluster, count(orig_destination_distance) AS events_with_distance FROM e GROUP BY 1)
SELECT c.hotel_cluster, events_with_distance, p50, p90, p99
FROM c LEFT JOIN q USING (hotel_cluster) ORDER BY 1
"""

USER_COHORT_RETENTION_SQL = r"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', date_time) AS DATE) AS month FROM hotel_searches),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY 1),
x AS (SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_after, count(*) AS active_users
      FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT x.cohort, months_after, cohort_users, active_users, active_users / cohort_users AS retention
FROM x JOIN s USING (cohort) ORDER BY 1, 2
"""

CLUSTER_BOOKINGS_LOG_VS_FEED_SQL = r"""
WITH split AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM booking_log_lines WHERE line_offset <> 0),
log AS (SELECT f[24] AS hotel_cluster, count(*) AS log_bookings
        FROM split WHERE len(f) = 24 AND f[19] = '1' GROUP BY 1),
feed AS (SELECT CAST(hotel_cluster AS VARCHAR) AS hotel_cluster, count(*) AS feed_bookings
         FROM (SELECT DISTINCT * FROM hotel_searches) WHERE is_booking = 1 GROUP BY 1)
SELECT coalesce(log.hotel_cluster, feed.hotel_cluster) AS hotel_cluster,
       coalesce(log_bookings, 0) AS log_bookings, coalesce(feed_bookings, 0) AS feed_bookings,
       coalesce(log_bookings, 0) - coalesce(feed_bookings, 0) AS difference
FROM log FULL OUTER JOIN feed ON log.hotel_cluster = feed.hotel_cluster ORDER BY 1
"""

CLUSTER_PAIR_COOCCURRENCE_SQL = _EVENTS + r"""
, s AS (SELECT DISTINCT user_id, hotel_cluster FROM e WHERE is_booking = 1)
SELECT a.hotel_cluster AS cluster_a, b.hotel_cluster AS cluster_b, count(*) AS users
FROM s a JOIN s b ON a.user_id = b.user_id AND a.hotel_cluster < b.hotel_cluster
GROUP BY 1, 2 ORDER BY users DESC, cluster_a, cluster_b LIMIT 100
"""
