"""Random sampling with repeatable, partition-independent draws and size caps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.functions.columns import uniform_draw
from bookingscope.session import materialize

# Draws are bucketed into levels: level L holds draws u with
# fraction * 2^-(L+1) <= u < fraction * 2^-L; the last level takes the rest.
_MAX_LEVEL = 48


def bernoulli_sample(df: DataFrame, fraction: float = 0.5, seed: int | None = None,
                     id_cols=None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With ``id_cols`` the draw is a hash of the seed and the row's ids, so the
    sample does not depend on partitioning and copies of a row are kept or
    dropped together. Without them Spark's own sampler is used.
    """
    if id_cols:
        return df.where(uniform_draw(seed or 0, *id_cols) < F.lit(fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def cap_rows(df: DataFrame, cap: int = 10000, order: list[Column] | None = None,
             group=None, salt_buckets: int = 16) -> DataFrame:
    """At most ``cap`` rows, in total or per ``group``, first by ``order``.

    Per group, rows are first ranked inside ``salt_buckets`` hashed parts of
    the group and only each part's first ``cap`` go on to the final ranking,
    so a large group is never ordered whole in one task.
    """
    if group is None:
        return (df.orderBy(*order) if order else df).limit(cap)
    from bookingscope.operators.ranking import top_k_per_group

    if order:
        return top_k_per_group(df, group, order, cap, rank_col="_rn", salt_buckets=salt_buckets).drop("_rn")
    # Without an order any rows will do; one id per row keeps both ranking steps consistent.
    numbered = df.withColumn("_id", F.monotonically_increasing_id())
    return top_k_per_group(numbered, group, [F.col("_id")], cap, rank_col="_rn", salt_buckets=salt_buckets,
                           salt_key="_id").drop("_rn", "_id")


def capped_sample(df: DataFrame, fraction: float, cap: int, seed: int, key_cols,
                  group_cols=()) -> DataFrame:
    """Keep rows with probability ``fraction``, then at most ``cap`` per group.

    When a group keeps more than ``cap`` rows, a uniformly random ``cap`` of
    them remain: the kept rows with the smallest draws. Rows are never
    repeated and the result does not depend on partitioning.

    No group is ever sorted whole. One pass counts kept rows per group and
    draw level (draws halve from level to level); each group then needs only
    the levels that hold at least ``cap`` rows, which is about ``2 * cap``
    candidates however large the group is, and only those are ranked.
    """
    key_cols = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    group_cols = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    u = uniform_draw(seed, *key_cols)
    kept = df.withColumn("_u", u).where(F.col("_u") < F.lit(fraction))
    ratio = F.lit(fraction) / F.greatest(F.col("_u"), F.lit(1e-300))
    kept = kept.withColumn("_level", F.least(F.lit(_MAX_LEVEL), F.floor(F.log2(ratio)).cast("int")))

    levels = kept.groupBy(*group_cols, "_level").agg(F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(*group_cols)
    from_top = by_group.orderBy(F.col("_level").desc()).rowsBetween(Window.unboundedPreceding, 0)
    levels = (levels.withColumn("_at_or_above", F.sum("_n").over(from_top))
              .withColumn("_total", F.sum("_n").over(by_group)))
    chosen = (levels.where(F.col("_at_or_above") >= F.least(F.lit(cap), F.col("_total")))
              .groupBy(*group_cols).agg(F.max("_level").alias("_min_level")))

    order = [F.col("_u")] + [F.col(c) for c in key_cols]
    if group_cols:
        # One small row per group, written so that Spark knows its size and need not shuffle all rows by group.
        cand = kept.join(materialize(chosen, "sample-levels"), group_cols).where(F.col("_level") >= F.col("_min_level"))
        w = Window.partitionBy(*group_cols).orderBy(*order)
        out = cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap)
        return out.drop("_u", "_level", "_min_level", "_rn")
    row = chosen.first()
    if row is None:
        return kept.drop("_u", "_level")
    cand = kept.where(F.col("_level") >= F.lit(row["_min_level"]))
    return cand.orderBy(*order).limit(cap).drop("_u", "_level")
