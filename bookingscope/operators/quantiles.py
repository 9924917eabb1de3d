"""Exact per-group quantiles without sorting any group whole.

The exact quantile at ``q`` of ``n`` values is the value at 1-based position
``ceil(q * n)`` of the sorted list (``percentile_disc``). Spark's exact
percentile holds every value of a group in one task's memory, so a group
holding a large share of rows would not fit. Instead:

1. one aggregate pass gives each group its count and approximate values just
   below and above each target rank (``percentile_approx`` has a proven rank
   error of ``n / accuracy``);
2. a second pass counts the values under the lower bracket and keeps only
   the values inside the bracket, about ``6 n / accuracy`` per quantile;
3. only those candidates are ranked, and the one at the target rank is taken.

A bracket that misses its target (not expected, but checked) falls back to
ranking that group's values in full, so the answer is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.session import materialize


def exact_quantiles(df: DataFrame, group_cols, value: str, qs: dict[str, float],
                    accuracy: int = 10000) -> DataFrame:
    """Per group: ``_n`` (non-null values) and one column per entry of ``qs``.

    Groups with no non-null value are absent; callers left-join to keep them.
    A null group is a group like any other: inside a struct, nulls are equal,
    so the joins below don't lose it.

    ``df`` is read four times, so pass a table that is cheap to read. Brackets
    and targets hold a few rows per group and are written, so that Spark knows
    their size: while they are small, no value is shuffled to meet them.
    """
    names = list(qs)
    keys = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    g = ["_g"]
    vals = df.select(F.struct(*keys).alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    eps = 3.0 / accuracy
    lo_q = [max(0.0, qs[n] - eps) for n in names]
    hi_q = [min(1.0, qs[n] + eps) for n in names]
    stats = materialize(vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", lo_q + hi_q, accuracy).alias("_b"),
    ), "quantile-brackets")
    per_q = F.array(*[
        F.struct(
            F.lit(i).alias("_qi"),
            F.expr(f"CAST(ceil(CAST({qs[n]!r} AS DECIMAL(20, 10)) * _n) AS BIGINT)").alias("_r"),
            F.col("_b")[i].alias("_lo"),
            F.col("_b")[len(names) + i].alias("_hi"),
        ) for i, n in enumerate(names)
    ])
    brackets = stats.select(*g, "_n", F.explode(per_q).alias("_x")).select(*g, "_n", "_x.*")

    joined = vals.join(brackets, g)
    tally = joined.groupBy(*g, "_qi").agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.count_if((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).alias("_inside"),
    )
    checked = materialize(brackets.join(tally, g + ["_qi"]).withColumn(
        "_ok", (F.col("_below") < F.col("_r")) & (F.col("_r") <= F.col("_below") + F.col("_inside"))), "quantile-targets")

    ok = checked.where("_ok").select(*g, "_qi", "_lo", "_hi", (F.col("_r") - F.col("_below")).alias("_t"))
    cands = vals.join(ok, g).where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    fallback = checked.where(~F.col("_ok")).select(*g, "_qi", F.col("_r").alias("_t"))
    full = vals.join(fallback, g)

    def pick(rows: DataFrame) -> DataFrame:
        w = Window.partitionBy(*g, "_qi").orderBy("_v")
        return (rows.withColumn("_rn", F.row_number().over(w))
                .where(F.col("_rn") == F.col("_t")).select(*g, "_qi", "_v"))

    picked = pick(cands.select(*g, "_qi", "_v", "_t")).unionByName(pick(full.select(*g, "_qi", "_v", "_t")))
    wide = picked.groupBy(*g).agg(*[
        F.max(F.when(F.col("_qi") == i, F.col("_v"))).alias(n) for i, n in enumerate(names)])
    return stats.select(*g, "_n").join(wide, g, "left").select("_g.*", "_n", *names)


def exact_quantiles_discrete(df: DataFrame, group_cols, value: str, qs: dict[str, float]) -> DataFrame:
    """Exact quantiles of a value with few distinct values per group (days, counts, codes).

    One partially aggregated pass counts each (group, value); a running sum
    over each group's distinct values, in value order, finds the first value
    whose cumulative count reaches ``ceil(q * n)``. The window holds one row
    per distinct value, never one per input row, so a group with many rows
    costs no more than its number of distinct values.
    """
    g = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    hist = (df.select(*g, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
            .groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*g)
    running = w.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(*g, "_v", F.sum("_c").over(running).alias("_cum"), F.sum("_c").over(w).alias("_n"))
    targets = {n: F.expr(f"CAST(ceil(CAST({q!r} AS DECIMAL(20, 10)) * _n) AS BIGINT)") for n, q in qs.items()}
    return cum.groupBy(*g).agg(
        F.first("_n").alias("_n"),
        *[F.min(F.when(F.col("_cum") >= t, F.col("_v"))).alias(n) for n, t in targets.items()])
