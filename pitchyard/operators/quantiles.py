"""Exact medians without holding a whole group's values in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchyard.operators.joins import stored_broadcast
from pitchyard.storage import new_work_dir, store

# percentile_approx accuracy: its rank error is at most n / accuracy.
DEFAULT_ACCURACY = 10_000


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping one copy of each key column."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_r_{k}" for k in keys])


def exact_median(
    df: DataFrame, group_by: list[str], value: str, name: str = "median", count_name: str = "n",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact median of ``value`` per group over non-NULL values, with the count of those values.

    The median is the middle value, or the mean of the two middle values when the count is even.

    The (group, value) pairs are stored once, so both passes read a narrow table. Pass 1 takes two
    approximate quantiles per group that bracket the middle ranks. Pass 2 counts how often each value
    inside the bracket occurs, and all values below it as one, and finds the middle ranks from running
    totals. However often a value repeats, it is one row by then, and a bracket has few different
    values. A group whose bracket misses the middle, which the quantiles' error bound makes
    practically impossible, is counted again without a bracket.
    """
    spark = df.sparkSession
    vals = store(
        df.where(F.col(value).isNotNull()).select(*group_by, F.col(value).cast("double").alias("_v")),
        new_work_dir(spark, "median-values"),
    )
    eps = 3.0 / accuracy
    bounds = vals.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"),
    ).select(*group_by, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    found = store(_middle(vals, stored_broadcast(bounds, "median-bounds"), group_by), new_work_dir(spark, "medians"))
    missed = found.where("_median IS NULL").select(*group_by, "_n", F.lit(float("-inf")).alias("_lo"), F.lit(float("inf")).alias("_hi"))
    if not missed.isEmpty():
        found = found.where("_median IS NOT NULL").unionByName(_middle(vals, missed, group_by))
    return found.select(*group_by, F.col("_n").alias(count_name), F.col("_median").alias(name))


def _middle(vals: DataFrame, bounds: DataFrame, group_by: list[str]) -> DataFrame:
    """``_median`` per group if both middle ranks lie between ``_lo`` and ``_hi``, else NULL."""
    inside = _join_null_safe(vals, bounds, group_by).where("_v <= _hi")
    counts = inside.groupBy(*group_by, "_n", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_at")).count()
    upto = F.sum("count").over(Window.partitionBy(*group_by).orderBy(F.col("_at").asc_nulls_first()))

    def at_rank(rank: str) -> Column:
        here = (F.col("_upto") - F.col("count") < F.expr(rank)) & (F.expr(rank) <= F.col("_upto"))
        return F.max(F.when(here, F.col("_at")))

    return counts.withColumn("_upto", upto).groupBy(*group_by, "_n").agg(((at_rank("(_n + 1) div 2") + at_rank("_n div 2 + 1")) / 2).alias("_median"))
