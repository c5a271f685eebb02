"""What differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchyard.operators.dedup import gather_equal_rows


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per ``key`` with any change: its rows in both versions (n_before, n_after) and those added and removed.

    Whole rows are compared, NULL equal to NULL, with their number of occurrences. Both tables have the
    same columns, and should be stored ones, because their rows are counted first. Most rows differ, so they are
    shuffled as they are: counting equal ones already while scanning would hold most rows of a scan task in memory.
    """
    sides = [t.select(*before.columns, F.lit(b).alias("_b"), F.lit(a).alias("_a")) for t, b, a in ((before, 1, 0), (after, 0, 1))]
    rows = gather_equal_rows(sides[0].unionByName(sides[1]), before.count() + after.count(), columns=before.columns)
    counted = rows.groupBy(*before.columns).agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    more = F.col("_a") - F.col("_b")
    totals = {"n_before": F.col("_b"), "n_after": F.col("_a"), "n_added": F.greatest(more, F.lit(0)), "n_removed": F.greatest(-more, F.lit(0))}
    return counted.groupBy(key).agg(*[F.sum(c).alias(name) for name, c in totals.items()]).where("n_added + n_removed > 0")
