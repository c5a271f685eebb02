"""Successor pairs within ordered sequences, robust to one very long sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchyard.operators.dedup import gather_equal_rows

DEFAULT_BUCKET = 4096


def successor_pairs(
    df: DataFrame, key: str, order: str, value: str, bucket: int = DEFAULT_BUCKET,
    names: tuple[str, str] = ("from_value", "to_value"), with_last: bool = False,
    n_rows: int | None = None,
) -> DataFrame:
    """``(from, to)`` for each row and the next row of the same ``key`` in ``order``.

    ``order`` must be unique within a key and non-NULL. A window over the whole key would put the
    longest sequence into one task, so the order is cut into buckets of ``bucket`` consecutive
    values: successors inside a bucket come from a window over (key, bucket), and the step from
    one bucket's last row to the next non-empty bucket's first row comes from a window over the
    per-bucket first and last rows, which is ``bucket`` times smaller. Both read the same shuffled rows if the
    caller gives ``n_rows``, the number of rows. ``with_last`` adds the last row of each key, with NULL for the next.
    """
    src, dst = names
    b = F.floor(F.col(order) / F.lit(bucket))
    rows = df.select(key, order, value).withColumn("_b", b)
    if n_rows is not None:
        rows = gather_equal_rows(rows, n_rows, columns=[key, "_b"], narrow=True)
    inner_w = Window.partitionBy(key, "_b").orderBy(order)
    inner = rows.select(
        F.col(value).alias(src),
        F.lead(value).over(inner_w).alias(dst),
        F.lead(order).over(inner_w).isNotNull().alias("_has"),
    ).where("_has")
    ends = rows.groupBy(key, "_b").agg(
        F.min(F.struct(order, value))[value].alias("_first"), F.max(F.struct(order, value))[value].alias("_last")
    )
    outer_w = Window.partitionBy(key).orderBy("_b")
    across = ends.select(
        F.col("_last").alias(src),
        F.lead("_first").over(outer_w).alias(dst),
        F.lead("_b").over(outer_w).isNotNull().alias("_has"),
    )
    across = across if with_last else across.where("_has")
    return inner.drop("_has").unionByName(across.drop("_has"))
