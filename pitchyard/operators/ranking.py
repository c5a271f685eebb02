"""Distributed ranking: global positions and tie-aware ranks without single-task windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchyard.operators.joins import stored_broadcast
from pitchyard.storage import new_work_dir, store

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def global_position(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order``.

    A window without PARTITION BY would move every row into one task. Instead the rows are
    range-partitioned and sorted, each row takes its index within its sorted partition, and a
    tiny table of per-partition row counts (one row per partition) supplies the offsets.
    ``order`` must be a total order (include the key) so that the positions are deterministic.
    The numbered rows are stored once, so the counts and the offsets read the same partitions.
    """
    sorted_df = df.orderBy(*order).withColumn("_rowid", F.monotonically_increasing_id())
    located = store(
        sorted_df.select("*", F.shiftright("_rowid", _PARTITION_SHIFT).alias("_part")).withColumn(
            "_idx", F.col("_rowid") - F.shiftleft("_part", _PARTITION_SHIFT)
        ),
        new_work_dir(df.sparkSession, "ranked"),
    )
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"))
        .alias("_offset"),
    )
    out = located.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("long").alias(name)
    )
    return out


def competition_rank(
    df: DataFrame, partition_by: list[str], value: str, name: str = "rank", descending: bool = True,
) -> DataFrame:
    """Add ``name`` = 1 + the number of rows in the same partition with a strictly better ``value``.

    The rank is computed on the histogram of (partition, value), whose size is bounded by the
    number of distinct values rather than by the number of rows, and broadcast back (many rows
    share a value, so a shuffle join on it would not spread). No task holds a whole partition's rows.
    """
    hist = df.groupBy(*partition_by, value).agg(F.count(F.lit(1)).alias("_cnt"))
    ordering = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*partition_by).orderBy(ordering).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        *partition_by, value, (F.coalesce(F.sum("_cnt").over(w), F.lit(0)) + 1).cast("int").alias(name)
    )
    return df.join(stored_broadcast(ranks, "rank-histogram"), [*partition_by, value])


def ranked_counts(df: DataFrame, keys: list[str], count_name: str = "n") -> DataFrame:
    """Row count per group (NULL a group of its own), with its global rank by count descending.

    Ties are broken by the keys ascending, NULLs last, so the order is total.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc()] + [F.col(k).asc_nulls_last() for k in keys]
    return global_position(counted, order)
