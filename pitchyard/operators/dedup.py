"""Removing repeated rows that differ only in their receive time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collapse_copies(
    df: DataFrame, received_at: str = "loaded_at", first_received: str | None = "loaded_at",
    n_copies: str | None = "n_copies",
) -> DataFrame:
    """One row per distinct combination of all columns except ``received_at``.

    Keeps the earliest receive time and the number of rows combined. Grouping on every column
    spreads a hot id over many reducers, and the partial aggregate merges repeats before the shuffle.
    """
    keys = [c for c in df.columns if c != received_at]
    aggs = []
    if first_received:
        aggs.append(F.min(received_at).alias(first_received))
    if n_copies:
        aggs.append(F.count(F.lit(1)).alias(n_copies))
    if not aggs:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*aggs)


#: About so many different rows are compared by one task, since it keeps them in memory.
TASK_ROWS = 400_000
#: The same for tables of few columns, whose rows Spark would gather in large tasks, since it goes by bytes.
NARROW_TASK_ROWS = 200_000


def gather_equal_rows(df: DataFrame, n_rows: int, task_rows: int = TASK_ROWS, columns: list[str] | None = None, *, narrow: bool = False) -> DataFrame:
    """``df``, which has ``n_rows`` rows, with rows that are equal in ``columns`` (all by default) in the same partition.

    A large table gets more partitions than the session has set for shuffles, so that a task's memory doesn't grow with the table.
    A ``narrow`` one, of few columns, always gets a partition for each ``NARROW_TASK_ROWS`` rows.
    """
    tasks = max(1, -(-n_rows // (NARROW_TASK_ROWS if narrow else task_rows)))
    large = narrow or tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(*([tasks] if large else []), *(columns or df.columns))


_DISTINCT = {"distinct_pitches": True}


def already_distinct(pitch_log: DataFrame) -> DataFrame:
    """Declares a stored output of ``collapse_copies``, one row per distinct pitch, to be just that.

    Analyses that are given the declared table skip their own deduplication, and with it one shuffle
    of whole pitch rows each.
    """
    return pitch_log.withMetadata("ab_id", _DISTINCT)


def row_hashes(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes that are both equal for equal rows only, but for a chance too small to matter among any number of rows.

    Spark's hashes skip NULLs, so which columns are NULL is hashed too. Otherwise a value could move to another column unnoticed.
    """
    values, nulls = [df[c] for c in df.columns], [df[c].isNull() for c in df.columns]
    return [F.xxhash64(*values, *nulls).alias("_hash"), F.xxhash64(*nulls, *values).alias("_other_hash")]


def distinct_pitches(pitch_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct pitch rows, comparing all columns except ``loaded_at`` (which is dropped).

    Few pitches are repeated, so rows are shuffled as they are: merging repeats already while scanning would hold
    most rows of a scan task in memory, and hardly shrink the shuffle. They are counted first, which reads no column of a stored feed.
    A caller that needs only some ``columns`` of each distinct pitch names them; hashes then take the place of the others in the shuffle.
    """
    if pitch_log.schema["ab_id"].metadata == _DISTINCT:
        return pitch_log.select(*columns) if columns else pitch_log.drop("loaded_at", "n_copies")
    rows = pitch_log.drop("loaded_at")
    if not columns:
        return gather_equal_rows(rows, pitch_log.count()).distinct()
    hashed = rows.select(*columns, *row_hashes(rows))
    return gather_equal_rows(hashed, pitch_log.count(), columns=["_hash"], narrow=True).distinct().select(*columns)
