"""Joins on time: the version valid at a moment, and intervals that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchyard.operators.joins import HOT_KEY_MIN_ROWS, join_hot_aware


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, at: str, known_from: str, hot_key_rows: int = HOT_KEY_MIN_ROWS,
    always: DataFrame | None = None,
) -> DataFrame:
    """Every row of ``rows`` with the latest of ``versions`` that was known at its time ``at``, by ``key``.

    ``known_from`` is when a version became known; an equal time counts as known. Rows without a known version
    have NULLs. Versions that share key and time are copies, of which one is used. ``always`` may have further columns by key, which hold at any
    time. Columns other than the key must differ in name.

    Each version is given the time at which the next replaces it, and each key a first version that knows nothing.
    So exactly one version of a key fits any row, and an equality join with a filter is enough; rows
    of a key that holds very many of them never meet in one task (``join_hot_aware``).
    """
    others = [c for c in versions.columns if c not in (key, known_from)]
    single = versions.where(F.col(key).isNotNull() & F.col(known_from).isNotNull()).dropDuplicates([key, known_from])
    following = F.lead(known_from).over(Window.partitionBy(key).orderBy(known_from))
    known = single.withColumn("_until", following)
    unknown = single.groupBy(key).agg(F.min(known_from).alias("_until"))
    unknown = unknown.select(key, F.lit(None).cast(versions.schema[known_from].dataType).alias(known_from), *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in others], "_until")
    timeline = known.select(key, known_from, *others, "_until").union(unknown)
    if always is not None:  # joined to the few versions, so that the rows are joined once
        timeline = timeline.join(always, key, "left")
        others += [c for c in always.columns if c != key]
    joined = join_hot_aware(rows, timeline, key, hot_key_rows, "left")
    begun = F.col(known_from).isNull() | (F.col(known_from) <= F.col(at))
    ended = F.coalesce(F.col("_until") <= F.col(at), F.lit(False))
    return joined.where(begun & ~ended).select(*rows.columns, known_from, *others)


def overlaps(intervals: DataFrame, key: str, start: str, end: str, order: list[str], bin_size: int) -> DataFrame:
    """Pairs of ``intervals`` of one ``key`` that overlap, as structs ``a`` and ``b``; ``a`` is first by ``order``.

    ``start`` and ``end`` are whole numbers, the end excluded. Intervals meet in bins of time that they
    touch, so only those near each other are compared. A pair is reported in the bin where its overlap begins, thus once.
    Rows equal in ``order`` are never paired.
    """
    touched = F.sequence(F.floor(F.col(start) / bin_size), F.floor((F.col(end) - 1) / bin_size))
    binned = intervals.where(F.col(end) > F.col(start)).select(F.struct(*intervals.columns).alias("a"), F.col(key).alias("_key"), F.explode(touched).alias("_bin"))
    other = binned.select(F.col("a").alias("b"), F.col("_key").alias("_key"), F.col("_bin").alias("_bin"))
    a, b = F.col("a"), F.col("b")
    met = (a[start] < b[end]) & (b[start] < a[end]) & (F.struct(*[a[c] for c in order]) < F.struct(*[b[c] for c in order]))
    begins = F.floor(F.greatest(a[start], b[start]) / bin_size)
    return binned.join(other, ["_key", "_bin"]).where(met & (begins == F.col("_bin"))).select("a", "b")
