"""Join helpers: size-checked broadcast lookups and a skew-safe one-to-many expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchyard.storage import new_work_dir, store

# A lookup side is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000
# A join key with more rows than this on the large side is joined apart from the others.
HOT_KEY_MIN_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check stays cheap however large ``df`` is.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, at_most: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven small; otherwise left to a shuffle join.

    Meant for scans and cheap projections; a derived table goes through ``stored_broadcast``. A caller who knows
    that ``df`` has ``at_most`` so many rows says so, and if that is small enough, nothing is counted.
    """
    known = at_most is not None and at_most <= max_rows
    return F.broadcast(df) if known or fits_broadcast(df, max_rows) else df


def stored_broadcast(df: DataFrame, label: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A derived table written once under the shared work folder, then broadcast if proven small.

    Checking the size of an unstored aggregate would compute it twice; the stored copy is counted
    and joined instead.
    """
    return sized_broadcast(store(df, new_work_dir(df.sparkSession, label)), max_rows)


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Keys of ``df`` holding at least ``min_rows`` rows, stored as a small table.

    Only the key column is read and counts are partially aggregated before the shuffle. There are
    at most rows(df) / min_rows such keys, and the stored list is read back, so it is counted once.
    """
    found = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= min_rows).select(key)
    return store(found, new_work_dir(df.sparkSession, "hot-keys"))


def join_hot_aware(
    big: DataFrame, small: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS, how: str = "inner",
    hot_from: DataFrame | None = None,
) -> DataFrame:
    """``big JOIN small USING (key)`` (inner, left or right) that keeps a hot key of ``big`` out of any single task.

    Rows of hot keys stay where they are and meet the few ``small`` rows of those keys; the other
    rows take a normal shuffle join. The result is the same rows as the plain join. ``hot_from`` is a
    cheaper relation with at least as many rows per key as ``big`` (such as the raw rows before
    deduplication) to count keys on; a right join needs every key in it to be in ``big`` too.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError(f"how must be 'inner', 'left' or 'right', not {how!r}")
    hot = hot_keys((hot_from if hot_from is not None else big).select(key), key, min_rows)
    if hot.isEmpty():
        return big.join(small, key, how)
    small_hot = store(small.join(F.broadcast(hot), key, "left_semi"), new_work_dir(big.sparkSession, "hot-matches"))
    rest = big.join(F.broadcast(hot), key, "left_anti").join(small.join(F.broadcast(hot), key, "left_anti"), key, how)
    hot_rows = _join_salted(big.join(F.broadcast(hot), key, "left_semi"), small_hot, key, "left" if how == "left" else "inner")
    return rest.unionByName(hot_rows)


def _join_salted(big: DataFrame, small: DataFrame, key: str, how: str, salts: int = 64) -> DataFrame:
    """A join of rows that all have hot keys: by broadcast, or with each key spread over ``salts`` tasks."""
    if fits_broadcast(small):
        return big.join(F.broadcast(small), key, how)
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salts)))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")


def expand_left(left: DataFrame, right: DataFrame, key: str, hot_key_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """``left LEFT JOIN right USING (key)``, written to survive a hot key on the right.

    A hot key has right rows by definition, so its rows need no outer join (``join_hot_aware``).
    Output columns: the key, then the left columns, then the right columns.
    """
    others = [c for d in (left, right) for c in d.columns if c != key]
    return join_hot_aware(right, left, key, hot_key_rows, how="right").select(key, *others)
