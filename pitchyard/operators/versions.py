"""Resolving re-sent and corrected rows to one current version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, received_at: str, n_versions: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``received_at``.

    Rows that share key and receive time are copies, so any of them may win and each column can be
    taken from its own aggregate. Columns that the caller doesn't select drop out of the plan, down to
    the scan. Repeats are merged before the shuffle. ``n_versions`` optionally adds the number of
    distinct receive times seen for the key.
    """
    latest = {c: F.max_by(c, received_at) for c in df.columns if c not in (key, received_at)} | {received_at: F.max(received_at)}
    if n_versions:
        latest[n_versions] = F.count_distinct(received_at)
    return df.groupBy(key).agg(*[v.alias(c) for c, v in latest.items()]).select(*df.columns, *([n_versions] if n_versions else []))
