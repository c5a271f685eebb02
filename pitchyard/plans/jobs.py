"""Turning a DataFrame function over raw feeds into a job over a folder of feed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitchyard.sources.raw import load_feeds


def feed_job(fn: Callable[..., DataFrame], *feeds: str, **params) -> Callable[[SparkSession, str], DataFrame]:
    """A job ``(spark, tables_dir) -> DataFrame`` that loads the named feeds and calls ``fn`` on them."""

    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        loaded = load_feeds(spark, tables_dir)
        return fn(*[getattr(loaded, name) for name in feeds], **params)

    run.__name__ = f"{fn.__name__}_job"
    run.__qualname__ = run.__name__
    run.__doc__ = fn.__doc__
    return run
