"""Reading the four raw feeds with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchyard import schemas


class MissingColumnsError(ValueError):
    """A feed lacks columns that the build needs."""


def conform(df: DataFrame, schema: T.StructType, source: str, required: list[str] | None = None) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name (case-insensitively), cast to the declared types.

    Raises ``MissingColumnsError`` naming every absent required column and the source. Optional
    columns that are absent become typed NULLs. Extra columns are dropped.
    """
    required = [f.name for f in schema.fields] if required is None else required
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{source}: missing required column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        if name is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{name}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_feed(spark: SparkSession, path: str, feed: str, required: list[str] | None = None) -> DataFrame:
    """Read one raw feed stored as Parquet and conform it to its declared schema."""
    return conform(spark.read.parquet(path), schemas.RAW_FEEDS[feed], path, required)


class Feeds:
    """The four raw feeds of one folder, each read (and its schema checked) on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self._spark = spark
        self._dir = tables_dir

    def _feed(self, name: str) -> DataFrame:
        return read_feed(self._spark, feed_path(self._dir, name), name, schemas.REQUIRED_COLUMNS[name])

    @cached_property
    def pitch_log(self) -> DataFrame:
        return self._feed("pitch_log")

    @cached_property
    def at_bats(self) -> DataFrame:
        return self._feed("at_bats")

    @cached_property
    def game_log(self) -> DataFrame:
        return self._feed("game_log")

    @cached_property
    def player_names(self) -> DataFrame:
        return self._feed("player_names")


def feed_path(tables_dir: str, feed: str) -> str:
    return f"{tables_dir.rstrip('/')}/{feed}.parquet"


def load_feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    """The raw feeds under ``<tables_dir>/<feed>.parquet``; scans stay lazy and prunable."""
    return Feeds(spark, tables_dir)
