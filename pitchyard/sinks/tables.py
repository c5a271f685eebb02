"""Publishing to Spark catalog tables and storage paths."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitchyard.files import exists, list_names, rename


def is_path(target: str) -> bool:
    """A target containing '/' or a URI scheme is a storage path; otherwise a catalog table name."""
    return "/" in target or ":" in target


def recreate_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None) -> None:
    """Drop ``name`` if present and create it empty with ``schema``, stored as Parquet.

    Dropping a table with an explicit location keeps its files, and a new table there would show
    them again, so such a table is also overwritten with no rows.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{where}")
    if location:
        spark.createDataFrame([], schema).write.insertInto(name, overwrite=True)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds the files of a catalog table."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    return details.first().data_type.rstrip("/")


def beside(folder: str, label: str) -> str:
    """A name next to ``folder``; next to a partition's folder it starts with a dot, so that readers of the table pass over it."""
    parent, _, name = folder.rpartition("/")
    return f"{parent}/{'.' if '=' in name else ''}{name}-{label}"


def recover(spark: SparkSession, target: str) -> None:
    """Puts a target's earlier version back if a run stopped after moving it aside and before its new files took its place.

    Only such a run leaves both of its folders behind.
    """
    folder = target.rstrip("/") if is_path(target) else table_location(spark, target) if spark.catalog.tableExists(target) else ""
    parent, _, name = folder.rpartition("/")
    if not folder or exists(spark, folder) or not exists(spark, parent):
        return
    names = set(list_names(spark, parent))
    before, new = (beside(folder, label).rpartition("/")[2] for label in ("before-", "new-"))
    for run in [n.removeprefix(before) for n in names if n.startswith(before)]:
        if new + run in names:
            rename(spark, beside(folder, f"before-{run}"), folder)
            return


def publish_all(tables: dict[str, DataFrame]) -> None:
    """Replace the contents of several targets, storage paths (Parquet) or catalog tables: all or none.

    Every table's new files are first written beside its present ones, so a failed write changes
    nothing. Then folders change names: the present one steps aside as ``<folder>-before-<id>`` and the
    new one takes its place. If a change of names fails, those already made are taken back. Earlier versions stay
    where they stepped aside until their owner removes them. A run that was stopped between two changes of names
    is mended by the next, see :func:`recover`. A catalog table keeps its
    definition; columns are bound by name and cast to its types.
    """
    run = uuid.uuid4().hex
    folders: dict[str, str] = {}
    for target, df in tables.items():
        spark = df.sparkSession
        recover(spark, target)
        if is_path(target):
            folder, rows, kind = target.rstrip("/"), df, "parquet"
        else:
            if not spark.catalog.tableExists(target):
                df.limit(0).write.format("parquet").saveAsTable(target)
            folder = table_location(spark, target)
            rows = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in spark.table(target).schema])
            kind = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").where("col_name = 'Provider'").first().data_type
        rows.write.format(kind).save(beside(folder, f"new-{run}"))
        folders[target] = folder
    moved: list[tuple[str, str]] = []
    try:
        for folder in folders.values():
            steps = [(folder, beside(folder, f"before-{run}"))] if exists(spark, folder) else []
            for step in [*steps, (beside(folder, f"new-{run}"), folder)]:
                rename(spark, *step)
                moved.append(step)
    except Exception:
        for source, target in reversed(moved):
            rename(spark, target, source)
        raise
    for target, folder in folders.items():
        if is_path(target):
            spark.catalog.refreshByPath(folder)
        else:
            spark.catalog.refreshTable(target)


def reload_table(df: DataFrame, name: str) -> None:
    """Replace every row of the existing table ``name``, binding columns by name; see ``publish_all``."""
    if not df.sparkSession.catalog.tableExists(name):
        raise ValueError(f"there is no table {name}")
    publish_all({name: df})


def publish(df: DataFrame, target: str) -> None:
    """Replace the contents of one target, see ``publish_all``."""
    publish_all({target: df})


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """Read a published path or catalog table."""
    return spark.read.parquet(target) if is_path(target) else spark.table(target)


def table_layout(spark: SparkSession, name: str, label: str | None = None) -> DataFrame:
    """(table_name, position, column_name, data_type, row_count) for every column of a table."""
    df = spark.table(name)
    n = df.count()
    rows = [
        (label or name, i + 1, f.name, f.dataType.simpleString(), n) for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, row_count bigint"
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of a partitioned Parquet table that ``df`` has rows for.

    Dynamic partition overwrite leaves every other partition's files untouched.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
