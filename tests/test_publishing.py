"""Publishing leaves the earlier tables whole when anything fails on the way."""

import os
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F
from pitchyard.sinks import tables as T
from pitchyard.sinks.files import export_csv


def rows_that_fail_late(spark):
    """A thousand rows in many tasks, the last of which raises."""
    return spark.range(0, 1000, 1, 20).select(F.when(F.col("id") < 990, F.col("id").cast("string")).otherwise(F.raise_error(F.lit("broken row"))).alias("a"))


@pytest.fixture()
def table(spark):
    name = f"published_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([("old",)], "a string").write.format("parquet").saveAsTable(name)
    return name


def test_failed_write_keeps_earlier_rows(spark, scratch_dir, table):
    path = f"{scratch_dir}/t"
    spark.createDataFrame([("old",)], "a string").write.parquet(path)
    for target in (path, table):
        with pytest.raises(Exception, match="broken row"):
            T.publish(rows_that_fail_late(spark), target)
        assert [r.a for r in T.read_target(spark, target).collect()] == ["old"]


def test_both_targets_change_or_neither(spark, scratch_dir, table, monkeypatch):
    path, new = f"{scratch_dir}/t", spark.createDataFrame([("new", 1)], "a string, b int")
    spark.createDataFrame([("old",)], "a string").write.parquet(path)
    with pytest.raises(Exception, match="broken row"):
        T.publish_all({table: new, path: rows_that_fail_late(spark)})
    names = []

    def fails_last(spark, source, target, rename=T.rename):
        names.append(target)
        if len(names) == 4:
            raise OSError("store went away")
        rename(spark, source, target)

    monkeypatch.setattr(T, "rename", fails_last)
    with pytest.raises(OSError, match="went away"):
        T.publish_all({table: new, path: new})
    monkeypatch.undo()
    assert [r.a for t in (table, path) for r in T.read_target(spark, t).collect()] == ["old", "old"]
    T.publish_all({table: new, path: new})
    assert [r.a for t in (table, path) for r in T.read_target(spark, t).collect()] == ["new", "new"]
    assert spark.table(table).columns == ["a"]


def test_export_has_the_asked_number_of_files(spark, scratch_dir):
    export_csv(spark.range(4).selectExpr("CAST(id AS string) AS a"), f"{scratch_dir}/out", num_files=10)
    assert sum(name.startswith("part-") for name in os.listdir(f"{scratch_dir}/out")) == 10
    assert spark.read.csv(f"{scratch_dir}/out").count() == 4
