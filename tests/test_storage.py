import os
import subprocess
import sys

from pitchyard import storage


def test_only_own_work_folders_are_removed(spark):
    path = storage.new_work_dir(spark, "test")
    storage.store(spark.range(3), path)
    spark.range(3).write.parquet(f"{path}-other")
    local = path.removeprefix("file:")
    assert os.path.exists(local)
    storage.remove_work(spark)
    assert not os.path.exists(local) and os.path.exists(f"{local}-other")


def test_a_local_session_without_a_set_folder_gets_one(tmp_path):
    code = """
from pyspark.sql import SparkSession
from pitchyard import storage
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
print(storage.store(spark.range(3), storage.new_work_dir(spark, "test")).count(), storage.shared_dir(spark) == storage.shared_dir(spark))
"""
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    assert "3 True" in subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120, check=True).stdout
