"""Where jobs keep intermediate and staged tables.

Staging folders live under the session's ``spark.checkpoint.dir``, the folder a cluster shares
between its driver and executors. A machine-local temporary folder would vanish with an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from pitchyard.files import remove


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder, ``spark.checkpoint.dir``.

    Only a local-mode session (one machine) without the setting gets a fresh temporary folder,
    which is then recorded in the Spark context; a cluster session must name a shared folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitchyard-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


#: Folders that this process has handed out and not removed yet.
_made: list[str] = []


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared work folder (created by whoever writes to it)."""
    _made.append(f"{shared_dir(spark)}/pitchyard-{label}-{uuid.uuid4().hex}")
    return _made[-1]


def remove_work(spark: SparkSession) -> None:
    """Remove all work folders that this process made.

    Results are DataFrames that still read from them, so call this once the results are saved elsewhere.
    """
    while _made:
        remove(spark, _made.pop())


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet (replacing it) and return the stored rows.

    Reading back a written table cuts the lineage: later stages and retries start from the files.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
