"""Reading back headerless CSV exports with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Mirrors the export options. An unquoted empty field is NULL; the NUL character stands in as the
# parser's NULL marker so that a quoted empty field stays an empty string. multiLine keeps quoted
# line breaks inside their value (each part file is then read by one task); FAILFAST makes a row
# with the wrong number of fields an error instead of padding or cutting it.
CSV_READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PART_GLOB = "part-*"


def read_export(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every row of every ``part-*`` file in ``folder``, bound by position to ``schema``.

    Marker files (``_SUCCESS``, checksums) and other files are skipped.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("pathGlobFilter", PART_GLOB).csv(folder)
