"""Headerless CSV exports that round-trip every value exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchyard.files import create_empty, list_names

# Quote with '"' and escape it by doubling; keep surrounding spaces. NULL is written as an empty
# unquoted field, an empty string as "" (quoted), so a reader can tell them apart.
CSV_WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, folder: str, num_files: int | None = None) -> None:
    """Write ``df`` as headerless CSV parts into ``folder``, replacing its earlier contents.

    With ``num_files`` the rows are spread round-robin over exactly that many parts, some of them
    empty if there are fewer rows; without it every partition writes its own part in parallel.
    """
    out = df.repartition(num_files) if num_files else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(folder)
    if num_files:
        spark = df.sparkSession
        written = sum(name.startswith("part-") for name in list_names(spark, folder))
        for i in range(written, num_files):  # Spark writes no file for an empty partition
            create_empty(spark, f"{folder}/part-{i:05d}-empty.csv")
