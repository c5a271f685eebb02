"""Running Python over a table's Arrow batches, task by task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def give_back_memory() -> None:
    """Returns what Arrow and the C library hold of freed memory to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def in_tasks(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow(function, schema)``, with memory given back at the end of each task.

    Python workers outlive their tasks and keep the memory that those freed. Over a chain of jobs that
    would add up beyond what an executor may use.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        give_back_memory()

    return rows.mapInArrow(run, schema)
