"""Counting documents and their tokens in flat files of token ids that have no index."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchyard import storage
from pitchyard.llm.tasks import in_tasks

#: Bytes of a file that one read takes, a multiple of every id width.
BLOCK_BYTES = 8 << 20
BLOCK_SCHEMA = "file string, block long, n long, last_end long, ends array<long>"


def open_file(uri: str) -> pa.NativeFile:
    """Opens a file by the address that Spark lists it under."""
    uri = re.sub("^s3[an]://", "s3://", re.sub("^file:/+", "/", uri))
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def document_tokens(spark: SparkSession, path: str, separator: int, id_type: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document in the token files under ``path``: file, document (from 0), start and n_tokens.

    A file is ids of the numpy type ``id_type`` without any header; a document ends with ``separator``, which
    isn't counted, or with its file. Two separators in a row have an empty document between them; an empty file has
    none. Files are read in blocks, each in any task. A running maximum and sum over a file's blocks
    then give each block the end of the last document before it and the number of documents so far; only
    these totals of the blocks meet in one task, never the documents.
    A file whose size is no multiple of the id width raises an error that names it.
    """
    width = np.dtype(id_type).itemsize
    if block_bytes % width:
        raise ValueError("block_bytes must be a multiple of the id width")
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").where("length > 0")
    starts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block_bytes))
    blocks = files.select("file", "length", F.explode(starts).alias("block")).repartition("file", "block")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            if row["length"] % width:
                raise ValueError(f"{row['file']} has {row['length']} bytes, which isn't a multiple of {width}")
            with open_file(row["file"]) as file:
                file.seek(row["block"] * block_bytes)
                ids = np.frombuffer(file.read(min(block_bytes, row["length"] - row["block"] * block_bytes)), id_type)
            before = row["block"] * block_bytes // width
            ends = np.flatnonzero(ids == separator) + before
            if (before + len(ids)) * width == row["length"] and ids[-1] != separator:
                ends = np.append(ends, before + len(ids))
            found = {"file": row["file"], "block": row["block"], "n": len(ends), "last_end": int(ends[-1]) if len(ends) else None, "ends": ends}
            yield pa.RecordBatch.from_pylist([found], pa.schema([("file", pa.string()), *((c, pa.int64()) for c in ("block", "n", "last_end")), ("ends", pa.list_(pa.int64()))]))

    scanned = storage.store(in_tasks(blocks, scan, BLOCK_SCHEMA), storage.new_work_dir(spark, "blocks"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = scanned.select("file", "block", "n", "last_end").withColumns({
        "documents": F.coalesce(F.sum("n").over(earlier), F.lit(0)), "end_before": F.coalesce(F.max("last_end").over(earlier), F.lit(-1)),
    })
    joined = scanned.select("file", "block", "ends").join(totals.select("file", "block", "documents", "end_before"), ["file", "block"])
    from_ends = F.concat(F.array("end_before"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    rows = joined.where(F.size("ends") > 0).select("file", "documents", F.posexplode(F.arrays_zip(from_ends.alias("before"), F.col("ends").alias("end"))))
    start = F.col("col.before") + 1
    return rows.select("file", (F.col("documents") + F.col("pos")).alias("document"), start.alias("start"), (F.col("col.end") - start).alias("n_tokens"))
