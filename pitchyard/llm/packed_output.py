"""Writing tokenised documents as packed rows of equal length, ready for training."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard import storage
from pitchyard.llm.tasks import in_tasks
from pitchyard.llm.tokens import TextEncoder, id_type, word_tokenizer

#: A task packs about so many tokens together and carries the emptiest of its rows, one in so many, over to the next lot.
LOT_TOKENS = 4_000_000
ROWS_PER_CARRIED = 16
ROW_SCHEMA = "sequence_id long, ids binary, positions binary, cumulative_lengths array<int>, segments array<struct<doc_id:long,start:long>>"
SEGMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64())]))
#: (doc_id, ids that the document has before this piece, ids as bytes)
Piece = tuple[int | None, int, bytes]


class Capacities:
    """A segment tree over free space: how many bins have each amount, and the least amount that suffices."""

    def __init__(self, largest: int):
        self.width = 1 << largest.bit_length()
        self.bins = [0] * (2 * self.width)

    def add(self, free: int, n: int) -> None:
        at = free + self.width
        while at:
            self.bins[at] += n
            at >>= 1

    def least(self, size: int) -> int | None:
        """The smallest free space of any bin that holds ``size``."""
        at = size + self.width
        while not self.bins[at]:
            while at & 1:  # a right child: nothing further right under this parent
                at >>= 1
            if not at:
                return None
            at += 1
            if at & (at - 1) == 0:  # past the last node of its level
                return None
        while at < self.width:
            at = 2 * at if self.bins[2 * at] else 2 * at + 1
        return at - self.width


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, largest first, goes where it leaves least space."""
    tree, bins = Capacities(capacity), []
    with_free: dict[int, list[list[int]]] = {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        free = tree.least(sizes[i])
        if free is None:
            free, chosen = capacity, []
            bins.append(chosen)
        else:
            chosen = with_free[free].pop()
            tree.add(free, -1)
        chosen.append(i)
        with_free.setdefault(free - sizes[i], []).append(chosen)
        tree.add(free - sizes[i], 1)
    return bins


def packed_rows(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """``docs`` (doc_id, text) as rows of ``length`` token ids.

    Every document is its ids and ``end_id``; one longer than ``length`` is split into pieces and loses
    nothing. ``ids`` is a row of the id matrix and ``positions`` counts its ids from 0 again at each segment,
    both little-endian, two bytes an id if the vocabulary allows, else four. ``cumulative_lengths``
    starts with 0 and has the end of each segment; ids after the last are ``pad_id``. ``segments`` says
    which document each came from and how many of its ids precede it. Null and empty texts are
    ``end_id`` alone and repeated rows are separate documents. Rows are packed within their task, without a
    shuffle, some million tokens at a time, and the emptiest rows again with the next ones.
    """
    kind = id_type(tokenizer)
    width = np.dtype(kind).itemsize
    end, pad = (np.array([i], kind).tobytes() for i in (end_id, pad_id))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encode = TextEncoder(tokenizer, kind).encode
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                ids = encode(text.as_py()) + end
                for at in range(0, len(ids), length * width):
                    yield doc_id, at // width, ids[at : at + length * width]

    def row(number: int, parts: list[Piece]) -> tuple:
        sizes = [len(ids) // width for _, _, ids in parts]
        used = sum(sizes)
        positions = np.concatenate([*(np.arange(n) for n in sizes), np.zeros(length - used, np.int64)]).astype(kind)
        segments = [{"doc_id": doc_id, "start": start} for doc_id, start, _ in parts]
        return number, b"".join(p[2] for p in parts) + pad * (length - used), positions.tobytes(), [0, *itertools.accumulate(sizes)], segments

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = itertools.count(TaskContext.get().partitionId() << 33)
        waiting, held, source = [], 0, pieces(batches)
        while True:
            for piece in source:
                waiting.append(piece)
                held += len(piece[2]) // width
                if held >= LOT_TOKENS:
                    break
            else:
                source = None
            lot = [[waiting[i] for i in b] for b in best_fit_decreasing([len(p[2]) // width for p in waiting], length)]
            lot.sort(key=lambda b: sum(len(p[2]) for p in b))
            carried = 0 if source is None else len(lot) // ROWS_PER_CARRIED
            full, waiting = lot[carried:], [p for b in lot[:carried] for p in b]
            held = sum(len(p[2]) for p in waiting) // width
            for first in range(0, len(full), 500):
                columns = zip(*[row(next(numbers), b) for b in full[first : first + 500]], strict=True)
                types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int32()), SEGMENTS]
                names = ["sequence_id", "ids", "positions", "cumulative_lengths", "segments"]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
            if source is None:
                return

    return in_tasks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), packed, ROW_SCHEMA)


def write_packed(docs: DataFrame, path: str, tokenizer: str, **options) -> DataFrame:
    """Writes :func:`packed_rows` to ``path`` as Parquet and returns the stored rows."""
    packed_rows(docs, tokenizer, **options).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def packed_output_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` written as packed rows of 4096 ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return write_packed(docs, storage.new_work_dir(spark, "packed"), word_tokenizer())
