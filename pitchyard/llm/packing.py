"""Packing tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import bisect
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard import storage
from pitchyard.llm.tasks import in_tasks
from pitchyard.llm.tokens import TextEncoder, word_tokenizer

#: Pieces packed together in one task. Each group ends with at most a few sequences short of full.
GROUP_PIECES = 25_000
#: The search for fewer sequences ends after so many rounds without success.
IDLE_ROUNDS = 3
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of each document: its token ids, closed by ``end_id``, cut every ``length`` tokens.

    Only documents longer than ``length`` are cut. ``start`` counts the document's ids before the
    piece and ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers. Null and
    empty texts give one piece that holds ``end_id`` alone; repeated rows are separate documents.
    """
    closing = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                ids = encode(text.as_py()) + closing
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    piece = ids[at : at + 4 * length]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return in_tasks(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), cut, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A first packing: each piece, longest first, goes to the fullest bin that still holds it."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    some, n_bins = 0, 0  # bit s of some: a bin with s free tokens exists
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fits = some >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            b = open_bins[free].pop()
            if not open_bins[free]:
                some ^= 1 << free
        else:
            free, b, n_bins = capacity, n_bins, n_bins + 1
        bins[i] = b
        open_bins[free - size].append(b)
        some |= 1 << (free - size)
    return bins


class Underfull:
    """The pieces of bins that aren't full, looked up by length.

    ``roomiest[n]`` is the most free space of any bin that holds a piece of ``n`` tokens, and of any bin for
    0; -1 if there is none. Bins that were closed are left out.
    """

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int):
        self.capacity = capacity
        self.lengths, self.bins = lengths.tolist(), bins.copy()
        self.held: list[dict[int, list[int]]] = [{} for _ in range(int(bins.max(initial=-1)) + 1)]
        self.fill = [0] * len(self.held)
        for piece, b in enumerate(bins.tolist()):
            self.held[b].setdefault(self.lengths[piece], []).append(piece)
            self.fill[b] += self.lengths[piece]
        self.reopen()

    def reopen(self) -> None:
        self.roomiest = np.full(self.capacity + 1, -1)
        self.by_length: dict[int, list[tuple[int, int]]] = {}
        for b in sorted(range(len(self.fill)), key=self.fill.__getitem__):
            self.open(b)

    def open(self, b: int) -> None:
        """Lists a bin under 0 and each length it holds, in the order of fills, unless it is empty or full."""
        if 0 < self.fill[b] < self.capacity:
            for n in (0, *self.held[b]):
                bisect.insort(self.by_length.setdefault(n, []), (self.fill[b], b))
                self.roomiest[n] = self.capacity - self.by_length[n][0][0]

    def close(self, b: int) -> None:
        for n in (0, *self.held[b]):
            listed = self.by_length[n]
            del listed[bisect.bisect_left(listed, (self.fill[b], b))]
            self.roomiest[n] = self.capacity - listed[0][0] if listed else -1

    def move(self, length: int, source: int, target: int) -> None:
        piece = self.held[source][length].pop()
        if not self.held[source][length]:
            del self.held[source][length]
        self.held[target].setdefault(length, []).append(piece)
        self.bins[piece] = target
        self.fill[source] -= length
        self.fill[target] += length

    def exchange(self, giver: int) -> bool:
        """The exchange that takes most tokens out of a closed bin; False if there is none.

        One or two pieces leave for an open bin, and at most one shorter than them comes back.
        """
        own = self.held[giver]
        out = [(n,) for n in own] + list(itertools.combinations(own, 2)) + [(n, n) for n, pieces in own.items() if len(pieces) > 1]
        if not out:
            return False
        given = np.array([sum(o) for o in out])
        # The most tokens that can leave if a piece of up to so many comes back; -1 marks lengths that no bin has.
        reach = np.maximum.accumulate(np.where(self.roomiest >= 0, self.roomiest + np.arange(self.capacity + 1), -1))
        back = np.searchsorted(reach, given)
        gain = given - back
        best = int(gain.argmax())
        if gain[best] <= 0 or back[best] > self.capacity:
            return False
        returned = int(back[best])
        # The fullest bin that has room, so that more is left where there is more.
        listed = self.by_length[returned]
        target = listed[bisect.bisect_right(listed, (self.capacity - int(gain[best]), len(self.fill))) - 1][1]
        self.close(target)
        if returned:
            self.move(returned, target, giver)
        for n in out[best]:
            self.move(n, giver, target)
        self.open(target)
        return True


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search that empties bins by moving and swapping pieces between underfull ones.

    The emptiest bin gives to the others: a piece moves, or is exchanged for a shorter one, or two pieces
    are exchanged for one shorter than both together. Where it gets stuck the next emptiest gives, which
    makes room for the first again. Bins that have given take nothing until the next round, so each
    exchange fills a fuller bin and raises the sum of squared fills. The search ends when the bins
    are as few as the tokens allow, or after ``IDLE_ROUNDS`` in which the emptiest stayed.
    """
    found = Underfull(lengths, bins, capacity)
    fewest = -(-int(lengths.sum()) // capacity)
    idle = 0
    while sum(n > 0 for n in found.fill) > fewest and idle < IDLE_ROUNDS:
        found.reopen()
        emptiest = giver = found.by_length[0][0][1]
        found.close(giver)
        while found.fill[emptiest]:
            if found.exchange(emptiest) or found.exchange(giver):
                continue
            if found.roomiest[0] <= 0:
                break
            giver = found.by_length[0][0][1]
            found.close(giver)
        idle = idle + 1 if found.fill[emptiest] else 0
    return found.bins


def pack(pieces: DataFrame, length: int = 4096, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the sequence each goes to and its place there, gapless from 0.

    ``pieces`` should be a stored table. Its rows are dealt into groups of about ``group_pieces``
    whatever their keys, and each group is packed by best fit and then by local search.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["length"].to_numpy()
        bins = improve(sizes, best_fit(sizes, length), length)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.r_[True, np.diff(bins[order]) > 0]
        offset = np.empty_like(before)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        return rows.drop(columns="in_group").assign(sequence_id=(key[0] << 32) + bins, offset=offset)

    dealt = pieces.withColumn("in_group", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("in_group").applyInPandas(pack_group, PIECE_SCHEMA + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenises ``docs`` (doc_id, text) and packs all of it; one row per piece, see :func:`token_pieces`."""
    spark = docs.sparkSession
    pieces = storage.store(token_pieces(docs, tokenizer, length, end_id), storage.new_work_dir(spark, "pieces"))
    return pack(pieces, length)


def packed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), word_tokenizer())
