"""Near-duplicate documents by 64-bit similarity fingerprints."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard import storage
from pitchyard.llm.components import connected_components
from pitchyard.llm.tasks import in_tasks

HASH_SEED = 42
#: Fingerprints compared with each other at once. A larger group is cut into parts that meet in pairs.
CELL_ROWS = 4096
#: Blocks of bits that two fingerprints must share to be compared.
SHARED_BLOCKS = 3
BITS = np.arange(64, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text, as a signed 64-bit integer.

    Words are separated by ASCII white space, with A-Z lower-cased. Every run of ``shingle_words``
    words is hashed with XXH64, repeats included; a shorter text is one run. A bit is set if it is
    set in over half of the hashes. A text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]]
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-n:] - 1
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), last.tolist(), strict=True)], "<u8")
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, -(-n // 50_000)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch[1]], pa.int64())
            yield pa.record_batch([batch[0], found], names=["doc_id", "fingerprint"])

    return in_tasks(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), hashed, "doc_id long, fingerprint long")


def near(values: np.ndarray, radius: int) -> np.ndarray:
    """Which of ``values`` (uint64) are within ``radius`` bits of each other, as a matrix of bits.

    The values stand in vertical bit planes, 64 of them to a machine word. Comparing one value with a
    word adds each plane's differences to 64 distances at once in carry-save counters. A word is
    abandoned as soon as all its distances exceed the radius.
    """
    n, words = len(values), -(-len(values) // 64)
    bits = (values[None, :] >> BITS[:, None]) & np.uint64(1)
    padded = np.zeros((64, words * 64), np.uint64)
    padded[:, :n] = bits
    planes = np.bitwise_or.reduce(padded.reshape(64, words, 64) << BITS, axis=2)
    own = np.uint64(0) - bits  # all ones where the value's bit is set
    found = np.zeros((n, words), np.uint64)
    for first in range(0, n, 1024):
        rows = np.arange(first, min(n, first + 1024))
        row, word = np.repeat(rows, words), np.tile(np.arange(words), len(rows))
        counters = [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length())]
        beyond = np.zeros(len(row), np.uint64)
        for plane in range(64):
            carry = planes[plane][word] ^ own[plane][row]
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            beyond |= carry
            if plane % 8 == 7:
                alive = np.flatnonzero(~beyond)
                row, word, beyond = row[alive], word[alive], beyond[alive]
                counters = [c[alive] for c in counters]
        above, equal = np.zeros_like(beyond), ~np.zeros_like(beyond)
        for k in reversed(range(len(counters))):  # distances between the radius and the counters' end
            if radius >> k & 1:
                equal &= counters[k]
            else:
                above |= equal & counters[k]
                equal &= ~counters[k]
        found[row, word] = ~(beyond | above)
    if n % 64:
        found[:, -1] &= np.uint64((1 << n % 64) - 1)
    return found


def groups(linked: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of each group of two or more rows that a symmetric matrix of bits links."""
    done = np.zeros(len(linked), bool)

    def rows_of(bits: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))

    for row in np.flatnonzero(np.bitwise_count(linked).sum(1) > 1):
        if done[row]:
            continue
        new = np.array([row])
        reached = np.zeros(linked.shape[1], np.uint64)
        while len(new):
            done[new] = True
            reached |= np.bitwise_or.reduce(linked[new], axis=0)
            members = rows_of(reached)
            new = members[~done[members]]
        yield members


def fingerprint_links(distinct: DataFrame, max_bits: int = 3, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    The bits are cut into ``max_bits + 3`` blocks. Two such fingerprints agree in at least three of them, so only
    fingerprints that share the values of some three blocks are compared. With 32 of 64 bits equal, few unlike ones
    are, also among billions. Values shared by more than ``cell_rows`` fingerprints are cut
    into parts, and each pair of parts is compared in its own cell. A cell gives each connected
    group's links to its smallest member, not all its pairs.
    """
    blocks = max_bits + SHARED_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in itertools.pairwise(edges)]
    shared_bits = [sum(chosen) for chosen in itertools.combinations(masks, SHARED_BLOCKS)]
    keys = [
        F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("value"))
        for i, mask in enumerate(shared_bits)
    ]
    banded = distinct.select("fingerprint", F.inline(F.array(*keys)))
    shared = banded.groupBy("band", "value").count().where("count > 1")
    parts = shared.select("band", "value", F.ceil(F.col("count") / cell_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), F.col("parts") - 1), F.array("own")))
    dealt = banded.join(parts, ["band", "value"]).withColumn("own", own).withColumn("other", F.explode(others))
    cell = F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other"))
    cells = dealt.select(cell.alias("cell"), "fingerprint").repartition("cell").sortWithinPartitions("cell")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in _and_end(batches):
            if batch is not None:
                held = np.concatenate([held, [batch[0].to_numpy(), batch[1].to_numpy()]], axis=1)
            while held.shape[1] and (batch is None or held.shape[1] >= cell_rows):
                starts = np.flatnonzero(np.diff(held[0], prepend=held[0][0] - 1))
                if batch is None:
                    starts = np.append(starts, held.shape[1])
                full = starts[(starts > 0) & (starts <= cell_rows)]
                cut = full[-1] if len(full) else next((s for s in starts if s > 0), 0)
                if not cut:
                    break
                values = np.unique(held[1][:cut].view(np.uint64))
                held = held[:, cut:]
                pairs = [(int(v), int(values[m[0]])) for m in groups(near(values, max_bits)) for v in values[m[1:]]]
                if pairs:
                    ends = np.array(pairs, np.uint64).view(np.int64)
                    yield pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return in_tasks(cells, compare, "a long, b long")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's doc_id, fingerprint (16 hex digits) and component_id.

    Fingerprints that differ in at most ``max_bits`` bits are linked. ``component_id`` is the smallest
    doc_id among all documents that links reach from a document, itself included. Copies share a fingerprint
    and are compared once. Null and empty texts have the fingerprint 0, linked like any other. Repeated
    rows each get a row; a null doc_id never names a component unless all ids in it are null.
    """
    spark = docs.sparkSession
    prints = storage.store(fingerprints(docs, shingle_words, id_col, text_col), storage.new_work_dir(spark, "fingerprints"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = storage.store(distinct, storage.new_work_dir(spark, "fingerprints"))
    linked = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    members = storage.store(linked.join(distinct, "fingerprint"), storage.new_work_dir(spark, "members"))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("smallest"))
    reached = members.join(smallest, "root").select("fingerprint", "smallest")
    classes = distinct.join(reached, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first_id").alias("component_id"))
    classes = storage.store(classes, storage.new_work_dir(spark, "classes"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return prints.join(classes, "fingerprint").select("doc_id", digits, "component_id")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
