"""Finding benchmark passages in training documents with a positional inverted index."""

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
from pitchyard.llm.words import LETTERS_AND_DIGITS, Words, slices

#: Phrases searched for at once; they are sent to every task, about 100 bytes each.
PHRASES_AT_ONCE = 100_000
#: How far from its place a word may stand in a near match of the query.
NEAR_WORDS = 2
SEGMENT = pa.schema([("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("first_word", pa.binary()), ("terms", pa.binary()), ("ends", pa.binary()), ("postings", pa.binary())])
SEGMENT_SCHEMA = "segment long, doc_ids array<long>, first_word binary, terms binary, ends binary, postings binary"
MATCH_SCHEMA = "segment long, place int, doc_id long, n_words long, n_hit long, n_near long, hits array<struct<first:int,last:int>>, items array<string>"


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of every word of every document, in segments of some thousand documents.

    A segment numbers its words through. For each term (a hash of the lower-cased word; letters,
    digits and all that isn't ASCII form words) it has the sorted numbers of the words where the term
    stands. Documents never cross segments, so segments can be searched independently.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = itertools.count(TaskContext.get().partitionId() << 33)
        for batch in batches:
            for first, texts in slices(batch[1], lower=True):
                words = Words(texts, LETTERS_AND_DIGITS)
                order = np.argsort(words.hash, kind="stable")
                terms, starts = np.unique(words.hash[order], return_index=True)
                row = {
                    "segment": next(numbers),
                    "doc_ids": batch[0][first : first + len(texts)].to_pylist(),
                    "first_word": words.before.astype("<i4").tobytes(),
                    "terms": terms.tobytes(),
                    "ends": np.append(starts[1:], len(order)).astype("<i4").tobytes(),
                    "postings": order.astype("<i4").tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row], SEGMENT)

    return in_tasks(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), segments, SEGMENT_SCHEMA)


def phrases(benchmark: DataFrame, n_words: int) -> DataFrame:
    """(item, terms) of every run of ``n_words`` words of ``benchmark`` (item_id, text); all words of a shorter item.

    ``terms`` has the eight-byte hashes of the words in a row. Equal phrases of one item count once.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                hashes = Words([(text.as_py() or "").encode().lower()], LETTERS_AND_DIGITS).hash
                runs = {hashes[i : i + n_words].tobytes() for i in range(max(1, len(hashes) - n_words + 1))} - {b""}
                yield pa.record_batch([pa.array([item] * len(runs), pa.string()), pa.array(sorted(runs), pa.binary())], names=["item", "terms"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("string"))
    return in_tasks(items, cut, "item string, terms binary").distinct()


class Segment:
    """One segment of the index, ready to be searched."""

    def __init__(self, row: dict):
        self.doc_ids = row["doc_ids"]
        self.first_word = np.frombuffer(row["first_word"], "<i4")
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.ends = np.concatenate([[0], np.frombuffer(row["ends"], "<i4")])
        self.postings = np.frombuffer(row["postings"], "<i4")

    def find(self, terms: np.ndarray, slop: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(phrase number, first words, documents with near matches only) for each row of ``terms`` found in a document.

        The rarest term's postings, less its place in the phrase, are the possible starts. The other
        terms' lists, rarest first, keep those starts at which the term stands in its place.
        """
        if not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        counts = np.where(self.terms[at] == terms, self.ends[at + 1] - self.ends[at], 0)
        for i in np.flatnonzero(counts.all(axis=1)):
            order = np.argsort(counts[i], kind="stable")
            lists = [(int(place), self.postings[self.ends[at[i, place]] : self.ends[at[i, place] + 1]]) for place in order]
            starts = lists[0][1] - lists[0][0]
            starts = starts[(starts >= 0) & (self.document(starts) == self.document(starts + len(order) - 1))]
            for place, listed in lists[1:]:
                if not len(starts):
                    break
                here = np.minimum(np.searchsorted(listed, starts + place), len(listed) - 1)
                starts = starts[listed[here] == starts + place]
            near = np.setdiff1d(self.near_documents(lists, slop), self.document(starts)) if slop else starts[:0]
            if len(starts) or len(near):
                yield int(i), starts, near

    def near_documents(self, lists: list[tuple[int, np.ndarray]], slop: int) -> np.ndarray:
        """The documents that have each word of a phrase at most ``slop`` words from its place, for some start of the phrase.

        ``lists`` has each word's place and postings, rarest first. The start may lie outside the document.
        """
        place, listed = lists[0]
        documents = self.document(listed)
        starts = np.add.outer(listed - place, np.arange(-slop, slop + 1)).ravel()
        documents = np.repeat(documents, 2 * slop + 1)
        for place, listed in lists[1:]:
            if not len(starts):
                break
            first = np.maximum(starts + place - slop, self.first_word[documents])
            last = np.minimum(starts + place + slop, self.first_word[documents + 1] - 1)
            found = listed[np.minimum(np.searchsorted(listed, first), len(listed) - 1)]
            keep = (found >= first) & (found <= last)
            starts, documents = starts[keep], documents[keep]
        return np.unique(documents)

    def document(self, word: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_word, word, side="right") - 1


def search(index: DataFrame, wanted: pa.Table, slop: int = 0) -> DataFrame:
    """Every document of ``index`` (by segment and place there) with its words inside ``wanted`` phrases and the items they come from.

    ``n_hit`` counts words inside exact occurrences and ``hits`` lists those stretches (word numbers,
    last included). ``n_near`` counts the phrases that the document has only nearly: each word at most ``slop``
    words from its place.
    """
    names, terms = wanted["item"].to_pylist(), wanted["terms"].to_pylist()
    by_length = []
    for n in sorted({len(t) for t in terms}):
        rows = [i for i, t in enumerate(terms) if len(t) == n]
        by_length.append((np.array(rows), np.frombuffer(b"".join(terms[i] for i in rows), np.uint64).reshape(len(rows), -1)))
    sent = index.sparkSession.sparkContext.broadcast((names, by_length))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, by_length = sent.value
        for row in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            part = Segment(row)
            covered = np.zeros(int(part.first_word[-1]) + 1, np.int32)
            items: dict[int, set[str]] = {}
            n_near = np.zeros(len(part.doc_ids), np.int64)
            for numbers, terms in by_length:
                for i, starts, near in part.find(terms, slop):
                    n_near[near] += 1
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + terms.shape[1], -1)
                    for doc in np.unique(part.document(starts)).tolist():
                        items.setdefault(doc, set()).add(names[numbers[i]])
            inside = np.cumsum(covered[:-1]) > 0
            found = []
            for k, doc_id in enumerate(part.doc_ids):
                hit = inside[part.first_word[k] : part.first_word[k + 1]]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).reshape(-1, 2)
                stretches = [{"first": a, "last": b - 1} for a, b in edges.tolist()]
                found.append((row["segment"], k, doc_id, len(hit), int(hit.sum()), int(n_near[k]), stretches, sorted(items.get(k, ()))))
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 4] + [pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])), pa.list_(pa.string())]
            columns = ["segment", "place", "doc_id", "n_words", "n_hit", "n_near", "hits", "items"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=columns)

    return in_tasks(index, searched, MATCH_SCHEMA)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, n_words: int = 10, slop: int = 0, phrases_at_once: int = PHRASES_AT_ONCE
) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with what it has of ``benchmark`` (item_id, text).

    A phrase is a run of ``n_words`` words of an item, or a whole shorter item. Returns doc_id,
    n_words, n_hit (words inside exact occurrences), n_near (phrases that it has only with words up to ``slop``
    places off), hits (stretches of words) and items (ids as strings, sorted). Null and empty texts
    have no words and match nothing; a null item_id counts as an empty string; items that share an id
    count as one. Phrases are cut in Spark tasks and searched for in the stored index in blocks
    of about ``phrases_at_once``.
    """
    spark = docs.sparkSession
    index = storage.store(build_index(docs), storage.new_work_dir(spark, "index"))
    wanted = storage.store(phrases(benchmark, n_words), storage.new_work_dir(spark, "phrases"))
    blocks = max(1, -(-wanted.count() // phrases_at_once))
    block = F.pmod(F.xxhash64("item", "terms"), F.lit(blocks))
    found = [search(index, wanted.where(block == i).toArrow(), slop) for i in range(blocks)]
    if len(found) > 1:
        stored = [storage.store(f, storage.new_work_dir(spark, "matches")) for f in found]
        together = stored[0]
        for more in stored[1:]:
            together = together.union(more)
        hits = F.flatten(F.collect_list("hits"))
        hit_words = F.array_distinct(F.flatten(F.transform(hits, lambda h: F.sequence(h["first"], h["last"]))))
        columns = [F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.size(hit_words).cast("long").alias("n_hit")]
        columns += [F.sum("n_near").alias("n_near"), F.array_sort(hits).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")]
        found = [together.groupBy("segment", "place").agg(*columns)]
    return found[0].drop("segment", "place")


def benchmark_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` contain 10-word passages of ``benchmark``, and of which items."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = benchmark_matches(docs, benchmark, slop=NEAR_WORDS)
    items = F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")
    n_items = F.size("items").cast("long").alias("n_items")
    return found.select("doc_id", "n_words", "n_hit", n_items, items, (F.col("n_hit") > 0).alias("contaminated"), "n_near")
