"""Removing passages that repeat anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchyard import storage
from pitchyard.llm.tasks import in_tasks
from pitchyard.llm.words import NOT_SPACE, Runs, Words, slices

#: Words in an anchor. Each passage of the sought length has one that its own words alone select.
ANCHOR_WORDS = 8
SPAN_SCHEMA = "doc_key long, first int, windows int, anchor long, span long"


class Spans:
    """The anchors of several texts, each with the windows that selected it.

    A window is a run of ``n_words`` words. It selects the run of ANCHOR_WORDS words in it that has the
    smallest hash, the last one at a tie. Consecutive windows that select one anchor form a span: from
    the first window's first word to the last window's last. Equal windows select equal anchors.
    """

    def __init__(self, texts: list[bytes], n_words: int):
        words = Words(texts, NOT_SPACE)
        self.before, self.runs, self.n_words = words.before, Runs(words.hash), n_words
        k = min(ANCHOR_WORDS, n_words)
        width = n_words - k + 1
        n = max(0, len(words.hash) - n_words + 1)
        places = np.arange(len(words.hash) - k + 1)
        anchors = self.runs(places, places + k)
        chosen = np.empty(n, np.int64)
        for i in range(0, n, 100_000):
            block = np.lib.stride_tricks.sliding_window_view(anchors[i : i + 100_000 + width - 1], width)[: n - i]
            chosen[i : i + len(block)] = np.arange(i, i + len(block)) + width - 1 - block[:, ::-1].argmin(axis=1)
        window = np.flatnonzero(words.text[:n] == words.text[n_words - 1 :])
        chosen = chosen[window]
        new = np.diff(chosen, prepend=-1) != 0
        new |= np.diff(window, prepend=-2) != 1
        heads = np.flatnonzero(new)
        self.first = window[heads]
        self.windows = np.diff(np.append(heads, len(window)))
        self.text = words.text[self.first]
        self.anchor = anchors[chosen[heads]]
        shift = (chosen[heads] - self.first).astype(np.uint64)
        self.span = self.runs(self.first, self.first + self.windows + n_words - 1) + shift

    def window_hashes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each window: its span's row, its place there, and its hash."""
        row = np.repeat(np.arange(len(self.first)), self.windows)
        place = np.arange(len(row)) - np.repeat(np.cumsum(self.windows) - self.windows, self.windows)
        start = self.first[row] + place
        return row, place, self.runs(start, start + self.n_words)


def spans(docs: DataFrame, n_words: int) -> DataFrame:
    """One row per span of ``docs`` (doc_key, text); ``first`` is the number of its first word."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[0].to_numpy()
            for row, texts in slices(batch[1]):
                s = Spans(texts, n_words)
                columns = [keys[row + s.text], (s.first - s.before[s.text]).astype(np.int32), s.windows.astype(np.int32), s.anchor.view(np.int64), s.span.view(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["doc_key", "first", "windows", "anchor", "span"])

    return in_tasks(docs, found, SPAN_SCHEMA)


def span_windows(docs: DataFrame, n_words: int) -> DataFrame:
    """One row per window of the spans named in ``docs`` (text, firsts: sorted first words): anchor, span, place and window hash."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = batch[1].to_pylist()
            for row, texts in slices(batch[0]):
                s = Spans(texts, n_words)
                counts = [len(f) for f in firsts[row : row + len(texts)]]
                asked = np.repeat(s.before[:-1], counts) + np.concatenate([np.empty(0, np.int64), *firsts[row : row + len(texts)]]).astype(np.int64)
                span, place, window = s.window_hashes()
                kept = np.isin(s.first, asked)[span]
                span, place, window = span[kept], place[kept], window[kept]
                columns = [s.anchor.view(np.int64)[span], s.span.view(np.int64)[span], place.astype(np.int32), window.view(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["anchor", "span", "place", "window"])

    return in_tasks(docs, found, "anchor long, span long, place int, window long")


def repeated_spans(found: DataFrame, docs: DataFrame, n_words: int) -> DataFrame:
    """Which windows of which spans occur more than once: (anchor, span, repeated), a bit for each window.

    A span that occurs twice has only repeated windows. Any other is extended from its anchor: its
    windows are compared with those of the other spans around equal anchors, each kind of span once.
    """
    spark = found.sparkSession
    at = F.struct("doc_key", "first").alias("at")
    kinds = found.groupBy("anchor", "span").agg(F.count("*").alias("n"), F.min(at).alias("at"))
    kinds = storage.store(kinds, storage.new_work_dir(spark, "spans"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    mixed = storage.store(kinds.join(several, "anchor"), storage.new_work_dir(spark, "mixed"))
    asked = mixed.groupBy("at.doc_key").agg(F.array_sort(F.collect_list("at.first")).alias("firsts"))
    windows = span_windows(docs.join(asked, "doc_key").select("text", "firsts"), n_words)
    windows = storage.store(windows, storage.new_work_dir(spark, "windows"))
    often = mixed.where("n > 1").select("anchor", "span", F.lit(1).alias("often"))
    counted = windows.join(often, ["anchor", "span"], "left").groupBy("anchor", "window").agg((F.count("*") + F.count("often")).alias("n"))
    repeated = storage.store(counted.where("n > 1").select("anchor", "window"), storage.new_work_dir(spark, "repeated"))
    bits = F.bit_or(F.expr("shiftleft(1L, place)")).alias("repeated")
    extended = windows.join(repeated, ["anchor", "window"]).groupBy("anchor", "span").agg(bits)
    whole = kinds.where("n > 1").select("anchor", "span", F.lit(-1).cast("long").alias("repeated"))
    return whole.union(extended.join(often, ["anchor", "span"], "left_anti"))


def spans_by_text(found: DataFrame, repeated: DataFrame) -> DataFrame:
    """The spans of each text (doc_key) that have repeated windows, each span once however many rows hold the text."""
    spans = found.join(repeated, ["anchor", "span"]).select("doc_key", "first", "windows", "repeated").distinct()
    return spans.groupBy("doc_key").agg(F.collect_list(F.struct("first", "windows", "repeated")).alias("spans"))


def remove_repeats(docs: DataFrame, n_words: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` without the passages of ``n_words`` or more words that also occur elsewhere.

    Words are separated by ASCII white space and compared unchanged. A word goes if it is inside a window of
    ``n_words`` consecutive words that starts at another place too, in any document or the same one;
    all copies go. Returns ``row`` (the input row as a struct), n_words, n_removed and ``kept`` (the
    remaining words joined by spaces). Null and empty texts have no words. Rows that repeat an id and
    text are copies of each other, so their long passages repeat.
    """
    if not ANCHOR_WORDS <= n_words <= ANCHOR_WORDS + 62:
        raise ValueError(f"n_words must be from {ANCHOR_WORDS} to {ANCHOR_WORDS + 62}")
    spark = docs.sparkSession
    key = F.xxhash64(id_col, text_col).alias("doc_key")
    texts = docs.select(key, F.col(text_col).cast("string").alias("text"))
    found = storage.store(spans(texts, n_words), storage.new_work_dir(spark, "anchors"))
    repeated = storage.store(repeated_spans(found, texts, n_words), storage.new_work_dir(spark, "repeated"))
    places = storage.store(spans_by_text(found, repeated), storage.new_work_dir(spark, "places"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key)
    joined = rows.join(places, "doc_key", "left").select("row", "spans")
    schema = StructType(joined.schema.fields[:1]).add("n_words", "long").add("n_removed", "long").add("kept", "string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[0].field(text_col).cast(pa.string())
            result = [kept_words(t.as_py(), s.as_py(), n_words) for t, s in zip(texts, batch[1], strict=True)]
            columns = [pa.array([r[i] for r in result], t) for i, t in enumerate([pa.int64(), pa.int64(), pa.string()])]
            yield pa.record_batch([batch[0], *columns], names=["row", "n_words", "n_removed", "kept"])

    return in_tasks(joined, cut, schema)


def kept_words(text: str | None, spans: list[dict] | None, n_words: int) -> tuple[int, int, str]:
    """A text's number of words, of those in repeated windows, and the others joined by spaces."""
    words = (text or "").encode().split()
    if not spans:
        return len(words), 0, b" ".join(words).decode()
    change = np.zeros(len(words) + 1, np.int32)
    for s in spans:
        for place in range(s["windows"]):
            if s["repeated"] >> place & 1:
                change[s["first"] + place] += 1
                change[s["first"] + place + n_words] -= 1
    gone = np.cumsum(change[:-1]) > 0
    return len(words), int(gone.sum()), b" ".join([words[i] for i in np.flatnonzero(~gone)]).decode()


def repeats_removed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` stand in repeated 35-word passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
