"""Which languages a text is written in, and in what proportions."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructType

from pitchyard.llm.tasks import in_tasks
from pitchyard.llm.words import FACTOR, byte_class, slices

#: Three-byte runs are counted in so many buckets. A model takes 64 KB a language.
BUCKETS = 1 << 14
UNKNOWN = "und"
#: Texts are worked on in slices of about so many bytes, at about 50 bytes of memory each, and longer texts in parts.
SLICE_BYTES = 500_000
SPACE = 0x20
#: A-Z and a-z stay, as all that isn't ASCII; other bytes become spaces.
LETTERS = byte_class((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
BYTE_TO_LETTER = np.where(LETTERS, np.arange(256), SPACE).astype(np.uint8)
WORD = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in WORD.finditer(text))


def parts(text: bytes) -> list[bytes]:
    """A text cut at spaces into parts of at most ``SLICE_BYTES``; where there is no space it is cut anyway."""
    found, start = [], 0
    while len(text) - start > SLICE_BYTES:
        end = text.rfind(b" ", start + 1, start + SLICE_BYTES)
        end = start + SLICE_BYTES if end < 0 else end
        found.append(text[start:end])
        start = end
    return [*found, text[start:]]


def lower_slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-cased texts in slices, read one by one; see :func:`slices`."""
    return slices(((t.as_py() or "").lower() for t in texts), max_bytes=SLICE_BYTES)


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all texts in a row: the bucket of the three bytes around each letter, each word's first, and each text's first word."""
    raw = BYTE_TO_LETTER[np.frombuffer(b" " + b" ".join(texts) + b"  ", np.uint8)]
    wide = raw.astype(np.uint64)
    around = (wide[:-2] << np.uint64(16)) | (wide[1:-1] << np.uint64(8)) | wide[2:]
    buckets = ((around * FACTOR) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
    inside = raw[1:-1] != SPACE
    heads = np.flatnonzero(inside & (raw[:-2] == SPACE))
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return buckets[inside], np.cumsum(inside)[heads] - 1, np.searchsorted(heads, starts)


def gram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all of ``labelled`` (lang, text), summed in each task first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch[0].to_pylist()
            for first, texts in lower_slices(batch[1]):
                if len(texts) == 1:
                    own = counts.setdefault(langs[first], np.zeros(BUCKETS, np.int64))
                    for part in parts(texts[0]):
                        own += np.bincount(grams([part])[0], minlength=BUCKETS)
                    continue
                buckets, words, before = grams(texts)
                edges = np.append(words, len(buckets))[before]
                for k in range(len(texts)):
                    own = counts.setdefault(langs[first + k], np.zeros(BUCKETS, np.int64))
                    own += np.bincount(buckets[edges[k] : edges[k + 1]], minlength=BUCKETS)
        for lang, n in counts.items():
            some = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(n[some])], names=["lang", "bucket", "n"])

    rows = in_tasks(labelled, counted, "lang string, bucket long, n long")
    return rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (lang, text) and the log-likelihood of each bucket in each."""
    counts = gram_counts(labelled.where("lang IS NOT NULL")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), BUCKETS), 0.5)
    np.add.at(table, (np.searchsorted(langs, counts["lang"]), counts["bucket"]), counts["n"])
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def proportions(likelihood: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Expectation-maximisation: each language's share of the words, and the log-likelihood.

    ``likelihood`` has a row for each word and a column for each language, as logarithms.
    """
    top = likelihood.max(axis=1, keepdims=True)
    relative = np.exp(likelihood - top)
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(rounds):
        weighted = relative * share
        new = (weighted / weighted.sum(axis=1, keepdims=True)).mean(axis=0)
        settled = np.abs(new - share).max() < 1e-3
        share = new
        if settled:
            break
    return share, float(np.log(relative @ share + 1e-300).sum() + top.sum())


def mixture(likelihood: np.ndarray) -> dict[int, float]:
    """The languages of a text and their shares: the set with the best likelihood less a penalty for its size.

    Sets grow by the language with the next largest share and the search stops when growth doesn't
    pay; each further language costs half the logarithm of the number of words, and three more.
    """
    order = np.argsort(-proportions(likelihood)[0], kind="stable")
    best, found = -np.inf, {}
    for size in range(1, len(order) + 1):
        share, fit = proportions(likelihood[:, order[:size]]) if size > 1 else (np.ones(1), float(likelihood[:, order[0]].sum()))
        fit -= (size - 1) * (np.log(len(likelihood)) / 2 + 3)
        if fit <= best:
            break
        best, found = fit, dict(zip(order[:size].tolist(), share.tolist(), strict=True))
    return found


def word_likelihoods(texts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-likelihood of each word of all texts in each language, and the number of words before each text and the end."""
    if len(texts) == 1 and len(texts[0]) > SLICE_BYTES:
        found = np.concatenate([word_likelihoods([part], table)[0] for part in parts(texts[0])])
        return found, np.array([0, len(found)])
    buckets, words, before = grams(texts)
    if not len(words):
        return np.empty((0, len(table)), np.float32), before
    return np.stack([np.add.reduceat(row[buckets], words) for row in table], axis=1), before


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text") -> DataFrame:
    """``row`` (each input row as a struct), lang_pred (its main language), score (that one's share) and languages (all shares).

    A null text, a text without any letter, and every text under a model without languages is
    ``und`` with score 0. Words are judged as wholes, so a text may mix languages.
    """
    langs, table = model
    given = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    schema = StructType([*given.schema.fields]).add("lang_pred", "string").add("score", "double").add("languages", MapType(StringType(), DoubleType()))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result: list[dict[int, float]] = []
            for _, texts in lower_slices(batch[0].field(text_col).cast(pa.string())):
                if not langs:
                    result += [{} for _ in texts]
                    continue
                by_word, before = word_likelihoods(texts, table)
                for text, a, b in zip(texts, before, before[1:], strict=False):
                    result.append(mixture(by_word[a:b]) if b > a and has_letter(text.decode()) else {})
            shares = [{langs[i]: s for i, s in r.items()} for r in result]
            main = [max(s, key=s.get) if s else UNKNOWN for s in shares]
            columns = [pa.array(main, pa.string()), pa.array([s.get(m, 0.0) for s, m in zip(shares, main, strict=True)], pa.float64())]
            columns.append(pa.array([list(s.items()) for s in shares], pa.map_(pa.string(), pa.float64())))
            yield pa.record_batch([batch[0], *columns], names=["row", "lang_pred", "score", "languages"])

    return in_tasks(given, judged, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents that a model must not learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of all ``documents``, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = learn(docs.where(~held_out()).select("lang", "text"))
    return identify(docs.select("doc_id", "text"), model).select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score", "languages")
