"""How a set of text filters interact: what each one removes at every place in every order."""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
AUDIT_SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in (*COUNTS, "shapley"))
#: The filter that compares texts with each other; the others judge one text.
COPIES = "E"


def text_failures(text: str = "text") -> dict[str, Column]:
    """When a text fails each filter: too short, repetitive, too many capitals, holds symbols of markup.

    Words are what stands between ASCII white space.
    """
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals.cast("long") > 2 * F.length(text),
        "D": F.col(text).rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, good, toxic, n): how many documents of each source fail exactly the filters of the bit set ``failed``.

    Filter E fails a text that a document with a smaller id has too, whatever its source. Null texts are
    empty, null sources are the empty string. A null id is neither smaller nor larger than others, so
    it never takes part in E. ``labels`` (doc_id, quality, toxic) may lack documents, which
    count as neither good nor toxic; of repeated labels any 1 counts. Repeated rows are separate documents.

    Copies of a text are added up before they meet, so a text with very many copies is no more work than another.
    """
    own = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_failures().values())]
    judged = own.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), functools.reduce(Column.__add__, bits).alias("failed"))
    marks = [F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))]
    marked = judged.join(labels.groupBy("doc_id").agg(*marks), "doc_id", "left").fillna(False, ["good", "toxic"])

    same = ["digest", "part", "failed", "good", "toxic"]
    by_id = marked.groupBy("doc_id", *same).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")
    by_text = by_id.groupBy(same).agg(first, F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("without_id"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("without_id") + F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    parted = by_text.withColumn("originals", originals)
    copy_bit = 1 << len(bits)
    both = F.array(
        F.struct("failed", F.col("originals").alias("n")),
        F.struct((F.col("failed") + copy_bit).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
    )
    return parted.select("part", "good", "toxic", F.inline(both)).where("n > 0").groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


@functools.cache
def outcomes(filters: str, failed: int, good: bool, toxic: bool) -> int:
    """What happens to one document at every step of every order, packed into one integer.

    Each of ``COUNTS`` at each step has a field of 64 bits that holds 0 or 1. Adding such integers adds all
    fields at once, and none runs over into the next for less than 2^64 documents.
    """
    steps = []
    for order in itertools.permutations(range(len(filters))):
        alive = True
        for i in order:
            fails = bool(failed >> i & 1)
            removed = alive and fails
            steps.append((alive and not fails, removed, fails and not alive, failed == 1 << i, removed and good, removed and toxic))
            alive = alive and not fails
    return int.from_bytes(np.array(steps, "<u8").tobytes(), "little")


def interactions(counts: DataFrame, filters: str) -> DataFrame:
    """The effect of ``filters`` (a letter each) per part, order and step, from :func:`failure_counts`.

    ``kept`` documents are left after the step and ``removed`` go at it; ``redundant`` ones fail its filter but
    went earlier; ``unique_fails`` fail this filter only. ``good_lost`` and ``toxic_lost`` are removed here
    and labelled so. ``shapley`` is what the filter removes in all orders together. A part
    has at most ``4 * 2**len(filters)`` rows of counts, whatever its size, which one task adds up.
    """
    orders = ["".join(o) for o in itertools.permutations(filters)]

    def unpacked(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(int(r.n) * outcomes(filters, int(r.failed), bool(r.good), bool(r.toxic)) for r in rows.itertuples())
        fields = np.frombuffer(total.to_bytes(8 * len(COUNTS) * len(filters) * len(orders), "little"), "<u8").astype(np.int64)
        found = pd.DataFrame(fields.reshape(-1, len(COUNTS)), columns=list(COUNTS))
        found["part"] = rows["part"].iloc[0]
        found["filter_order"] = np.repeat(orders, len(filters))
        found["step"] = np.tile(np.arange(1, len(filters) + 1), len(orders))
        found["shapley"] = found.groupby(np.array(list("".join(orders))))["removed"].transform("sum")
        return found

    return counts.groupBy("part").applyInPandas(unpacked, AUDIT_SCHEMA)


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 120 orders of the five filters over all ``documents``, for each source."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return interactions(failure_counts(docs, labels), "".join(text_failures()) + COPIES)
