"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept. All but the last return the columns of ``documents``.
Rows are told apart by their id and text together, so null and repeated ids do no harm; rows
equal in both are copies, of which the second stage keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard import storage
from pitchyard.llm import decontamination, language, packing, simhash, substrings
from pitchyard.llm.tokens import word_tokenizer

#: A document must have a language that at least this share of its words is in. Texts in two or three languages stay.
MAIN_LANGUAGE_SHARE = 0.3


def keyed(docs: DataFrame) -> DataFrame:
    """``row`` (each row as a struct, so that its columns may have any names) and what tells rows apart.

    Operators take ``key``. Rows are copies only if ``other_key`` is equal too, since among billions some keys are by chance.
    """
    key, other_key = F.xxhash64("doc_id", "text"), F.xxhash64("text", "doc_id", F.lit(1))
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key.alias("key"), other_key.alias("other_key"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a letter and those without a main language. Learns from the known values of ``lang``."""
    model = language.learn(docs.select("lang", "text"))
    judged = language.identify(docs, model)
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MAIN_LANGUAGE_SHARE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates (3-word shingles, at most 3 differing bits)."""
    rows = keyed(docs)
    found = simhash.near_duplicates(rows.select("key", "row.text"), shingle_words=3, max_bits=3, id_col="key")
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key", "other_key"]).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 35 or more words that occur elsewhere too, and drops documents of which nothing is left."""
    found = substrings.remove_repeats(docs).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    n_chars = F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    changed = {"text": text, "n_chars": n_chars}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    rows = keyed(docs)
    found = decontamination.benchmark_matches(rows.select(F.col("key").alias("doc_id"), "row.text"), benchmark)
    hit = storage.store(found.where("n_hit > 0").select(F.col("doc_id").alias("key")).distinct(), storage.new_work_dir(spark, "contaminated"))
    return rows.join(hit, "key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises what is left and packs it into sequences of at most 4096 tokens; one row per piece of a document."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.store(stage(spark, docs, tables_dir), storage.new_work_dir(spark, name))
    return docs
