"""Scoring text quality with a short list of learnt rules that run as Spark column expressions."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pitchyard import storage
from pitchyard.llm.tasks import in_tasks
from pitchyard.llm.words import byte_class

#: Rules are learnt from about so many labelled documents at most, chosen by a hash of their ids.
TRAINING_ROWS = 50_000
#: One condition of a rule: a statistic, whether it must be above the threshold (else at or below), the threshold.
Condition = tuple[str, bool, float]
Rule = frozenset[Condition]

CLASSES = {
    "upper": ~byte_class((0x41, 0x5A)),
    "lower": ~byte_class((0x61, 0x7A)),
    "digit": ~byte_class((0x30, 0x39)),
    "space": ~byte_class((0x09, 0x0D), (0x20, 0x20)),
    "stop": ~byte_class((0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F)),
    "symbol": ~byte_class((0x22, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7B, 0x7F)),
}
CLASS_TABLE = np.stack([*CLASSES.values()]).astype(np.float64)
STATISTICS = (
    *(f"{name}_share" for name in CLASSES),
    "n_bytes", "n_words", "word_length", "longest_word", "distinct_words", "short_words",
    "n_lines", "distinct_lines", "words_per_line", "capitalised_words", "commonest_word",
)


def text_statistics(text: str | None) -> list[float]:
    """The values of STATISTICS for a whole text; all 0 for a null or empty one."""
    raw = (text or "").encode()
    if not raw:
        return [0.0] * len(STATISTICS)
    shares = CLASS_TABLE @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    n, n_lines = max(1, len(words)), max(1, len(lines))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    return [
        *shares.tolist(),
        len(raw), len(words), lengths.sum() / n, lengths.max(initial=0), len(counts) / n, (lengths < 4).sum() / n,
        len(lines), len(set(lines)) / n_lines, len(words) / n_lines, sum(w[:1].isupper() for w in words) / n, max(counts.values(), default=0) / n,
    ]


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the STATISTICS of every row's text."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([text_statistics(t.as_py()) for t in batch[1]], np.float64).reshape(-1, len(STATISTICS))
            yield pa.record_batch([batch[0], *(pa.array(c) for c in table.T)], names=["doc_id", *STATISTICS])

    schema = ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)])
    return in_tasks(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), measured, schema)


def applies(rule: Rule) -> Column:
    """The rule as a condition on the columns of STATISTICS."""
    return functools.reduce(operator.and_, [F.col(s) > t if above else F.col(s) <= t for s, above, t in sorted(rule)])


def tree_rules(forest) -> list[Rule]:
    """Each path from a root of the forest to one of its nodes, as a conjunction of conditions."""
    rules: set[Rule] = set()

    def follow(node, path: dict[tuple[str, bool], float]) -> None:
        if path:
            rules.add(frozenset((s, above, t) for (s, above), t in path.items()))
        if node.subtreeDepth():
            split = node.split()
            name, t = STATISTICS[split.featureIndex()], split.threshold()
            follow(node.leftChild(), path | {(name, False): min(t, path.get((name, False), t))})
            follow(node.rightChild(), path | {(name, True): max(t, path.get((name, True), t))})

    for tree in forest.trees:
        follow(tree._call_java("rootNode"), {})
    return sorted(rules, key=sorted)


class RuleModel:
    """Weighted rules; a text's score is the logistic function of the weights of those that apply."""

    def __init__(self, intercept: float, weights: dict[Rule, float]):
        self.intercept, self.weights = intercept, weights

    def score(self) -> Column:
        """The score, from 0 to 1, as an expression over the columns of STATISTICS."""
        terms = [F.when(applies(rule), w).otherwise(0.0) for rule, w in self.weights.items()]
        return 1 / (1 + F.exp(-functools.reduce(operator.add, terms, F.lit(self.intercept))))


def learn(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Learns rules for ``label`` (0 or 1) from rows with the columns of STATISTICS.

    The paths of a random forest are the candidate rules. A logistic regression with a lasso penalty
    gives most of them no weight and they are dropped. Labels of one kind only give every text that
    label; without any labels the score is 0.5.
    """
    known = labelled.where("label IN (0, 1)").withColumn("label", F.col("label").cast("double"))
    n, mean = known.agg(F.count("*"), F.avg("label")).first()
    if not n or mean in (0, 1):
        return RuleModel(0.0 if not n else 40.0 * (2 * mean - 1), {})
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(known).select("label", "features", *STATISTICS)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, subsamplingRate=0.7, featureSubsetStrategy="onethird").fit(rows)
    rules = tree_rules(forest)
    if not rules:
        return RuleModel(float(np.log(mean / (1 - mean))), {})
    flags = known.select("label", *[applies(r).cast(DoubleType()).alias(f"rule{i}") for i, r in enumerate(rules)])
    flags = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="features").transform(flags).select("label", "features")
    flags = storage.store(flags, storage.new_work_dir(labelled.sparkSession, "rules"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(flags)
    weights = {r: float(w) for r, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w}
    return RuleModel(float(fitted.intercept), weights)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of documents that a model must not learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out, score and predicted of every row of ``docs`` (doc_id, text).

    ``labels`` has doc_id and label, 1 for good texts and 0 for bad ones; null labels and those of held-out
    documents are left out of learning. Null and empty texts are scored by their statistics, all 0.
    """
    spark = docs.sparkSession
    measured = storage.store(statistics(docs), storage.new_work_dir(spark, "statistics"))
    usable = labels.where(~held_out()).where("label IS NOT NULL").select("doc_id", "label")
    share = min(1.0, training_rows / max(1, usable.count()))
    usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    training = storage.store(measured.join(usable, "doc_id"), storage.new_work_dir(spark, "training"))
    score = learn(training).score()
    return measured.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of all ``documents`` as ``labels`` marks it."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_documents(docs.select("doc_id", "text"), labels.select("doc_id", F.col("quality").alias("label")))
