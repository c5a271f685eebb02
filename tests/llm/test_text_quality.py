import random

import pandas as pd
import pytest

from pitchyard.llm import quality


def test_statistics_of_a_text():
    got = dict(zip(quality.STATISTICS, quality.text_statistics("Ab cd\nAb 12$.\n\n"), strict=True))
    assert got["n_words"] == 4 and got["longest_word"] == 4 and got["distinct_words"] == 0.75
    assert got["n_lines"] == 2 and got["upper_share"] == pytest.approx(2 / 15) and got["symbol_share"] == pytest.approx(1 / 15)
    assert set(quality.text_statistics(None)) == set(quality.text_statistics("")) == {0.0}


def test_held_out_documents_are_scored_right(spark, sf001):
    labels = pd.read_parquet(f"{sf001}/labels.parquet")
    got = quality.quality_scores_job(spark, sf001).toPandas()
    held = got[got.held_out].merge(labels, on="doc_id")
    assert len(got) == 1000 and got.score.between(0, 1).all()
    assert (held.predicted == held.quality).mean() > 0.9
    assert held[held.quality == 1].score.min() > held[held.quality == 0].score.median()


def test_rules_in_spark_equal_rules_in_python(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["Word", "$$$", "of", "12"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    measured = quality.statistics(docs).toPandas()
    labelled = spark.createDataFrame(measured.assign(label=(measured.symbol_share > 0.3).astype(int)))
    model = quality.learn(labelled, trees=3)
    assert 0 < len(model.weights) < 3 * 14
    for row in labelled.select("*", model.score().alias("score")).collect():
        total = model.intercept + sum(w for rule, w in model.weights.items() if all((row[s] > t) == above for s, above, t in rule))
        assert row.score == pytest.approx(1 / (1 + 2.718281828459045**-total))


def test_odd_labels_and_texts(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, None, 1), (2, "", 1), (None, "a b", 1), (4, "x" * 2_000_000, 1)], "doc_id long, text string, score int")
    schema = "doc_id long, label int, text string"
    for labels, score in [([], 0.5), ([(1, None, "")], 0.5), ([(1, 1, ""), (2, 1, ""), (None, 0, "")], 1.0)]:
        got = quality.score_documents(docs, spark.createDataFrame(labels, schema)).collect()
        assert [r.score for r in got] == pytest.approx([score] * 5) and all(r.predicted == 1 for r in got)
    assert quality.score_documents(docs.limit(0), spark.createDataFrame([], schema)).count() == 0
