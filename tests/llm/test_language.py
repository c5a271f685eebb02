import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchyard.llm import language


def test_shares_are_those_of_the_mixture():
    rng = np.random.default_rng(3)
    likelihood = np.where(np.arange(1000)[:, None] < [700, 0, 1000], 0.0, -9.0)
    likelihood[:, 2] = np.where(np.arange(1000) < 700, -9.0, 0.0)
    shares, _ = language.proportions(likelihood + rng.normal(0, 0.1, likelihood.shape))
    assert shares == pytest.approx([0.7, 0, 0.3], abs=0.02)
    assert set(language.mixture(likelihood)) == {0, 2}
    assert language.mixture(likelihood[:700]) == {0: 1.0}


def test_held_out_documents_get_their_language(spark, sf001):
    got = language.languages_job(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert got.count() == 1000 and right > 0.97


def test_odd_texts_and_mixed_languages(spark):
    labelled = [("en", "the quick brown fox jumps over the lazy dog and then the cat sleeps with them " * 3), ("de", "der schnelle braune fuchs springt über den faulen hund und schläft dann nicht " * 3), (None, "zzz")]
    model = language.learn(spark.createDataFrame(labelled, "lang string, text string"))
    assert model[0] == ["de", "en"]
    texts = [None, "", "12 %% ½", "THE dog", "über", "the cat and the dog sleeps with them " * 9 + "der hund schläft und der fuchs springt " * 9, "日本", "the " * 500_000]
    rows = spark.createDataFrame([(i, t, "fr", 1.0) for i, t in enumerate(texts)] + [(3, texts[3], None, None)], "doc_id long, text string, lang_pred string, score double")
    got = {r.row.doc_id: r for r in language.identify(rows, model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "de"] and got[7].lang_pred == "en"
    assert got[5].languages["de"] == pytest.approx(0.47, abs=0.05) and got[5].lang_pred == "en"
    assert got[6].lang_pred in ("de", "en") and all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from_or_to_judge(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    model = language.learn(empty.select("lang", "text"))
    assert language.identify(empty, model).count() == 0
    assert language.identify(spark.createDataFrame([(1, "words")], "doc_id long, text string"), model).first().lang_pred == "und"


def test_a_long_text_is_judged_in_parts_as_in_one(monkeypatch):
    text = " ".join(f"wört{i % 97} und {i}" for i in range(500)).encode()
    table = np.random.default_rng(1).normal(size=(3, language.BUCKETS)).astype(np.float32)
    whole, before = language.word_likelihoods([text], table)
    monkeypatch.setattr(language, "SLICE_BYTES", 100)
    parts = language.parts(text)
    assert b"".join(parts) == text and max(map(len, parts)) <= 100 and b"".join(language.parts(b"x" * 250)) == b"x" * 250
    got, edges = language.word_likelihoods([text], table)
    assert list(edges) == list(before) and np.allclose(got, whole, atol=1e-4)
