import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents made up for the test, and a benchmark."""
    rng = random.Random(6)
    en, de = "the of and with that from this have which were".split(), "der die und mit nicht von auch über eine werden".split()

    def text(words, n):
        return " ".join(rng.choice(words) + rng.choice(["", "en", "in", "al", "or"]) + rng.choice("abcdefghij") for _ in range(n))

    item, shared = text(en, 14), text(de, 60)
    rows = [(i, text(en if i % 2 else de, 300), "en" if i % 2 else "de", "s", 1) for i in range(40)]
    rows += [(100, rows[1][1], "en", "s", 1), (1, rows[1][1], "en", "s", 1)]  # copies
    rows += [(i, f"{text(de, 200)} {shared} {text(de, 200)}", "de", None, None) for i in (101, 102)]
    rows += [(103, f"{text(en, 100)} {item} {text(en, 100)}", None, None, None), (104, "12 34 %%", "en", "s", 8), (105, None, "de", "s", 0), (106, "", None, "s", 0)]
    rows += [(None, text(en, 300), "en", "s", 1), (None, text(en, 300), "en", "s", 1)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, tables, scratch_dir):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = []
    for name, stage in pipeline.STAGES[:4]:
        stage(spark, docs, tables).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids.append(sorted(-1 if r.doc_id is None else r.doc_id for r in docs.collect()))
    clean = list(range(40))
    assert ids[0] == sorted([-1, -1, 1, *clean, 100, 101, 102, 103])
    assert ids[1] in (sorted([-1, -1, *clean, 101, 102, 103]), sorted([-1, -1, *(set(clean) - {1}), 100, 101, 102, 103]))
    assert ids[2] == ids[1] and ids[3] == [i for i in ids[1] if i != 103]
    lengths = {r.doc_id: len(r.text.split()) for r in docs.collect()}
    assert lengths[101] == lengths[102] == 400 and lengths[2] == 300


def test_whole_run_packs_what_is_left(spark, tables):
    got = pipeline.run(spark, tables)
    assert got.select("doc_id").distinct().count() == 43 and {"sequence_id", "offset", "length"} <= set(got.columns)


def test_other_columns_may_have_any_names(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    names = ["key", "other_key", "row", "row_key", "n_removed", "kept", "component_id", "fingerprint", "lang_pred", "score", "n_hit", "segment"]
    more = docs.selectExpr("*", *[f"doc_id AS {n}" for n in names])
    for _, stage in pipeline.STAGES[:4]:
        assert sorted(stage(spark, more, tables).select(docs.columns).collect(), key=str) == sorted(stage(spark, docs, tables).collect(), key=str)


def test_no_documents(spark, tables, scratch_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
