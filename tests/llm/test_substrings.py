import random
import re
from collections import Counter

import pytest

from pitchyard.llm.substrings import remove_repeats, spans_by_text

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected(texts, n):
    """What is left of each text, by counting every window of n words."""
    words = [WORD.findall(t or "") for t in texts]
    counts = Counter(tuple(w[i : i + n]) for w in words for i in range(len(w) - n + 1))
    left = []
    for w in words:
        gone = {i + j for i in range(len(w) - n + 1) if counts[tuple(w[i : i + n])] > 1 for j in range(n)}
        left.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return left


def removed(spark, texts, n):
    docs = spark.createDataFrame([(i, t, "s", i) for i, t in enumerate(texts)], "doc_id long, text string, kept string, n_words int")
    got = remove_repeats(docs.repartition(3), n).select("row.doc_id", "n_words", "n_removed", "kept").collect()
    return [tuple(r)[1:] for r in sorted(got)]


@pytest.mark.parametrize(("n", "vocabulary"), [(8, 4), (12, 50), (35, 3000), (35, 2)])
def test_same_as_counting_every_window(spark, n, vocabulary):
    rng = random.Random(n + vocabulary)
    new = lambda k: [rng.choice("äbcdefg") + str(rng.randrange(vocabulary)) for _ in range(k)]
    passages = [new(k) for k in (n - 1, n, n + 1, 2 * n, 5 * n)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(5)):
            parts += new(rng.randrange(2 * n)) if rng.random() < 0.5 else rng.choice(passages)
        texts.append("\n".join(parts))
    near = new(10 * n)
    for i in range(12):  # copies with one word changed each
        copy = list(near)
        copy[rng.randrange(len(copy))] = f"changed{i}"
        texts.append("  ".join(copy))
    assert removed(spark, texts, n) == expected(texts, n)


def test_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(50))
    texts = [None, "", " \n", "same " * 200, long, long, "a\xa0b " + long[:150], "x" * 3_000_000 + " end"]
    assert removed(spark, texts, 35) == expected(texts, 35)


def test_repeated_rows_and_null_ids_are_copies(spark):
    long = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, long), (1, long), (2, "only once " * 3), (None, "short")], "doc_id long, text string")
    got = remove_repeats(docs).select("row.doc_id", "n_removed").collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 50), (1, 50), (2, 0)]


def test_spans_of_a_text_are_gathered_once_for_all_its_copies(spark):
    found = spark.createDataFrame([(1, 0, 16, 5, 6), (1, 16, 4, 7, 8)] * 50 + [(2, 3, 16, 5, 6)], "doc_key long, first int, windows int, anchor long, span long")
    repeated = spark.createDataFrame([(5, 6, -1), (7, 8, 3)], "anchor long, span long, repeated long")
    got = {r.doc_key: sorted(tuple(s) for s in r.spans) for r in spans_by_text(found, repeated).collect()}
    assert got == {1: [(0, 16, -1), (16, 4, 3)], 2: [(3, 16, -1)]}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
