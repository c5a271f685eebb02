import random
import re

import pytest

from pitchyard.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, n=10):
    """Words inside any window, and the items whose windows occur, by comparing every position."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for i in range(max(1, len(w) - n + 1) if w else 0):
            window = w[i : i + n]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add("" if item is None else str(item))
    return len(own), len(hit), sorted(found)


ITEMS = [
    (1, "one two three four five six seven eight nine ten eleven twelve"),
    (2, "Short; phrase!"),
    (3, "a a a a a a a a a a a"),
    (4, None),
    (5, "..."),
    (None, "ä Ö 1 x2"),
    (2, "one two three four five six seven eight nine ten"),
]
TEXTS = [
    "x One TWO three, four five six seven eight nine ten. y one two three four five six seven eight nine",
    "short phrase short-phrase short the phrase",
    "a " * 30,
    "one two three four five",
    "six seven eight nine ten eleven twelve",
    "ä Ö 1 x2 ä ö 1 x2",
    None,
    "",
    "!!!",
]


@pytest.mark.parametrize("at_once", [3, 100_000])
def test_same_as_comparing_every_position(spark, at_once):
    rows = [(i, t, 5, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 5, "x"), (None, TEXTS[1], 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items int, segment string").coalesce(1)
    benchmark = spark.createDataFrame(ITEMS, "item_id int, text string")
    got = decontamination.benchmark_matches(docs, benchmark, phrases_at_once=at_once).collect()
    key = lambda r: (-1 if r[0] is None else r[0], r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=key) == sorted(((r[0], *expected(r[1], ITEMS)) for r in rows), key=key)
    assert all(sum(h["last"] - h["first"] + 1 for h in r.hits) >= r.n_hit for r in got)


def nearly(text, phrase, slop):
    """Whether each word of a phrase stands at most ``slop`` words from its place, for any start."""
    own = words(text)
    return any(all(phrase[i] in own[max(0, start + i - slop) : max(0, start + i + slop + 1)] for i in range(len(phrase))) for start in range(-len(phrase), len(own) + 1))


@pytest.mark.parametrize("slop", [1, 2])
def test_near_matches_as_when_trying_every_start(spark, slop):
    rng = random.Random(slop)
    phrase = ["one", "two", "three", "four"]
    texts = ["one big two three four", "one two three four", "two one three four", "four three two one x x", "one two three", ""]
    texts += [" ".join(rng.choices([*phrase, "x", "y"], k=rng.randrange(3, 12))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, " ".join(phrase))], "item_id int, text string")
    got = {r.doc_id: (r.n_hit > 0, r.n_near) for r in decontamination.benchmark_matches(docs, benchmark, slop=slop).collect()}
    exact = [expected(t, [(1, " ".join(phrase))])[1] > 0 for t in texts]
    assert got == {i: (exact[i], int(nearly(t, phrase, slop) and not exact[i])) for i, t in enumerate(texts)}
    assert got[2] == (False, 1)


def test_empty_tables(spark):
    docs, benchmark = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id int, text string")
    some = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert decontamination.benchmark_matches(docs, benchmark).count() == 0
    assert decontamination.benchmark_matches(some, benchmark).first().n_hit == 0
