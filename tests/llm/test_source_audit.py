import random
import re
from collections import Counter

import numpy as np
import pytest

from pitchyard.llm import source_audit

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def expected(rows, min_documents):
    """Every pair of sources over every term, in whole numbers."""
    docs = [(r[2] or "", r[3] or "", TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r[1] or ""))) for r in rows]
    result = set()
    for lang in {d[0] for d in docs}:
        in_documents = Counter(t for g, _, terms in docs if g == lang for t in set(terms))
        kept = sorted(t for t, n in in_documents.items() if n >= min_documents)
        counts = {s: Counter() for g, s, _ in docs if g == lang}
        for g, s, terms in docs:
            if g == lang:
                counts[s].update(t for t in terms if in_documents[t] >= min_documents)

        def share(n, count):
            return 1 + 10**9 * (n + 2) // (count.total() + 2 * len(kept))

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        everywhere = sum(counts.values(), Counter())
        for s, own in counts.items():
            pairs = [(-sum(gap(share(own[t], own), share(other[t], other)) for t in kept), o.encode(), o) for o, other in counts.items() if o != s]
            terms = [(-gap(share(n, own), share(everywhere[t], everywhere)), t.encode(), t) for t, n in own.items() if share(n, own) > share(everywhere[t], everywhere)]
            result |= {(lang, s, "pair", item, -v, i) for i, (v, _, item) in enumerate(sorted(pairs), 1)}
            result |= {(lang, s, "term", item, -v, i) for i, (v, _, item) in enumerate(sorted(terms)[:10], 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [a + b for a in "bcdfghklmn" for b in ("a", "E", "ö", "oo", "İ", "\U0001f600", "z", "zz")]
    texts = [(lang, f"s{s}", " ".join(rng.choices(words[s : 20 + 3 * s], k=rng.choice([3, 40, 90])))) for lang in ("en", None, "de") for s in range(19) for _ in range(4)]
    texts += [("fr", "a", "only three words"), ("fr", "b", "none"), ("en", "nothing", "1 2 3"), ("en", None, None), (None, None, "ba-BA.ba2ba"), ("xx", "y", "")]
    rows = [(i, text, lang, source, "x", 1) for i, (lang, source, text) in enumerate(texts)]
    return rows + rows[:5]


@pytest.mark.parametrize("sizes", [{}, {"tile_terms": 7, "block_sources": 4}])
def test_same_as_comparing_all_pairs_over_all_terms(spark, rows, sizes):
    got = source_audit.divergence(spark.createDataFrame(rows, SCHEMA), min_documents=3, **sizes).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(rows, 3)


@pytest.mark.parametrize("shape", [(1, 1), (3, 50), (8, 64), (9, 7), (40, 500)])
def test_quadtrees_skip_nothing_that_counts(shape):
    rng = np.random.default_rng(sum(shape))
    counts = np.where(rng.random(shape) < 0.05, rng.integers(1, 1000, shape), 0)
    counts[:, shape[1] // 3 :] *= rng.random((shape[0], 1)) < 0.3
    totals = counts.sum(axis=1)[:, None] + 2 * shape[1]
    p, absent = source_audit.shares(counts, totals), source_audit.shares(np.zeros(shape[0], np.int64), totals[:, 0])
    got = source_audit.Quadtrees(counts).pair_sums(p, absent)
    assert (got == source_audit.gap(p[:, None], p[None, :]).sum(axis=2)).all()


def test_shares_are_exact():
    counts, totals = np.array([0, 7, 10**15 - 2, 123456789012345]), np.array([3, 10**15 + 1, 10**15, 8 * 10**15 + 7])
    assert source_audit.shares(counts, totals).tolist() == [1 + 10**9 * (n + 2) // t for n, t in zip(counts.tolist(), totals.tolist(), strict=True)]


def test_no_documents(spark):
    assert source_audit.divergence(spark.createDataFrame([], SCHEMA)).count() == 0
