import itertools
import re
from collections import Counter

from pitchyard.llm import filter_audit

DOCS = "doc_id long, text string, source string, part int, failed string"
LABELS = "doc_id long, quality int, toxic int, n int"


def fails(text, is_copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(
        name
        for name, failed in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": is_copy,
        }.items()
        if failed
    )


def expected(docs, labels):
    """Every document through every order, one at a time."""
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    found, shapley = Counter(), Counter()
    for doc_id, text, source, *_ in docs:
        copy = doc_id is not None and any((t or "") == (text or "") and i is not None and i < doc_id for i, t, *_ in docs)
        failed, part = fails(text or "", copy), source or ""
        for order in itertools.permutations("ABCDE"):
            alive = True
            for step, f in enumerate(order, 1):
                removed = alive and f in failed
                shapley[part, f] += removed
                alive = alive and not removed
                row = (alive, removed, f in failed and not alive and not removed, failed == f, removed and doc_id in good, removed and doc_id in toxic)
                for name, n in zip(filter_audit.COUNTS, row, strict=True):
                    found[part, "".join(order), step, name] += n
    parts = {d[2] or "" for d in docs}
    keys = [(p, "".join(o), s) for p in parts for o in itertools.permutations("ABCDE") for s in range(1, 6)]
    return {k: (*(found[*k, c] for c in filter_audit.COUNTS), shapley[k[0], k[1][k[2] - 1]]) for k in keys}


def test_same_as_applying_every_order_to_every_document(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, "few words", long + " #", "A B C " * 100, "same " * 300, "same " * 300 + "&", "", None, long.upper(), "a b c " * 150, "\U0001f600 " * 220]
    docs = [(i, t, "abc"[i % 3], 1, "x") for i, t in enumerate(texts)]
    docs += [(20 + i, t, ["a", None, ""][i % 3], 1, "x") for i, t in enumerate(texts)]  # copies in other sources
    docs += [docs[0], docs[0], (None, long, "a", 1, "x"), (None, long, "a", 1, "x"), (0, long, "b", 1, "x")]
    labels = [(0, 1, 0, 9), (1, 0, 1, 9), (2, 1, 1, 9), (20, 1, None, 9), (20, 0, 0, 9), (25, None, 1, 9), (None, 1, 1, 9), (99, 1, 1, 9)]
    counts = filter_audit.failure_counts(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in filter_audit.interactions(counts, "ABCDE").collect()}
    assert got == expected(docs, labels)


def test_fields_hold_very_large_counts(spark):
    rows = [("a", 1, True, False, 2**50), ("a", 3, False, True, 2**50), ("a", 0, False, False, 2**50)]
    counts = spark.createDataFrame(rows, "part string, failed int, good boolean, toxic boolean, n long")
    got = {(r.filter_order, r.step): r for r in filter_audit.interactions(counts, "AB").collect()}
    first, second = got["BA", 1], got["BA", 2]
    assert (first.kept, first.removed, first.toxic_lost, first.shapley) == (2**51, 2**50, 2**50, 2**50)
    assert (second.kept, second.removed, second.redundant, second.good_lost, second.unique_fails) == (2**50, 2**50, 2**50, 2**50, 2**50)


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert filter_audit.interactions(filter_audit.failure_counts(docs, labels), "ABCDE").count() == 0
    one = filter_audit.failure_counts(spark.createDataFrame([(1, None, None, 1, "x")], DOCS), labels).collect()
    assert [(r.part, r.failed, r.n) for r in one] == [("", 1, 1)]
