import random
import re

import pytest

from pitchyard.llm import license_scan
from pitchyard.llm.license_scan import NAMES, Notice, occurrences

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def places_by_word(text):
    """Where each name stands, comparing every word."""
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    spots = [(i, label) for name, label in NAMES.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
    return len(words), len(spots), min(spots, default=[None])[0], max(spots, default=[None])[0], ",".join(sorted({s[1] for s in spots}))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


TEXTS = [
    "Licensed under CC BY-NC 4.0. Released under the MIT License; cc by cc-by CC_BY",
    "mit license",
    "the GNU General   Public\nLicense, version 3, the gnu general public license",
    "accc by permit license apache licenses xmit license mit licensex",
    "Äpache license … mit license… mit license",
    "", None, "...", "cc", "by cc by",
    "x " * 50_000 + "mit license",
]


def test_exact_places_as_when_comparing_every_word(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(1, TEXTS[1], 1), (None, TEXTS[1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, matches int")
    got = license_scan.license_labels(license_scan.scan(docs, [*NAMES, *license_scan.OPENINGS])).collect()
    assert len(got) == len(rows)
    for r in got:
        text = TEXTS[1 if r.doc_id is None else r.doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == places_by_word(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert (r.score == 1 if r.n_base else r.score < 1) and 0 <= r.score


@pytest.mark.parametrize("notice", [*NAMES, *license_scan.OPENINGS])
def test_finds_notices_with_few_errors(notice):
    rng, wanted = random.Random(notice), Notice.of(notice)
    free = [i for i, c in enumerate(notice) if len(notice[: i + 1].split()[-1] + notice[i + 1 :].split(" ")[0]) > 4 and c != " "]
    for _ in range(60):
        changed = list(notice)
        for at in rng.sample(free, wanted.errors) if wanted.errors else []:
            changed[at] = rng.choice(["", "q", changed[at] + "q"])
        changed = "".join(changed)
        text = f" some words {changed} and more "
        found = occurrences(text, wanted)
        assert len(found) == 1, (changed, found)
        start, end, errors = found[0]
        assert errors == distance(text[start:end], notice) <= wanted.errors
        assert distance(changed, notice) >= errors


def test_short_words_must_be_intact():
    wanted = Notice.of("mit license")
    assert occurrences(" take it license or let license ", wanted) == []
    assert occurrences(" the mit licence ", wanted) == [(5, 16, 1)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.license_labels(license_scan.scan(docs, [*NAMES])).count() == 0
