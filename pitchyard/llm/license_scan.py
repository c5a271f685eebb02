"""Finding licence notices in texts, also those that were retyped with a few errors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard.llm.tasks import in_tasks

#: Letters, digits and all that isn't ASCII form words; what lies between them is one space.
BETWEEN_WORDS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: A notice may have one error for so many characters.
CHARACTERS_PER_ERROR = 10
#: Notices that name a licence, and its label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Other names and the opening words of licence texts.
OPENINGS = {
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this program is free software you can redistribute it and or modify it": "gpl",
}
MATCH = pa.struct([("notice", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32()), ("text", pa.string())])
SCAN_SCHEMA = "doc_id long, n_words long, matches array<struct<notice:string,first_word:long,last_word:long,errors:int,text:string>>"


class Notice(NamedTuple):
    """A notice in lower-case words, and what it takes to find it with up to ``errors`` errors."""

    text: str
    errors: int
    seeds: list[tuple[int, str]]
    pattern: regex.Pattern

    @classmethod
    def of(cls, text: str) -> Notice:
        """Cuts the notice into one seed more than it may have errors, so that one of them is always intact."""
        errors = len(text) // CHARACTERS_PER_ERROR
        cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
        seeds = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        return cls(text, errors, seeds, regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(text, literal_spaces=True)}){{e<={errors}}}(?![^ ])"))


def places(text: str, part: str) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def occurrences(text: str, notice: Notice) -> list[tuple[int, int, int]]:
    """(start, end, errors) of every place of a notice in ``text``, words with one space between and around them.

    Seeds tell where the notice may stand. Where it stands there as it is, nothing more is done. Around the other seeds
    the notice is looked for with errors. A short word such as "mit" must be intact, as with one letter changed it is another.
    """
    n = len(notice.text)
    starts = {at - offset for offset, seed in notice.seeds for at in places(text, seed)}
    exact = sorted(s for s in starts if s > 0 and text.startswith(notice.text, s) and text[s - 1] == " " == text[s + n])
    found = [(s, s + n, 0) for s in exact]
    if not notice.errors:
        return found
    windows: list[list[int]] = []
    for start in sorted(starts.difference(exact)):
        a, b = max(0, start - notice.errors - 1), start + n + notice.errors + 1
        if windows and a <= windows[-1][1]:
            windows[-1][1] = b
        else:
            windows.append([a, b])
    short = {w for w in notice.text.split() if len(w) <= 3} if len(notice.text.split()) <= 5 else set()
    for a, b in windows:
        for match in notice.pattern.finditer(text, a, min(b, len(text))):
            errors = sum(match.fuzzy_counts)
            if errors and short <= set(match[0].split()):
                found.append((match.start() + match[0].startswith(" "), match.end() - match[0].endswith(" "), errors))
    return sorted(set(found))


def scan_text(text: str | None, notices: list[Notice]) -> tuple[int, list[dict]]:
    """The number of words and all matches of a text."""
    words = BETWEEN_WORDS.sub(b" ", b" %s " % (text or "").encode().lower()).decode()
    spots = sorted((start, end, errors, notice.text) for notice in notices for start, end, errors in occurrences(words, notice))
    matches, counted, before = [], 0, -1
    for start, end, errors, notice in spots:
        before += words.count(" ", counted, start)
        counted = start
        last = before + words.count(" ", start, end)
        matches.append({"notice": notice, "first_word": before, "last_word": last, "errors": errors, "text": words[start:end]})
    return max(0, words.count(" ") - 1), matches


def scan(docs: DataFrame, notices: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's doc_id, n_words and ``matches``: which of ``notices`` stand where, with how many errors.

    A match has the numbers of its first and last word (from 0), the number of characters that were inserted, left out or
    replaced, and the words found. A notice may have one error for every ten characters. Notices are
    given as lower-case words with single spaces; case and punctuation don't matter in texts. Null and
    empty texts have no words. Repeated rows each get a row.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = [Notice.of(n) for n in notices]
        for batch in batches:
            found = [scan_text(t.as_py(), wanted) for t in batch[1]]
            columns = [batch[0], pa.array([n for n, _ in found], pa.int64()), pa.array([m for _, m in found], pa.list_(MATCH))]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "matches"])

    return in_tasks(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), scanned, SCAN_SCHEMA)


def license_labels(scanned: DataFrame, names: dict[str, str] = NAMES, openings: dict[str, str] = OPENINGS) -> DataFrame:
    """Sums up the matches of :func:`scan` per row: which licences, where they are named, and how surely.

    ``n_base`` counts the places where a licence is named without any error, ``first_word`` and ``last_word`` are
    the first and last of them and ``base_labels`` their labels. ``labels`` has those of all matches. ``score``
    is the share of intact characters in the best match, 0 without one.
    """
    label = F.create_map(*[F.lit(x) for pair in (names | openings).items() for x in pair])
    base = F.filter("matches", lambda m: (m["errors"] == 0) & m["notice"].isin(list(names)))

    def joined(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: label[m["notice"]]))), ",")

    intact = F.transform("matches", lambda m: 1 - m["errors"] / F.length(m["notice"]))
    return scanned.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        joined("base").alias("base_labels"),
        joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(intact), F.lit(0.0)).alias("score"),
        "matches",
    )


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return license_labels(scan(docs, [*NAMES, *OPENINGS]))
