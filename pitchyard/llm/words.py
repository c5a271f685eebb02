"""Hashes of all words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once, which bounds the memory that a very long text takes.
CHUNK_BYTES = 500_000
#: Texts handled together: a slice of a batch has about so many bytes.
SLICE_BYTES = 1_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))
BYTE_VALUES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 truth values, True outside the given ranges of bytes (ends included)."""
    table = np.ones(256, bool)
    for first, last in ranges:
        table[first : last + 1] = False
    return table


#: Everything but ASCII white space.
NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Lower-case letters, digits and all that isn't ASCII.
LETTERS_AND_DIGITS = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads each value's entropy over all its bits."""
    values = (values ^ (values >> np.uint64(32))) * FACTOR
    return values ^ (values >> np.uint64(29))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(0, n - 1), base)]), dtype=np.uint64)[:n]


class Words:
    """The words of several texts in one row: ``start`` and ``end`` in ``data``, ``text`` number and ``hash``."""

    def __init__(self, texts: list[bytes], in_word: np.ndarray):
        self.data = b" ".join(texts)
        raw = np.frombuffer(self.data, np.uint8)
        inside = np.concatenate([[False], in_word[raw], [False]]).view(np.int8)
        change = np.diff(inside)
        self.start, self.end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        self.text_start = np.cumsum([0, *(len(t) + 1 for t in texts)])
        #: The number of words before each text, and before the end.
        self.before = np.searchsorted(self.start, self.text_start)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.before))
        parts, first = [np.empty(0, np.uint64)], 0
        while first < len(self.start):
            last = max(first + 1, int(np.searchsorted(self.end, self.start[first] + CHUNK_BYTES)))
            parts.append(self._hashed(raw, self.start[first:last], self.end[first:last]))
            first = last
        self.hash = np.concatenate(parts)

    @staticmethod
    def _hashed(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = end - start
        first = np.cumsum(length) - length
        place = np.arange(int(length.sum())) - np.repeat(first, length)
        values = BYTE_VALUES[raw[place + np.repeat(start, length)]] * powers(FACTOR, int(length.max()))[place]
        return mixed(np.add.reduceat(values, first) + length.astype(np.uint64))


class Runs:
    """Hashes of runs of consecutive words: equal runs have equal hashes wherever they stand."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers(FACTOR, n), dtype=np.uint64)])
        self.back = powers(INVERSE, n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def slices(texts: Iterable[pa.Scalar | str | None], lower: bool = False, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 in slices of at most ``max_bytes``, each with its first row's number; null is empty.

    A longer text has a slice to itself. ``lower`` lower-cases A-Z only.
    """
    held: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        raw = ((text.as_py() if isinstance(text, pa.Scalar) else text) or "").encode()
        if held and size + len(raw) > max_bytes:
            yield first, held
            held, first, size = [], i, 0
        held.append(raw.lower() if lower else raw)
        size += len(raw)
    if held:
        yield first, held
