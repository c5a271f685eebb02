import time
import zlib

import numpy as np
import pytest

from pitchyard.llm import packing
from pitchyard.llm.tokens import TextEncoder, word_tokenizer


def fills(lengths, bins):
    return np.bincount(np.unique(bins, return_inverse=True)[1], lengths)


def test_words_get_the_same_ids_as_whole_texts():
    e = TextEncoder(word_tokenizer())
    texts = ["", " a  b ", "it's", "don't stop,,, it's<|endoftext|>x", "Éte ÅB ﬁ Σας ΣΑΣ, 12ab c\x1cd\x85e", "Straße, ÿŸ.\nÜber***", "x" * 500]
    assert [e.encode(t) for t in texts] == [e.words.whole(t) for t in texts]
    assert e.encode(None) == b""


@pytest.mark.parametrize("seed", range(5))
def test_no_bin_overflows_and_search_never_adds_bins(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 101, 400)
    first = packing.best_fit(lengths, 100)
    better = packing.improve(lengths, first, 100)
    assert fills(lengths, first).max() <= 100 and fills(lengths, better).max() <= 100
    assert len(set(better)) <= len(set(first))


@pytest.mark.parametrize(
    ("lengths", "bins", "how"),
    [
        ([6, 4, 5, 5], [0, 1, 2, 3], "moves"),
        ([7, 2, 6, 3, 2], [0, 0, 1, 1, 2], "move after exchange"),
        ([3, 3, 5, 4, 5], [0, 0, 1, 1, 2], "two for one"),
    ],
)
def test_search_reaches_the_fewest_bins(lengths, bins, how):
    lengths = np.array(lengths)
    assert len(set(packing.improve(lengths, np.array(bins), 10))) == -(-lengths.sum() // 10)


def test_exchange_considers_all_lengths_in_a_bin_of_many_pieces():
    lengths, bins = np.array([10] * 65 + [13, 13, 25, 974]), np.array([0] * 67 + [1, 1])
    found = packing.Underfull(lengths, bins, 1000)
    found.close(0)
    assert found.exchange(0)
    assert found.fill == list(np.bincount(found.bins, lengths)) == [675, 1000]


def fewest(lengths, capacity):
    """The fewest bins for a few pieces, by trying every way."""
    best = len(lengths)

    def place(i, fill):
        nonlocal best
        if len(fill) >= best:
            return
        if i == len(lengths):
            best = len(fill)
            return
        for b in range(len(fill)):
            if fill[b] + lengths[i] <= capacity:
                place(i + 1, [*fill[:b], fill[b] + lengths[i], *fill[b + 1 :]])
        place(i + 1, [*fill, lengths[i]])

    place(0, [])
    return best


def test_near_the_best_of_all_packings():
    rng = np.random.default_rng(2)
    over = []
    for _ in range(60):
        lengths = rng.integers(15, 60, 9)
        over.append(len(set(packing.improve(lengths, packing.best_fit(lengths, 100), 100))) - fewest(sorted(lengths.tolist(), reverse=True), 100))
    assert min(over) == 0 and sum(over) <= 3


def test_search_improves_a_whole_group_of_middling_pieces_in_useful_time():
    lengths = np.random.default_rng(0).integers(600, 1500, packing.GROUP_PIECES)
    first, start = packing.best_fit(lengths, 4096), time.monotonic()
    better = packing.improve(lengths, first, 4096)
    assert time.monotonic() - start < 60
    assert fills(lengths, better).max() <= 4096 and len(set(better)) < 0.98 * len(set(first))


def test_packs_every_token_once(spark):
    rows = [(1, "one two three"), (2, None), (3, ""), (4, "word " * 70), (4, "word " * 70), (None, "x")]
    docs = spark.createDataFrame([(*r, 9, 9) for r in rows], "doc_id long, text string, piece int, length int")
    got = packing.pack_documents(docs, word_tokenizer(), length=16).toPandas()
    ids = TextEncoder(word_tokenizer()).encode("word " * 70) + b"\1\0\0\0"
    cut = got[got.doc_id == 4].sort_values("piece")
    assert cut.length.sum() == 2 * 71 and cut.piece.max() == 4
    assert set(cut.ids_crc32) == {zlib.crc32(ids[a : a + 64]) for a in range(0, len(ids), 64)}
    assert (cut.start == cut.piece * 16).all()
    assert list(got[got.doc_id.isin([2, 3])].length) == [1, 1]
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 16
    assert got.sequence_id.nunique() == -(-got.length.sum() // 16)


def test_empty_table_gives_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, word_tokenizer()).count() == 0
