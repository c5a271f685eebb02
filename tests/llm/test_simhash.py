import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchyard.llm import simhash
from pitchyard.llm.components import connected_components


def classes(n, links):
    """Smallest reachable member of each of n items, by repeated relabelling."""
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_hash_is_the_same_as_in_spark(spark):
    texts = ["", "a", "ä b c", "x" * 40, "one two three four five"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.xxhash64("t").alias("h")).collect()
    for r in rows:
        assert np.uint64(simhash.xxhash.xxh64_intdigest(r.t.encode(), 42)).astype(np.int64) == r.h


def test_fingerprint_takes_the_majority_of_each_bit():
    text = "The the THE the the cat\tsat ä Ä"
    words = "the the the the the cat sat ä Ä".split()
    hashes = [simhash.xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(7)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 7)
    assert simhash.fingerprint(text) % 2**64 == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("Two Words") % 2**64 == simhash.xxhash.xxh64_intdigest(b"two words", 42)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_give_all_distances(radius):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(7) for v in values[:20]]
    found = simhash.near(np.array(values, np.uint64), radius)
    bits = np.unpackbits(found.view(np.uint8), axis=1, bitorder="little")[:, : len(values)]
    assert (bits == [[(a ^ b).bit_count() <= radius for a in values] for b in values]).all()


@pytest.mark.parametrize("cell_rows", [4, 4096])
def test_links_connect_the_same_groups_as_all_pairs(spark, cell_rows):
    rng = random.Random(7)
    base = [rng.getrandbits(64) for _ in range(30)] + [0]
    for _ in range(150):
        base.append(rng.choice(base) ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 3, 4, 9]))))
    values = sorted(set(base))
    pairs = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3]
    expected = classes(len(values), pairs)
    table = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint long")
    links = [(values.index(r.a % 2**64), values.index(r.b % 2**64)) for r in simhash.fingerprint_links(table, 3, cell_rows).collect()]
    assert classes(len(values), links) == expected


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (200, 200), (None, 3)]
    random.Random(1).shuffle(links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_documents_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (9, text + " end"), (7, "other words here"), (None, None), (8, ""), (7, "other words here")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, fingerprint int, component_id int")
    got = sorted(((r.doc_id or 0, r.component_id, r.fingerprint) for r in simhash.near_duplicates(docs).collect()))
    assert [g[:2] for g in got] == [(0, 8), (3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 3)]
    assert got[0][2] == "0" * 16 and got[1][2] == got[2][2]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
