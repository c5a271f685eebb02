import datetime as dt
import random

import pytest
from oracle import assert_same, rows_of

from pitchyard.operators.similar_text import one_error_pairs
from pitchyard.operators.time_joins import as_of_join, overlaps
from pitchyard.plans import records

CASES = {
    "pitches_as_of_at_bat": (records.pitches_as_of_at_bat_job, records.PITCHES_AS_OF_AT_BAT_SQL),
    "umpire_double_bookings": (records.umpire_double_bookings_job, records.UMPIRE_DOUBLE_BOOKINGS_SQL),
    "same_player_candidates": (records.same_player_candidates_job, records.SAME_PLAYER_CANDIDATES_SQL),
}


@pytest.mark.parametrize("dirname", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, name, dirname):
    d = request.getfixturevalue(dirname)
    job, sql = CASES[name]
    assert_same(job(spark, d), sql, d)


@pytest.mark.parametrize("hot_key_rows", [50, 2_000_000])
def test_version_known_at_each_time(spark, hot_key_rows):
    rng, day = random.Random(1), dt.datetime(2020, 1, 1)
    rows = [(rng.choice([1, 1, 1, 2, 3, 9, None]), day + dt.timedelta(rng.randrange(20)), i) for i in range(300)] + [(1, None, -1)]
    versions = [(k, day + dt.timedelta(d), f"{k} since {d}") for k in (1, 2, 3, 4) for d in rng.sample(range(20), 4)]
    left = spark.createDataFrame(rows, "k int, t timestamp, n int")
    right = spark.createDataFrame(versions + versions[:3], "k int, since timestamp, v string")
    got = {r.n: r.v for r in as_of_join(left, right, "k", "t", "since", hot_key_rows).collect()}
    known = {n: max(((s, v) for key, s, v in versions if key == k and t and s <= t), default=(None, None))[1] for k, t, n in rows}
    assert got == known


def test_overlaps_are_those_of_all_pairs(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice("ab"), s := rng.randrange(-50, 300), s + rng.choice([0, 1, 5, 40, 200])) for i in range(150)]
    table = spark.createDataFrame(rows, "id int, k string, s long, e long")
    got = rows_of((r.a.id, r.b.id) for r in overlaps(table, "k", "s", "e", ["id"], 10).collect())
    real = [r for r in rows if r[3] > r[2]]
    assert got == rows_of((a[0], b[0]) for a in real for b in real if a[0] < b[0] and a[1] == b[1] and a[2] < b[3] and b[2] < a[3])


def one_error(a, b):
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_one_error_pairs_are_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts = sorted({"".join(rng.choices("ab é\U0001f600", k=rng.randrange(6))) for _ in range(250)})
    table = spark.createDataFrame([(t,) for t in [*texts, texts[0], None]], "t string")
    got = sorted(tuple(r) for r in one_error_pairs(table, "t").collect())
    assert got == sorted((a, b) if a.encode() < b.encode() else (b, a) for i, a in enumerate(texts) for b in texts[:i] if one_error(a, b))
