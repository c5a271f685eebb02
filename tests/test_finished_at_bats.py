"""Pitches made up for the test arrive in files cut at random places, with a restart after each few files."""

import datetime as dt
import random

import pytest

from pitchyard import schemas
from pitchyard.operators import joins
from pitchyard.streaming.finished_at_bats import start_finished_at_bats, stretches

START = dt.datetime(2016, 4, 1)


def expected(rows):
    """Summaries and late rows, by going through the feed one row at a time."""
    open_, ended, late = {}, {}, []
    for ab_id, hour, number, speed in rows:
        for other in [a for a, seen in open_.items() if hour - seen[-1][1] > 24]:
            ended[other] = open_.pop(other)
        if ab_id in ended:
            late.append((ab_id, number, hour))
        else:
            open_.setdefault(ab_id, []).append((number, hour, speed))
    summary = {
        (a, len(s), max(r[0] for r in s), max((r[2] for r in s if r[2] and 40 <= r[2] <= 110), default=None), s[0][1], s[-1][1])
        for a, s in ended.items()
    }
    return summary, sorted(late)


@pytest.mark.parametrize("files", [1, 5])
def test_each_at_bat_is_published_once(spark, scratch_dir, files):
    rng = random.Random(files)
    rows = sorted([(rng.randrange(25), rng.randrange(150), i, rng.choice([None, 20.0, 90.5, 99.0, 400.0])) for i in range(110)], key=lambda r: r[1])
    cuts = [0, *sorted(rng.sample(range(1, len(rows)), files - 1)), len(rows)]
    names = [f.name for f in schemas.PITCH_LOG.fields]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        made = [{"ab_id": k, "loaded_at": START + dt.timedelta(hours=h), "pitch_num": n, "start_speed": s} for k, h, n, s in rows[a:b]]
        table = spark.createDataFrame([tuple(r.get(c) for c in names) for r in made], schemas.PITCH_LOG)
        table.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        if i % 2 == 0 or i == files - 1:
            start_finished_at_bats(spark, *[f"{scratch_dir}/{d}" for d in ("landing", "out", "late", "checkpoint")]).awaitTermination()

    def hour(t):
        return (t - START).total_seconds() / 3600

    summaries, late = expected(rows)
    got = spark.read.parquet(f"{scratch_dir}/out").drop("batch_id").collect()
    assert len(got) == len(summaries) and {(*r[:4], hour(r[4]), hour(r[5])) for r in got} == summaries
    assert sorted((r.ab_id, r.pitch_num, hour(r.loaded_at)) for r in spark.read.parquet(f"{scratch_dir}/late").collect()) == late


def test_small_batches_are_looked_up_without_counting_them_first(spark, scratch_dir, monkeypatch):
    """Three at-bats made up for the test; one ends after the first file and gets a late pitch in the second, another within the second."""
    counted, names = [], [f.name for f in schemas.PITCH_LOG.fields]
    monkeypatch.setattr(joins, "fits_broadcast", lambda df, *a: counted.append(df) or True)
    for hours in ([(1, 0), (1, 1), (2, 30)], [(1, 31), (2, 32), (2, 60), (3, 61)]):
        made = [{"ab_id": k, "loaded_at": START + dt.timedelta(hours=h), "pitch_num": h} for k, h in hours]
        spark.createDataFrame([tuple(r.get(c) for c in names) for r in made], schemas.PITCH_LOG).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        start_finished_at_bats(spark, *[f"{scratch_dir}/{d}" for d in ("landing", "out", "late", "checkpoint")]).awaitTermination()
    assert {(r.ab_id, r.n_pitches) for r in spark.read.parquet(f"{scratch_dir}/out").collect()} == {(1, 2), (2, 2)}
    assert {(r.ab_id, r.pitch_num) for r in spark.read.parquet(f"{scratch_dir}/late").collect()} == {(1, 31), (2, 60)}
    assert not counted


def test_an_at_bat_with_many_pitches_is_followed_as_few_rows(spark):
    rows = spark.range(50_000).selectExpr("7L AS ab_id", "CAST(id AS INT) AS pitch_num", "90.0D AS start_speed", "timestamp_seconds(1459468800 + id * 5) AS loaded_at")
    found = stretches(rows, 24 * 3_600_000_000).orderBy("first_at").collect()
    assert [(r.n_pitches, r.last_pitch_num) for r in found] == [(17280, 17279), (17280, 34559), (15440, 49999)]
