"""The hot-key path gives the same rows as the plain joins, and keeps the hot key out of the shuffle."""

from collections import Counter

from pitchyard.operators import dedup
from pitchyard.operators.dedup import already_distinct, distinct_pitches
from pitchyard.operators.joins import expand_left, hot_keys, join_hot_aware
from pitchyard.plans.inputs import pitches_with_at_bats
from pitchyard.sources.raw import load_feeds


def test_hot_keys_are_found(spark, sf001):
    feeds = load_feeds(spark, sf001)
    hot = [r.ab_id for r in hot_keys(feeds.pitch_log, "ab_id", 500).collect()]
    assert len(hot) == 1


def test_hot_aware_join_equals_plain_join(spark, sf001):
    feeds = load_feeds(spark, sf001)
    split = pitches_with_at_bats(feeds.pitch_log, feeds.at_bats, ["pitcher_id", "g_id"], hot_key_rows=500)
    plain = pitches_with_at_bats(feeds.pitch_log, feeds.at_bats, ["pitcher_id", "g_id"], hot_key_rows=10**12)
    cols = plain.columns
    assert Counter(map(tuple, split.select(*cols).collect())) == Counter(map(tuple, plain.collect()))
    assert "Union" in split._jdf.queryExecution().optimizedPlan().toString()


def test_expansion_with_hot_key_equals_left_join(spark, sf001):
    feeds = load_feeds(spark, sf001)
    ab = feeds.at_bats.select("ab_id", "batter_id")
    pl = feeds.pitch_log.select("ab_id", "code")
    split = expand_left(ab, pl, "ab_id", hot_key_rows=500)
    plain = ab.join(pl, "ab_id", "left").select("ab_id", "batter_id", "code")
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))


def test_small_side_duplicates_multiply_hot_rows(spark):
    big = spark.createDataFrame([(1, i) for i in range(30)] + [(2, 0), (None, 5)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "k long, w string")
    got = Counter(map(tuple, join_hot_aware(big, small, "k", min_rows=10).select("k", "v", "w").collect()))
    want = Counter(map(tuple, big.join(small, "k").select("k", "v", "w").collect()))
    assert got == want and sum(got.values()) == 61


def test_analyses_accept_a_stored_collapsed_feed(spark, sf001, scratch_dir):
    from pitchyard.plans import at_bats, pitches, quality

    feeds = load_feeds(spark, sf001)
    quality.dedup_pitch_log(feeds.pitch_log).write.parquet(f"{scratch_dir}/collapsed")
    collapsed = already_distinct(spark.read.parquet(f"{scratch_dir}/collapsed"))
    for fn in [at_bats.pitcher_season_summary, pitches.pitcher_arsenal, pitches.first_pitch_strike_rate]:
        from_raw = Counter(map(tuple, fn(at_bats=feeds.at_bats, pitch_log=feeds.pitch_log).collect()))
        from_collapsed = fn(at_bats=feeds.at_bats, pitch_log=collapsed)
        assert Counter(map(tuple, from_collapsed.collect())) == from_raw
    # No aggregate groups by the measurement columns any more: the wide-row distinct is gone.
    plan = pitches.pitcher_arsenal(pitch_log=collapsed, at_bats=feeds.at_bats)._jdf.queryExecution()
    assert "Aggregate [ab_id#" in plan.optimizedPlan().toString()
    assert "spin_rate#" not in " ".join(
        line for line in plan.optimizedPlan().toString().splitlines() if "Aggregate [" in line
    )


def test_distinct_pitches_are_found_after_their_only_shuffle(spark, sf001):
    found = distinct_pitches(load_feeds(spark, sf001).pitch_log)
    before_shuffle = found._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert len(before_shuffle) == 2 and "Aggregate" in before_shuffle[0] and "Aggregate" not in before_shuffle[1]


def test_no_task_compares_more_pitches_when_there_are_more(spark, sf001, monkeypatch):
    pitch_log = load_feeds(spark, sf001).pitch_log
    usual = Counter(map(tuple, distinct_pitches(pitch_log).collect()))
    monkeypatch.setattr(dedup.gather_equal_rows, "__defaults__", (1_000, None))
    found = distinct_pitches(pitch_log)
    assert found.rdd.getNumPartitions() == -(-pitch_log.count() // 1_000) > 8
    assert Counter(map(tuple, found.collect())) == usual


def test_some_columns_of_distinct_pitches_are_found_without_shuffling_the_others(spark, sf001, monkeypatch):
    feed = load_feeds(spark, sf001).pitch_log
    row = feed.first().asDict()
    # Made up for the test: copies, and rows that differ only in which column holds a value.
    changes = [{}, {"loaded_at": None}, {"px": 1.5, "pz": None}, {"px": None, "pz": 1.5}, {"px": None, "pz": None}, {"px": 0.0}, {"px": -0.0}, {"code": None}, {"type": None}]
    pitch_log = feed.unionByName(spark.createDataFrame([row | c for c in changes], feed.schema))
    columns, gather, shuffled = ["ab_id", "pitch_num", "pitch_type"], dedup.gather_equal_rows, []
    whole = Counter(map(tuple, distinct_pitches(pitch_log).select(*columns).collect()))
    monkeypatch.setattr(dedup, "gather_equal_rows", lambda df, *a, **b: shuffled.append(df.columns) or gather(df, *a, **b))
    assert Counter(map(tuple, distinct_pitches(pitch_log, columns).collect())) == whole
    assert shuffled == [[*columns, "_hash", "_other_hash"]]
    assert distinct_pitches(already_distinct(pitch_log), columns).columns == columns
    monkeypatch.setattr(dedup, "NARROW_TASK_ROWS", 1_000)
    assert distinct_pitches(pitch_log, columns).rdd.getNumPartitions() == -(-pitch_log.count() // 1_000) > 8
