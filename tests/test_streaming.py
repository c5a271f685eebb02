"""Streaming jobs over pitch files landed in two legs, stopped and restarted from one checkpoint."""

from collections import Counter

from pyspark.sql import functions as F

from pitchyard.plans.inputs import current_at_bats
from pitchyard.sources.raw import load_feeds
from pitchyard.streaming import pitch_stream as S


def _land_in_two_legs(pitch_log, landing, start):
    cut = pitch_log.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    early = pitch_log.where(F.unix_micros("loaded_at") < cut)
    late = pitch_log.where(F.unix_micros("loaded_at") >= cut)
    early.coalesce(1).write.mode("append").parquet(landing)
    start().awaitTermination()
    late.coalesce(1).write.mode("append").parquet(landing)
    start().awaitTermination()
    start().awaitTermination()  # a third run with nothing new must change nothing


def test_incremental_load_is_exactly_once_across_restarts(spark, sf0001, scratch_dir):
    feeds = load_feeds(spark, sf0001)
    work = scratch_dir
    _land_in_two_legs(
        feeds.pitch_log, f"{work}/landing",
        lambda: S.start_incremental_load(
            spark, f"{work}/landing", feeds.at_bats, f"{work}/out", f"{work}/ckpt", f"{work}/lookup"
        ),
    )
    got = spark.read.parquet(f"{work}/out").select("ab_id", "pitch_num", "loaded_at", "g_id")
    cab = current_at_bats(feeds.at_bats).select("ab_id", "g_id")
    want = feeds.pitch_log.join(cab, "ab_id").select("ab_id", "pitch_num", "loaded_at", "g_id")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_running_counts_equal_batch_counts(spark, sf0001, scratch_dir):
    feeds = load_feeds(spark, sf0001)
    work = scratch_dir
    _land_in_two_legs(
        feeds.pitch_log, f"{work}/landing",
        lambda: S.start_pitch_counts(
            spark, f"{work}/landing", feeds.at_bats, f"{work}/out", f"{work}/ckpt", f"{work}/lookup"
        ),
    )
    got = S.latest_emitted(spark, f"{work}/out", ["pitcher_id", "pitch_type"])
    cab = current_at_bats(feeds.at_bats).select("ab_id", "pitcher_id")
    want = feeds.pitch_log.join(cab, "ab_id").groupBy("pitcher_id", "pitch_type").count()
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    S.compact_emitted(spark, f"{work}/out", ["pitcher_id", "pitch_type"])
    compacted = S.latest_emitted(spark, f"{work}/out", ["pitcher_id", "pitch_type"])
    assert Counter(map(tuple, compacted.collect())) == Counter(map(tuple, want.collect()))
    assert "compacted" in " ".join(compacted.inputFiles())


def test_hot_at_bats_give_the_same_rows_as_the_plain_join(spark, sf0001, scratch_dir):
    feeds = load_feeds(spark, sf0001)
    feeds.pitch_log.coalesce(1).write.parquet(f"{scratch_dir}/landing")
    found = []
    for hot_rows in (50, 10**9):
        work = f"{scratch_dir}/{hot_rows}"
        S.start_incremental_load(
            spark, f"{scratch_dir}/landing", feeds.at_bats, f"{work}/out", f"{work}/ckpt", f"{work}/lookup", hot_rows=hot_rows, files_per_batch=None
        ).awaitTermination()
        found.append(Counter(map(tuple, spark.read.parquet(f"{work}/out").select(*S.INCREMENTAL_COLUMNS).collect())))
    assert found[0] == found[1] and found[0]


def test_pitch_counts_read_only_the_columns_they_need(spark, sf0001, scratch_dir):
    feeds = load_feeds(spark, sf0001)
    copies = feeds.pitch_log.limit(1).crossJoin(spark.range(200)).drop("id")  # made up for the test: one at-bat with many equal pitches
    feeds.pitch_log.unionByName(copies).coalesce(1).write.parquet(f"{scratch_dir}/landing")
    query = S.start_pitch_counts(
        spark, f"{scratch_dir}/landing", feeds.at_bats, *[f"{scratch_dir}/{d}" for d in ("out", "ckpt", "lookup")], hot_rows=100
    )
    query.awaitTermination()
    assert "ReadSchema: struct<ab_id:bigint,pitch_type:string,_tmp_metadata_row_index:bigint>" in query._jsq.explainInternal(True)
    got = S.latest_emitted(spark, f"{scratch_dir}/out", ["pitcher_id", "pitch_type"])
    want = feeds.pitch_log.unionByName(copies).join(current_at_bats(feeds.at_bats), "ab_id").groupBy("pitcher_id", "pitch_type").count()
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_only_late_rows_are_dropped_whatever_dates_are_mistyped(spark, sf0001, scratch_dir):
    """Three arrivals made up for the test: 3 pitches of one day, 2 of a later day with a mistyped game, then late ones."""
    feeds = load_feeds(spark, sf0001)
    days = {1: "2016-05-01", 2: "2016-05-20", 3: "2066-05-20"}
    games = spark.createDataFrame([(g, d) for g, d in days.items()], "g_id long, date string")
    one_game = feeds.game_log.limit(1).drop("g_id", "date").crossJoin(games).select(*feeds.game_log.columns)
    at_bats = feeds.at_bats.limit(1).drop("ab_id", "g_id").crossJoin(games.selectExpr("g_id AS ab_id", "g_id")).select(*feeds.at_bats.columns)
    arrivals = [("2016-05-01", [1, 1, 1]), ("2016-05-20", [2, 2, 3]), ("2016-05-21", [1, 2, 2]), ("2016-05-22", [1, 2])]
    for received, ab_ids in arrivals:
        rows = spark.createDataFrame([(a,) for a in ab_ids], "ab_id long").withColumn("loaded_at", F.to_timestamp(F.lit(f"{received} 23:00:00")))
        pitch = feeds.pitch_log.limit(1).drop("ab_id", "loaded_at").crossJoin(rows).select(*feeds.pitch_log.columns)
        pitch.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        S.start_game_day_counts(
            spark, f"{scratch_dir}/landing", at_bats, one_game, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", f"{scratch_dir}/lookup"
        ).awaitTermination()
    got = {str(r.game_date): r.n_pitches for r in S.latest_emitted(spark, f"{scratch_dir}/out", ["game_date"]).collect()}
    assert got == {"2016-05-01": 3, "2016-05-20": 5}
