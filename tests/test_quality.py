import warnings

import pytest
from oracle import assert_same

from pitchyard.plans import quality as Q

CASES = {
    "dedup_pitch_log": (Q.dedup_pitch_log_job, Q.DEDUP_PITCH_LOG_SQL),
    "quarantine_bad_pitches": (Q.quarantine_bad_pitches_job, Q.QUARANTINE_BAD_PITCHES_SQL),
    "orphan_pitches": (Q.orphan_pitches_job, Q.ORPHAN_PITCHES_SQL),
    "at_bats_without_pitches": (Q.at_bats_without_pitches_job, Q.AT_BATS_WITHOUT_PITCHES_SQL),
    "unknown_player_refs": (Q.unknown_player_refs_job, Q.UNKNOWN_PLAYER_REFS_SQL),
    "conflicting_player_ids": (Q.conflicting_player_ids_job, Q.CONFLICTING_PLAYER_IDS_SQL),
    "namesakes": (Q.namesakes_job, Q.NAMESAKES_SQL),
    "null_profile": (Q.null_profile_job, Q.NULL_PROFILE_SQL),
    "unlabeled_codes": (Q.unlabeled_codes_job, Q.UNLABELED_CODES_SQL),
    "player_name_cleanup": (Q.player_name_cleanup_job, Q.PLAYER_NAME_CLEANUP_SQL),
    "required_columns_check": (Q.required_columns_check_job, Q.REQUIRED_COLUMNS_CHECK_SQL),
    "check_has_rows": (Q.check_has_rows_job, Q.CHECK_HAS_ROWS_SQL),
    "check_future_dates": (Q.check_future_dates_job, Q.CHECK_FUTURE_DATES_SQL),
}


@pytest.mark.parametrize("dirname", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, name, dirname):
    d = request.getfixturevalue(dirname)
    job, sql = CASES[name]
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", Q.FutureDatesWarning)
        assert_same(job(spark, d), sql, d)


def test_has_rows_raises_naming_empty_tables(spark):
    empty = spark.range(0).selectExpr("CAST(id AS STRING) AS date")
    report = Q.has_rows_report({"pitches": spark.range(3), "games": empty})
    assert report == [("pitches", "has_rows", 3, "pass"), ("games", "has_rows", 0, "fail")]
    with pytest.raises(Q.CheckFailed, match="games"):
        Q.enforce(report)


def test_future_dates_warns_and_removes_nothing(spark):
    games = spark.createDataFrame(
        [("2065-04-01",), ("2018-04-01",), ("2018-02-30",), ("tbd",), (None,), ("2019-01-02",)], "date string"
    )
    by_year = Q.future_dates_report(games, as_of="2018-06-30", by="year")
    assert by_year == [("games", "future_dates", 2, "warn")]
    by_day = Q.future_dates_report(games, as_of="2018-06-30", by="day")
    assert by_day[0][2] == 2
    with pytest.warns(Q.FutureDatesWarning):
        Q.enforce(by_year)
    Q.enforce(Q.future_dates_report(games, as_of="2070-01-01"))
    assert games.count() == 6


def test_required_columns_report_flags_missing_and_wrong_type(spark, sf0001, scratch_dir):
    for feed in ["pitch_log", "at_bats", "game_log", "player_names"]:
        df = spark.read.parquet(f"{sf0001}/{feed}.parquet")
        if feed == "at_bats":
            df = df.drop("event").withColumn("g_id", df.g_id.cast("string"))
        df.write.parquet(f"{scratch_dir}/{feed}.parquet")
    report = {(t, c): s for t, c, s in Q.required_columns_report(spark, scratch_dir)}
    assert report[("at_bats", "event")] == "missing"
    assert report[("at_bats", "g_id")] == "wrong_type"
    assert report[("pitch_log", "code")] == "ok"
    with pytest.raises(Q.SchemaCheckFailed, match="at_bats.event"):
        Q.required_columns_check_job(spark, scratch_dir)


def test_name_cleanup_is_idempotent_and_normalises(spark):
    # Made-up player listings for the test: decomposed accent, padding, a repeated spelling.
    rows = [
        (1, "  José ", "Diaz"), (1, "José", "Diaz"), (1, "JOSE", "Diaz"),
        (2, None, "Roe"), (3, "Ann", None), (4, "Mary  Ann", "  Lee "), (4, "  ", "Lee"),
    ]
    df = spark.createDataFrame(rows, "id long, first_name string, last_name string")
    once = Q.player_name_cleanup(df)
    got = {r.id: (r.first_name, r.last_name, r.full_name) for r in once.collect()}
    assert got[1] == ("Jos\u00e9", "Diaz", "Jos\u00e9 Diaz")
    assert got[2] == (None, "Roe", "Roe")
    assert got[3] == ("Ann", None, None)
    assert got[4] == ("Mary Ann", "Lee", "Mary Ann Lee")
    twice = Q.player_name_cleanup(once.drop("full_name"))
    assert {r.id: tuple(r)[1:] for r in twice.collect()} == got


def test_quarantine_tags_the_first_broken_rule(spark):
    at_bats = spark.createDataFrame([(1,)], "ab_id long")
    rows = [
        (9, 1, "Z", None, 0.1),     # orphan first, although every later rule breaks too
        (1, 1, None, "FF", 90.0),   # no_code
        (1, 2, "b", None, 90.0),    # bad_code before no_type
        (1, 3, "B", None, 90.0),    # no_type
        (1, 4, "B", " FF", 90.0),   # bad_type (padded)
        (1, 5, "B", "FF", 199.9),   # bad_speed
        (1, 6, "*B", "FF", None),   # valid: a missing speed is not bad
    ]
    pitch_log = spark.createDataFrame(rows, "ab_id long, pitch_num int, code string, pitch_type string, start_speed double")
    pitch_log = pitch_log.selectExpr("*", "timestamp'2018-05-01 00:00:00' AS loaded_at")
    got = {r.pitch_num if r.ab_id == 1 else 0: r.reason for r in Q.tag_bad_pitches(pitch_log, at_bats).collect()}
    assert got == {0: "orphan", 1: "no_code", 2: "bad_code", 3: "no_type", 4: "bad_type", 5: "bad_speed", 6: None}
    assert {r for r in got.values() if r} == set(Q.QUARANTINE_RULES)
