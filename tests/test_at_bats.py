import pytest
from oracle import assert_same

from pitchyard.plans import at_bats as A

CASES = {
    "batter_hits_by_id": (A.batter_hits_by_id_job, A.BATTER_HITS_BY_ID_SQL),
    "hit_leaders_by_season": (A.hit_leaders_by_season_job, A.HIT_LEADERS_BY_SEASON_SQL),
    "strikeout_leaders": (A.strikeout_leaders_job, A.STRIKEOUT_LEADERS_SQL),
    "pitcher_batter_matchups": (A.pitcher_batter_matchups_job, A.PITCHER_BATTER_MATCHUPS_SQL),
    "top_matchups": (A.top_matchups_job, A.TOP_MATCHUPS_SQL),
    "platoon_splits": (A.platoon_splits_job, A.PLATOON_SPLITS_SQL),
    "at_bat_lengths": (A.at_bat_lengths_job, A.AT_BAT_LENGTHS_SQL),
    "distinct_batters_faced": (A.distinct_batters_faced_job, A.DISTINCT_BATTERS_FACED_SQL),
    "pitcher_season_summary": (A.pitcher_season_summary_job, A.PITCHER_SEASON_SUMMARY_SQL),
    "batter_season_summary": (A.batter_season_summary_job, A.BATTER_SEASON_SUMMARY_SQL),
    "team_pitches_seen": (A.team_pitches_seen_job, A.TEAM_PITCHES_SEEN_SQL),
    "pitches_per_game": (A.pitches_per_game_job, A.PITCHES_PER_GAME_SQL),
    "pitcher_game_workload": (A.pitcher_game_workload_job, A.PITCHER_GAME_WORKLOAD_SQL),
    "rolling_pitch_load": (A.rolling_pitch_load_job, A.ROLLING_PITCH_LOAD_SQL),
}


@pytest.mark.parametrize("dirname", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, name, dirname):
    d = request.getfixturevalue(dirname)
    job, sql = CASES[name]
    assert_same(job(spark, d), sql, d)


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {r.pitcher_id: r.n_batters for r in A.distinct_batters_faced_job(spark, sf001).collect()}
    approx = {r.pitcher_id: r.n_batters for r in A.distinct_batters_faced_approx_job(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_leaders_keep_ties_at_the_cut(spark):
    from pitchyard.operators.ranking import competition_rank

    df = spark.createDataFrame([(1, i, n) for i, n in enumerate([5, 5, 4, 4, 4, 3, 1])], "s int, p int, n long")
    ranks = sorted((r.n, r.rank) for r in competition_rank(df, ["s"], "n").collect())
    assert ranks == [(1, 7), (3, 6), (4, 3), (4, 3), (4, 3), (5, 1), (5, 1)]
