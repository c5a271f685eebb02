import numpy as np
import pytest
from oracle import assert_same, duck

from pitchyard.plans import form
from pitchyard.plans.inputs import CURRENT_GAMES_SQL

CASES = {
    "run_expectancy": (form.run_expectancy_job, form.RUN_EXPECTANCY_SQL),
    "pitcher_fatigue": (form.pitcher_fatigue_job, form.PITCHER_FATIGUE_SQL),
    "hit_streaks": (form.hit_streaks_job, form.HIT_STREAKS_SQL),
}


@pytest.mark.parametrize("dirname", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, name, dirname):
    d = request.getfixturevalue(dirname)
    job, sql = CASES[name]
    assert_same(job(spark, d), sql, d)


def test_ratings_after_each_month_are_least_squares(spark, sf001):
    """Solves every month from its single games and compares."""
    games = duck(sf001).sql(f"SELECT season, month(game_date) m, home_team, away_team, home_final_score - away_final_score FROM ({CURRENT_GAMES_SQL}) WHERE home_team <> away_team AND year(game_date) = season").fetchall()
    got = {(r.season, r.month, r.team): (r.rating, r.home_edge) for r in form.team_rating_history_job(spark, sf001).collect()}
    expected = {}
    for season, month in {g[:2] for g in games}:
        used = [g for g in games if g[0] == season and g[1] <= month]
        teams = sorted({t for g in used for t in g[2:4]})
        a = np.array([[(t == g[2]) - (t == g[3]) for t in teams] + [1] for g in used], float)
        solved = np.linalg.lstsq(a, np.array([g[4] for g in used], float), rcond=None)[0]
        expected |= {(season, month, t): (r, solved[-1]) for t, r in zip(teams, solved, strict=False)}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v, abs=1e-6) for k, v in expected.items())
