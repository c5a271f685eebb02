import numpy as np
import pytest
from oracle import duck

from pitchyard.plans import ability
from pitchyard.plans.inputs import CURRENT_AT_BATS_SQL


def solved(rows, weight):
    """(role, id) to (at-bats, hit rate, adjusted rate), by solving the equations of all at-bats directly."""
    ids = sorted({("batter", b) for b, _, _ in rows} | {("pitcher", p) for _, p, _ in rows})
    place = {player: i + 1 for i, player in enumerate(ids)}
    a, y = np.zeros((len(ids) + 1, len(ids) + 1)), np.zeros(len(ids) + 1)
    a[range(1, len(a)), range(1, len(a))] = weight
    for batter, pitcher, hit in rows:
        own = [0, place["batter", batter], place["pitcher", pitcher]]
        a[np.ix_(own, own)] += 1
        y[own] += hit
    x = np.linalg.solve(a, y)
    n = np.diag(a)[1:] - weight
    return {player: (n[i], y[i + 1] / n[i], x[0] + x[i + 1]) for i, player in enumerate(ids)}


@pytest.mark.parametrize(("dirname", "weight"), [("sf0001", 100.0), ("odd", 1.0)])
def test_same_as_solving_directly(spark, request, dirname, weight):
    d = request.getfixturevalue(dirname)
    rows = duck(d).sql(f"SELECT batter_id, pitcher_id, coalesce(CAST(ev = 'hit' AS INT), 0) FROM ({CURRENT_AT_BATS_SQL}) WHERE pitcher_id IS NOT NULL").fetchall()
    want = solved(rows, weight)
    found = ability.adjusted_hit_rates(spark.read.parquet(f"{d}/at_bats.parquet"), weight)
    got = {(r.role, r.player_id): (r.n_at_bats, r.hit_rate, r.adjusted_rate) for r in found.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, abs=1e-5) for k, v in want.items())


def test_very_frequent_players_against_each_other(spark):
    """Players made up for the test: the more at-bats, the less the weight settles, so the steps must do it."""
    rng = np.random.default_rng(4)
    duels = [(b, p, int(n), int(rng.integers(0, n + 1))) for b in range(12) for p in range(9) if (n := 10 ** rng.integers(0, 6)) > 1]
    mean, effects = ability.fit_effects(spark.createDataFrame(duels, "batter_id long, pitcher_id long, n long, hits long"), 100.0)
    got = {(r.role, r.player_id): mean + r.x for r in effects.collect()}
    a, y = np.zeros((22, 22)), np.zeros(22)
    a[range(1, 22), range(1, 22)] = 100
    for b, p, n, hits in duels:
        own = [0, 1 + b, 13 + p]
        a[np.ix_(own, own)] += n
        y[own] += hits
    x = np.linalg.solve(a, y)
    assert got == pytest.approx({("batter", b): x[0] + x[1 + b] for b in range(12)} | {("pitcher", p): x[0] + x[13 + p] for p in range(9)}, abs=1e-5)


def test_no_at_bats(spark, sf0001):
    assert ability.adjusted_hit_rates(spark.read.parquet(f"{sf0001}/at_bats.parquet").limit(0)).count() == 0
