import pytest
from oracle import assert_same, duck

from pitchyard.plans import pitches as PT

CASES = {
    "decode_pitch_codes": (PT.decode_pitch_codes_job, PT.DECODE_PITCH_CODES_SQL),
    "pitch_share_by_hand": (PT.pitch_share_by_hand_job, PT.PITCH_SHARE_BY_HAND_SQL),
    "pitcher_arsenal": (PT.pitcher_arsenal_job, PT.PITCHER_ARSENAL_SQL),
    "pitch_mix_by_season": (PT.pitch_mix_by_season_job, PT.PITCH_MIX_BY_SEASON_SQL),
    "pitch_result_by_type": (PT.pitch_result_by_type_job, PT.PITCH_RESULT_BY_TYPE_SQL),
    "whiff_rate_by_pitcher": (PT.whiff_rate_by_pitcher_job, PT.WHIFF_RATE_BY_PITCHER_SQL),
    "velocity_by_pitcher_type": (PT.velocity_by_pitcher_type_job, PT.VELOCITY_BY_PITCHER_TYPE_SQL),
    "spin_rate_median": (PT.spin_rate_median_job, PT.SPIN_RATE_MEDIAN_SQL),
    "zone_heatmap": (PT.zone_heatmap_job, PT.ZONE_HEATMAP_SQL),
    "count_state_outcomes": (PT.count_state_outcomes_job, PT.COUNT_STATE_OUTCOMES_SQL),
    "first_pitch_strike_rate": (PT.first_pitch_strike_rate_job, PT.FIRST_PITCH_STRIKE_RATE_SQL),
    "pitch_sequence_transitions": (PT.pitch_sequence_transitions_job, PT.PITCH_SEQUENCE_TRANSITIONS_SQL),
    "speed_outliers": (PT.speed_outliers_job, PT.SPEED_OUTLIERS_SQL),
    "batter_plate_discipline": (PT.batter_plate_discipline_job, PT.BATTER_PLATE_DISCIPLINE_SQL),
    "batter_vs_pitch_type": (PT.batter_vs_pitch_type_job, PT.BATTER_VS_PITCH_TYPE_SQL),
    "pitch_fact_table": (PT.pitch_fact_table_job, PT.PITCH_FACT_TABLE_SQL),
}


@pytest.mark.parametrize("dirname", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, name, dirname):
    d = request.getfixturevalue(dirname)
    job, sql = CASES[name]
    assert_same(job(spark, d), sql, d)


def test_speed_quantiles_rank_error(spark, sf001):
    got = {r.pitch_type: r for r in PT.speed_quantiles_approx_job(spark, sf001).collect()}
    con = duck(sf001)
    speeds = {}
    for t, v in con.sql(
        "SELECT upper(trim(pitch_type)), start_speed FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM pitch_log) "
        "WHERE start_speed BETWEEN 40 AND 110"
    ).fetchall():
        speeds.setdefault(t, []).append(v)
    assert set(got) == set(speeds)
    for t, vals in speeds.items():
        n = len(vals)
        assert got[t].n == n
        for q, v in [(0.1, got[t].p10), (0.5, got[t].p50), (0.9, got[t].p90)]:
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x < v for x in vals) <= (q + 0.01) * n


def test_successor_pairs_across_buckets_match_brute_force(spark):
    from pitchyard.operators.sequences import successor_pairs

    seqs = {1: [1, 2, 3, 7, 8, 20, 21, 22, 40], 2: [5], 3: [0, 100]}
    rows = [(k, n, f"t{n % 3}") for k, ns in seqs.items() for n in ns]
    df = spark.createDataFrame(rows, "k long, n int, v string")
    got = sorted(tuple(r) for r in successor_pairs(df, "k", "n", "v", bucket=4).collect())
    want = sorted(
        (f"t{a % 3}", f"t{b % 3}") for ns in seqs.values() for a, b in zip(ns, ns[1:])
    )
    assert got == want


def test_successor_pairs_shuffle_rows_once_and_can_end_with_the_last_row(spark):
    from pitchyard.operators.sequences import successor_pairs

    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 9, "c"), (2, 5, "d")], "k long, n int, v string")
    pairs = successor_pairs(df, "k", "n", "v", bucket=4, with_last=True, n_rows=4)
    assert {tuple(r) for r in pairs.collect()} == {("a", "b"), ("b", "c"), ("c", None), ("d", None)}
    rows = spark.range(100).selectExpr("id DIV 10 AS k", "id % 10 AS n", "id AS v")
    plan = successor_pairs(rows, "k", "n", "v", bucket=4, n_rows=100)
    plan.collect()
    final = plan._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final
