import pytest
from oracle import assert_same

from pitchyard.plans import games as G

CASES = {
    "games_latest": (G.games_latest_job, G.GAMES_LATEST_SQL),
    "at_bats_latest": (G.at_bats_latest_job, G.AT_BATS_LATEST_SQL),
    "team_standings": (G.team_standings_job, G.TEAM_STANDINGS_SQL),
    "home_win_share": (G.home_win_share_job, G.HOME_WIN_SHARE_SQL),
    "attendance_by_team": (G.attendance_by_team_job, G.ATTENDANCE_BY_TEAM_SQL),
    "game_duration_stats": (G.game_duration_stats_job, G.GAME_DURATION_STATS_SQL),
    "daily_game_counts": (G.daily_game_counts_job, G.DAILY_GAME_COUNTS_SQL),
    "runs_by_venue": (G.runs_by_venue_job, G.RUNS_BY_VENUE_SQL),
    "parse_game_conditions": (G.parse_game_conditions_job, G.PARSE_GAME_CONDITIONS_SQL),
    "list_future_games": (G.list_future_games_job, G.LIST_FUTURE_GAMES_SQL),
    "game_date_validation": (G.game_date_validation_job, G.GAME_DATE_VALIDATION_SQL),
    "late_arrivals": (G.late_arrivals_job, G.LATE_ARRIVALS_SQL),
    "umpire_called_strike_rate": (G.umpire_called_strike_rate_job, G.UMPIRE_CALLED_STRIKE_RATE_SQL),
    "umpire_zone_accuracy": (G.umpire_zone_accuracy_job, G.UMPIRE_ZONE_ACCURACY_SQL),
}


@pytest.mark.parametrize("dirname", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, request, name, dirname):
    d = request.getfixturevalue(dirname)
    job, sql = CASES[name]
    assert_same(job(spark, d), sql, d)


def test_exact_median_even_odd_and_ties(spark):
    from pitchyard.operators.quantiles import exact_median

    rows = [("a", float(v)) for v in [5, 1, 3]] + [("b", float(v)) for v in [4, 1, 2, 2]] + [("c", None)] + [("d", 7.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v").collect()}
    assert got == {"a": (3, 3.0), "b": (4, 2.0), "d": (1, 7.5)}


def test_exact_median_large_group_uses_bracket(spark):
    from pitchyard.operators.quantiles import exact_median

    df = spark.range(0, 200001).selectExpr("'x' AS g", "CAST((id * 7919) % 200001 AS DOUBLE) AS v")
    [row] = exact_median(df, ["g"], "v", accuracy=1000).collect()
    assert (row.n, row.median) == (200001, 100000.0)


def test_parse_conditions_edge_text(spark):
    # Made-up weather and wind strings for the test.
    df = spark.createDataFrame(
        [(1, "72 degrees, Partly Cloudy ; roof open; late", "12 mph, Out to CF"),
         (2, "degrees, clear", "calm"), (3, "70 degrees,", "5 mph,  "), (4, None, None)],
        "g_id long, weather string, wind string",
    ).selectExpr("*", "timestamp'2020-01-01 00:00:00' AS updated_at")
    got = {r.g_id: tuple(r)[1:] for r in G.parse_game_conditions(df).collect()}
    assert got[1] == (72, "partly cloudy", 12, "Out to CF")
    assert got[2] == (None, "clear", None, None)
    assert got[3] == (70, None, 5, None)
    assert got[4] == (None, None, None, None)


def test_exact_median_of_very_many_equal_values(spark):
    from pyspark.sql import functions as F

    from pitchyard.operators.quantiles import exact_median

    df = spark.range(3_000_001).select(F.lit("g").alias("g"), F.when(F.col("id") < 1_500_000, 1.0).otherwise(2.5).alias("v"))
    assert exact_median(df, ["g"], "v").first().median == 2.5
    assert exact_median(df.where("id > 0"), ["g"], "v").first().median == 2.5
    assert exact_median(df.limit(3_000_000).where("id < 3000000"), ["g"], "v").first().median == 1.75
