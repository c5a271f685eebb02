"""How players, teams and innings develop: fatigue, streaks, ratings over a season, expected runs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchyard.plans.inputs import COMMON_CTES, clean_pitches, current_at_bats, current_games
from pitchyard.plans.jobs import feed_job
from pitchyard.plans.models import season_solver

SITUATION = ["outs", "on_1b", "on_2b", "on_3b"]


def run_expectancy(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Runs scored in the rest of the half-inning, per number of outs and occupied bases.

    One situation is a pitch thrown at no balls and no strikes. Pitches are counted per at-bat,
    situation and score before they meet their at-bat, so very long at-bats are few rows by then.
    """
    known = F.expr("b_count = 0 AND s_count = 0 AND b_score IS NOT NULL AND on_1b IS NOT NULL AND on_2b IS NOT NULL AND on_3b IS NOT NULL")
    counts = clean_pitches(pitch_log).groupBy("ab_id", *SITUATION, "b_score").agg(F.count_if(known).alias("n"))
    half = ["g_id", "inning", "top"]
    placed = counts.join(current_at_bats(at_bats).select("ab_id", *half), "ab_id").groupBy(*half, *SITUATION, "b_score").agg(F.sum("n").alias("n"))
    runs = F.max("b_score").over(Window.partitionBy(*half)) - F.col("b_score")
    scored = placed.withColumn("runs", runs).where("n > 0")
    n = F.sum("n")
    return scored.groupBy(*SITUATION).agg(
        n.alias("n"), (F.sum(F.col("n") * F.col("runs")) / n).alias("avg_runs"),
        (F.sum(F.when(F.col("runs") > 0, F.col("n")).otherwise(0)) / n).alias("scoring_share"),
    )


def pitcher_fatigue(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Mean measured release speed of each pitcher's first, second, ... pitch of a game.

    Pitches equal in inning, at-bat and pitch number share a count, so they are summed up first. Each
    at-bat then starts where the pitcher's earlier ones in the game end, and only numbers within
    one at-bat have to be put in order.
    """
    measured = F.when(F.col("start_speed").between(40.0, 110.0), F.col("start_speed"))
    pitches = clean_pitches(pitch_log).groupBy("ab_id", "pitch_num").agg(F.count("*").alias("_all"), F.count(measured).alias("n"), F.sum(measured).alias("_speed"))
    ab = current_at_bats(at_bats).where("pitcher_id IS NOT NULL").select("ab_id", "pitcher_id", "g_id", "inning")
    earlier = Window.partitionBy("pitcher_id", "g_id").orderBy("inning", "ab_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = pitches.groupBy("ab_id").agg(F.sum("_all").alias("_all")).join(ab, "ab_id").select("ab_id", "pitcher_id", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("ab_id").orderBy("pitch_num").rowsBetween(Window.unboundedPreceding, -1)
    placed = pitches.withColumn("_before", F.coalesce(F.sum("_all").over(within), F.lit(0))).where("n > 0").join(starts, "ab_id")
    by_count = placed.groupBy("pitcher_id", (F.col("_start") + F.col("_before") + 1).alias("pitch_count"))
    return by_count.agg(F.sum("n").alias("n"), (F.sum("_speed") / F.sum("n")).alias("avg_speed"))


def hit_streaks(at_bats: DataFrame, game_log: DataFrame) -> DataFrame:
    """Each batter's longest run of consecutive games with a hit; the earliest of equally long ones.

    Games without a valid date are left out. Windows run over one batter's games, a bounded number.
    """
    hit = F.max(F.coalesce(F.col("ev") == "hit", F.lit(False))).alias("hit")
    games = current_games(game_log).where("game_date IS NOT NULL").select("g_id", "game_date")
    played = current_at_bats(at_bats).groupBy("batter_id", "g_id").agg(hit).join(games, "g_id")
    order = Window.partitionBy("batter_id").orderBy("game_date", "g_id")
    misses = F.count_if(~F.col("hit")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("streak")
    streaks = played.select("batter_id", "game_date", "hit", misses).where("hit").groupBy("batter_id", "streak")
    found = streaks.agg(F.count("*").alias("n_games"), F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"))
    best = F.max(F.struct("n_games", (-F.col("streak")).alias("earliest"), "first_date", "last_date")).alias("best")
    return found.groupBy("batter_id").agg(best).select("batter_id", "best.n_games", "best.first_date", "best.last_date")


def team_rating_history(game_log: DataFrame) -> DataFrame:
    """Team ratings as in ``models.team_ratings`` after each month of a season, from all its games so far.

    Margins are summed per month and pair of teams first; a month is then solved from at most twelve
    rows per pair, however many games were played.
    """
    dated = current_games(game_log).where("home_team <> away_team AND year(game_date) = season").withColumn("month", F.month("game_date"))
    margin = F.col("home_final_score").cast("double") - F.col("away_final_score")
    pairs = dated.groupBy("season", "month", "home_team", "away_team").agg(F.count("*").alias("n"), F.sum(margin).alias("margin_sum"))
    months = dated.select("season", F.col("month").alias("upto")).distinct()
    so_far = pairs.join(months, "season").where("month <= upto")
    solve = season_solver()

    def solve_month(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return solve(rows).assign(month=key[1])

    found = so_far.groupBy("season", "upto").applyInPandas(solve_month, "season int, team string, rating double, home_edge double, month int")
    return found.select("season", "month", "team", "rating", "home_edge")


run_expectancy_job = feed_job(run_expectancy, "pitch_log", "at_bats")
pitcher_fatigue_job = feed_job(pitcher_fatigue, "pitch_log", "at_bats")
hit_streaks_job = feed_job(hit_streaks, "at_bats", "game_log")
team_rating_history_job = feed_job(team_rating_history, "game_log")

RUN_EXPECTANCY_SQL = f"""
WITH {COMMON_CTES},
p AS (SELECT dp.*, cab.g_id, cab.inning, cab.top FROM dp JOIN cab USING (ab_id)),
s AS (SELECT *, MAX(b_score) OVER (PARTITION BY g_id, inning, top) - b_score AS runs FROM p)
SELECT outs, on_1b, on_2b, on_3b, COUNT(*) AS n, AVG(runs) AS avg_runs, AVG(CAST(runs > 0 AS INTEGER)) AS scoring_share
FROM s WHERE b_count = 0 AND s_count = 0 AND b_score IS NOT NULL AND on_1b IS NOT NULL AND on_2b IS NOT NULL AND on_3b IS NOT NULL
GROUP BY ALL
"""

PITCHER_FATIGUE_SQL = f"""
WITH {COMMON_CTES},
p AS (SELECT dp.pitch_num, dp.start_speed, dp.ab_id, cab.pitcher_id, cab.g_id, cab.inning FROM dp JOIN cab USING (ab_id) WHERE cab.pitcher_id IS NOT NULL),
o AS (SELECT *, rank() OVER (PARTITION BY pitcher_id, g_id ORDER BY inning, ab_id, pitch_num) AS pitch_count FROM p)
SELECT pitcher_id, pitch_count, COUNT(*) AS n, AVG(start_speed) AS avg_speed FROM o WHERE start_speed BETWEEN 40 AND 110 GROUP BY ALL
"""

HIT_STREAKS_SQL = f"""
WITH {COMMON_CTES},
g AS (SELECT batter_id, g_id, game_date, bool_or(COALESCE(ev = 'hit', FALSE)) AS hit FROM cab JOIN (SELECT g_id, game_date FROM cg) USING (g_id)
      WHERE game_date IS NOT NULL GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY batter_id ORDER BY game_date, g_id)
             - row_number() OVER (PARTITION BY batter_id, hit ORDER BY game_date, g_id) AS run FROM g),
s AS (SELECT batter_id, run, COUNT(*) AS n_games, MIN(game_date) AS first_date, MAX(game_date) AS last_date FROM n WHERE hit GROUP BY ALL)
SELECT batter_id, n_games, first_date, last_date FROM s
QUALIFY row_number() OVER (PARTITION BY batter_id ORDER BY n_games DESC, run) = 1
"""
