"""Game level analyses and game feed resolution.

Standings, home advantage, attendance, durations, daily counts, run environment per venue,
parsed weather and wind, late-arriving pitch rows, and resolving re-sent game and at-bat rows
to their latest version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchyard.functions.codes import TAKEN_CODES
from pitchyard.functions.dates import MICROS_PER_DAY, day_start_micros, is_future, strict_date
from pitchyard.operators.joins import join_hot_aware
from pitchyard.operators.quantiles import exact_median
from pitchyard.operators.versions import latest_version
from pitchyard.plans.inputs import COMMON_CTES, current_at_bats, current_games, games_lookup, per_at_bat
from pitchyard.plans.jobs import feed_job

# A pitch row is late when it arrives more than this many days after its game day began.
LATE_AFTER_DAYS = 3


def games_latest(game_log: DataFrame) -> DataFrame:
    """Latest received version of each game, with the number of versions received."""
    return latest_version(game_log, "g_id", "updated_at", n_versions="n_versions")


def at_bats_latest(at_bats: DataFrame) -> DataFrame:
    """Latest received version of each at-bat."""
    return latest_version(at_bats, "ab_id", "loaded_at")


def _sides(games: DataFrame) -> DataFrame:
    """Each current game with two different teams, once from each side."""
    played = games.where(F.col("home_team") != F.col("away_team"))
    home = F.struct(
        F.col("home_team").alias("team"),
        F.col("home_final_score").alias("runs_for"),
        F.col("away_final_score").alias("runs_against"),
    )
    away = F.struct(
        F.col("away_team").alias("team"),
        F.col("away_final_score").alias("runs_for"),
        F.col("home_final_score").alias("runs_against"),
    )
    return played.select("season", F.inline(F.array(home, away)))


def team_standings(game_log: DataFrame) -> DataFrame:
    """Season standings per team: games, wins, losses, runs scored and allowed."""
    return (
        _sides(current_games(game_log))
        .groupBy("season", "team")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("runs_for") > F.col("runs_against")).cast("long").alias("wins"),
            F.count_if(F.col("runs_for") < F.col("runs_against")).cast("long").alias("losses"),
            F.sum("runs_for").cast("long").alias("runs_for"),
            F.sum("runs_against").cast("long").alias("runs_against"),
        )
    )


def home_win_share(game_log: DataFrame) -> DataFrame:
    """Share of decided games won by the home side, per season."""
    return (
        current_games(game_log)
        .where((F.col("home_team") != F.col("away_team")) & (F.col("home_final_score") != F.col("away_final_score")))
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("n_games"),
            F.count_if(F.col("home_final_score") > F.col("away_final_score")).cast("long").alias("home_wins"),
        )
        .withColumn("share", F.col("home_wins") / F.col("n_games"))
    )


def attendance_by_team(game_log: DataFrame) -> DataFrame:
    """Average home attendance per team and season; games without attendance are counted apart."""
    return (
        current_games(game_log)
        .groupBy("season", "home_team")
        .agg(
            F.count(F.lit(1)).alias("n_games"),
            F.count("attendance").alias("n_with_attendance"),
            F.avg("attendance").alias("avg_attendance"),
        )
    )


def game_duration_stats(game_log: DataFrame) -> DataFrame:
    """Game length per season: mean, exact median and maximum minutes."""
    games = current_games(game_log).where(F.col("elapsed_time").isNotNull())
    stats = games.groupBy("season").agg(
        F.avg("elapsed_time").alias("avg_minutes"), F.max("elapsed_time").alias("max_minutes")
    )
    medians = exact_median(games, ["season"], "elapsed_time", name="median_minutes", count_name="n_games")
    return medians.join(stats, "season").select(
        "season", "n_games", "avg_minutes", "median_minutes", "max_minutes"
    )


def daily_game_counts(game_log: DataFrame) -> DataFrame:
    """Number of current games on each valid calendar date."""
    return (
        current_games(game_log)
        .where(F.col("game_date").isNotNull())
        .groupBy("game_date")
        .agg(F.count(F.lit(1)).alias("n_games"))
    )


def runs_by_venue(game_log: DataFrame) -> DataFrame:
    """Games and average total runs per ballpark, venue names compared exactly."""
    return (
        latest_version(game_log, "g_id", "updated_at")
        .groupBy("venue_name")
        .agg(
            F.count(F.lit(1)).alias("n_games"),
            F.avg(F.col("home_final_score").cast("long") + F.col("away_final_score")).alias("avg_total_runs"),
        )
    )


def parse_game_conditions(game_log: DataFrame) -> DataFrame:
    """Temperature, sky, wind speed and wind direction parsed from each current game's text."""
    games = latest_version(game_log, "g_id", "updated_at")
    weather, wind = F.col("weather"), F.col("wind")
    weather_rest = F.when(F.instr(weather, ", ") > 0, F.substring_index(F.expr("substr(weather, instr(weather, ', ') + 2)"), ";", 1))
    wind_rest = F.when(F.instr(wind, ", ") > 0, F.expr("substr(wind, instr(wind, ', ') + 2)"))
    return games.select(
        "g_id",
        F.when(weather.rlike("^[0-9]+ degrees"), F.regexp_extract(weather, "^([0-9]+) degrees", 1))
        .try_cast("int").alias("temp_f"),
        F.nullif(F.lower(F.trim(weather_rest)), F.lit("")).alias("sky"),
        F.when(wind.rlike("^[0-9]+ mph"), F.regexp_extract(wind, "^([0-9]+) mph", 1)).try_cast("int").alias("wind_mph"),
        F.nullif(F.trim(wind_rest), F.lit("")).alias("wind_dir"),
    )


def list_future_games(game_log: DataFrame, as_of: dt.date | str | None = None, by: str = "year") -> DataFrame:
    """Raw game rows dated in the future relative to ``as_of`` (default today), by year or by day."""
    return game_log.where(is_future(strict_date("date"), as_of, by)).select("g_id", "date", "updated_at")


def game_date_validation(game_log: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows and games per date status: null, unparseable, future (after ``as_of``) or ok."""
    parsed = strict_date("date")
    status = (
        F.when(F.col("date").isNull(), "null")
        .when(parsed.isNull(), "unparseable")
        .when(is_future(parsed, as_of, by="day"), "future")
        .otherwise("ok")
    )
    return (
        game_log.select("g_id", status.alias("status"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("g_id").alias("n_games"))
    )


def late_arrivals(pitch_log: DataFrame, at_bats: DataFrame, game_log: DataFrame) -> DataFrame:
    """Per game: pitch rows that arrived more than three days after the game day, and the worst delay.

    Pitch rows are first counted per (at-bat, receive time), which merges repeats and batches, and
    only then joined to the at-bat's game day.
    """
    arrivals = pitch_log.groupBy("ab_id", "loaded_at").agg(F.count(F.lit(1)).alias("_rows"))
    game_day = (
        current_at_bats(at_bats).select("ab_id", "g_id")
        .join(games_lookup(game_log, ["g_id", "game_date"]), "g_id")
        .where(F.col("game_date").isNotNull())
        .withColumn("_day0", day_start_micros(F.col("game_date")))
    )
    late = (
        join_hot_aware(arrivals, game_day, "ab_id", hot_from=pitch_log)
        .withColumn("_delay", F.unix_micros("loaded_at") - F.col("_day0"))
        .where(F.col("_delay") > F.lit(LATE_AFTER_DAYS * MICROS_PER_DAY))
    )
    return late.groupBy("g_id", "game_date").agg(
        F.sum("_rows").cast("long").alias("n_late"),
        F.floor(F.max("_delay") / F.lit(MICROS_PER_DAY)).cast("int").alias("max_delay_days"),
    )


def umpire_called_strike_rate(pitch_log: DataFrame, at_bats: DataFrame, game_log: DataFrame) -> DataFrame:
    """Per home-plate umpire: taken pitches, called strikes and their share.

    Taken and called pitches are counted per at-bat first, then summed through at-bat and game.
    """
    per_ab = per_at_bat(
        pitch_log,
        n_taken=F.count_if(F.col("code").isin(*TAKEN_CODES)),
        n_called=F.count_if(F.col("code") == "C"),
    ).where(F.col("n_taken") > 0)
    umpires = games_lookup(game_log, ["g_id", "umpire_HP"]).select(
        "g_id", F.trim("umpire_HP").alias("umpire_HP")
    ).where(F.col("umpire_HP").isNotNull() & (F.col("umpire_HP") != ""))
    return (
        per_ab.join(current_at_bats(at_bats).select("ab_id", "g_id"), "ab_id")
        .join(umpires, "g_id")
        .groupBy("umpire_HP")
        .agg(F.sum("n_taken").cast("long").alias("n_taken"), F.sum("n_called").cast("long").alias("n_called"))
        .withColumn("rate", F.col("n_called") / F.col("n_taken"))
    )


def umpire_zone_accuracy(pitch_log: DataFrame, at_bats: DataFrame, game_log: DataFrame) -> DataFrame:
    """Per home-plate umpire: taken pitches with a known zone, and how many calls agree with it.

    A call agrees when a called strike lies in zones 1-9 or a ball in zones 11-14. Counted per
    at-bat first, then summed through at-bat and game.
    """
    in_zone, out_zone = F.col("zone").between(1, 9), F.col("zone").between(11, 14)
    called, ball = F.col("code") == "C", F.col("code").isin("B", "*B")
    per_ab = per_at_bat(
        pitch_log,
        n_taken=F.count_if(F.col("code").isin(*TAKEN_CODES) & (in_zone | out_zone)),
        n_correct=F.count_if((called & in_zone) | (ball & out_zone)),
        strikes_outside=F.count_if(called & out_zone),
        balls_inside=F.count_if(ball & in_zone),
    ).where(F.col("n_taken") > 0)
    umpires = games_lookup(game_log, ["g_id", "umpire_HP"]).select(
        "g_id", F.trim("umpire_HP").alias("umpire_HP")
    ).where(F.col("umpire_HP").isNotNull() & (F.col("umpire_HP") != ""))
    sums = ["n_taken", "n_correct", "strikes_outside", "balls_inside"]
    return (
        per_ab.join(current_at_bats(at_bats).select("ab_id", "g_id"), "ab_id")
        .join(umpires, "g_id")
        .groupBy("umpire_HP")
        .agg(*[F.sum(c).cast("long").alias(c) for c in sums])
        .withColumn("accuracy", F.col("n_correct") / F.col("n_taken"))
    )


games_latest_job = feed_job(games_latest, "game_log")
at_bats_latest_job = feed_job(at_bats_latest, "at_bats")
team_standings_job = feed_job(team_standings, "game_log")
home_win_share_job = feed_job(home_win_share, "game_log")
attendance_by_team_job = feed_job(attendance_by_team, "game_log")
game_duration_stats_job = feed_job(game_duration_stats, "game_log")
daily_game_counts_job = feed_job(daily_game_counts, "game_log")
runs_by_venue_job = feed_job(runs_by_venue, "game_log")
parse_game_conditions_job = feed_job(parse_game_conditions, "game_log")
list_future_games_job = feed_job(list_future_games, "game_log")
game_date_validation_job = feed_job(game_date_validation, "game_log")
late_arrivals_job = feed_job(late_arrivals, "pitch_log", "at_bats", "game_log")
umpire_called_strike_rate_job = feed_job(umpire_called_strike_rate, "pitch_log", "at_bats", "game_log")
umpire_zone_accuracy_job = feed_job(umpire_zone_accuracy, "pitch_log", "at_bats", "game_log")


_CTE = f"WITH {COMMON_CTES}"
_GAME_COLUMNS = (
    "g_id, attendance, away_final_score, away_team, date, elapsed_time, home_final_score, home_team, "
    "start_time, umpire_1B, umpire_2B, umpire_3B, umpire_HP, venue_name, weather, wind, delay, updated_at"
)
_AT_BAT_COLUMNS = "ab_id, batter_id, event, g_id, inning, o, p_score, p_throw, pitcher_id, stand, top, loaded_at"

GAMES_LATEST_SQL = f"""
SELECT {_GAME_COLUMNS}, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY g_id ORDER BY updated_at DESC) AS rn,
         COUNT(DISTINCT updated_at) OVER (PARTITION BY g_id) AS n_versions
  FROM game_log) WHERE rn = 1
"""

AT_BATS_LATEST_SQL = f"""
SELECT {_AT_BAT_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY ab_id ORDER BY loaded_at DESC) AS rn FROM at_bats) WHERE rn = 1
"""

TEAM_STANDINGS_SQL = f"""{_CTE},
sides AS (
  SELECT season, home_team AS team, home_final_score AS rf, away_final_score AS ra FROM cg WHERE home_team <> away_team
  UNION ALL
  SELECT season, away_team, away_final_score, home_final_score FROM cg WHERE home_team <> away_team)
SELECT season, team, COUNT(*) AS games, COUNT(*) FILTER (WHERE rf > ra) AS wins,
       COUNT(*) FILTER (WHERE rf < ra) AS losses, CAST(SUM(rf) AS BIGINT) AS runs_for,
       CAST(SUM(ra) AS BIGINT) AS runs_against
FROM sides GROUP BY season, team
"""

HOME_WIN_SHARE_SQL = f"""{_CTE}
SELECT season, COUNT(*) AS n_games, COUNT(*) FILTER (WHERE home_final_score > away_final_score) AS home_wins,
       (COUNT(*) FILTER (WHERE home_final_score > away_final_score))::DOUBLE / COUNT(*) AS share
FROM cg WHERE home_team <> away_team AND home_final_score <> away_final_score
GROUP BY season
"""

ATTENDANCE_BY_TEAM_SQL = f"""{_CTE}
SELECT season, home_team, COUNT(*) AS n_games, COUNT(attendance) AS n_with_attendance,
       AVG(attendance)::DOUBLE AS avg_attendance
FROM cg GROUP BY season, home_team
"""

GAME_DURATION_STATS_SQL = f"""{_CTE}
SELECT season, COUNT(*) AS n_games, AVG(elapsed_time)::DOUBLE AS avg_minutes,
       quantile_cont(elapsed_time, 0.5)::DOUBLE AS median_minutes, MAX(elapsed_time) AS max_minutes
FROM cg WHERE elapsed_time IS NOT NULL GROUP BY season
"""

DAILY_GAME_COUNTS_SQL = f"""{_CTE}
SELECT game_date, COUNT(*) AS n_games FROM cg WHERE game_date IS NOT NULL GROUP BY game_date
"""

RUNS_BY_VENUE_SQL = f"""{_CTE}
SELECT venue_name, COUNT(*) AS n_games,
       AVG(CAST(home_final_score AS BIGINT) + away_final_score)::DOUBLE AS avg_total_runs
FROM cg GROUP BY venue_name
"""

PARSE_GAME_CONDITIONS_SQL = f"""{_CTE}
SELECT g_id,
       CASE WHEN regexp_matches(weather, '^[0-9]+ degrees')
            THEN TRY_CAST(regexp_extract(weather, '^([0-9]+) degrees', 1) AS INTEGER) END AS temp_f,
       NULLIF(lower(trim(CASE WHEN strpos(weather, ', ') > 0
            THEN split_part(substr(weather, strpos(weather, ', ') + 2), ';', 1) END)), '') AS sky,
       CASE WHEN regexp_matches(wind, '^[0-9]+ mph')
            THEN TRY_CAST(regexp_extract(wind, '^([0-9]+) mph', 1) AS INTEGER) END AS wind_mph,
       NULLIF(trim(CASE WHEN strpos(wind, ', ') > 0 THEN substr(wind, strpos(wind, ', ') + 2) END), '') AS wind_dir
FROM cg
"""

LIST_FUTURE_GAMES_SQL = """
SELECT g_id, date, updated_at FROM game_log
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND year(TRY_CAST(date AS DATE)) > year(current_date)
"""

GAME_DATE_VALIDATION_SQL = """
SELECT status, COUNT(*) AS n_rows, COUNT(DISTINCT g_id) AS n_games FROM (
  SELECT g_id,
         CASE WHEN date IS NULL THEN 'null'
              WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(date AS DATE) IS NULL
                THEN 'unparseable'
              WHEN TRY_CAST(date AS DATE) > current_date THEN 'future'
              ELSE 'ok' END AS status
  FROM game_log)
GROUP BY status
"""

LATE_ARRIVALS_SQL = f"""{_CTE},
gd AS (SELECT cab.ab_id, cg.g_id, cg.game_date, epoch_us(cg.game_date::TIMESTAMP) AS day0
       FROM cab JOIN cg USING (g_id) WHERE cg.game_date IS NOT NULL),
late AS (SELECT gd.g_id, gd.game_date, epoch_us(pl.loaded_at) - gd.day0 AS delay
         FROM pitch_log pl JOIN gd USING (ab_id)
         WHERE epoch_us(pl.loaded_at) - gd.day0 > {LATE_AFTER_DAYS} * 86400000000)
SELECT g_id, game_date, COUNT(*) AS n_late, CAST(floor(MAX(delay) / 86400000000) AS INTEGER) AS max_delay_days
FROM late GROUP BY g_id, game_date
"""

UMPIRE_CALLED_STRIKE_RATE_SQL = f"""{_CTE}
SELECT trim(cg.umpire_HP) AS umpire_HP, COUNT(*) AS n_taken, COUNT(*) FILTER (WHERE dp.code = 'C') AS n_called,
       (COUNT(*) FILTER (WHERE dp.code = 'C'))::DOUBLE / COUNT(*) AS rate
FROM dp JOIN cab USING (ab_id) JOIN cg ON cab.g_id = cg.g_id
WHERE dp.code IN ('B', '*B', 'C') AND cg.umpire_HP IS NOT NULL AND trim(cg.umpire_HP) <> ''
GROUP BY 1
"""

UMPIRE_ZONE_ACCURACY_SQL = f"""{_CTE},
t AS (SELECT trim(cg.umpire_HP) AS umpire_HP, dp.code, dp.zone
      FROM dp JOIN cab USING (ab_id) JOIN cg ON cab.g_id = cg.g_id
      WHERE dp.code IN ('B', '*B', 'C') AND (dp.zone BETWEEN 1 AND 9 OR dp.zone BETWEEN 11 AND 14)
        AND cg.umpire_HP IS NOT NULL AND trim(cg.umpire_HP) <> '')
SELECT umpire_HP, COUNT(*) AS n_taken,
       COUNT(*) FILTER (WHERE (code = 'C' AND zone BETWEEN 1 AND 9) OR (code IN ('B', '*B') AND zone BETWEEN 11 AND 14))
         AS n_correct,
       COUNT(*) FILTER (WHERE code = 'C' AND zone BETWEEN 11 AND 14) AS strikes_outside,
       COUNT(*) FILTER (WHERE code IN ('B', '*B') AND zone BETWEEN 1 AND 9) AS balls_inside,
       (COUNT(*) FILTER (WHERE (code = 'C' AND zone BETWEEN 1 AND 9) OR (code IN ('B', '*B') AND zone BETWEEN 11 AND 14)))::DOUBLE
         / COUNT(*) AS accuracy
FROM t GROUP BY umpire_HP
"""
