"""At-bat level analyses: hit and strikeout leaders, matchups, platoon splits, season lines.

All of them count each current at-bat once. Pitch counts join the at-bats already aggregated per
at-bat (see ``inputs.per_at_bat``), so no query here joins at the pitch level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchyard.functions.codes import normalized_code
from pitchyard.operators.ranking import competition_rank
from pitchyard.plans.inputs import (
    COMMON_CTES,
    at_bats_with_pitch_counts,
    current_at_bats,
    current_games,
    games_lookup,
    pitch_counts,
)
from pitchyard.plans.jobs import feed_job

WALK_EVENTS = ["walk", "intent walk"]


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def batter_hits_by_id(at_bats: DataFrame) -> DataFrame:
    """Per batter id: at-bats, hits and hit rate; NULL events count as at-bats without a hit."""
    return (
        current_at_bats(at_bats)
        .groupBy("batter_id")
        .agg(F.count(F.lit(1)).alias("n_at_bats"), _count_if(F.col("ev") == "hit").alias("n_hits"))
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_at_bats"))
    )


def _season_leaders(at_bats: DataFrame, player: str, event: str, measure: str, top: int) -> DataFrame:
    counted = (
        current_at_bats(at_bats)
        .where(F.col(player).isNotNull() & (F.col("ev") == event))
        .groupBy("season", player)
        .agg(F.count(F.lit(1)).alias(measure))
    )
    ranked = competition_rank(counted, ["season"], measure)
    return ranked.where(F.col("rank") <= top).select("season", player, measure, "rank")


def hit_leaders_by_season(at_bats: DataFrame, top: int = 10) -> DataFrame:
    """Top batters by hits per season; ties at the cut are all kept."""
    return _season_leaders(at_bats, "batter_id", "hit", "n_hits", top)


def strikeout_leaders(at_bats: DataFrame, top: int = 10) -> DataFrame:
    """Top pitchers by strikeouts per season; ties at the cut are all kept."""
    return _season_leaders(at_bats, "pitcher_id", "strikeout", "n_strikeouts", top)


def pitcher_batter_matchups(at_bats: DataFrame, pitch_log: DataFrame) -> DataFrame:
    """Head-to-head line of every (pitcher, batter) pair with at least one at-bat."""
    return (
        at_bats_with_pitch_counts(at_bats, pitch_log)
        .where(F.col("pitcher_id").isNotNull() & F.col("batter_id").isNotNull())
        .groupBy("pitcher_id", "batter_id")
        .agg(
            F.count(F.lit(1)).alias("n_at_bats"),
            _count_if(F.col("ev") == "hit").alias("n_hits"),
            _count_if(F.col("ev") == "strikeout").alias("n_strikeouts"),
            _count_if(F.col("ev").isin(*WALK_EVENTS)).alias("n_walks"),
            F.sum("n_pitches").cast("long").alias("n_pitches"),
        )
    )


def top_matchups(at_bats: DataFrame, pitch_log: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` pairs with the most pitches between them (a distributed top-k, then a rank)."""
    order = [
        F.col("n_pitches").desc(), F.col("n_at_bats").desc(), F.col("pitcher_id").asc(), F.col("batter_id").asc(),
    ]
    best = pitcher_batter_matchups(at_bats, pitch_log).orderBy(*order).limit(top)
    # At most ``top`` rows remain, so one task can number them.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def platoon_splits(at_bats: DataFrame) -> DataFrame:
    """Batter results split by the pitcher's throwing arm (L or R after trimming and upper-casing)."""
    return (
        current_at_bats(at_bats)
        .withColumn("p_throw", normalized_code("p_throw"))
        .where(F.col("p_throw").isin("L", "R"))
        .groupBy("batter_id", "p_throw")
        .agg(F.count(F.lit(1)).alias("n_at_bats"), _count_if(F.col("ev") == "hit").alias("n_hits"))
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_at_bats"))
    )


def at_bat_lengths(at_bats: DataFrame, pitch_log: DataFrame) -> DataFrame:
    """Number of at-bats per length in distinct pitches (0 for at-bats without pitches)."""
    ab = at_bats.select("ab_id").distinct()
    return (
        ab.join(pitch_counts(pitch_log), "ab_id", "left")
        .select(F.coalesce("n_pitches", F.lit(0)).cast("long").alias("k"))
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("n_at_bats"))
    )


def distinct_batters_faced(at_bats: DataFrame) -> DataFrame:
    """Exact number of different batters each pitcher faced."""
    return (
        current_at_bats(at_bats)
        .where(F.col("pitcher_id").isNotNull())
        .groupBy("pitcher_id")
        .agg(F.count_distinct("batter_id").alias("n_batters"))
    )


def distinct_batters_faced_approx(at_bats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the batters each pitcher faced: one fixed-size sketch per pitcher."""
    return (
        current_at_bats(at_bats)
        .where(F.col("pitcher_id").isNotNull())
        .groupBy("pitcher_id")
        .agg(F.approx_count_distinct("batter_id", rsd).cast("long").alias("n_batters"))
    )


def pitcher_season_summary(at_bats: DataFrame, pitch_log: DataFrame) -> DataFrame:
    """Season line per pitcher: games, batters faced, pitches, strikeouts, walks, hits allowed."""
    return (
        at_bats_with_pitch_counts(at_bats, pitch_log)
        .where(F.col("pitcher_id").isNotNull())
        .groupBy("pitcher_id", "season")
        .agg(
            F.count_distinct("g_id").alias("n_games"),
            F.count(F.lit(1)).alias("n_at_bats"),
            F.sum("n_pitches").cast("long").alias("n_pitches"),
            _count_if(F.col("ev") == "strikeout").alias("n_strikeouts"),
            _count_if(F.col("ev").isin(*WALK_EVENTS)).alias("n_walks"),
            _count_if(F.col("ev") == "hit").alias("n_hits_allowed"),
        )
    )


def batter_season_summary(at_bats: DataFrame, pitch_log: DataFrame) -> DataFrame:
    """Season line per batter: games, at-bats, pitches seen, hits, walks, strikeouts."""
    return (
        at_bats_with_pitch_counts(at_bats, pitch_log)
        .groupBy("batter_id", "season")
        .agg(
            F.count_distinct("g_id").alias("n_games"),
            F.count(F.lit(1)).alias("n_at_bats"),
            F.sum("n_pitches").cast("long").alias("n_pitches_seen"),
            _count_if(F.col("ev") == "hit").alias("n_hits"),
            _count_if(F.col("ev").isin(*WALK_EVENTS)).alias("n_walks"),
            _count_if(F.col("ev") == "strikeout").alias("n_strikeouts"),
        )
    )


def team_pitches_seen(at_bats: DataFrame, pitch_log: DataFrame, game_log: DataFrame) -> DataFrame:
    """At-bats and pitches seen per batting team and season (at-bats of unknown games are skipped)."""
    games = games_lookup(game_log, ["g_id", "home_team", "away_team"])
    return (
        at_bats_with_pitch_counts(at_bats, pitch_log)
        .join(games, "g_id", "inner")
        .withColumn("team", F.when(F.col("top"), F.col("away_team")).otherwise(F.col("home_team")))
        .groupBy("season", "team")
        .agg(F.count(F.lit(1)).alias("n_at_bats"), F.sum("n_pitches").cast("long").alias("n_pitches"))
    )


def pitches_per_game(at_bats: DataFrame, pitch_log: DataFrame, game_log: DataFrame) -> DataFrame:
    """Per game of the game feed: teams, date, and the at-bats and pitches recorded (0 when none)."""
    per_game = (
        at_bats_with_pitch_counts(at_bats, pitch_log)
        .groupBy("g_id")
        .agg(F.count(F.lit(1)).alias("n_at_bats"), F.sum("n_pitches").cast("long").alias("n_pitches"))
    )
    games = current_games(game_log).select("g_id", "home_team", "away_team", "game_date")
    return games.join(per_game, "g_id", "left").select(
        "g_id", "home_team", "away_team", "game_date",
        F.coalesce("n_at_bats", F.lit(0)).cast("long").alias("n_at_bats"),
        F.coalesce("n_pitches", F.lit(0)).cast("long").alias("n_pitches"),
    )


def pitcher_appearances(at_bats: DataFrame, pitch_log: DataFrame, game_log: DataFrame) -> DataFrame:
    """(pitcher_id, g_id, n_pitches, game_date) per pitcher appearance; game_date NULL when unknown."""
    thrown = (
        at_bats_with_pitch_counts(at_bats, pitch_log)
        .where(F.col("pitcher_id").isNotNull())
        .groupBy("pitcher_id", "g_id")
        .agg(F.sum("n_pitches").cast("long").alias("n_pitches"))
    )
    return thrown.join(games_lookup(game_log, ["g_id", "game_date"]), "g_id", "left")


def pitcher_game_workload(at_bats: DataFrame, pitch_log: DataFrame, game_log: DataFrame) -> DataFrame:
    """Pitches per pitcher appearance and days of rest since the pitcher's previous game day.

    The window runs per pitcher over appearances, whose number is bounded by the games played.
    """
    app = pitcher_appearances(at_bats, pitch_log, game_log)
    earlier = Window.partitionBy("pitcher_id").orderBy(F.unix_date("game_date")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    previous = F.max("game_date").over(earlier)
    return app.select(
        "pitcher_id", "g_id", "game_date", "n_pitches",
        F.when(F.col("game_date").isNotNull(), F.datediff("game_date", previous)).cast("int").alias("days_rest"),
    )


def rolling_pitch_load(
    at_bats: DataFrame, pitch_log: DataFrame, game_log: DataFrame, days: int = 7
) -> DataFrame:
    """Pitches and appearances over the ``days`` days ending on each appearance's game date."""
    app = pitcher_appearances(at_bats, pitch_log, game_log).where(F.col("game_date").isNotNull())
    span = Window.partitionBy("pitcher_id").orderBy(F.unix_date("game_date")).rangeBetween(-(days - 1), 0)
    return app.select(
        "pitcher_id", "g_id", "game_date",
        F.sum("n_pitches").over(span).cast("long").alias("pitches_7d"),
        F.count(F.lit(1)).over(span).alias("appearances_7d"),
    )


batter_hits_by_id_job = feed_job(batter_hits_by_id, "at_bats")
hit_leaders_by_season_job = feed_job(hit_leaders_by_season, "at_bats")
strikeout_leaders_job = feed_job(strikeout_leaders, "at_bats")
pitcher_batter_matchups_job = feed_job(pitcher_batter_matchups, "at_bats", "pitch_log")
top_matchups_job = feed_job(top_matchups, "at_bats", "pitch_log")
platoon_splits_job = feed_job(platoon_splits, "at_bats")
at_bat_lengths_job = feed_job(at_bat_lengths, "at_bats", "pitch_log")
distinct_batters_faced_job = feed_job(distinct_batters_faced, "at_bats")
distinct_batters_faced_approx_job = feed_job(distinct_batters_faced_approx, "at_bats")
pitcher_season_summary_job = feed_job(pitcher_season_summary, "at_bats", "pitch_log")
batter_season_summary_job = feed_job(batter_season_summary, "at_bats", "pitch_log")
team_pitches_seen_job = feed_job(team_pitches_seen, "at_bats", "pitch_log", "game_log")
pitches_per_game_job = feed_job(pitches_per_game, "at_bats", "pitch_log", "game_log")
pitcher_game_workload_job = feed_job(pitcher_game_workload, "at_bats", "pitch_log", "game_log")
rolling_pitch_load_job = feed_job(rolling_pitch_load, "at_bats", "pitch_log", "game_log")


_CTE = f"WITH {COMMON_CTES}"
_PER_AB = "pc AS (SELECT ab_id, COUNT(*) AS n FROM dp GROUP BY ab_id)"

BATTER_HITS_BY_ID_SQL = f"""{_CTE}
SELECT batter_id, COUNT(*) AS n_at_bats, COUNT(*) FILTER (WHERE ev = 'hit') AS n_hits,
       (COUNT(*) FILTER (WHERE ev = 'hit'))::DOUBLE / COUNT(*) AS hit_rate
FROM cab GROUP BY batter_id
"""

HIT_LEADERS_BY_SEASON_SQL = f"""{_CTE},
c AS (SELECT season, batter_id, COUNT(*) AS n_hits FROM cab WHERE ev = 'hit' GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY n_hits DESC) AS INTEGER) AS rank FROM c)
SELECT season, batter_id, n_hits, rank FROM r WHERE rank <= 10
"""

STRIKEOUT_LEADERS_SQL = f"""{_CTE},
c AS (SELECT season, pitcher_id, COUNT(*) AS n_strikeouts FROM cab
      WHERE ev = 'strikeout' AND pitcher_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY season ORDER BY n_strikeouts DESC) AS INTEGER) AS rank FROM c)
SELECT season, pitcher_id, n_strikeouts, rank FROM r WHERE rank <= 10
"""

PITCHER_BATTER_MATCHUPS_SQL = f"""{_CTE}, {_PER_AB}
SELECT pitcher_id, batter_id, COUNT(*) AS n_at_bats,
       COUNT(*) FILTER (WHERE ev = 'hit') AS n_hits,
       COUNT(*) FILTER (WHERE ev = 'strikeout') AS n_strikeouts,
       COUNT(*) FILTER (WHERE ev IN ('walk', 'intent walk')) AS n_walks,
       CAST(COALESCE(SUM(pc.n), 0) AS BIGINT) AS n_pitches
FROM cab LEFT JOIN pc USING (ab_id)
WHERE pitcher_id IS NOT NULL AND batter_id IS NOT NULL
GROUP BY pitcher_id, batter_id
"""

TOP_MATCHUPS_SQL = f"""
WITH m AS ({PITCHER_BATTER_MATCHUPS_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY n_pitches DESC, n_at_bats DESC, pitcher_id, batter_id) AS INTEGER) AS rank
FROM m ORDER BY rank LIMIT 100
"""

PLATOON_SPLITS_SQL = f"""{_CTE}
SELECT batter_id, upper(trim(p_throw)) AS p_throw, COUNT(*) AS n_at_bats,
       COUNT(*) FILTER (WHERE ev = 'hit') AS n_hits,
       (COUNT(*) FILTER (WHERE ev = 'hit'))::DOUBLE / COUNT(*) AS hit_rate
FROM cab WHERE upper(trim(p_throw)) IN ('L', 'R')
GROUP BY ALL
"""

AT_BAT_LENGTHS_SQL = f"""{_CTE}, {_PER_AB}
SELECT CAST(COALESCE(pc.n, 0) AS BIGINT) AS k, COUNT(*) AS n_at_bats
FROM (SELECT DISTINCT ab_id FROM at_bats) a LEFT JOIN pc USING (ab_id)
GROUP BY 1
"""

DISTINCT_BATTERS_FACED_SQL = f"""{_CTE}
SELECT pitcher_id, COUNT(DISTINCT batter_id) AS n_batters FROM cab
WHERE pitcher_id IS NOT NULL GROUP BY pitcher_id
"""

PITCHER_SEASON_SUMMARY_SQL = f"""{_CTE}, {_PER_AB}
SELECT pitcher_id, season, COUNT(DISTINCT g_id) AS n_games, COUNT(*) AS n_at_bats,
       CAST(COALESCE(SUM(pc.n), 0) AS BIGINT) AS n_pitches,
       COUNT(*) FILTER (WHERE ev = 'strikeout') AS n_strikeouts,
       COUNT(*) FILTER (WHERE ev IN ('walk', 'intent walk')) AS n_walks,
       COUNT(*) FILTER (WHERE ev = 'hit') AS n_hits_allowed
FROM cab LEFT JOIN pc USING (ab_id)
WHERE pitcher_id IS NOT NULL
GROUP BY pitcher_id, season
"""

BATTER_SEASON_SUMMARY_SQL = f"""{_CTE}, {_PER_AB}
SELECT batter_id, season, COUNT(DISTINCT g_id) AS n_games, COUNT(*) AS n_at_bats,
       CAST(COALESCE(SUM(pc.n), 0) AS BIGINT) AS n_pitches_seen,
       COUNT(*) FILTER (WHERE ev = 'hit') AS n_hits,
       COUNT(*) FILTER (WHERE ev IN ('walk', 'intent walk')) AS n_walks,
       COUNT(*) FILTER (WHERE ev = 'strikeout') AS n_strikeouts
FROM cab LEFT JOIN pc USING (ab_id)
GROUP BY batter_id, season
"""

TEAM_PITCHES_SEEN_SQL = f"""{_CTE}, {_PER_AB}
SELECT cab.season, CASE WHEN cab.top THEN cg.away_team ELSE cg.home_team END AS team,
       COUNT(*) AS n_at_bats, CAST(COALESCE(SUM(pc.n), 0) AS BIGINT) AS n_pitches
FROM cab JOIN cg USING (g_id) LEFT JOIN pc USING (ab_id)
GROUP BY 1, 2
"""

PITCHES_PER_GAME_SQL = f"""{_CTE}, {_PER_AB},
pg AS (SELECT g_id, COUNT(*) AS n_at_bats, CAST(COALESCE(SUM(pc.n), 0) AS BIGINT) AS n_pitches
       FROM cab LEFT JOIN pc USING (ab_id) GROUP BY g_id)
SELECT cg.g_id, cg.home_team, cg.away_team, cg.game_date,
       CAST(COALESCE(pg.n_at_bats, 0) AS BIGINT) AS n_at_bats,
       CAST(COALESCE(pg.n_pitches, 0) AS BIGINT) AS n_pitches
FROM cg LEFT JOIN pg USING (g_id)
"""

_APPEARANCES = f"""{_CTE}, {_PER_AB},
app AS (SELECT pitcher_id, g_id, CAST(COALESCE(SUM(pc.n), 0) AS BIGINT) AS n_pitches
        FROM cab LEFT JOIN pc USING (ab_id) WHERE pitcher_id IS NOT NULL GROUP BY pitcher_id, g_id),
a AS (SELECT app.*, cg.game_date FROM app LEFT JOIN cg USING (g_id))"""

PITCHER_GAME_WORKLOAD_SQL = f"""{_APPEARANCES}
SELECT pitcher_id, g_id, game_date, n_pitches,
       CAST(game_date - (SELECT MAX(b.game_date) FROM a b
                         WHERE b.pitcher_id = a.pitcher_id AND b.game_date < a.game_date) AS INTEGER) AS days_rest
FROM a
"""

ROLLING_PITCH_LOAD_SQL = f"""{_APPEARANCES}
SELECT pitcher_id, g_id, game_date, CAST(SUM(n_pitches) OVER w AS BIGINT) AS pitches_7d,
       COUNT(*) OVER w AS appearances_7d
FROM a WHERE game_date IS NOT NULL
WINDOW w AS (PARTITION BY pitcher_id ORDER BY game_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""
