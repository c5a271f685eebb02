"""Cleaned views of the raw feeds that the analyst queries share.

* current at-bats: per ``ab_id`` the row received last;
* current games: per ``g_id`` the row received last;
* distinct pitches: pitch rows compared on every column except ``loaded_at``;
* per-at-bat pitch aggregates, so that pitch counts reach the at-bats pre-aggregated.

The last point matters for skew: a placeholder at-bat collects a large share of all pitches.
Counting pitches per at-bat first turns that hot key into a single row before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchyard.functions.codes import normalized_code, normalized_event
from pitchyard.functions.dates import strict_date
from pitchyard.functions.ids import season_of_game
from pitchyard.operators.dedup import distinct_pitches
from pitchyard.operators.joins import HOT_KEY_MIN_ROWS, join_hot_aware, stored_broadcast
from pitchyard.operators.versions import latest_version

# Games are one row per game; broadcast the current games when at most this many.
GAMES_BROADCAST_MAX_ROWS = 2_000_000


def current_at_bats(at_bats: DataFrame) -> DataFrame:
    """Per ab_id, the at-bat row with the greatest loaded_at, plus ``ev`` (trimmed, lower-cased event)
    and ``season`` (from g_id)."""
    return latest_version(at_bats, "ab_id", "loaded_at").withColumns(
        {"ev": normalized_event("event"), "season": season_of_game("g_id")}
    )


def current_games(game_log: DataFrame) -> DataFrame:
    """Per g_id, the game row with the greatest updated_at, with normalised team codes,
    ``season`` and ``game_date`` (NULL unless the date text is a valid ``yyyy-MM-dd``)."""
    return latest_version(game_log, "g_id", "updated_at").withColumns(
        {
            "home_team": normalized_code("home_team"),
            "away_team": normalized_code("away_team"),
            "season": season_of_game("g_id"),
            "game_date": strict_date("date"),
        }
    )


def games_lookup(game_log: DataFrame, columns: list[str]) -> DataFrame:
    """Current games reduced to ``columns``, stored once and broadcast when proven small."""
    return stored_broadcast(current_games(game_log).select(*columns), "games-lookup", GAMES_BROADCAST_MAX_ROWS)


def clean_pitches(pitch_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct pitch rows, or those ``columns`` of them, with ``ptype`` = pitch_type trimmed and upper-cased."""
    return distinct_pitches(pitch_log, columns).withColumn("ptype", normalized_code("pitch_type"))


def per_at_bat(pitch_log: DataFrame, keys: list[str | Column] | None = None, **aggs: Column) -> DataFrame:
    """Aggregate distinct pitches per ab_id (and optional extra keys) before any join.

    Default aggregate: ``n_pitches``. The partial aggregate collapses a hot at-bat to a handful of rows.
    """
    aggs = aggs or {"n_pitches": F.count(F.lit(1))}
    return clean_pitches(pitch_log).groupBy("ab_id", *(keys or [])).agg(
        *[a.alias(n) for n, a in aggs.items()]
    )


def pitch_counts(pitch_log: DataFrame) -> DataFrame:
    """(ab_id, n_pitches) over distinct pitches."""
    return per_at_bat(pitch_log)


def at_bats_with_pitch_counts(at_bats: DataFrame, pitch_log: DataFrame) -> DataFrame:
    """Current at-bats with ``n_pitches`` (0 when none arrived); one row per at-bat, no pitch-level join."""
    return current_at_bats(at_bats).join(pitch_counts(pitch_log), "ab_id", "left").withColumn(
        "n_pitches", F.coalesce("n_pitches", F.lit(0)).cast("long")
    )


def pitches_with_at_bats(
    pitch_log: DataFrame, at_bats: DataFrame, at_bat_columns: list[str], hot_key_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Distinct pitches joined to their current at-bat (pitches without one are dropped).

    A pitch-level join: pitches of a hot at-bat meet a broadcast copy of that at-bat instead of
    being shuffled into one task (``join_hot_aware``).
    """
    ab = current_at_bats(at_bats).select("ab_id", *[c for c in at_bat_columns if c != "ab_id"])
    return join_hot_aware(clean_pitches(pitch_log), ab, "ab_id", hot_key_rows, hot_from=pitch_log)


# The same views stated as DuckDB SQL, for use as common table expressions in query oracles.
CURRENT_AT_BATS_SQL = """
SELECT * EXCLUDE (rn), lower(trim(event)) AS ev, CAST(g_id // 1000000000 AS INTEGER) AS season
FROM (SELECT *, row_number() OVER (PARTITION BY ab_id ORDER BY loaded_at DESC) AS rn FROM at_bats)
WHERE rn = 1
"""

CURRENT_GAMES_SQL = """
SELECT * EXCLUDE (rn, home_team, away_team),
       upper(trim(home_team)) AS home_team, upper(trim(away_team)) AS away_team,
       CAST(g_id // 1000000000 AS INTEGER) AS season,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS game_date
FROM (SELECT *, row_number() OVER (PARTITION BY g_id ORDER BY updated_at DESC) AS rn FROM game_log)
WHERE rn = 1
"""

DISTINCT_PITCHES_SQL = """
SELECT *, upper(trim(pitch_type)) AS ptype FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM pitch_log)
"""

# Common table expressions: cab (current at-bats), cg (current games), dp (distinct pitches),
# pj (distinct pitches joined to their current at-bat).
COMMON_CTES = f"""
cab AS ({CURRENT_AT_BATS_SQL}),
cg AS ({CURRENT_GAMES_SQL}),
dp AS ({DISTINCT_PITCHES_SQL}),
pj AS (SELECT dp.*, cab.batter_id, cab.pitcher_id, cab.event, cab.ev, cab.g_id, cab.p_throw,
              cab.stand, cab.top, cab.season
       FROM dp JOIN cab USING (ab_id))
"""
