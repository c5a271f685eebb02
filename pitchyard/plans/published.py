"""The published pitches and games tables, and the two analyst queries over pitches.

``build_pitches`` expands each at-bat to its pitches, attaches the batter's and pitcher's full
names and decodes the pitch codes, as ten text columns. ``build_games`` keeps ten text columns of
the game feed with upper-cased team codes. ``pitch_mix`` and ``batter_hits`` rank name-keyed counts
over the pitches table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard import schemas
from pitchyard.functions.codes import (
    PITCH_RESULT_LABELS,
    PITCH_TYPE_LABELS,
    decode_pitch_result,
    decode_pitch_type,
    decode_sql,
)
from pitchyard.functions.ids import as_text
from pitchyard.functions.names import full_name
from pitchyard.operators.joins import expand_left, sized_broadcast
from pitchyard.operators.ranking import global_position
from pitchyard.sources.raw import load_feeds
from pitchyard.storage import new_work_dir, store


def full_names(player_names: DataFrame) -> DataFrame:
    """``(id, full_name)`` from the player list; a repeated id stays repeated."""
    return player_names.select("id", full_name("first_name", "last_name").alias("full_name"))


def with_name(at_bats: DataFrame, names: DataFrame, role: str) -> DataFrame:
    """``at_bats`` with ``<role>_name``; a player listed n times gives n rows, one not listed a NULL name."""
    listed = names.select(F.col("id").alias(f"{role}_id"), F.col("full_name").alias(f"{role}_name"))
    return at_bats.join(listed, f"{role}_id", "left")


def build_pitches(pitch_log: DataFrame, at_bats: DataFrame, player_names: DataFrame) -> DataFrame:
    """The published pitches table: every at-bat row with each of its pitch rows, names and labels.

    An at-bat without pitches keeps one row with NULL pitch fields; a pitch without an at-bat is
    dropped; an id listed n times in the player list multiplies rows n-fold. Names are looked up on
    the at-bats before they are expanded to pitches (same rows, four times fewer lookups). The
    player list is broadcast only after its size is checked, and both roles join the same
    broadcast relation, so it is built once.
    """
    names = sized_broadcast(full_names(player_names))
    ab = at_bats.select("ab_id", "batter_id", "pitcher_id", "event", "g_id", "p_throw")
    at_bat_rows = with_name(with_name(ab, names, "batter"), names, "pitcher")
    pitches = pitch_log.select("ab_id", "code", "pitch_type")
    expanded = expand_left(at_bat_rows, pitches, "ab_id")
    return expanded.select(
        as_text("pitcher_id").alias("pitcher_id"),
        as_text("batter_id").alias("batter_id"),
        as_text("ab_id").alias("ab_id"),
        F.col("event").alias("ab_result"),
        as_text("g_id").alias("g_id"),
        F.col("p_throw"),
        decode_pitch_result("code").alias("pitch_result"),
        decode_pitch_type("pitch_type").alias("pitch_type"),
        F.col("batter_name"),
        F.col("pitcher_name"),
    )


def build_games(game_log: DataFrame) -> DataFrame:
    """The published games table: one row per game row, team codes upper-cased in place."""
    upper = {"home_team", "away_team"}
    return game_log.select(
        *[
            (F.upper(F.col(c)) if c in upper else as_text(c)).alias(c)
            for c in schemas.GAMES_COLUMNS
        ]
    )


def counted_pitches(pitch_log: DataFrame, at_bats: DataFrame, player_names: DataFrame) -> DataFrame:
    """The rows of the pitches table counted per at-bat and pitch type, as ``n_rows``, without building it.

    Pitches are counted before they meet their at-bat, so an at-bat with very many pitches is a few
    rows by then. An at-bat without pitches counts as the one row that it has in the table.
    """
    names = sized_broadcast(full_names(player_names))
    ab = at_bats.select("ab_id", "batter_id", "pitcher_id", F.col("event").alias("ab_result"))
    counts = pitch_log.groupBy("ab_id", decode_pitch_type("pitch_type").alias("pitch_type")).agg(F.count("*").alias("n_rows"))
    joined = with_name(with_name(ab, names, "batter"), names, "pitcher").join(counts, "ab_id", "left")
    return joined.withColumn("n_rows", F.coalesce("n_rows", F.lit(1)))


def pitch_mix(pitches: DataFrame, n_rows: Column | None = None) -> DataFrame:
    """(pitcher_name, pitch_type, n, rank): pitch rows per name and pitch type, ranked by n descending.

    ``pitches`` is the pitches table, or counts of its rows with ``n_rows`` saying how many each stands for.
    """
    n = F.sum(F.lit(1) if n_rows is None else n_rows).alias("n")
    counted = pitches.groupBy("pitcher_name", "pitch_type").agg(n)
    return global_position(counted, [F.col("n").desc(), F.col("pitcher_name").asc_nulls_last(), F.col("pitch_type").asc_nulls_last()])


def batter_hits(pitches: DataFrame, hit_results: tuple[str, ...] = ("hit",), n_rows: Column | None = None) -> DataFrame:
    """(batter_name, n, n_at_bats, rank): pitch rows of at-bats whose result is a hit, per batter name.

    ``n`` counts pitch rows, the documented measure; ``n_at_bats`` counts distinct at-bats beside it.
    ``pitches`` may be the table or counts of its rows, as in ``pitch_mix``.
    """
    n = F.sum(F.lit(1) if n_rows is None else n_rows).alias("n")
    hits = pitches.where(F.col("ab_result").isin(*hit_results))
    counted = hits.groupBy("batter_name").agg(n, F.count_distinct("ab_id").alias("n_at_bats"))
    return global_position(counted, [F.col("n").desc(), F.col("batter_name").asc_nulls_last()])


def build_pitches_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Writes the pitches table to ``output``, replacing earlier rows, and returns it."""
    f = load_feeds(spark, tables_dir)
    return store(build_pitches(f.pitch_log, f.at_bats, f.player_names), output or new_work_dir(spark, "pitches"))


def build_games_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Writes the games table to ``output``, replacing earlier rows, and returns it."""
    return store(build_games(load_feeds(spark, tables_dir).game_log), output or new_work_dir(spark, "games"))


def pitch_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = load_feeds(spark, tables_dir)
    return pitch_mix(counted_pitches(f.pitch_log, f.at_bats, f.player_names), n_rows=F.col("n_rows"))


def batter_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = load_feeds(spark, tables_dir)
    return batter_hits(counted_pitches(f.pitch_log, f.at_bats, f.player_names), n_rows=F.col("n_rows"))


# What the published pitches table holds, stated as SQL over the raw feeds.
BUILD_PITCHES_SQL = f"""
WITH names AS (
  SELECT id, first_name || ' ' || last_name AS full_name FROM player_names
),
ab AS (
  SELECT a.ab_id, a.batter_id, a.pitcher_id, a.event, a.g_id, a.p_throw,
         b.full_name AS batter_name, p.full_name AS pitcher_name
  FROM at_bats a
  LEFT JOIN names b ON a.batter_id = b.id
  LEFT JOIN names p ON a.pitcher_id = p.id
)
SELECT CAST(ab.pitcher_id AS VARCHAR) AS pitcher_id,
       CAST(ab.batter_id AS VARCHAR) AS batter_id,
       CAST(ab.ab_id AS VARCHAR) AS ab_id,
       ab.event AS ab_result,
       CAST(ab.g_id AS VARCHAR) AS g_id,
       ab.p_throw,
       {decode_sql('pl.code', PITCH_RESULT_LABELS)} AS pitch_result,
       {decode_sql('pl.pitch_type', PITCH_TYPE_LABELS)} AS pitch_type,
       ab.batter_name, ab.pitcher_name
FROM ab LEFT JOIN pitch_log pl ON ab.ab_id = pl.ab_id
"""

# The published games table, stated as SQL over the game feed.
BUILD_GAMES_SQL = """
SELECT CAST(attendance AS VARCHAR) AS attendance,
       CAST(away_final_score AS VARCHAR) AS away_final_score,
       upper(away_team) AS away_team,
       date,
       CAST(elapsed_time AS VARCHAR) AS elapsed_time,
       CAST(g_id AS VARCHAR) AS g_id,
       CAST(home_final_score AS VARCHAR) AS home_final_score,
       upper(home_team) AS home_team,
       start_time,
       weather
FROM game_log
"""

PITCH_MIX_SQL = f"""
WITH pitches AS ({BUILD_PITCHES_SQL}),
counted AS (SELECT pitcher_name, pitch_type, COUNT(*) AS n FROM pitches GROUP BY ALL)
SELECT pitcher_name, pitch_type, n,
       CAST(row_number() OVER (ORDER BY n DESC, pitcher_name ASC NULLS LAST,
                               pitch_type ASC NULLS LAST) AS BIGINT) AS rank
FROM counted
"""

BATTER_HITS_SQL = f"""
WITH pitches AS ({BUILD_PITCHES_SQL}),
counted AS (
  SELECT batter_name, COUNT(*) AS n, COUNT(DISTINCT ab_id) AS n_at_bats
  FROM pitches WHERE ab_result = 'hit' GROUP BY batter_name
)
SELECT batter_name, n, n_at_bats,
       CAST(row_number() OVER (ORDER BY n DESC, batter_name ASC NULLS LAST) AS BIGINT) AS rank
FROM counted
"""
