"""Looking behind the feeds: what was known when, people listed twice, and people in two places at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchyard.functions.dates import strict_date
from pitchyard.operators.joins import HOT_KEY_MIN_ROWS
from pitchyard.operators.similar_text import one_error_pairs
from pitchyard.operators.time_joins import as_of_join, overlaps
from pitchyard.operators.versions import latest_version
from pitchyard.plans.jobs import feed_job
from pitchyard.plans.quality import _CLEAN, player_name_cleanup
from pitchyard.storage import new_work_dir, store

UMPIRE_POSITIONS = ("1B", "2B", "3B", "HP")
#: Minutes of a time bin in which games meet; most games touch one or two.
BIN_MINUTES = 360


def pitches_as_of_at_bat(pitch_log: DataFrame, at_bats: DataFrame, hot_key_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Each raw pitch with the at-bat version known when it arrived, and the event as known today.

    Explains what earlier reports showed: a version received after a pitch never changes its ``event_then``.
    """
    versions = at_bats.select("ab_id", F.col("loaded_at").alias("known_at"), "batter_id", "pitcher_id", F.col("event").alias("event_then"))
    now = latest_version(at_bats.select("ab_id", "loaded_at", "event"), "ab_id", "loaded_at").select("ab_id", F.col("event").alias("event_now"))
    pitches = pitch_log.select("ab_id", "pitch_num", "code", "loaded_at")
    found = as_of_join(pitches, versions, "ab_id", "loaded_at", "known_at", hot_key_rows, always=now)
    return found.select(*pitches.columns, "known_at", "batter_id", "pitcher_id", "event_then", "event_now")


def umpire_double_bookings(game_log: DataFrame) -> DataFrame:
    """Umpires listed in two positions at the same time, in one game or two, with the minutes that both share.

    Reveals wrong names, dates or start times. Games without a valid date, start time and length are left out.
    """
    games = latest_version(game_log, "g_id", "updated_at").select("g_id", "date", "start_time", "elapsed_time", *[f"umpire_{p}" for p in UMPIRE_POSITIONS])
    clock = r"^(0?[1-9]|1[0-2]):([0-5][0-9]) ([AP])M\z"
    hour, minute, half = (F.regexp_extract("start_time", clock, i) for i in (1, 2, 3))
    minutes = hour.cast("int") % 12 * 60 + minute.cast("int") + F.when(half == "P", 720).otherwise(0)
    valid = games.where(F.col("start_time").rlike(clock) & strict_date("date").isNotNull() & (F.col("elapsed_time") >= 1))
    start = F.unix_date(strict_date("date")).cast("long") * 1440 + minutes
    listed = F.inline(F.array(*[F.struct(F.lit(p).alias("position"), F.trim(f"umpire_{p}").alias("umpire")) for p in UMPIRE_POSITIONS]))
    listings = valid.select("g_id", start.alias("start"), (start + F.col("elapsed_time")).alias("end"), listed).where("umpire <> ''")
    pairs = overlaps(listings, "umpire", "start", "end", ["g_id", "position"], BIN_MINUTES)
    shared = F.least("a.end", "b.end") - F.greatest("a.start", "b.start")
    return pairs.select(
        "a.umpire", F.col("a.g_id").alias("g_id_1"), F.col("a.position").alias("position_1"),
        F.col("b.g_id").alias("g_id_2"), F.col("b.position").alias("position_2"), shared.cast("int").alias("overlap_minutes"),
    )


def same_player_candidates(player_names: DataFrame) -> DataFrame:
    """Pairs of player ids whose names are equal but for case (distance 0) or one typing error (distance 1)."""
    cleaned = player_name_cleanup(player_names).where("full_name IS NOT NULL").select("id", "full_name", F.lower("full_name").alias("name"))
    names = store(cleaned, new_work_dir(player_names.sparkSession, "names"))
    close = one_error_pairs(names, "name").select("a", "b", F.lit(1).alias("distance"))
    same = names.groupBy("name").count().where("count > 1").select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(0).alias("distance"))
    one, two = (names.select(F.col("name").alias(n), F.struct("id", "full_name").alias(f"player_{n}")) for n in "ab")
    met = close.union(same).join(one, "a").join(two, "b").where((F.col("distance") == 1) | (F.col("player_a.id") < F.col("player_b.id")))
    first, second = F.least("player_a", "player_b"), F.greatest("player_a", "player_b")
    return met.select(
        first["id"].alias("id_a"), second["id"].alias("id_b"), first["full_name"].alias("name_a"), second["full_name"].alias("name_b"), "distance",
    )


pitches_as_of_at_bat_job = feed_job(pitches_as_of_at_bat, "pitch_log", "at_bats")
umpire_double_bookings_job = feed_job(umpire_double_bookings, "game_log")
same_player_candidates_job = feed_job(same_player_candidates, "player_names")

# ---------------------------------------------------------------- the same results as DuckDB SQL

PITCHES_AS_OF_AT_BAT_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ab_id, loaded_at) AS copy FROM at_bats) WHERE copy = 1),
now AS (SELECT ab_id, arg_max(struct_pack(event := event), loaded_at).event AS event_now FROM v GROUP BY ab_id)
SELECT p.ab_id, p.pitch_num, p.code, p.loaded_at, v.loaded_at AS known_at, v.batter_id, v.pitcher_id, v.event AS event_then, now.event_now
FROM pitch_log p ASOF LEFT JOIN v ON p.ab_id = v.ab_id AND p.loaded_at >= v.loaded_at LEFT JOIN now ON p.ab_id = now.ab_id
"""

UMPIRE_DOUBLE_BOOKINGS_SQL = r"""
WITH cg AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY g_id ORDER BY updated_at DESC) AS rn FROM game_log) WHERE rn = 1),
g AS (SELECT *, TRY_CAST(date AS DATE) + to_minutes(
          CAST(regexp_extract(start_time, '^\d+') AS INT) % 12 * 60 + CAST(regexp_extract(start_time, ':(\d\d)', 1) AS INT)
          + CASE WHEN start_time LIKE '%PM' THEN 720 ELSE 0 END) AS s
      FROM cg WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL AND elapsed_time >= 1
        AND regexp_full_match(start_time, '(0?[1-9]|1[0-2]):[0-5][0-9] (AM|PM)')),
l AS (SELECT trim(u) AS umpire, g_id, position, s, s + to_minutes(elapsed_time) AS e
      FROM (SELECT g_id, s, elapsed_time, unnest([umpire_1B, umpire_2B, umpire_3B, umpire_HP]) AS u, unnest(['1B', '2B', '3B', 'HP']) AS position FROM g)
      WHERE trim(u) <> '')
SELECT a.umpire, a.g_id AS g_id_1, a.position AS position_1, b.g_id AS g_id_2, b.position AS position_2,
       CAST(date_diff('minute', greatest(a.s, b.s), least(a.e, b.e)) AS INT) AS overlap_minutes
FROM l a JOIN l b ON a.umpire = b.umpire AND (a.g_id < b.g_id OR a.g_id = b.g_id AND a.position < b.position) AND a.s < b.e AND b.s < a.e
"""

SAME_PLAYER_CANDIDATES_SQL = f"""
WITH c AS (SELECT id, {_CLEAN.format('first_name')} AS f, {_CLEAN.format('last_name')} AS l FROM player_names),
p AS (SELECT id, f, l, COUNT(*) AS n FROM c GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, f ASC NULLS LAST, l ASC NULLS LAST) AS rn FROM p),
k AS (SELECT id, CASE WHEN f IS NULL THEN l ELSE f || ' ' || l END AS name FROM b WHERE rn = 1 AND l IS NOT NULL),
m AS (SELECT a.id AS id_a, b.id AS id_b, a.name AS name_a, b.name AS name_b, damerau_levenshtein(lower(a.name), lower(b.name)) AS distance
      FROM k a JOIN k b ON a.id < b.id AND abs(length(a.name) - length(b.name)) <= 3)
SELECT id_a, id_b, name_a, name_b, CAST(distance AS INT) AS distance FROM m WHERE distance <= 1
"""
