"""Pitch level analyses: pitch-type mixes, outcomes, speeds, spin, locations and sequencing.

Queries that report per pitcher or per season aggregate the distinct pitches per at-bat first
(``inputs.per_at_bat``) and only then join the at-bats, so a hot at-bat id reaches the join as a
handful of pre-aggregated rows. Queries that must return individual pitches join at the pitch
level with ``join_hot_aware``: pitches of a hot at-bat meet a broadcast copy of that at-bat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchyard.functions.codes import (
    PITCH_RESULT_LABELS,
    PITCH_TYPE_LABELS,
    SWING_CODES,
    WHIFF_CODES,
    decode_pitch_result,
    decode_pitch_type,
    decode_sql,
    normalized_code,
)
from pitchyard.operators.joins import join_hot_aware, stored_broadcast
from pitchyard.operators.quantiles import exact_median
from pitchyard.operators.sequences import successor_pairs
from pitchyard.plans.inputs import (
    COMMON_CTES,
    clean_pitches,
    current_at_bats,
    games_lookup,
    per_at_bat,
    pitches_with_at_bats,
)
from pitchyard.plans.jobs import feed_job
from pitchyard.sources.raw import load_feeds
from pitchyard.storage import new_work_dir, store

# A release speed is a measurement only inside this range (mph); 0, 0.1 and 199.9 are sensor junk.
MEASURED_SPEED_RANGE = (40.0, 110.0)
# Plate-location cells of the heat map are this many feet wide and high.
HEATMAP_CELL_FEET = 0.5
# A pitch is a speed outlier when its z-score within (pitcher, pitch type) exceeds this.
OUTLIER_Z = 4.0


def _measured_speed() -> Column:
    lo, hi = MEASURED_SPEED_RANGE
    return F.col("start_speed").between(lo, hi)


def _per_pitcher(at_bats: DataFrame, per_ab: DataFrame, keys: list[str]) -> DataFrame:
    """Pre-aggregated pitch rows joined to their current at-bat's pitcher (non-NULL)."""
    ab = current_at_bats(at_bats).where(F.col("pitcher_id").isNotNull()).select("ab_id", *keys)
    return per_ab.join(ab, "ab_id")


def _with_share(df: DataFrame, within: list[str], n: str = "n", name: str = "share") -> DataFrame:
    """Add ``n`` / total ``n`` within ``within``; the windows run over already aggregated rows."""
    return df.withColumn(name, F.col(n) / F.sum(n).over(Window.partitionBy(*within)))


def decode_pitch_codes(pitch_log: DataFrame) -> DataFrame:
    """Every pitch row with its result and type codes replaced by readable labels."""
    return pitch_log.select(
        "ab_id", "pitch_num",
        decode_pitch_result("code").alias("pitch_result"),
        decode_pitch_type("pitch_type").alias("pitch_type"),
    )


def pitch_share_by_hand(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Pitch-type mix by pitcher arm and batter side."""
    per_ab = per_at_bat(pitch_log, ["ptype"], n=F.count(F.lit(1)))
    ab = current_at_bats(at_bats).select(
        "ab_id", normalized_code("p_throw").alias("p_throw"), normalized_code("stand").alias("stand")
    )
    counted = (
        per_ab.join(ab, "ab_id")
        .groupBy("p_throw", "stand", F.col("ptype").alias("pitch_type"))
        .agg(F.sum("n").cast("long").alias("n"))
    )
    return _with_share(counted, ["p_throw", "stand"])


def pitcher_arsenal(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Each pitcher's pitch types with counts, shares and rank within the pitcher."""
    per_ab = per_at_bat(pitch_log, ["ptype"], n=F.count(F.lit(1)))
    counted = (
        _per_pitcher(at_bats, per_ab, ["pitcher_id"])
        .groupBy("pitcher_id", F.col("ptype").alias("pitch_type"))
        .agg(F.sum("n").cast("long").alias("n"))
    )
    rank_w = Window.partitionBy("pitcher_id").orderBy(F.col("n").desc(), F.col("pitch_type").asc_nulls_last())
    return _with_share(counted, ["pitcher_id"]).withColumn("rank", F.row_number().over(rank_w).cast("int"))


def pitch_mix_by_season(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """League share of each pitch type per season."""
    per_ab = per_at_bat(pitch_log, ["ptype"], n=F.count(F.lit(1)))
    counted = (
        per_ab.join(current_at_bats(at_bats).select("ab_id", "season"), "ab_id")
        .groupBy("season", F.col("ptype").alias("pitch_type"))
        .agg(F.sum("n").cast("long").alias("n"))
    )
    return _with_share(counted, ["season"])


def pitch_result_by_type(pitch_log: DataFrame) -> DataFrame:
    """Counts and shares of each result code within each pitch type."""
    counted = (
        clean_pitches(pitch_log)
        .groupBy(F.col("ptype").alias("pitch_type"), "code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _with_share(counted, ["pitch_type"])


def whiff_rate_by_pitcher(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Swings, misses and miss rate per pitcher and pitch type."""
    per_ab = per_at_bat(
        pitch_log, ["ptype"],
        swings=F.count_if(F.col("code").isin(*SWING_CODES)),
        whiffs=F.count_if(F.col("code").isin(*WHIFF_CODES)),
    ).where(F.col("swings") > 0)
    return (
        _per_pitcher(at_bats, per_ab, ["pitcher_id"])
        .groupBy("pitcher_id", F.col("ptype").alias("pitch_type"))
        .agg(F.sum("swings").cast("long").alias("swings"), F.sum("whiffs").cast("long").alias("whiffs"))
        .withColumn("whiff_rate", F.col("whiffs") / F.col("swings"))
    )


def velocity_by_pitcher_type(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum measured release speed per pitcher and pitch type."""
    measured = F.when(_measured_speed(), F.col("start_speed"))
    per_ab = per_at_bat(
        pitch_log, ["ptype"],
        n=F.count(measured), s=F.sum(measured), lo=F.min(measured), hi=F.max(measured),
    ).where(F.col("n") > 0)
    return (
        _per_pitcher(at_bats, per_ab, ["pitcher_id"])
        .groupBy("pitcher_id", F.col("ptype").alias("pitch_type"))
        .agg(
            F.sum("n").cast("long").alias("n"), F.sum("s").alias("_s"),
            F.min("lo").alias("min_speed"), F.max("hi").alias("max_speed"),
        )
        .select("pitcher_id", "pitch_type", "n", (F.col("_s") / F.col("n")).alias("avg_speed"), "min_speed", "max_speed")
    )


def spin_rate_median(pitch_log: DataFrame) -> DataFrame:
    """Exact median spin rate per pitch type."""
    pitches = clean_pitches(pitch_log).select(F.col("ptype").alias("pitch_type"), "spin_rate")
    return exact_median(pitches, ["pitch_type"], "spin_rate", name="median_spin", count_name="n")


def speed_quantiles_approx(pitch_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of measured release speed per pitch type.

    One mergeable quantile sketch per pitch type; its rank error is at most n / ``accuracy``.
    """
    return (
        clean_pitches(pitch_log)
        .where(_measured_speed())
        .groupBy(F.col("ptype").alias("pitch_type"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("start_speed", [0.1, 0.5, 0.9], accuracy).alias("_q"),
        )
        .select("pitch_type", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["p10", "p50", "p90"])])
    )


def zone_heatmap(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Pitch counts per pitcher in half-foot plate-location cells."""
    cell = F.lit(HEATMAP_CELL_FEET)
    per_ab = per_at_bat(
        pitch_log.where(F.col("px").isNotNull() & F.col("pz").isNotNull()),
        [F.floor(F.col("px") / cell).cast("int").alias("cell_x"), F.floor(F.col("pz") / cell).cast("int").alias("cell_z")],
        n=F.count(F.lit(1)),
    )
    return (
        _per_pitcher(at_bats, per_ab, ["pitcher_id"])
        .groupBy("pitcher_id", "cell_x", "cell_z")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def count_state_outcomes(pitch_log: DataFrame) -> DataFrame:
    """Balls, strikes and balls in play per ball-strike count."""
    return (
        clean_pitches(pitch_log)
        .groupBy("b_count", "s_count")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("type") == "B").cast("long").alias("n_ball"),
            F.count_if(F.col("type") == "S").cast("long").alias("n_strike"),
            F.count_if(F.col("type") == "X").cast("long").alias("n_in_play"),
        )
    )


def first_pitch_strike_rate(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Per pitcher, the share of at-bats whose first pitch is a strike or put in play.

    Pitches are counted per (at-bat, pitch number) first; the first pitch number of each at-bat is
    then a ``min`` over those few rows, and at-bats with two different first pitches are skipped.
    """
    per_num = per_at_bat(
        pitch_log, ["pitch_num"], n=F.count(F.lit(1)), strike=F.max(F.col("type").isin("S", "X"))
    )
    first = per_num.groupBy("ab_id").agg(F.min(F.struct("pitch_num", "n", "strike")).alias("_f"))
    counted = first.where(F.col("_f.n") == 1).select("ab_id", F.col("_f.strike").alias("strike"))
    return (
        _per_pitcher(at_bats, counted, ["pitcher_id"])
        .groupBy("pitcher_id")
        .agg(F.count(F.lit(1)).alias("n_at_bats"), F.count_if("strike").cast("long").alias("n_first_strikes"))
        .withColumn("rate", F.col("n_first_strikes") / F.col("n_at_bats"))
    )


def pitch_sequence_transitions(pitch_log: DataFrame) -> DataFrame:
    """How often one pitch type follows another within an at-bat, and the share per preceding type.

    The deduplicated (ab_id, pitch_num, type) rows are stored once and read by both the clash
    check and the sequencing.
    """
    pitches = store(
        clean_pitches(pitch_log).select("ab_id", "pitch_num", "ptype"),
        new_work_dir(pitch_log.sparkSession, "pitch-sequences"),
    )
    clashes = pitches.groupBy("ab_id", "pitch_num").count().where("count > 1").select("ab_id", F.lit(True).alias("clash")).distinct()
    ordered = join_hot_aware(pitches, clashes, "ab_id", how="left").where("clash IS NULL").drop("clash")
    pairs = successor_pairs(ordered, "ab_id", "pitch_num", "ptype", names=("from_type", "to_type"))
    counted = pairs.groupBy("from_type", "to_type").agg(F.count(F.lit(1)).alias("n"))
    return _with_share(counted, ["from_type"])


def speed_outliers(pitch_log: DataFrame, at_bats: DataFrame, z: float = OUTLIER_Z) -> DataFrame:
    """Pitches whose release speed lies more than ``z`` standard deviations from the pitcher's
    mean for that pitch type (population deviation, groups with deviation 0 skipped).

    The measured pitches are stored once; the group statistics and the scoring both read them.
    """
    pitches = store(
        pitches_with_at_bats(pitch_log, at_bats, ["pitcher_id"])
        .where(F.col("pitcher_id").isNotNull() & F.col("start_speed").isNotNull())
        .select("ab_id", "pitch_num", "pitcher_id", F.col("ptype").alias("pitch_type"), "start_speed"),
        new_work_dir(pitch_log.sparkSession, "speed-pitches"),
    )
    stats = (
        pitches.groupBy("pitcher_id", "pitch_type")
        .agg(F.avg("start_speed").alias("_mean"), F.stddev_pop("start_speed").alias("_sd"))
        .where(F.col("_sd") > 0)
        .withColumnRenamed("pitch_type", "_type")
        .withColumnRenamed("pitcher_id", "_pitcher")
    )
    stats = stored_broadcast(stats, "speed-stats")
    cond = (pitches.pitcher_id == stats._pitcher) & pitches.pitch_type.eqNullSafe(stats._type)
    return (
        pitches.join(stats, cond)
        .withColumn("z", (F.col("start_speed") - F.col("_mean")) / F.col("_sd"))
        .where(F.abs("z") > F.lit(z))
        .select("ab_id", "pitch_num", "pitcher_id", "pitch_type", "start_speed", "z")
    )


# Location zones: 1-9 lie inside the strike zone, 11-14 outside it.
IN_ZONE = (1, 9)
OUT_ZONE = (11, 14)


def _in(col: str, bounds: tuple[int, int]) -> Column:
    return F.col(col).between(*bounds)


def batter_plate_discipline(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Per batter: pitches seen inside and outside the zone, swings at each, and the swing and chase rates.

    Counted per at-bat first, then summed per batter (rates are NULL when there is no such pitch).
    """
    swing = F.col("code").isin(*SWING_CODES)
    per_ab = per_at_bat(
        pitch_log,
        n=F.count(F.lit(1)),
        n_in_zone=F.count_if(_in("zone", IN_ZONE)),
        n_out_zone=F.count_if(_in("zone", OUT_ZONE)),
        zone_swings=F.count_if(swing & _in("zone", IN_ZONE)),
        chases=F.count_if(swing & _in("zone", OUT_ZONE)),
    )
    ab = current_at_bats(at_bats).select("ab_id", "batter_id")
    totals = per_ab.join(ab, "ab_id").groupBy("batter_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["n", "n_in_zone", "n_out_zone", "zone_swings", "chases"]]
    )
    return totals.select(
        "batter_id", F.col("n").alias("n_pitches"), "n_in_zone", "n_out_zone", "zone_swings", "chases",
        (F.col("zone_swings") / F.nullif(F.col("n_in_zone"), F.lit(0))).alias("zone_swing_rate"),
        (F.col("chases") / F.nullif(F.col("n_out_zone"), F.lit(0))).alias("chase_rate"),
    )


def batter_vs_pitch_type(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Per batter and pitch type: pitches seen, swings, misses, balls in play, and the miss rate.

    Counted per (at-bat, pitch type) first, then summed per batter.
    """
    per_ab = per_at_bat(
        pitch_log, ["ptype"],
        n=F.count(F.lit(1)),
        swings=F.count_if(F.col("code").isin(*SWING_CODES)),
        whiffs=F.count_if(F.col("code").isin(*WHIFF_CODES)),
        in_play=F.count_if(F.col("type") == "X"),
    )
    ab = current_at_bats(at_bats).select("ab_id", "batter_id")
    sums = ["n", "swings", "whiffs", "in_play"]
    return (
        per_ab.join(ab, "ab_id")
        .groupBy("batter_id", F.col("ptype").alias("pitch_type"))
        .agg(*[F.sum(c).cast("long").alias(c) for c in sums])
        .select(
            "batter_id", "pitch_type", F.col("n").alias("n_pitches"), "swings", "whiffs", "in_play",
            (F.col("whiffs") / F.nullif(F.col("swings"), F.lit(0))).alias("whiff_rate"),
        )
    )


PITCH_FACT_COLUMNS = [
    "ab_id", "pitch_num", "pitch_type", "code", "start_speed", "px", "pz", "batter_id", "pitcher_id",
    "event", "p_throw", "stand", "top", "g_id", "season", "game_date", "home_team", "away_team",
]


def pitch_facts(pitch_log: DataFrame, at_bats: DataFrame, game_log: DataFrame) -> DataFrame:
    """Every distinct pitch with its at-bat and game context (game fields NULL when the game is absent)."""
    pitches = pitches_with_at_bats(
        pitch_log, at_bats, ["batter_id", "pitcher_id", "ev", "p_throw", "stand", "top", "g_id", "season"]
    )
    games = games_lookup(game_log, ["g_id", "game_date", "home_team", "away_team"])
    return pitches.join(games, "g_id", "left").select(
        "ab_id", "pitch_num", F.col("ptype").alias("pitch_type"), "code", "start_speed", "px", "pz",
        "batter_id", "pitcher_id", F.col("ev").alias("event"), "p_throw", "stand", "top", "g_id", "season",
        "game_date", "home_team", "away_team",
    )


def write_pitch_facts(facts: DataFrame, path: str) -> DataFrame:
    """Store the pitch facts partitioned by season, replacing earlier contents; return the stored table.

    Rows are first gathered by season in parts of even size, so a season gets a few large files.
    """
    facts.hint("rebalance", "season").write.mode("overwrite").partitionBy("season").parquet(path)
    return facts.sparkSession.read.parquet(path).select(*PITCH_FACT_COLUMNS)


def pitch_fact_table_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build and store the pitch fact table (in a fresh folder under the shared work folder by default)."""
    f = load_feeds(spark, tables_dir)
    return write_pitch_facts(pitch_facts(f.pitch_log, f.at_bats, f.game_log), output or new_work_dir(spark, "pitch-facts"))


decode_pitch_codes_job = feed_job(decode_pitch_codes, "pitch_log")
pitch_share_by_hand_job = feed_job(pitch_share_by_hand, "pitch_log", "at_bats")
pitcher_arsenal_job = feed_job(pitcher_arsenal, "pitch_log", "at_bats")
pitch_mix_by_season_job = feed_job(pitch_mix_by_season, "pitch_log", "at_bats")
pitch_result_by_type_job = feed_job(pitch_result_by_type, "pitch_log")
whiff_rate_by_pitcher_job = feed_job(whiff_rate_by_pitcher, "pitch_log", "at_bats")
velocity_by_pitcher_type_job = feed_job(velocity_by_pitcher_type, "pitch_log", "at_bats")
spin_rate_median_job = feed_job(spin_rate_median, "pitch_log")
speed_quantiles_approx_job = feed_job(speed_quantiles_approx, "pitch_log")
zone_heatmap_job = feed_job(zone_heatmap, "pitch_log", "at_bats")
count_state_outcomes_job = feed_job(count_state_outcomes, "pitch_log")
first_pitch_strike_rate_job = feed_job(first_pitch_strike_rate, "pitch_log", "at_bats")
pitch_sequence_transitions_job = feed_job(pitch_sequence_transitions, "pitch_log")
speed_outliers_job = feed_job(speed_outliers, "pitch_log", "at_bats")
batter_plate_discipline_job = feed_job(batter_plate_discipline, "pitch_log", "at_bats")
batter_vs_pitch_type_job = feed_job(batter_vs_pitch_type, "pitch_log", "at_bats")


_CTE = f"WITH {COMMON_CTES}"

DECODE_PITCH_CODES_SQL = f"""
SELECT ab_id, pitch_num,
       {decode_sql('code', PITCH_RESULT_LABELS)} AS pitch_result,
       {decode_sql('pitch_type', PITCH_TYPE_LABELS)} AS pitch_type
FROM pitch_log
"""

PITCH_SHARE_BY_HAND_SQL = f"""{_CTE},
c AS (SELECT upper(trim(p_throw)) AS p_throw, upper(trim(stand)) AS stand, ptype AS pitch_type, COUNT(*) AS n
      FROM pj GROUP BY ALL)
SELECT *, n::DOUBLE / SUM(n) OVER (PARTITION BY p_throw, stand) AS share FROM c
"""

PITCHER_ARSENAL_SQL = f"""{_CTE},
c AS (SELECT pitcher_id, ptype AS pitch_type, COUNT(*) AS n FROM pj WHERE pitcher_id IS NOT NULL GROUP BY ALL)
SELECT *, n::DOUBLE / SUM(n) OVER (PARTITION BY pitcher_id) AS share,
       CAST(row_number() OVER (PARTITION BY pitcher_id ORDER BY n DESC, pitch_type ASC NULLS LAST) AS INTEGER) AS rank
FROM c
"""

PITCH_MIX_BY_SEASON_SQL = f"""{_CTE},
c AS (SELECT season, ptype AS pitch_type, COUNT(*) AS n FROM pj GROUP BY ALL)
SELECT *, n::DOUBLE / SUM(n) OVER (PARTITION BY season) AS share FROM c
"""

PITCH_RESULT_BY_TYPE_SQL = f"""{_CTE},
c AS (SELECT ptype AS pitch_type, code, COUNT(*) AS n FROM dp GROUP BY ALL)
SELECT *, n::DOUBLE / SUM(n) OVER (PARTITION BY pitch_type) AS share FROM c
"""

WHIFF_RATE_BY_PITCHER_SQL = f"""{_CTE},
c AS (SELECT pitcher_id, ptype AS pitch_type,
             COUNT(*) FILTER (WHERE code IN ('S','W','F','T','L','M','Q','R','X','D','E')) AS swings,
             COUNT(*) FILTER (WHERE code IN ('S','W','M','Q')) AS whiffs
      FROM pj WHERE pitcher_id IS NOT NULL GROUP BY ALL)
SELECT *, whiffs::DOUBLE / swings AS whiff_rate FROM c WHERE swings > 0
"""

VELOCITY_BY_PITCHER_TYPE_SQL = f"""{_CTE}
SELECT pitcher_id, ptype AS pitch_type, COUNT(*) AS n, AVG(start_speed) AS avg_speed,
       MIN(start_speed) AS min_speed, MAX(start_speed) AS max_speed
FROM pj WHERE pitcher_id IS NOT NULL AND start_speed BETWEEN 40 AND 110
GROUP BY ALL
"""

SPIN_RATE_MEDIAN_SQL = f"""{_CTE}
SELECT ptype AS pitch_type, COUNT(spin_rate) AS n, quantile_cont(spin_rate, 0.5) AS median_spin
FROM dp WHERE spin_rate IS NOT NULL GROUP BY ALL
"""

ZONE_HEATMAP_SQL = f"""{_CTE}
SELECT pitcher_id, CAST(floor(px / 0.5) AS INTEGER) AS cell_x, CAST(floor(pz / 0.5) AS INTEGER) AS cell_z,
       COUNT(*) AS n
FROM pj WHERE pitcher_id IS NOT NULL AND px IS NOT NULL AND pz IS NOT NULL
GROUP BY ALL
"""

COUNT_STATE_OUTCOMES_SQL = f"""{_CTE}
SELECT b_count, s_count, COUNT(*) AS n, COUNT(*) FILTER (WHERE type = 'B') AS n_ball,
       COUNT(*) FILTER (WHERE type = 'S') AS n_strike, COUNT(*) FILTER (WHERE type = 'X') AS n_in_play
FROM dp GROUP BY ALL
"""

FIRST_PITCH_STRIKE_RATE_SQL = f"""{_CTE},
first AS (SELECT ab_id, MIN(pitch_num) AS p FROM dp GROUP BY ab_id),
fp AS (SELECT dp.ab_id, COUNT(*) AS n, bool_or(dp.type IN ('S', 'X')) AS strike
       FROM dp JOIN first ON dp.ab_id = first.ab_id AND dp.pitch_num = first.p GROUP BY dp.ab_id)
SELECT cab.pitcher_id, COUNT(*) AS n_at_bats, COUNT(*) FILTER (WHERE fp.strike) AS n_first_strikes,
       (COUNT(*) FILTER (WHERE fp.strike))::DOUBLE / COUNT(*) AS rate
FROM fp JOIN cab USING (ab_id)
WHERE fp.n = 1 AND cab.pitcher_id IS NOT NULL
GROUP BY cab.pitcher_id
"""

PITCH_SEQUENCE_TRANSITIONS_SQL = f"""{_CTE},
bad AS (SELECT DISTINCT ab_id FROM dp GROUP BY ab_id, pitch_num HAVING COUNT(*) > 1),
seq AS (SELECT ptype AS from_type, lead(ptype) OVER w AS to_type, lead(pitch_num) OVER w AS nxt
        FROM dp WHERE ab_id NOT IN (SELECT ab_id FROM bad)
        WINDOW w AS (PARTITION BY ab_id ORDER BY pitch_num)),
c AS (SELECT from_type, to_type, COUNT(*) AS n FROM seq WHERE nxt IS NOT NULL GROUP BY ALL)
SELECT *, n::DOUBLE / SUM(n) OVER (PARTITION BY from_type) AS share FROM c
"""

SPEED_OUTLIERS_SQL = f"""{_CTE},
p AS (SELECT ab_id, pitch_num, pitcher_id, ptype AS pitch_type, start_speed FROM pj
      WHERE pitcher_id IS NOT NULL AND start_speed IS NOT NULL),
s AS (SELECT pitcher_id, pitch_type, AVG(start_speed) AS m, stddev_pop(start_speed) AS sd FROM p GROUP BY ALL)
SELECT p.ab_id, p.pitch_num, p.pitcher_id, p.pitch_type, p.start_speed, (p.start_speed - s.m) / s.sd AS z
FROM p JOIN s ON p.pitcher_id = s.pitcher_id AND p.pitch_type IS NOT DISTINCT FROM s.pitch_type
WHERE s.sd > 0 AND abs((p.start_speed - s.m) / s.sd) > 4
"""

PITCH_FACT_TABLE_SQL = f"""{_CTE}
SELECT pj.ab_id, pj.pitch_num, pj.ptype AS pitch_type, pj.code, pj.start_speed, pj.px, pj.pz, pj.batter_id,
       pj.pitcher_id, pj.ev AS event, pj.p_throw, pj.stand, pj.top, pj.g_id, pj.season, cg.game_date,
       cg.home_team, cg.away_team
FROM pj LEFT JOIN cg ON pj.g_id = cg.g_id
"""

BATTER_PLATE_DISCIPLINE_SQL = f"""{_CTE},
c AS (SELECT batter_id, COUNT(*) AS n_pitches,
             COUNT(*) FILTER (WHERE zone BETWEEN 1 AND 9) AS n_in_zone,
             COUNT(*) FILTER (WHERE zone BETWEEN 11 AND 14) AS n_out_zone,
             COUNT(*) FILTER (WHERE zone BETWEEN 1 AND 9 AND code IN ('S','W','F','T','L','M','Q','R','X','D','E'))
               AS zone_swings,
             COUNT(*) FILTER (WHERE zone BETWEEN 11 AND 14 AND code IN ('S','W','F','T','L','M','Q','R','X','D','E'))
               AS chases
      FROM pj GROUP BY batter_id)
SELECT *, zone_swings::DOUBLE / NULLIF(n_in_zone, 0) AS zone_swing_rate,
       chases::DOUBLE / NULLIF(n_out_zone, 0) AS chase_rate
FROM c
"""

BATTER_VS_PITCH_TYPE_SQL = f"""{_CTE},
c AS (SELECT batter_id, ptype AS pitch_type, COUNT(*) AS n_pitches,
             COUNT(*) FILTER (WHERE code IN ('S','W','F','T','L','M','Q','R','X','D','E')) AS swings,
             COUNT(*) FILTER (WHERE code IN ('S','W','M','Q')) AS whiffs,
             COUNT(*) FILTER (WHERE type = 'X') AS in_play
      FROM pj GROUP BY ALL)
SELECT *, whiffs::DOUBLE / NULLIF(swings, 0) AS whiff_rate FROM c
"""
