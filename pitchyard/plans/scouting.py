"""Which pitches work, and which pitchers to send against a batter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchyard.functions.codes import SWING_CODES, WHIFF_CODES
from pitchyard.operators.joins import stored_broadcast
from pitchyard.operators.sequences import successor_pairs
from pitchyard.plans.inputs import COMMON_CTES, clean_pitches, current_at_bats, per_at_bat
from pitchyard.plans.jobs import feed_job
from pitchyard.plans.models import MIN_PITCHES, NEIGHBOURS, best_matches
from pitchyard.storage import new_work_dir, store

#: Swings at the league's rate that are added to a batter's own for each pitch type.
PRIOR_SWINGS = 50


def pitch_values(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """How much each pitcher's pitch types change the batter's chance of a hit, on average; negative helps the pitcher.

    The chance before a pitch is the share of hits among all pitches thrown at its count; after an at-bat's last pitch
    it is 1 or 0. At-bats with two pitches of one number have no order and are left out. Steps from count to count are
    summed up per at-bat before they meet it, so a very long at-bat is few rows by then.
    """
    spark = pitch_log.sparkSession
    here = F.struct("ab_id", "ptype", "b_count", "s_count")
    pitches = clean_pitches(pitch_log, ["ab_id", "pitch_num", "pitch_type", "b_count", "s_count"])
    numbered = pitches.groupBy("ab_id", "pitch_num").agg(F.count("*").alias("same"), F.max(here).alias("pitch"))
    numbered = store(numbered, new_work_dir(spark, "numbered-pitches"))
    unordered = numbered.where("same > 1").select("ab_id")
    steps = successor_pairs(numbered, "ab_id", "pitch_num", "pitch", names=("a", "b"), with_last=True, n_rows=numbered.count())
    following = F.when(F.col("b").isNotNull(), F.struct("b.b_count", "b.s_count")).alias("next")
    counted = steps.select("a.*", following).groupBy("ab_id", "ptype", "b_count", "s_count", "next").agg(F.count("*").alias("n"))
    hit = F.coalesce(F.col("ev") == "hit", F.lit(False)).cast("int").alias("hit")
    known = current_at_bats(at_bats).select("ab_id", "pitcher_id", hit).join(unordered, "ab_id", "left_anti")
    found = counted.join(known, "ab_id").groupBy("pitcher_id", "ptype", "b_count", "s_count", "next", "hit").agg(F.sum("n").alias("n"))
    found = store(found, new_work_dir(spark, "count-steps"))
    chance = (F.sum(F.col("n") * F.col("hit")) / F.sum("n")).alias("chance")
    chances = stored_broadcast(found.groupBy(F.struct("b_count", "s_count").alias("next")).agg(chance), "chances")
    own = chances.select("next.*", F.col("chance").alias("before"))
    valued = found.where("pitcher_id IS NOT NULL").join(own, ["b_count", "s_count"]).join(chances, "next", "left")
    change = F.when(F.col("next").isNull(), F.col("hit")).otherwise(F.col("chance")) - F.col("before")
    by_type = valued.groupBy("pitcher_id", F.col("ptype").alias("pitch_type"))
    return by_type.agg(F.sum("n").alias("n"), (F.sum(F.col("n") * change) / F.sum("n")).alias("avg_change"))


def pitcher_choices(pitch_log: DataFrame, at_bats: DataFrame, k: int = NEIGHBOURS, min_pitches: int = MIN_PITCHES) -> DataFrame:
    """For each batter, the ``k`` pitchers whose mix of pitches the batter should miss most, also if they never met.

    A batter's miss rate for a pitch type leans on the league's until there are many swings of the batter's own. Every
    batter is scored against every pitcher with ``min_pitches``, block by block, and no pair becomes a row.
    """
    per_ab = per_at_bat(
        pitch_log, ["ptype"], n=F.count(F.lit(1)),
        swings=F.count_if(F.col("code").isin(*SWING_CODES)), whiffs=F.count_if(F.col("code").isin(*WHIFF_CODES)),
    ).where("ptype IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in ("n", "swings", "whiffs")]
    met = per_ab.join(current_at_bats(at_bats).select("ab_id", "batter_id", "pitcher_id"), "ab_id").groupBy("batter_id", "pitcher_id", "ptype").agg(*sums)
    met = store(met, new_work_dir(pitch_log.sparkSession, "pitches-met"))
    league = {r.ptype: r.whiffs / r.swings if r.swings else 0.0 for r in met.groupBy("ptype").agg(*sums).collect()}  # a row per pitch type

    def by_player(player: str) -> DataFrame:
        types = met.where(F.col(player).isNotNull()).groupBy(player, "ptype").agg(*sums)
        by_type = F.map_from_entries(F.collect_list(F.struct("ptype", F.struct("n", "swings", "whiffs")))).alias("m")
        return types.groupBy(F.col(player).alias("pitcher_id")).agg(*sums, by_type)

    def of(ptype: str, value: str) -> Column:
        return F.coalesce(F.col("m")[ptype][value], F.lit(0))

    rates = [(of(t, "whiffs") + PRIOR_SWINGS * rate) / (of(t, "swings") + PRIOR_SWINGS) for t, rate in sorted(league.items())]
    shares = [of(t, "n") / F.col("n") for t in sorted(league)]
    batters = by_player("batter_id").where("swings > 0").select("pitcher_id", F.array(*rates).cast("array<double>").alias("vec"))
    pitchers = by_player("pitcher_id").where(F.col("n") >= min_pitches).select("pitcher_id", F.array(*shares).cast("array<double>").alias("vec"))
    best = best_matches(batters, pitchers, k)
    return best.select(F.col("pitcher_id").alias("batter_id"), "rank", F.col("other_id").alias("pitcher_id"), F.col("similarity").alias("expected_rate"))


pitch_values_job = feed_job(pitch_values, "pitch_log", "at_bats")
pitcher_choices_job = feed_job(pitcher_choices, "pitch_log", "at_bats")

# ---------------------------------------------------------------- the same results as DuckDB SQL

PITCH_VALUES_SQL = f"""
WITH {COMMON_CTES},
clash AS (SELECT ab_id FROM pj GROUP BY ab_id, pitch_num HAVING COUNT(*) > 1),
p AS (SELECT pitcher_id, ptype, b_count, s_count, CAST(COALESCE(ev = 'hit', FALSE) AS INT) AS hit,
             lead(b_count) OVER w AS next_b, lead(s_count) OVER w AS next_s
      FROM pj WHERE ab_id NOT IN (SELECT ab_id FROM clash) WINDOW w AS (PARTITION BY ab_id ORDER BY pitch_num)),
c AS (SELECT b_count, s_count, AVG(hit) AS chance FROM p GROUP BY ALL)
SELECT pitcher_id, ptype AS pitch_type, COUNT(*) AS n,
       AVG(CASE WHEN next_b IS NULL THEN hit ELSE after.chance END - own.chance) AS avg_change
FROM p JOIN c own ON p.b_count = own.b_count AND p.s_count = own.s_count
LEFT JOIN c after ON next_b = after.b_count AND next_s = after.s_count
WHERE pitcher_id IS NOT NULL GROUP BY ALL
"""

PITCHER_CHOICES_SQL = f"""
WITH {COMMON_CTES},
t AS (SELECT batter_id, pitcher_id, ptype, CAST(COALESCE(code IN ('S','W','F','T','L','M','Q','R','X','D','E'), FALSE) AS INT) AS swing,
             CAST(COALESCE(code IN ('S','W','M','Q'), FALSE) AS INT) AS whiff FROM pj WHERE ptype IS NOT NULL),
league AS (SELECT ptype, COALESCE(SUM(whiff) / NULLIF(SUM(swing), 0), 0) AS rate FROM t GROUP BY ALL),
own AS (SELECT batter_id, ptype, SUM(swing) AS swings, SUM(whiff) AS whiffs FROM t GROUP BY ALL),
b AS (SELECT batter_id FROM own WHERE batter_id IS NOT NULL GROUP BY ALL HAVING SUM(swings) > 0),
r AS (SELECT b.batter_id, l.ptype, (COALESCE(whiffs, 0) + 50 * rate) / (COALESCE(swings, 0) + 50) AS rate
      FROM b CROSS JOIN league l LEFT JOIN own ON own.batter_id = b.batter_id AND own.ptype = l.ptype),
m AS (SELECT pitcher_id, ptype, COUNT(*) AS n FROM t WHERE pitcher_id IS NOT NULL GROUP BY pitcher_id, ptype
      QUALIFY SUM(COUNT(*)) OVER (PARTITION BY pitcher_id) >= 100),
s AS (SELECT batter_id, pitcher_id, round(SUM(rate * n) / SUM(n), 12) AS expected_rate
      FROM r JOIN m USING (ptype) WHERE batter_id <> pitcher_id GROUP BY ALL)
SELECT batter_id, CAST(row_number() OVER (PARTITION BY batter_id ORDER BY expected_rate DESC, pitcher_id) AS INT) AS rank, pitcher_id, expected_rate
FROM s QUALIFY rank <= 5
"""
