"""How good players are once their opponents are taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchyard.plans.inputs import current_at_bats
from pitchyard.plans.jobs import feed_job
from pitchyard.storage import new_work_dir, store

#: An effect is settled when a further step would change it by less than this.
TOLERANCE = 1e-7


def adjusted_hit_rates(at_bats: DataFrame, weight: float = 100.0) -> DataFrame:
    """Each batter's and pitcher's hit rate against an average opponent.

    Every at-bat's outcome (1 for a hit) is explained by a mean, an effect of the batter and one of the pitcher. The effects
    minimise the squared errors plus ``weight`` times their own squares, which pulls players
    with few at-bats to the mean. A player who bats and pitches has two separate rows.
    """
    used = current_at_bats(at_bats).where("pitcher_id IS NOT NULL AND batter_id IS NOT NULL")
    hit = F.coalesce((F.col("ev") == "hit").cast("int"), F.lit(0))
    duels = used.groupBy("batter_id", "pitcher_id").agg(F.count("*").alias("n"), F.sum(hit).alias("hits"))
    duels = store(duels, new_work_dir(at_bats.sparkSession, "duels"))
    mean, effects = fit_effects(duels, weight)
    return effects.select("role", "player_id", F.col("n").alias("n_at_bats"), (F.col("hits") / F.col("n")).alias("hit_rate"), (F.col("x") + mean).alias("adjusted_rate"))


def fit_effects(duels: DataFrame, weight: float, tolerance: float = TOLERANCE) -> tuple[float, DataFrame]:
    """The mean and a table of effects ``x`` (role, player_id, n, hits, x) of ``duels`` (batter_id, pitcher_id, n, hits).

    Solves the normal equations by conjugate gradients, scaled by their diagonal. A step is one pass over the duels: joins
    hand each the current direction of both players and an aggregate adds up what comes back. Only three sums
    of each step reach the driver, never the players, and the number of steps hardly depends on their number.
    """
    spark = duels.sparkSession

    def per_player(rows: DataFrame, **sums: str) -> DataFrame:
        both = F.array(F.struct(F.lit("batter").alias("role"), F.col("batter_id").alias("player_id")), F.struct(F.lit("pitcher").alias("role"), F.col("pitcher_id").alias("player_id")))
        return rows.select(F.inline(both), *sums.values()).groupBy("role", "player_id").agg(*[F.sum(c).alias(name) for name, c in sums.items()])

    diagonal = F.col("n") + weight
    n, hits = duels.agg(F.sum("n"), F.sum("hits")).first()
    start = per_player(duels, n="n", hits="hits").withColumns({"x": F.lit(0.0), "left": F.col("hits").cast("double")})
    players = store(start.withColumn("step", F.col("left") / diagonal), new_work_dir(spark, "effects"))
    if not n:
        return 0.0, players
    # The mean is one more unknown, kept here beside the table.
    mean, left, step = 0.0, float(hits), hits / n
    size = players.agg(F.sum(F.col("left") ** 2 / diagonal)).first()[0] + left**2 / n
    while True:
        batters, pitchers = (players.where(F.col("role") == r).select(F.col("player_id").alias(f"{r}_id"), F.col("step").alias(f"{r}_step")) for r in ("batter", "pitcher"))
        response = (F.col("n") * (F.col("batter_step") + F.col("pitcher_step") + step)).alias("response")
        returned = per_player(duels.join(batters, "batter_id").join(pitchers, "pitcher_id").select("batter_id", "pitcher_id", response), back="response")
        players = players.join(returned, ["role", "player_id"]).withColumn("back", F.col("back") + weight * F.col("step"))
        players = store(players, new_work_dir(spark, "effects"))
        along, mean_back = players.agg(F.sum(F.col("step") * F.col("back")), F.sum(F.when(F.col("role") == "batter", F.col("back") - weight * F.col("step")))).first()
        length = size / (along + step * mean_back)
        mean, left = mean + length * step, left - length * mean_back
        players = players.withColumns({"x": F.col("x") + length * F.col("step"), "left": F.col("left") - length * F.col("back")}).drop("back")
        new_size, furthest = players.agg(F.sum(F.col("left") ** 2 / diagonal), F.max(F.abs("left") / diagonal)).first()
        new_size += left**2 / n
        if max(furthest, abs(left) / n) < tolerance:
            return mean, players
        players = players.withColumn("step", F.col("left") / diagonal + new_size / size * F.col("step"))
        step, size = left / n + new_size / size * step, new_size


adjusted_hit_rates_job = feed_job(adjusted_hit_rates, "at_bats")
