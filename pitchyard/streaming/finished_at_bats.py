"""Summaries of at-bats, each published once as soon as the at-bat has ended, while pitches stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchyard.operators.joins import sized_broadcast
from pitchyard.storage import new_work_dir, store
from pitchyard.streaming.pitch_stream import pitch_stream

#: An at-bat has ended once the feed is more than so many hours past its latest pitch.
QUIET_HOURS = 24
SUMMARY = "ab_id long, n_pitches long, last_pitch_num int, top_speed double, first_at long, last_at long"


def _measured_speed() -> Column:
    return F.when(F.col("start_speed").between(40.0, 110.0), F.col("start_speed"))


def stretches(pitches: DataFrame, quiet: int) -> DataFrame:
    """Pitches summed per at-bat and stretch of ``quiet`` microseconds.

    No at-bat can end inside a stretch, so ends are found between these few rows, however many pitches an at-bat has.
    """
    at = F.unix_micros("loaded_at")
    return pitches.groupBy("ab_id", (at - F.pmod(at, F.lit(quiet))).alias("_stretch")).agg(
        F.count(F.lit(1)).alias("n_pitches"), F.max("pitch_num").alias("last_pitch_num"), F.max(_measured_speed()).alias("top_speed"),
        F.min(at).alias("first_at"), F.max(at).alias("last_at"),
    ).drop("_stretch")


def followed(parts: DataFrame, quiet: int) -> DataFrame:
    """One summary per at-bat up to its first pause of more than ``quiet``; ``late_from`` is the first pitch after it, or NULL."""
    order = Window.partitionBy("ab_id").orderBy("first_at")
    pause = F.col("first_at") - F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1)) > quiet
    marked = parts.withColumn("_pause", F.coalesce(pause, F.lit(False)))
    marked = marked.withColumn("_late", F.max("_pause").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    own = {"n_pitches": F.sum, "last_pitch_num": F.max, "top_speed": F.max, "first_at": F.min, "last_at": F.max}
    return marked.groupBy("ab_id").agg(
        *[of(F.when(~F.col("_late"), F.col(c))).alias(c) for c, of in own.items()],
        F.min(F.when(F.col("_late"), F.col("first_at"))).alias("late_from"),
    )


def start_finished_at_bats(
    spark: SparkSession, landing: str, output: str, late_output: str, checkpoint: str, quiet_hours: int = QUIET_HOURS,
    available_now: bool = True, files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Write each ended at-bat's summary to ``output``, and pitches that came after the end to ``late_output``.

    Files land in the order of ``loaded_at``. What counts are the rows' receive times, not how they are cut into batches.
    Progress lives in ``checkpoint``, with the summaries of at-bats still open after each batch; those that have ended are
    known from ``output``. Each batch has a folder of its own in all three, which a repeated batch replaces, so a
    restart publishes nothing twice.
    """
    quiet = quiet_hours * 3_600_000_000
    open_at_bats = f"{checkpoint}/open_at_bats"

    def write(batch: DataFrame, batch_id: int) -> None:
        work = new_work_dir(spark, "finished-at-bats")
        stretches(batch, quiet).write.parquet(f"{work}/new")
        new = spark.read.parquet(f"{work}/new")
        # No at-bat is looked up below that has no row in ``new``, so ``n_new`` bounds all three tables that may be broadcast.
        reached, n_new = new.agg(F.max("last_at"), F.count(F.lit(1))).first()
        parts, ended_before = new, spark.createDataFrame([], "ab_id long")
        if batch_id:
            named = sized_broadcast(new.select("ab_id"), at_most=n_new)
            published = spark.read.schema("ab_id long, batch_id int").parquet(output).where(F.col("batch_id") < batch_id)
            ended_before = store(published.select("ab_id").join(named, "ab_id", "left_semi"), f"{work}/ended-before")
            parts = new.join(sized_broadcast(ended_before, at_most=n_new), "ab_id", "left_anti").unionByName(
                spark.read.schema(SUMMARY).parquet(f"{open_at_bats}/batch_id={batch_id - 1}")
            )
        found = store(followed(parts, quiet), f"{work}/followed")
        ended = F.col("late_from").isNotNull() | (F.lit(reached) - F.col("last_at") > quiet)
        times = [F.timestamp_micros(f"{t}_at").alias(f"{t}_loaded_at") for t in ("first", "last")]
        found.where(ended).select("ab_id", "n_pitches", "last_pitch_num", "top_speed", *times).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        found.where(~F.coalesce(ended, F.lit(False))).drop("late_from").write.mode("overwrite").parquet(f"{open_at_bats}/batch_id={batch_id}")
        over = found.where("late_from IS NOT NULL").select("ab_id", "late_from").unionByName(ended_before.withColumn("late_from", F.lit(None).cast("long")))
        late = batch.join(sized_broadcast(over, at_most=n_new), "ab_id").where(F.col("late_from").isNull() | (F.unix_micros("loaded_at") >= F.col("late_from")))
        late.select("ab_id", "pitch_num", _measured_speed().alias("start_speed"), "loaded_at").write.mode("overwrite").parquet(f"{late_output}/batch_id={batch_id}")

    writer = pitch_stream(spark, landing, files_per_batch).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
