"""Structured Streaming jobs over arriving pitch files.

Pitch rows arrive as Parquet files in a landing folder, in receive order. The jobs:

* ``start_incremental_load`` attaches the current at-bat and decoded codes to each pitch and
  appends to a table through the file sink, whose commit log makes restarts exactly-once;
* ``start_pitch_counts`` keeps running counts per (pitcher, pitch type);
* ``start_daily_loads`` counts rows per (UTC day of receive time, at-bat), with a watermark so that
  state for finished days is dropped; ``daily_loads`` sums them into rows and at-bats per day;
* ``start_game_day_counts`` counts pitches per game day under an event-time watermark, dropping
  rows that arrive later than the allowed delay.

Aggregating jobs emit only the rows a micro-batch changed (update mode) and write each batch to
its own ``batch_id=<n>`` folder with overwrite, so a replayed batch rewrites the same files; the
current result is the latest emitted row per key (``latest_emitted``). All state lives in the
checkpoint folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchyard import schemas
from pitchyard.files import exists, list_names
from pitchyard.functions.codes import decode_pitch_result, decode_pitch_type
from pitchyard.functions.dates import MICROS_PER_DAY, day_start_micros
from pitchyard.operators.joins import HOT_KEY_MIN_ROWS, hot_keys
from pitchyard.plans.inputs import current_at_bats, current_games
from pitchyard.storage import new_work_dir, store

INCREMENTAL_COLUMNS = [
    "ab_id", "pitch_num", "loaded_at", "g_id", "batter_id", "pitcher_id", "ab_result", "pitch_result", "pitch_type",
]


def pitch_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Pitch rows read as a stream from the Parquet files landing in ``landing``, oldest first."""
    reader = spark.readStream.schema(schemas.PITCH_LOG).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def join_at_bats(stream: DataFrame, lookup: DataFrame, landing: str, hot_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Arriving pitches with the columns of ``lookup`` (one row per ab_id, ids positive); pitches without an at-bat drop.

    At-bats with many pitches among the files that have landed are looked up in a broadcast table,
    at most one row for each ``hot_rows`` landed pitches. Their pitches pass the shuffle join under made-up negative ids,
    which spread them over all tasks and match nothing there. These ids come from a row's place in its file, so only
    the columns that the caller uses are read.
    """
    spark = stream.sparkSession
    hot = hot_keys(spark.read.schema(schemas.PITCH_LOG).parquet(landing), "ab_id", hot_rows)
    fields = [c for c in lookup.columns if c != "ab_id"]
    found = F.struct(*fields)
    few = store(lookup.join(F.broadcast(hot), "ab_id", "left_semi"), new_work_dir(spark, "hot-at-bats"))
    placed = stream.withColumn("_place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    marked = placed.join(F.broadcast(few.select(F.col("ab_id").alias("_hot"), found.alias("_few"))), F.col("ab_id") == F.col("_hot"), "left")
    spread = -1 - F.pmod("_place", F.lit(1 << 30))
    keyed = marked.withColumn("_key", F.when(F.col("_hot").isNull(), F.col("ab_id")).otherwise(spread))
    joined = keyed.join(lookup.select(F.col("ab_id").alias("_key"), found.alias("_rest")), "_key", "left")
    joined = joined.withColumn("_found", F.coalesce("_few", "_rest")).where("_found IS NOT NULL")
    return joined.select(*stream.columns, "_found.*")


def _batch_writer(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def _start(df: DataFrame, checkpoint: str, mode: str, sink: Callable | str, output: str | None = None,
           available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    if callable(sink):
        return writer.foreachBatch(sink).start()
    return writer.format(sink).option("path", output).start()


def start_incremental_load(
    spark: SparkSession, landing: str, at_bats: DataFrame, output: str, checkpoint: str, lookup_dir: str,
    available_now: bool = True, files_per_batch: int | None = 1, hot_rows: int = HOT_KEY_MIN_ROWS,
) -> StreamingQuery:
    """Append every arriving pitch that has an at-bat, with at-bat fields and decoded codes.

    The current at-bats are stored once in ``lookup_dir`` and joined to each micro-batch.
    """
    lookup = store(
        current_at_bats(at_bats).select("ab_id", "g_id", "batter_id", "pitcher_id", F.col("event").alias("ab_result")),
        lookup_dir,
    )
    rows = join_at_bats(pitch_stream(spark, landing, files_per_batch), lookup, landing, hot_rows).select(
        "ab_id", "pitch_num", "loaded_at", "g_id", "batter_id", "pitcher_id", "ab_result",
        decode_pitch_result("code").alias("pitch_result"),
        decode_pitch_type("pitch_type").alias("pitch_type"),
    )
    return _start(rows, checkpoint, "append", "parquet", output, available_now)


def start_pitch_counts(
    spark: SparkSession, landing: str, at_bats: DataFrame, output: str, checkpoint: str, lookup_dir: str,
    available_now: bool = True, files_per_batch: int | None = 1, hot_rows: int = HOT_KEY_MIN_ROWS,
) -> StreamingQuery:
    """Running pitch counts per (pitcher_id, pitch_type) of arriving pitches that have an at-bat."""
    lookup = store(current_at_bats(at_bats).select("ab_id", "pitcher_id"), lookup_dir)
    counts = join_at_bats(pitch_stream(spark, landing, files_per_batch), lookup, landing, hot_rows).groupBy("pitcher_id", "pitch_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _start(counts, checkpoint, "update", _batch_writer(output), available_now=available_now)


def start_daily_loads(
    spark: SparkSession, landing: str, output: str, checkpoint: str, allowed_delay: str = "1 hour",
    available_now: bool = True, files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Row counts per (UTC day of receive time, at-bat); ``daily_loads`` turns them into the daily figures.

    State is kept per (day, at-bat), spread over the state store partitions, so a day that
    receives a whole backfill does not become one huge state row. Tumbling windows align to the
    epoch, so a one-day window starts at midnight UTC whatever the session time zone. The
    watermark on receive time lets finished days leave the state store.
    """
    per_at_bat = (
        pitch_stream(spark, landing, files_per_batch)
        .withWatermark("loaded_at", allowed_delay)
        .groupBy(F.window("loaded_at", "1 day"), "ab_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.col("window.start").alias("window_start"), "ab_id", "n_rows")
    )
    return _start(per_at_bat, checkpoint, "update", _batch_writer(output), available_now=available_now)


def daily_loads(spark: SparkSession, output: str) -> DataFrame:
    """Rows and distinct at-bats per receive day, from the rows ``start_daily_loads`` emitted."""
    latest = latest_emitted(spark, output, ["window_start", "ab_id"])
    return latest.groupBy("window_start").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_at_bats")
    )


def start_game_day_counts(
    spark: SparkSession, landing: str, at_bats: DataFrame, game_log: DataFrame, output: str, checkpoint: str,
    lookup_dir: str, allowed_delay: str = "3 days", available_now: bool = True, files_per_batch: int | None = 1,
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> StreamingQuery:
    """Pitches per game day under an event-time watermark on the game day.

    Rows reach their game day through the current at-bat and current game; a row whose game day is
    older than the watermark (latest game day seen minus ``allowed_delay``) is dropped as too late.
    A pitch can't arrive before its game, so a game day after the row's receive time is a mistyped date.
    Such rows are left out, or one of them would push the watermark years ahead and drop all later rows.
    """
    days = current_at_bats(at_bats).select("ab_id", "g_id").join(
        current_games(game_log).select("g_id", "game_date"), "g_id"
    ).where(F.col("game_date").isNotNull())
    lookup = store(
        days.select("ab_id", F.timestamp_micros(day_start_micros(F.col("game_date"))).alias("game_ts")), lookup_dir
    )
    counts = (
        join_at_bats(pitch_stream(spark, landing, files_per_batch), lookup, landing, hot_rows)
        .where("game_ts <= loaded_at")
        .withWatermark("game_ts", allowed_delay)
        .groupBy(F.window("game_ts", "1 day"))
        .agg(F.count(F.lit(1)).alias("n_pitches"))
        .select(
            F.date_from_unix_date(F.floor(F.unix_micros("window.start") / F.lit(MICROS_PER_DAY)).cast("int"))
            .alias("game_date"),
            "n_pitches",
        )
    )
    return _start(counts, checkpoint, "update", _batch_writer(output), available_now=available_now)


def latest_emitted(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The current result of an update-mode job: per key, the row from the latest batch."""
    return _latest(_emitted(spark, output), keys).drop("batch_id")


def compact_emitted(spark: SparkSession, output: str, keys: list[str]) -> None:
    """Put the current result into one table beside ``output``, so that later reads skip the batches it covers.

    The last batch is left out, since a restarted stream may write it again. Batch folders stay.
    """
    emitted = _emitted(spark, output)
    last = emitted.agg(F.max("batch_id")).first()[0]
    if last:
        _latest(emitted.where(F.col("batch_id") < last), keys).write.mode("overwrite").parquet(f"{output}-compacted/upto={last - 1}")


def _emitted(spark: SparkSession, output: str) -> DataFrame:
    batches = spark.read.parquet(output)
    folder = f"{output}-compacted"
    done = [int(name.removeprefix("upto=")) for name in list_names(spark, folder) if name.startswith("upto=")] if exists(spark, folder) else []
    if not done:
        return batches
    compacted = spark.read.parquet(f"{folder}/upto={max(done)}")
    return batches.where(F.col("batch_id") > max(done)).unionByName(compacted)


def _latest(emitted: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in emitted.columns if c not in keys and c != "batch_id"]
    latest = emitted.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_r"))
    return latest.select(*keys, "_r.*")
