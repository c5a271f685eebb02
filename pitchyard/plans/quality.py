"""Data-quality reports over the raw feeds and the two checks on the built tables.

Reports: repeated pitch rows, a quarantine split of bad pitches, orphan pitches, at-bats without
pitches, unknown player references, conflicting and shared player names, NULL profiles, codes the
dictionaries do not cover, and required-column validation. Checks: ``has_rows`` fails the run on
an empty table; ``future_dates`` only warns.
"""

from __future__ import annotations

import datetime as dt
import logging
import warnings
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchyard import schemas
from pitchyard.functions.codes import PITCH_RESULT_LABELS, PITCH_TYPE_LABELS
from pitchyard.functions.dates import is_future, strict_date
from pitchyard.functions.names import clean_name_part, full_name
from pitchyard.operators.dedup import collapse_copies
from pitchyard.operators.joins import join_hot_aware, sized_broadcast
from pitchyard.plans.inputs import current_at_bats
from pitchyard.plans.jobs import feed_job
from pitchyard.plans.published import build_games, build_pitches
from pitchyard.sources.raw import feed_path, load_feeds
from pitchyard.storage import new_work_dir

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


log = logging.getLogger(__name__)


class CheckFailed(RuntimeError):
    """A data check failed; the message names every failed table."""


class FutureDatesWarning(UserWarning):
    """Rows are dated in the future."""


# ---------------------------------------------------------------- checks


def has_rows_report(tables: dict[str, DataFrame]) -> list[tuple]:
    """One report row per table: its row count and 'pass', or 'fail' when it is empty."""
    out = []
    for name, df in tables.items():
        n = df.count()
        out.append((name, "has_rows", n, "fail" if n == 0 else "pass"))
    return out


def future_dates_report(
    games: DataFrame, as_of: dt.date | str | None = None, by: str = "year", table_name: str = "games"
) -> list[tuple]:
    """One report row: games rows dated in the future ('warn' when any, else 'pass')."""
    n = games.where(is_future(strict_date("date"), as_of, by)).count()
    return [(table_name, "future_dates", n, "warn" if n > 0 else "pass")]


def enforce(report: Iterable[tuple]) -> None:
    """Log every line of the report, warn for every warning, then raise ``CheckFailed`` naming every failed table."""
    report = list(report)
    for table, check, observed, status in report:
        log.log(logging.ERROR if status == "fail" else logging.INFO, "%s: %s observed %s, %s", table, check, observed, status)
        if status == "warn":
            warnings.warn(f"{table}: {check} found {observed} row(s)", FutureDatesWarning, stacklevel=2)
    failed = [f"{table} ({check})" for table, check, _, status in report if status == "fail"]
    if failed:
        raise CheckFailed("data check failed for: " + ", ".join(failed))


def report_frame(spark: SparkSession, report: list[tuple]) -> DataFrame:
    return spark.createDataFrame(report, REPORT_SCHEMA)


def check_has_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the built pitches and games tables; raises after reporting when one is empty."""
    f = load_feeds(spark, tables_dir)
    report = has_rows_report(
        {"pitches": build_pitches(f.pitch_log, f.at_bats, f.player_names), "games": build_games(f.game_log)}
    )
    enforce(report)
    return report_frame(spark, report)


def check_future_dates_job(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, by: str = "year"
) -> DataFrame:
    """Games dated in a future year (or day) relative to ``as_of``; warns, removes nothing."""
    report = future_dates_report(build_games(load_feeds(spark, tables_dir).game_log), as_of, by)
    enforce(report)
    return report_frame(spark, report)


# ---------------------------------------------------------------- raw feed reports


def dedup_pitch_log(pitch_log: DataFrame) -> DataFrame:
    """One row per distinct pitch row ignoring loaded_at, with the earliest loaded_at and the copy count."""
    return collapse_copies(pitch_log, "loaded_at", "loaded_at", "n_copies")


QUARANTINE_RULES = ["orphan", "no_code", "bad_code", "no_type", "bad_type", "bad_speed"]


def tag_bad_pitches(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Every pitch row with ``reason`` = the first rule it breaks, or NULL when it is valid.

    The orphan rule is a left join of the pitch rows against the distinct at-bat ids; pitch rows
    of a hot at-bat meet a broadcast copy of its flag instead of one task (``join_hot_aware``).
    """
    known = at_bats.select("ab_id").distinct().withColumn("_known", F.lit(True))
    reason = (
        F.when(F.col("_known").isNull(), "orphan")
        .when(F.col("code").isNull(), "no_code")
        .when(~F.col("code").isin(*PITCH_RESULT_LABELS), "bad_code")
        .when(F.col("pitch_type").isNull(), "no_type")
        .when(~F.col("pitch_type").isin(*PITCH_TYPE_LABELS), "bad_type")
        .when(F.col("start_speed").isNotNull() & ~F.col("start_speed").between(40.0, 110.0), "bad_speed")
    )
    tagged = join_hot_aware(pitch_log, known, "ab_id", how="left")
    return tagged.select(*pitch_log.columns, reason.alias("reason"))


def write_quarantine(tagged: DataFrame, root: str) -> tuple[str, str]:
    """Write valid rows to ``root/part=clean`` and bad rows to ``root/part=quarantine`` in one pass."""
    (
        tagged.withColumn("part", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
        .write.mode("overwrite").partitionBy("part").parquet(root)
    )
    return f"{root}/part=clean", f"{root}/part=quarantine"


def quarantine_bad_pitches_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Tag every pitch row, store the clean and quarantine tables with all columns, and return each row's tag."""
    f = load_feeds(spark, tables_dir)
    root = output or new_work_dir(spark, "quarantine")
    write_quarantine(tag_bad_pitches(f.pitch_log, f.at_bats), root)
    return spark.read.parquet(root).select("ab_id", "pitch_num", "loaded_at", "reason")


def orphan_pitches(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """Pitch at-bat ids that no at-bat row carries, with their row count and first and last arrival."""
    per_ab = pitch_log.groupBy("ab_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded")
    )
    return per_ab.join(at_bats.select("ab_id"), "ab_id", "left_anti")


def at_bats_without_pitches(pitch_log: DataFrame, at_bats: DataFrame) -> DataFrame:
    """At-bats for which no pitch row arrived, with the current at-bat's game and players."""
    return (
        current_at_bats(at_bats)
        .join(pitch_log.select("ab_id").distinct(), "ab_id", "left_anti")
        .select("ab_id", "g_id", "batter_id", "pitcher_id")
    )


def unknown_player_refs(at_bats: DataFrame, player_names: DataFrame) -> DataFrame:
    """Batter and pitcher ids used by at-bats but missing from the player list."""
    roles = at_bats.select(
        "ab_id",
        F.inline(
            F.array(
                F.struct(F.lit("batter").alias("role"), F.col("batter_id").alias("player_id")),
                F.struct(F.lit("pitcher").alias("role"), F.col("pitcher_id").alias("player_id")),
            )
        ),
    ).where(F.col("player_id").isNotNull())
    known = sized_broadcast(player_names.select(F.col("id").alias("player_id")).distinct())
    return (
        roles.join(known, "player_id", "left_anti")
        .groupBy("role", "player_id")
        .agg(F.count_distinct("ab_id").alias("n_at_bats"))
    )


def conflicting_player_ids(player_names: DataFrame) -> DataFrame:
    """Player ids listed with more than one distinct (first, last) pair; NULL equals NULL here."""
    return (
        player_names.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("first_name", "last_name")).alias("n_variants"),
        )
        .where(F.col("n_variants") > 1)
    )


def namesakes(player_names: DataFrame) -> DataFrame:
    """Full names carried by two or more player ids, with those ids in ascending order."""
    return (
        player_names.select("id", full_name("first_name", "last_name").alias("full_name"))
        .where(F.col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(F.count_distinct("id").alias("n_ids"), F.sort_array(F.collect_set("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
    )


def null_profile_of(table_name: str, df: DataFrame) -> DataFrame:
    """NULL count and share of every column of one table, from a single aggregation pass."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__null_{i}") for i, c in enumerate(df.columns)],
    )
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").cast("long").alias("n_null"))
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("n_rows"), F.inline(cells)).select(
        "table_name", "column_name", "n_rows", "n_null",
        F.when(F.col("n_rows") > 0, F.col("n_null") / F.col("n_rows")).alias("null_share"),
    )


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL profile of every column of every raw feed, columns as stored."""
    out = None
    for feed in schemas.RAW_FEEDS:
        prof = null_profile_of(feed, spark.read.parquet(feed_path(tables_dir, feed)))
        out = prof if out is None else out.unionByName(prof)
    return out


def unlabeled_codes(pitch_log: DataFrame) -> DataFrame:
    """Raw code and pitch type values that decoding leaves unchanged, with their row counts."""
    cells = pitch_log.select(
        F.inline(
            F.array(
                F.struct(F.lit("code").alias("column_name"), F.col("code").alias("value")),
                F.struct(F.lit("pitch_type").alias("column_name"), F.col("pitch_type").alias("value")),
            )
        )
    )
    unknown = (
        ((F.col("column_name") == "code") & ~F.col("value").isin(*PITCH_RESULT_LABELS))
        | ((F.col("column_name") == "pitch_type") & ~F.col("value").isin(*PITCH_TYPE_LABELS))
    )
    return (
        cells.where(F.col("value").isNotNull() & unknown)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


class SchemaCheckFailed(ValueError):
    """Raw feeds lack required columns or carry them with the wrong type."""


def required_columns_report(spark: SparkSession, tables_dir: str) -> list[tuple[str, str, str]]:
    """(table, column, status) for every required column: ok, missing or wrong_type.

    Only Parquet footers are read; no data is scanned.
    """
    out = []
    for feed, required in schemas.REQUIRED_COLUMNS.items():
        declared = {f.name: f.dataType for f in schemas.RAW_FEEDS[feed].fields}
        actual = {f.name.lower(): f.dataType for f in spark.read.parquet(feed_path(tables_dir, feed)).schema.fields}
        for col in required:
            got = actual.get(col.lower())
            status = "missing" if got is None else ("ok" if got == declared[col] else "wrong_type")
            out.append((feed, col, status))
    return out


def required_columns_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every raw feed's required columns; raise naming each column that is not ok."""
    report = required_columns_report(spark, tables_dir)
    bad = [f"{t}.{c} ({s})" for t, c, s in report if s != "ok"]
    if bad:
        raise SchemaCheckFailed("raw feed schema check failed: " + ", ".join(bad))
    return spark.createDataFrame(report, "table_name string, column_name string, status string")


def player_name_cleanup(player_names: DataFrame) -> DataFrame:
    """One clean name per player id.

    Parts are trimmed, inner white space squeezed and Unicode NFC-normalised. Per id the most
    frequent cleaned pair wins; ties go to the pair first in code-point order, NULL last. Chosen by
    an aggregate over (id, pair) counts, so no per-id window or sort is needed.
    """
    cleaned = player_names.select(
        "id", clean_name_part("first_name").alias("first_name"), clean_name_part("last_name").alias("last_name")
    )
    pairs = cleaned.groupBy("id", "first_name", "last_name").agg(F.count(F.lit(1)).alias("_n"))
    best = pairs.groupBy("id").agg(
        F.min(
            F.struct(
                (-F.col("_n")).alias("neg_n"),
                F.col("first_name").isNull().alias("f_null"), "first_name",
                F.col("last_name").isNull().alias("l_null"), "last_name",
            )
        ).alias("_b")
    )
    first, last = F.col("_b.first_name"), F.col("_b.last_name")
    return best.select(
        "id",
        first.alias("first_name"),
        last.alias("last_name"),
        F.when(last.isNull(), F.lit(None)).when(first.isNull(), last).otherwise(F.concat(first, F.lit(" "), last))
        .alias("full_name"),
    )


dedup_pitch_log_job = feed_job(dedup_pitch_log, "pitch_log")
orphan_pitches_job = feed_job(orphan_pitches, "pitch_log", "at_bats")
at_bats_without_pitches_job = feed_job(at_bats_without_pitches, "pitch_log", "at_bats")
unknown_player_refs_job = feed_job(unknown_player_refs, "at_bats", "player_names")
conflicting_player_ids_job = feed_job(conflicting_player_ids, "player_names")
namesakes_job = feed_job(namesakes, "player_names")
unlabeled_codes_job = feed_job(unlabeled_codes, "pitch_log")
player_name_cleanup_job = feed_job(player_name_cleanup, "player_names")


_PITCH_KEY_COLUMNS = ", ".join(f.name for f in schemas.PITCH_LOG.fields if f.name != "loaded_at")

DEDUP_PITCH_LOG_SQL = f"""
SELECT {_PITCH_KEY_COLUMNS}, MIN(loaded_at) AS loaded_at, COUNT(*) AS n_copies
FROM pitch_log GROUP BY ALL
"""

_RESULT_CODES = ", ".join(f"'{c}'" for c in PITCH_RESULT_LABELS)
_TYPE_CODES = ", ".join(f"'{c}'" for c in PITCH_TYPE_LABELS)

QUARANTINE_BAD_PITCHES_SQL = f"""
SELECT pl.ab_id, pl.pitch_num, pl.loaded_at,
       CASE WHEN k.ab_id IS NULL THEN 'orphan'
            WHEN code IS NULL THEN 'no_code'
            WHEN code NOT IN ({_RESULT_CODES}) THEN 'bad_code'
            WHEN pitch_type IS NULL THEN 'no_type'
            WHEN pitch_type NOT IN ({_TYPE_CODES}) THEN 'bad_type'
            WHEN start_speed IS NOT NULL AND NOT (start_speed BETWEEN 40 AND 110) THEN 'bad_speed'
       END AS reason
FROM pitch_log pl LEFT JOIN (SELECT DISTINCT ab_id FROM at_bats) k ON pl.ab_id = k.ab_id
"""

ORPHAN_PITCHES_SQL = """
SELECT ab_id, COUNT(*) AS n, MIN(loaded_at) AS first_loaded, MAX(loaded_at) AS last_loaded
FROM pitch_log WHERE ab_id NOT IN (SELECT ab_id FROM at_bats) GROUP BY ab_id
"""

AT_BATS_WITHOUT_PITCHES_SQL = """
SELECT ab_id, g_id, batter_id, pitcher_id FROM (
  SELECT *, row_number() OVER (PARTITION BY ab_id ORDER BY loaded_at DESC) AS rn FROM at_bats)
WHERE rn = 1 AND ab_id NOT IN (SELECT ab_id FROM pitch_log)
"""

UNKNOWN_PLAYER_REFS_SQL = """
WITH r AS (SELECT 'batter' AS role, batter_id AS player_id, ab_id FROM at_bats WHERE batter_id IS NOT NULL
           UNION ALL
           SELECT 'pitcher', pitcher_id, ab_id FROM at_bats WHERE pitcher_id IS NOT NULL)
SELECT role, player_id, COUNT(DISTINCT ab_id) AS n_at_bats FROM r
WHERE player_id NOT IN (SELECT id FROM player_names)
GROUP BY role, player_id
"""

CONFLICTING_PLAYER_IDS_SQL = """
SELECT id, COUNT(*) AS n_rows, COUNT(DISTINCT (first_name, last_name)) AS n_variants
FROM player_names GROUP BY id HAVING COUNT(DISTINCT (first_name, last_name)) > 1
"""

NAMESAKES_SQL = """
SELECT first_name || ' ' || last_name AS full_name, COUNT(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM player_names WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT id) >= 2
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE "{f.name}" IS NULL) AS n_null,
       (COUNT(*) FILTER (WHERE "{f.name}" IS NULL))::DOUBLE / COUNT(*) AS null_share FROM {feed}"""
    for feed, schema in schemas.RAW_FEEDS.items()
    for f in schema.fields
)

UNLABELED_CODES_SQL = f"""
SELECT 'code' AS column_name, code AS value, COUNT(*) AS n FROM pitch_log
WHERE code IS NOT NULL AND code NOT IN ({_RESULT_CODES}) GROUP BY code
UNION ALL
SELECT 'pitch_type', pitch_type, COUNT(*) FROM pitch_log
WHERE pitch_type IS NOT NULL AND pitch_type NOT IN ({_TYPE_CODES}) GROUP BY pitch_type
"""

CHECK_HAS_ROWS_SQL = """
SELECT 'pitches' AS table_name, 'has_rows' AS check_name, COUNT(*) AS observed,
       CASE WHEN COUNT(*) = 0 THEN 'fail' ELSE 'pass' END AS status
FROM at_bats a LEFT JOIN player_names b ON a.batter_id = b.id LEFT JOIN player_names p ON a.pitcher_id = p.id
     LEFT JOIN pitch_log pl ON a.ab_id = pl.ab_id
UNION ALL
SELECT 'games', 'has_rows', COUNT(*), CASE WHEN COUNT(*) = 0 THEN 'fail' ELSE 'pass' END FROM game_log
"""

_FUTURE_COUNT = """(SELECT COUNT(*) FROM game_log
   WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     AND year(TRY_CAST(date AS DATE)) > year(current_date))"""

CHECK_FUTURE_DATES_SQL = f"""
SELECT 'games' AS table_name, 'future_dates' AS check_name, {_FUTURE_COUNT} AS observed,
       CASE WHEN {_FUTURE_COUNT} > 0 THEN 'warn' ELSE 'pass' END AS status
"""

_DUCKDB_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR"}

REQUIRED_COLUMNS_CHECK_SQL = "WITH req(table_name, column_name, want) AS (VALUES " + ", ".join(
    f"('{feed}', '{c}', '{_DUCKDB_TYPES[dict((f.name, f.dataType.simpleString()) for f in schemas.RAW_FEEDS[feed].fields)[c]]}')"
    for feed, cols in schemas.REQUIRED_COLUMNS.items()
    for c in cols
) + """)
SELECT req.table_name, req.column_name,
       CASE WHEN ic.data_type IS NULL THEN 'missing' WHEN ic.data_type = req.want THEN 'ok' ELSE 'wrong_type' END
         AS status
FROM req LEFT JOIN information_schema.columns ic
  ON ic.table_name = req.table_name AND lower(ic.column_name) = lower(req.column_name)
"""

_CLEAN = "NULLIF(nfc_normalize(regexp_replace(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), '')"

PLAYER_NAME_CLEANUP_SQL = f"""
WITH c AS (SELECT id, {_CLEAN.format('first_name')} AS f, {_CLEAN.format('last_name')} AS l FROM player_names),
p AS (SELECT id, f, l, COUNT(*) AS n FROM c GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, f ASC NULLS LAST, l ASC NULLS LAST) AS rn FROM p)
SELECT id, f AS first_name, l AS last_name,
       CASE WHEN l IS NULL THEN NULL WHEN f IS NULL THEN l ELSE f || ' ' || l END AS full_name
FROM b WHERE rn = 1
"""
