"""Declared schemas of the raw feeds and of the two published tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feed schemas, column names and types as the feeds deliver them.
PLAYER_NAMES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]
)

GAME_LOG = T.StructType(
    [
        T.StructField("g_id", T.LongType()),
        T.StructField("attendance", T.LongType()),
        T.StructField("away_final_score", T.IntegerType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("elapsed_time", T.IntegerType()),
        T.StructField("home_final_score", T.IntegerType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("umpire_1B", T.StringType()),
        T.StructField("umpire_2B", T.StringType()),
        T.StructField("umpire_3B", T.StringType()),
        T.StructField("umpire_HP", T.StringType()),
        T.StructField("venue_name", T.StringType()),
        T.StructField("weather", T.StringType()),
        T.StructField("wind", T.StringType()),
        T.StructField("delay", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

AT_BATS = T.StructType(
    [
        T.StructField("ab_id", T.LongType()),
        T.StructField("batter_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("g_id", T.LongType()),
        T.StructField("inning", T.IntegerType()),
        T.StructField("o", T.IntegerType()),
        T.StructField("p_score", T.IntegerType()),
        T.StructField("p_throw", T.StringType()),
        T.StructField("pitcher_id", T.LongType()),
        T.StructField("stand", T.StringType()),
        T.StructField("top", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

_PITCH_DOUBLES = [
    "start_speed", "end_speed", "spin_rate", "spin_dir", "break_angle", "break_length",
    "break_y", "ax", "ay", "az", "vx0", "vy0", "vz0", "x0", "y0", "z0", "pfx_x", "pfx_z",
    "px", "pz", "x", "y",
]

PITCH_LOG = T.StructType(
    [
        T.StructField("ab_id", T.LongType()),
        T.StructField("pitch_num", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("pitch_type", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in _PITCH_DOUBLES],
        T.StructField("zone", T.IntegerType()),
        T.StructField("sz_bot", T.DoubleType()),
        T.StructField("sz_top", T.DoubleType()),
        T.StructField("type_confidence", T.DoubleType()),
        T.StructField("nasty", T.IntegerType()),
        T.StructField("b_count", T.IntegerType()),
        T.StructField("s_count", T.IntegerType()),
        T.StructField("outs", T.IntegerType()),
        T.StructField("b_score", T.IntegerType()),
        T.StructField("on_1b", T.BooleanType()),
        T.StructField("on_2b", T.BooleanType()),
        T.StructField("on_3b", T.BooleanType()),
        T.StructField("event_num", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_FEEDS = {
    "player_names": PLAYER_NAMES,
    "game_log": GAME_LOG,
    "at_bats": AT_BATS,
    "pitch_log": PITCH_LOG,
}

# Columns the published tables are built from; a feed lacking one cannot be built.
REQUIRED_COLUMNS = {
    "player_names": ["id", "first_name", "last_name"],
    "at_bats": ["ab_id", "batter_id", "pitcher_id", "event", "g_id", "p_throw"],
    "pitch_log": ["ab_id", "code", "pitch_type"],
    "game_log": [
        "g_id", "attendance", "away_final_score", "away_team", "date", "elapsed_time",
        "home_final_score", "home_team", "start_time", "weather",
    ],
}

# Published tables: ten nullable text columns each, in this order.
PITCHES_COLUMNS = [
    "pitcher_id", "batter_id", "ab_id", "ab_result", "g_id", "p_throw",
    "pitch_result", "pitch_type", "batter_name", "pitcher_name",
]
GAMES_COLUMNS = [
    "attendance", "away_final_score", "away_team", "date", "elapsed_time", "g_id",
    "home_final_score", "home_team", "start_time", "weather",
]


def text_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable string columns, in the given order."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


PITCHES = text_schema(PITCHES_COLUMNS)
GAMES = text_schema(GAMES_COLUMNS)
PUBLISHED = {"pitches": PITCHES, "games": GAMES}
