"""Derived keys: the season encoded in game and at-bat ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Game ids are season * 10^9 + serial; at-bat ids are season * 10^12 + serial.
GAME_ID_SEASON_DIVISOR = 10**9
AT_BAT_ID_SEASON_DIVISOR = 10**12


def season_of_game(g_id: Column | str = "g_id") -> Column:
    col = F.col(g_id) if isinstance(g_id, str) else g_id
    return F.call_function("div", col.cast("long"), F.lit(GAME_ID_SEASON_DIVISOR)).cast("int")


def as_text(column: Column | str) -> Column:
    """A value as text: integers become decimal digits, NULL stays NULL."""
    col = F.col(column) if isinstance(column, str) else column
    return col.cast("string")
