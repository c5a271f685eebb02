"""Pitch code dictionaries and the column expressions that decode them."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readable labels of pitch result codes, as published in the pitches table.
PITCH_RESULT_LABELS = {
    "*B": "Ball in dirt",
    "B": "Ball",
    "C": "Called Strike",
    "D": "In play, no out",
    "E": "In play, runs",
    "F": "Foul",
    "H": "Hit by pitch",
    "I": "Intentional Ball",
    "L": "Foul Bunt",
    "M": "Missed Bunt",
    "P": "Pitchout",
    "Q": "Swinging Pitchout",
    "R": "Foul Pitchout",
    "S": "Swinging Strike",
    "T": "Foul Tip",
    "W": "Swinging Strike (Blocked)",
    "X": "In play, out(s)",
}

# Readable labels of pitch type codes, as published in the pitches table.
PITCH_TYPE_LABELS = {
    "CH": "Changeup",
    "CU": "Curveball",
    "EP": "Eephus",
    "FC": "Cutter",
    "FF": "Four-seam Fastball",
    "FO": "Pitchout (also PO)",
    "FS": "Splitter",
    "FT": "Two-seam Fastball",
    "IN": "intentional ball",
    "KC": "Knuckle curve",
    "KN": "Knuckleball",
    "PO": "Pitchout (also FO)",
    "SC": "Screwball",
    "SI": "Sinker",
    "SL": "Slider",
    "UN": "Unknown",
}

# Pitch types a pitch can be classified as: every type code except UN (unknown).
KNOWN_PITCH_TYPES = [c for c in PITCH_TYPE_LABELS if c != "UN"]

# Result codes of pitches the batter did not swing at, and the called strikes among them.
TAKEN_CODES = ["B", "*B", "C"]
CALLED_STRIKE_CODES = ["C"]
# Result codes of swings, and the swings that missed.
SWING_CODES = ["S", "W", "F", "T", "L", "M", "Q", "R", "X", "D", "E"]
WHIFF_CODES = ["S", "W", "M", "Q"]


def decode(column: Column | str, labels: dict[str, str]) -> Column:
    """Replace a code by its label when it equals a code exactly; keep other values and NULL.

    The lookup is one literal map, so it stays inside generated code.
    """
    col = F.col(column) if isinstance(column, str) else column
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    return F.coalesce(F.try_element_at(mapping, col), col)


def decode_pitch_result(column: Column | str) -> Column:
    return decode(column, PITCH_RESULT_LABELS)


def decode_pitch_type(column: Column | str) -> Column:
    return decode(column, PITCH_TYPE_LABELS)


def normalized_code(column: Column | str) -> Column:
    """A code trimmed of surrounding spaces and upper-cased; NULL stays NULL."""
    col = F.col(column) if isinstance(column, str) else column
    return F.upper(F.trim(col))


def normalized_event(column: Column | str = "event") -> Column:
    """An at-bat outcome trimmed and lower-cased, for comparison with 'hit', 'strikeout', …"""
    col = F.col(column) if isinstance(column, str) else column
    return F.lower(F.trim(col))


def decode_sql(column: str, labels: dict[str, str]) -> str:
    """The same decoding as a SQL CASE expression, for stating query results in SQL."""
    cases = " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in labels.items())
    return f"CASE {column} {cases} ELSE {column} END"
