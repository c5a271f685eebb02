"""Player name expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


@F.pandas_udf(T.StringType())
def _nfc(parts: pd.Series) -> pd.Series:
    return parts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def clean_name_part(column: Column | str) -> Column:
    """Trim surrounding white space, squeeze inner runs to one space, NFC-normalise; empty gives NULL.

    Spacing runs in the JVM; only Unicode normalisation, which Spark SQL lacks, is an Arrow-batched
    Python function.
    """
    col = F.col(column) if isinstance(column, str) else column
    squeezed = F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"\s+", " ")
    return F.nullif(_nfc(squeezed), F.lit(""))
