"""Finding texts that differ by one typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_error_pairs(texts: DataFrame, text: str) -> DataFrame:
    """Pairs (a, b), a < b, of different values of ``text`` that one typing error turns into each other.

    An error is one character inserted, left out or replaced, or two neighbours swapped. Each text lists its forms
    with one character masked and with each two neighbours in a fixed order; texts that share such a form are one
    replacement or swap apart. A text that equals another with a character left out is one insertion from it.
    So equality joins find all pairs, without comparing any others.
    """
    own = texts.select(F.col(text).alias("text")).where("text IS NOT NULL").distinct()

    def cut(t: Column, start: Column, n: Column | int) -> Column:
        return t.substr(start, F.lit(n) if isinstance(n, int) else n)

    t, n = F.col("text"), F.length("text")
    places = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: i <= n)

    def without(i: Column, k: int) -> tuple[Column, Column]:
        return cut(t, F.lit(1), i - 1), cut(t, i + k, n)

    def masked(i: Column) -> Column:
        before, after = without(i, 1)
        return F.struct(F.lit("replaced").alias("kind"), i.alias("place"), before.alias("before"), F.lit("").alias("middle"), after.alias("after"))

    def ordered(i: Column) -> Column:
        before, after = without(i, 2)
        x, y = cut(t, i, 1), cut(t, i + 1, 1)
        return F.struct(F.lit("swapped").alias("kind"), i.alias("place"), before.alias("before"), F.concat(F.least(x, y), F.greatest(x, y)).alias("middle"), after.alias("after"))

    form = ["kind", "place", "before", "middle", "after"]
    forms = own.select(F.col("text").alias("a"), F.inline(F.concat(F.transform(places, masked), F.transform(F.filter(places, lambda i: i < n), ordered))))
    alike = forms.join(forms.select(F.col("a").alias("b"), *[F.col(c).alias(c) for c in form]), form).where("a < b").select("a", "b")
    shorter = own.select(F.col("text").alias("long"), F.explode(F.transform(places, lambda i: F.concat(*without(i, 1)))).alias("short")).distinct()
    inserted = shorter.join(own.select(F.col("text").alias("short")), "short").select(F.least("long", "short").alias("a"), F.greatest("long", "short").alias("b"))
    return alike.union(inserted).distinct()
