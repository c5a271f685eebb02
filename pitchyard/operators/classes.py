"""Naming the class of measured rows by the usual values of each class.

The measurements of a class follow a normal distribution, whose mean each group has for itself, such as a
pitcher's own sliders. Learning takes three passes over the rows, however many they are, and keeps only sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchyard.operators.joins import stored_broadcast
from pitchyard.storage import new_work_dir, store

#: Values beyond these quantiles count as missing, since most are faults of measurement.
QUANTILES = [0.001, 0.5, 0.999]
#: A group's mean counts as if it had so many more rows with the mean of all groups.
COMMON_ROWS = 5.0
#: A class's spread counts as if it had so many more rows with the spread of all classes, plus this share of noise.
SPREAD_ROWS, NOISE = 20.0, 0.03
#: Profiles of groups hold all class means, so fewer of them fit a broadcast than of other lookup rows.
PROFILES_BROADCAST_MAX_ROWS = 100_000


def scaled(learn_from: DataFrame, values: list[str]) -> list[Column]:
    """``values`` brought to similar size by their quantiles, without those that never vary."""
    quantiles = learn_from.agg(*[F.percentile_approx(c, QUANTILES, 2_000).alias(c) for c in values]).first()
    usable = [(c, *quantiles[c]) for c in values if quantiles[c] and quantiles[c][0] < quantiles[c][2]]
    return [F.when(F.col(c).between(low, high), (F.col(c) - middle) * (6 / (high - low))) for c, low, middle, high in usable]


def _matrix(batch: pa.RecordBatch, column: str, *shape: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, *shape)


def _means(table: pd.DataFrame, common: np.ndarray) -> np.ndarray:
    """The means of the classes in ``table`` (one row each), drawn towards the ``common`` ones, which the other classes get."""
    means = common.copy()
    sums, counts = np.stack(table["sums"].to_numpy()), np.stack(table["counts"].to_numpy())
    at = table["class"].to_numpy()
    means[at] = (sums + COMMON_ROWS * common[at]) / (counts + COMMON_ROWS)
    return means


def name_classes(rows: DataFrame, learn: str, label: str, classes: list[str], side: str, group: str, values: list[str]) -> DataFrame:
    """``rows`` without their ``values``, and with the class of each as ``predicted``, learned from the rows where ``learn`` holds.

    ``label`` is the class of such a row. ``group`` says whose row it is, and ``side`` (0 or 1) divides the groups in two kinds. A group
    without rows to learn from has the means of its side. Missing values have no influence. ``rows`` are read several times.
    """
    n_classes, spark = len(classes), rows.sparkSession
    x = scaled(rows.where(learn), values)
    n_values = len(x)
    if not n_values:
        raise ValueError("there are no measured rows to learn from")
    number = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(label)).cast("int") - 1
    kept = [c for c in rows.columns if c not in values]
    measured = rows.select(*kept, number.alias("class"), F.array(*x).alias("x"))

    def summed(table: DataFrame, keys: list[str], parts: list[list[Column]], n: Column) -> DataFrame:
        return table.groupBy(*keys).agg(n.alias("n"), *[F.array(*cols).alias(c) for c, cols in zip(("sums", "counts"), parts, strict=True)])

    each = [F.col("x")[i] for i in range(n_values)]
    sums = store(
        summed(measured.where(learn), [side, group, "class"], [[F.coalesce(F.sum(v), F.lit(0.0)) for v in each], [F.count(v) for v in each]], F.count(F.lit(1))),
        new_work_dir(spark, "class-sums"),
    )
    parts = [[F.sum(F.col(c)[i]) for i in range(n_values)] for c in ("sums", "counts")]
    overall = summed(sums, ["class"], parts, F.sum("n")).toPandas()
    common = _means(overall, np.zeros((n_classes, n_values)))
    by_side = {k: _means(t, common) for k, t in summed(sums, [side, "class"], parts, F.sum("n")).toPandas().groupby(side)}
    share = np.zeros(n_classes)
    share[overall["class"]] = overall["n"] / overall["n"].sum()

    def profile(table: pd.DataFrame) -> pd.DataFrame:
        """The class means of one group, and how likely it is to have each class."""
        n = np.zeros(n_classes)
        n[table["class"]] = table["n"]
        own = _means(table, by_side[table[side].iloc[0]])
        return pd.DataFrame({side: table[side].iloc[:1], group: table[group].iloc[:1], "means": [own.ravel()], "shares": [(n + share) / (n.sum() + 1)]})

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    profiles = sums.groupBy(side, group).applyInPandas(profile, f"{side} {kinds[side]}, {group} {kinds[group]}, means array<double>, shares array<double>")
    usual = [F.lit(by_side.get(k, common).ravel().tolist()) for k in (0, 1)]
    known = measured.join(stored_broadcast(profiles, "class-profiles", PROFILES_BROADCAST_MAX_ROWS), [side, group], "left").withColumns(
        {"means": F.coalesce("means", F.when(F.col(side) == 0, usual[0]).otherwise(usual[1])), "shares": F.coalesce("shares", F.lit(share.tolist()))}
    )

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per class, the summed products of all pairs of deviations from the mean."""
        total = np.zeros((n_classes, n_values, n_values))
        for batch in batches:
            off = np.nan_to_num(_matrix(batch, "x", n_values) - _matrix(batch, "mean", n_values))
            at = batch.column("class").to_numpy()
            for k in np.unique(at):
                total[k] += off[at == k].T @ off[at == k]
        yield pa.RecordBatch.from_pydict({"class": pa.array(range(n_classes), pa.int32()), "products": [t.ravel() for t in total]})

    own_mean = F.slice("means", F.col("class") * n_values + 1, n_values)
    products = known.where(learn).select("class", "x", own_mean.alias("mean")).mapInArrow(squares, "class int, products array<double>")
    spread = np.zeros((n_classes, n_values * n_values))
    for r in products.select("class", F.posexplode("products")).groupBy("class", "pos").agg(F.sum("col").alias("total")).collect():
        spread[r["class"], r.pos] = r.total
    n = np.zeros((n_classes, 1, 1))
    n[overall["class"], 0, 0] = overall["n"]
    spread = spread.reshape(-1, n_values, n_values)
    spread = (spread + SPREAD_ROWS * spread.sum(axis=0) / n.sum()) / (n + SPREAD_ROWS) + NOISE * np.eye(n_values)
    inverse, size = np.linalg.inv(spread), np.linalg.slogdet(spread)[1]

    def likeliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = np.nan_to_num(_matrix(batch, "x", 1, n_values) - _matrix(batch, "means", n_classes, n_values))
            with np.errstate(divide="ignore"):
                score = 2 * np.log(_matrix(batch, "shares", n_classes)) - size
            for k in range(n_classes):
                score[:, k] -= np.einsum("ij,ij->i", off[:, k] @ inverse[k], off[:, k])
            named = pa.array(np.array(classes, dtype=object)[score.argmax(axis=1)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], named], [*kept, "predicted"])

    schema = ", ".join(f"{c} {kinds[c]}" for c in kept) + ", predicted string"
    return known.where(f"NOT ({learn})").select(*kept, "x", "means", "shares").mapInArrow(likeliest, schema)
