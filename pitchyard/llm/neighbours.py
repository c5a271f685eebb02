"""Nearest vectors by Euclidean distance, with a vantage-point tree for each shard."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchyard.llm.tasks import in_tasks

#: Vectors in one shard's tree.
SHARD_ROWS = 16_384
LEAF_ROWS = 64


class Best:
    """The ``k`` nearest vectors found so far for each query; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, k: int):
        self.queries, self.own = queries, own
        self.distance = np.full((len(queries), k), np.inf)
        self.id = np.full((len(queries), k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Considers ``vectors`` for the queries ``rows`` and returns all the distances."""
        distance = np.stack([np.sqrt(np.square(vectors - q).sum(axis=1)) for q in self.queries[rows]])
        usable = np.where(ids[None, :] == self.own[rows, None], np.inf, distance)
        both = np.concatenate([self.distance[rows], usable], axis=1)
        named = np.concatenate([self.id[rows], np.broadcast_to(ids, usable.shape)], axis=1)
        order = np.lexsort((named, both), axis=1)[:, : self.id.shape[1]]
        self.distance[rows] = np.take_along_axis(both, order, axis=1)
        self.id[rows] = np.take_along_axis(named, order, axis=1)
        return distance


class Tree:
    """A vantage-point tree: each node has a vector and the median distance to it of those below."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.below = ids, vectors, None
        if len(ids) <= LEAF_ROWS:
            return
        distance = np.sqrt(np.square(vectors[1:] - vectors[0]).sum(axis=1))
        self.radius = float(np.median(distance))
        inner = distance <= self.radius
        if inner.all():
            inner = distance < self.radius
        if inner.any():
            self.below = [Tree(ids[1:][side], vectors[1:][side]) for side in (inner, ~inner)]
            self.limits = [(distance[side].min(), distance[side].max()) for side in (inner, ~inner)]
            self.ids, self.vectors = ids[:1], vectors[:1]

    @classmethod
    def of(cls, parts: list[tuple[np.ndarray, np.ndarray]], copies: int) -> Tree:
        """A tree of all parts (ids and vectors), with at most ``copies`` of equal vectors."""
        ids, vectors = (np.concatenate(c) for c in zip(*parts, strict=True))
        kept = np.random.default_rng(0).permutation(distinct_first(ids, vectors, copies))
        return cls(ids[kept], vectors[kept])

    def search(self, best: Best, rows: np.ndarray, factor: float) -> None:
        """Searches for the queries ``rows`` together; each goes to the nearer side first.

        A side is left out if the triangle inequality puts all its vectors farther away than ``factor``
        times the query's farthest result so far.
        """
        if not len(rows):
            return
        distance = best.offer(rows, self.ids, self.vectors)
        if not self.below:
            return
        distance = distance[:, 0]
        first = (distance > self.radius).astype(int)
        for near in (0, 1):
            for side in (near, 1 - near):
                mine = first == near
                low, high = self.limits[side]
                gap = np.maximum(low - distance[mine], distance[mine] - high)
                reach = best.distance[rows[mine], -1] * factor
                self.below[side].search(best, rows[mine][gap <= reach + 1e-9 * (1 + high)], factor)


def distinct_first(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows in the order of their ids without those that follow ``k`` equal vectors with smaller ids."""
    order = np.argsort(ids, kind="stable")
    _, group = np.unique(vectors[order], axis=0, return_inverse=True)
    group = group.ravel()
    by_group = np.argsort(group, kind="stable")
    heads = np.flatnonzero(np.diff(group[by_group], prepend=-1))
    rank = np.arange(len(ids)) - np.repeat(heads, np.diff(np.append(heads, len(ids))))
    return order[np.sort(by_group[rank < k])]


def usable(vector: Column) -> Column:
    """True for a vector with finite components that aren't all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, factor: float = 1.0, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, vector) to each of its rows for which ``queries`` is true.

    Returns query_id, rank, vec_id and score, the Euclidean distance in double precision; a row is never
    its own neighbour, and ties go to the smaller vec_id. ``factor`` is the share of a query's current
    reach within which the other side of a tree is searched: 1 finds exactly the nearest, less is faster and
    may miss some. Null and all-zero vectors, those with a null or non-finite component and rows without
    vec_id take no part. Vectors of different lengths are never compared. Rows that share a vec_id are one
    vector's copies only if their vectors are equal; a query is answered once for each distinct row.

    Vectors are dealt into shards by a hash. Each shard's tree is built once, by one task, and the queries then
    pass through it batch by batch, so vectors move once however many queries there are.
    """
    own = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), queries.alias("is_query"))
    own = own.where(usable(F.col("vector"))).where("vec_id IS NOT NULL").distinct().withColumn("size", F.size("vector"))
    shards = max(1, -(-own.count() // shard_rows))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    stored = own.select("size", shard.alias("shard"), F.lit(0).alias("asks"), "vec_id", "vector")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    asked = own.where("is_query").select("size", everywhere.alias("shard"), F.lit(1).alias("asks"), "vec_id", "vector")
    met = stored.union(asked).repartition("size", "shard").sortWithinPartitions("size", "shard", "asks")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, tree = None, [], None
        for batch in batches:
            size, place, asks, ids = (batch[i].to_numpy() for i in range(4))
            edges = np.flatnonzero((np.diff(size) != 0) | (np.diff(place) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in itertools.pairwise([0, *edges.tolist(), len(ids)]):
                if a == b:
                    continue
                if current != (size[a], place[a]):
                    current, parts, tree = (size[a], place[a]), [], None
                matrix = batch[4].slice(a, b - a).flatten().to_numpy().reshape(b - a, size[a])
                if not asks[a]:
                    parts.append((ids[a:b], matrix))
                elif parts or tree:
                    tree = tree or Tree.of(parts, k + 1)
                    parts = []
                    best = Best(matrix, ids[a:b], k)
                    tree.search(best, np.arange(b - a), factor)
                    row, rank = np.nonzero(np.isfinite(best.distance))
                    yield pa.record_batch([pa.array(c) for c in (best.own[row], best.id[row, rank], best.distance[row, rank])], names=["query_id", "vec_id", "score"])

    found = in_tasks(met, searched, "query_id long, vec_id long, score double").distinct()
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest ``embeddings`` to every hundredth of them."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 100 == 0)
