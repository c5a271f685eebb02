import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchyard.llm import neighbours


def expected(rows, is_query, k):
    """Neighbours by comparing everything; rows are (id, vector)."""
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = []
    for q, v in rows:
        if is_query(q):
            distance = np.sqrt(np.square(vectors - np.array(v, float)).sum(axis=1))
            order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
            out += [(q, n + 1, int(ids[i]), distance[i]) for n, i in enumerate(order)]
    return sorted(out)


def search(spark, rows, every, **options):
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>").withColumn("score", F.lit("x")).repartition(3)
    return sorted(tuple(r) for r in neighbours.nearest(table, F.col("vec_id") % every == 0, **options).collect())


def test_factor_one_is_exact_with_many_ties(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).astype(np.float32).tolist()) for i in range(1500)]
    rows += [(i, rows[7][1]) for i in range(1500, 2200)]  # one very common vector
    rows += [(i, [float(x) for x in rng.integers(0, 2, 6)]) for i in range(2200, 2700)]
    rows = [r for r in rows if any(r[1])]
    got = search(spark, rows, 50, shard_rows=800)
    want = expected(rows, lambda i: i % 50 == 0, 10)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], abs=1e-12)


def test_a_smaller_factor_keeps_most_neighbours(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    rows = [(r.vec_id, r.vector) for r in table.collect()]
    want = {w[:1] + w[2:3] for w in expected(rows, lambda i: i % 20 == 0, 10)}
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, factor=0.5).collect()}
    assert len(got & want) / len(want) >= 0.9


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, []), (8, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (10, [2.0, 0.0])]
    assert [g[:3] for g in search(spark, rows, 2)] == [(0, 1, 1), (0, 2, 10), (10, 1, 0), (10, 2, 1)]


def test_empty_table(spark):
    assert search(spark, [], 1) == []
