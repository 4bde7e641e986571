"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from filinglake.llm.neighbours import nearest_neighbours


def brute_force(rows: list[tuple[int, list[float]]], query: int, k: int = 5) -> list[tuple[int, float]]:
    vectors = {i: np.array(v, float) for i, v in rows}
    own = vectors[query]
    scores = [(i, float(v @ own / np.linalg.norm(v) / np.linalg.norm(own))) for i, v in vectors.items() if i != query]
    return sorted(scores, key=lambda s: (-round(s[1], 12), s[0]))[:k]


def test_recall_on_the_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding]
    found: dict[int, list] = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
        assert r.rank == len(found[r.query_id])
    wanted = {q: brute_force(rows, q) for q in found}
    hits = sum(len({i for i, _ in wanted[q]} & {r.vec_id for r in found[q]}) for q in found)
    assert hits >= 0.9 * sum(map(len, wanted.values())) and len(found) == sum(i % 50 == 0 for i, _ in rows)


def test_odd_vectors_take_no_part(spark):
    good = [(i, [1.0, float(i % 3)]) for i in range(4)]
    bad = [(10, None), (11, []), (12, [0.0, 0.0]), (13, [1.0, None]), (14, [1.0, float("nan")]), (15, [float("inf"), 1.0]), (16, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = nearest_neighbours(table, F.lit(True)).orderBy("query_id", "rank").collect()
    for query, _ in good:
        assert [r.vec_id for r in found if r.query_id == query] == [i for i, _ in brute_force(good, query)]
    assert len(found) == 12
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
