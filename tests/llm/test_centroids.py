"""Clusters against plain k-means, and the curve that deals points into blocks."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from filinglake.llm.centroids import candidates, cluster, hilbert_keys


def brute_force(rows: list[tuple[int | None, list[int]]], k: int, rounds: int) -> tuple[list[tuple], list[list[int]]]:
    """All distances in plain Python integers."""
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), p) for i, p in rows if i is not None)
    centres = [p for _, p in order[:k]]
    nearest = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, p in rows:
            groups.setdefault(nearest(p)[1], []).append(p)
        centres = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centres)]
    return [(i, *nearest(p)[::-1]) for i, p in rows], centres


def key(row) -> tuple:
    return (row[0] is None, row[0] or 0, *row[1:])


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(3)
    middles = rng.integers(-60, 60, (9, 12))
    rows = [(int(i), (middles[i % 9] + rng.integers(-20, 20, 12)).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[0][1]) for i in range(700)]  # one very common point
    rows += [rows[5], (None, rows[7][1]), (3000, [1 << 27] * 12)]
    odd = [(4000, None), (4001, []), (4002, [1] * 11), (4003, [None] * 12), (None, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, point array<long>").withColumn("cluster", F.lit("x"))
    found = cluster(table, 12, k=16, rounds=3).collect()
    wanted, centres = brute_force(rows, 16, 3)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in found), key=key) == sorted(wanted, key=key)
    for r in found:
        assert r.cluster_inertia == sum(d for _, c, d in wanted if c == r.cluster) and r.inertia == sum(d for _, _, d in wanted)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_few_and_huge_points(spark):
    rows = [(1, [1 << 60, 0]), (2, [-(1 << 60), 0]), (3, [5, 5])]
    found = cluster(spark.createDataFrame(rows, "vec_id long, point array<long>"), 2).collect()
    assert sorted(r.vec_id for r in found) == [1, 2, 3] and {r.distance for r in found} == {0}
    assert cluster(spark.createDataFrame(rows, "vec_id long, point array<long>"), 3).count() == 0


def test_the_curve_visits_neighbouring_cells():
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_boxes_rule_out_only_far_centroids():
    rng = np.random.default_rng(5)
    ruled_out = 0
    for _ in range(200):
        centres = rng.integers(-50, 50, (12, 4))
        points = rng.integers(-50, 50, 4) + rng.integers(0, rng.integers(1, 40), (300, 4))
        able = candidates(points.min(0), points.max(0), centres)
        apart = ((points[:, None] - centres) ** 2).sum(2)
        assert {c for row in apart for c in np.flatnonzero(row == row.min())} <= set(able)
        ruled_out += len(centres) - len(able)
    assert ruled_out > 200
