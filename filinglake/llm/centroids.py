"""Exact k-means on integer points that a space-filling curve deals into blocks with bounding boxes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.llm.common import saved
from filinglake.operators.transfer import session_conf
from filinglake.session import ship_package

#: Points of one block.
BLOCK_POINTS = 512
#: Components that the curve runs through, and bits of each.
CURVE_AXES, CURVE_BITS = 8, 7
#: Larger components count as this, so that 64-bit distances between 64 of them can't overflow.
LARGEST = 1 << 27
#: Blocks that a worker holds at once.
_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (a row of coordinates below ``2**bits``) on the Hilbert curve.

    From the highest bit down, each coordinate turns or mirrors the lower bits of the first one;
    what is left are the digits of the place in Gray code (Skilling, 2004).
    """
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            upper = axis >> bit & 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis ^ flips) >> bit & 1
    return keys


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that may be nearest to some point between ``low`` and ``high``.

    One centroid is near the middle of the box. Another one is out if even the corner that suits it
    best is nearer to the first.
    """
    middle = (low + high) // 2
    best = centroids[np.argmin(((centroids - middle) ** 2).sum(1))]
    apart = centroids - best
    gain = 2 * np.maximum(apart * low, apart * high).sum(1)
    return np.flatnonzero((centroids**2).sum(1) - (best**2).sum() <= gain)


def nearest(points: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point of a block, the first of several, and its squared distance."""
    able = candidates(low, high, centroids)
    apart = np.stack([((points - centroids[c]) ** 2).sum(1) for c in able], axis=1)
    best = apart.argmin(1)
    return able[best], apart[np.arange(len(points)), best]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _keys(axes: np.ndarray, low: np.ndarray, high: np.ndarray, size: int):
    """Adds the place on the curve, whose cells split the range from ``low`` to ``high``."""
    step = np.maximum(high - low, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("point"), size)[:, axes]
            cells = np.clip(((points - low) << CURVE_BITS) // (step + 1), 0, (1 << CURVE_BITS) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells, CURVE_BITS))], [*batch.schema.names, "place"])

    return run


def _blocks(size: int):
    """Sorted points in blocks: their ids, their components end to end, and the box around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_POINTS):
                part = batch.slice(at, BLOCK_POINTS)
                points = _matrix(part.column("point"), size)
                row = {"vec_id": part.column("vec_id").to_pylist(), "points": points.astype("<i4").tobytes(), "low": points.min(0), "high": points.max(0)}
                types = pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    return run


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """The ids, points, clusters and distances of each block."""
    for ids, data, low, high in zip(*(batch.column(c) for c in ("vec_id", "points", "low", "high"))):
        points = np.frombuffer(data.as_buffer(), "<i4").reshape(len(ids), -1).astype(np.int64)
        yield ids.values, points, *nearest(points, low.values.to_numpy(), high.values.to_numpy(), centroids)


def _sums(centroids: np.ndarray):
    """The number and the sum of the points that each task assigns to each centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            for _, points, clusters, _ in _assigned(batch, centroids):
                number += np.bincount(clusters, minlength=len(centroids))
                for cluster in np.unique(clusters):
                    total[cluster] += points[clusters == cluster].sum(0)
        columns = [pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(number), pa.array(list(total), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "number", "total"])

    return run


def _labels(centroids: np.ndarray):
    """The cluster and the distance of each point."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, clusters, apart in _assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([ids, pa.array(clusters.astype(np.int32)), pa.array(apart)], ["vec_id", "cluster", "distance"])

    return run


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of their points, or as they were without any."""
    found = blocks.mapInArrow(_sums(centroids), "cluster int, number long, total array<long>").groupBy("cluster")
    totals = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, number, *total in found.agg(F.sum("number"), *totals).collect():  # a row for each centroid
        if number:
            moved[cluster] = [t // number for t in total]
    return moved


def cluster(points: DataFrame, size: int, k: int = 16, rounds: int = 3) -> DataFrame:
    """The cluster of each point after some rounds of k-means, exactly as if all distances were compared.

    ``points`` has ``vec_id`` and ``point``, an array of integers. The first centroids are the
    points whose ids have the smallest hashes. Points are sorted along a Hilbert curve through the
    components in which these differ most, and stored in blocks with their smallest and largest
    components; each round compares a block only with the centroids that its box allows.

    Columns: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (its sum over the cluster and over all) and ``centroid_sha256``. Ties go to the smaller number.

    Points that are null, hold a null or have other than ``size`` components take no part.
    Components beyond 2**27 count as that. Repeated rows are points of their own; those without
    ``vec_id`` are assigned but are no first centroids. With fewer than ``k`` points there are as many
    clusters; an empty table gives an empty result.
    """
    spark = points.sparkSession
    ship_package(spark)
    held = F.transform("point", lambda x: F.greatest(F.least(x.cast("long"), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = points.where((F.size("point") == size) & F.forall("point", lambda x: x.isNotNull())).select("vec_id", held.alias("point"))
    rows = saved(rows, "points")
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    seeds = rows.where("vec_id IS NOT NULL").orderBy(digest, "point").limit(k).select("point").collect()
    schema = "vec_id long, cluster int, distance long"
    if not seeds:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r.point for r in seeds], np.int64)
    low, high = centroids.min(0), centroids.max(0)
    axes = np.argsort(low - high, kind="stable")[:CURVE_AXES]
    placed = rows.mapInArrow(_keys(axes, low[axes], high[axes], size), "vec_id long, point array<int>, place long")
    # Equal points may be a third of all, so the id splits them.
    ordered = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").select("vec_id", "point")
    blocks = saved(ordered.mapInArrow(_blocks(size), "vec_id array<long>, points binary, low array<long>, high array<long>"), "blocks")
    with session_conf(spark, _BATCH):
        for _ in range(rounds):
            centroids = _moved(blocks, centroids)
        found = saved(blocks.mapInArrow(_labels(centroids), schema), "clusters")
    sums = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    most = (1 << 63) - 1
    written = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, min(total, most), min(sum(sums.values()), most), written[c]) for c, total in sums.items()]
    totals = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
