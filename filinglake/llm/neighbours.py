"""Nearest neighbours by cosine, with multi-index hashing over learned binary codes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filinglake.llm.common import saved
from filinglake.session import ship_package

#: Rows that the rotation and the radius are learned from, at most.
SAMPLE_ROWS = 20_000
#: Share of true neighbours that the radius should cover on the sample.
COVER = 0.97
#: Codes are split into substrings of so many bits.
SUBSTRING = 8
#: Vectors of an index block, and queries that search it at once.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 4096


class Codes(NamedTuple):
    """A learned binary code: ``sign((x - centre) @ rotation)``, and the Hamming radius to search."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes, the substrings of its code, per unit vector."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int = 5, cover: float = COVER) -> Codes:
    """Rotate the principal axes of unit vectors so that rounding to signs loses least.

    There is a bit for each dimension; a few dimensions get several rotations, 64 bits at least.
    The radius is the Hamming distance that covers the wanted share of the sample's own neighbours.
    """
    centre = sample.mean(0)
    moved, size = sample - centre, sample.shape[1]
    axes = np.linalg.svd(moved.T @ moved)[0]
    flat, rng, parts = moved @ axes, np.random.default_rng(7), []
    for _ in range(max(1, -(-64 // size))):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(30):
            left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
            turn = (left @ right).T
        parts.append(axes @ turn)
    codes = Codes(centre, np.hstack(parts), 0)
    probes = sample[: min(500, len(sample))]
    near = probes @ sample.T
    near[np.arange(len(probes)), np.arange(len(probes))] = -2
    best = np.argsort(-near, axis=1)[:, : min(k, len(sample) - 1)]
    packed = codes.encode(sample)
    apart = np.bitwise_count(packed[: len(probes), None] ^ packed[best]).sum(2)
    return codes._replace(radius=int(np.quantile(apart, cover)) if apart.size else codes.rotation.shape[1])


class Index:
    """One block of vectors: for each substring, the rows in order of its value."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        values = np.arange(257)
        self.bounds = np.stack([np.searchsorted(codes[self.order[:, j], j], values) for j in range(codes.shape[1])])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows within the Hamming radius: one of their substrings is within its even share."""
        values, found = np.arange(256, dtype=np.uint8), np.zeros(len(self.codes), bool)
        for j, bounds in enumerate(self.bounds):
            for value in np.flatnonzero(np.bitwise_count(values ^ code[j]) <= radius // len(code)):
                found[self.order[bounds[value] : bounds[value + 1], j]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search(codes: Codes, k: int):
    """Searches a block of vectors for a block of queries; keeps the best ``k`` per query."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, asked = (t.column("vec_id").to_numpy() for t in (vectors, queries))
        out: tuple[list, list, list] = ([], [], [])
        if len(ids) and len(asked):
            data, wanted = (_unit(_matrix(t.column("embedding").combine_chunks())) for t in (vectors, queries))
            index = Index(codes.encode(data))
            for query, vector, code in zip(asked, wanted, codes.encode(wanted)):
                rows = index.within(code, codes.radius)
                rows = rows[ids[rows] != query]
                if len(rows) < k:  # too few within the radius: the whole block is compared
                    rows = np.flatnonzero(ids != query)
                score = data[rows] @ vector
                best = np.lexsort((ids[rows], -score))[:k]
                for column, values in zip(out, (np.full(len(best), query), ids[rows][best], score[best])):
                    column.append(values)
        columns = [np.concatenate(c) if c else np.zeros(0) for c in out]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that have a direction.

    Null, empty and zero vectors take no part, nor do those with null or non-finite components,
    those whose length differs from that of most vectors, and rows without ``vec_id``.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.where("vec_id IS NOT NULL").select("vec_id", vector.alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``is_query`` holds.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double
    precision. Ties go to the smaller ``vec_id``. Every vector is indexed; rotation and radius are
    learned from at most 20,000 of them. Queries search the index block by block, so work grows
    with their number times that of the vectors, and memory does not. Rows that repeat a
    ``vec_id`` are one vector if they are equal; no vector is found by its own id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = saved(usable_vectors(vectors).withColumn("asks", F.coalesce(is_query, F.lit(False))), "vectors")
    number = rows.count()
    schema = "query_id long, vec_id long, score double"
    if number:
        picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
        codes = learn_codes(_unit(_matrix(picked.column(0).combine_chunks())), k)
        asking = rows.where("asks")
        blocks, parts = -(-number // BLOCK_ROWS), max(1, -(-asking.count() // BLOCK_QUERIES))
        place = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
        each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        queries = asking.select("vec_id", "embedding", place(parts, "query").alias("part"), each(blocks).alias("block"))
        index = rows.select("vec_id", "embedding", place(blocks, "block").alias("block"), each(parts).alias("part"))
        found = queries.groupBy("part", "block").cogroup(index.groupBy("part", "block")).applyInArrow(_search(codes, k), schema)
    else:
        found = spark.createDataFrame([], schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
