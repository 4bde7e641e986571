"""Near-duplicate documents by SetSketch registers, confirmed on the full shingle sets.

A document's set holds its distinct shingles of five words. Each register keeps the smallest of
exponentially distributed hash values over the set, rounded down on an exponential scale, so that
registers of two sets agree about as often as their elements do. Documents that agree in a whole
band of registers are compared: first by the likelihood of their registers, then by their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.llm.common import ROW, drop_rows, flag_hits, hash_words, key_bits, mix, row_columns, saved, text_blocks, with_rows
from filinglake.session import ship_package

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
#: Scale, rate and highest value of the registers.
STEP, RATE, TOP = 1.001, 20.0, (1 << 16) - 2
#: A similarity is ruled out when it is this much less likely (in natural logarithms) than the best.
DOUBT = 10.0

_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block; shorter texts are one shingle."""
    words = hash_words(data, offsets)
    n, sets = len(words.hashes), []
    rows = max(0, n - SHINGLE_WORDS + 1)
    runs = np.zeros(rows, np.uint64)
    for k in range(SHINGLE_WORDS):
        runs = mix(runs + words.hashes[k : k + rows])
    for start, end in zip(words.bounds[:-1], words.bounds[1:]):
        if end - start >= SHINGLE_WORDS:
            found = np.sort(runs[start : end - SHINGLE_WORDS + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            whole = np.full(int(end > start), end - start, np.uint64)
            for word in words.hashes[start:end]:
                whole = mix(whole + word)
            sets.append(whole)
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each non-empty set, one row of 16-bit values per set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = np.stack([np.minimum.reduceat(values * seed, starts) for seed in _SEEDS], axis=1)
    exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(STEP)), 0, TOP + 1).astype(np.uint16)


def _set_id(found: np.ndarray) -> int:
    return int(mix(np.array([np.bitwise_xor.reduce(mix(found + np.uint64(1))) + np.uint64(len(found))]))[0].astype(np.int64))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        sets = shingle_sets(data, offsets)
        full = [s for s in sets if len(s)]
        registers = sketch(full) if full else np.zeros((0, REGISTERS), np.uint16)
        banded = np.zeros((len(full), BANDS), np.uint64)
        for k in range(ROWS):
            banded = mix(banded + registers[:, k::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
        keys, packed = iter(banded.astype(np.int64).tolist()), iter(registers)
        yield pa.RecordBatch.from_pydict(
            {
                **{c: rows.column(c) for c in rows.schema.names if c != "text"},
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                "bands": pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                "registers": pa.array([next(packed).tobytes() if len(s) else None for s in sets], pa.binary()),
            }
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in text_blocks(batches):
        sets = [s for s in shingle_sets(data, offsets) if len(s)]
        yield pa.RecordBatch.from_pydict(
            {"set_id": pa.array(map(_set_id, sets), pa.int64()), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())}
        )


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, shingles in zip(batch.column("set_id"), batch.column("shingles")):
            values = np.frombuffer(shingles.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.repeat(node, len(values)), pa.array(values)], ["node", "shingle"])


def may_reach(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the registers leave room for a Jaccard similarity of at least ``similarity``.

    The joint likelihood of the registers that are larger on the left, larger on the right and
    equal is evaluated for all similarities in steps of a hundredth.
    """
    above, below = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    share = (left_size / (left_size + right_size))[:, None]
    most = np.minimum(share, 1 - share) / np.maximum(share, 1 - share)
    grid = np.minimum(np.linspace(0, 1, 101)[None, :], most)
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (STEP - 1) / STEP) / np.log(STEP)
    up, down = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    tiny = 1e-12
    fit = above * np.log(up + tiny) + below * np.log(down + tiny) + (left.shape[1] - above - below) * np.log(np.maximum(1 - up - down, 0) + tiny)
    return np.where(grid >= similarity, fit, -np.inf).max(1) >= fit.max(1) - DOUBT


def _likely(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sides = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("a_registers", "b_registers")]
            sizes = [batch.column(c).to_numpy().astype(float) for c in ("a_size", "b_size")]
            yield batch.select(["a", "b"]).filter(pa.array(may_reach(*sides, *sizes, similarity)))

    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a_shingles"), batch.column("b_shingles")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b), the smallest node that it reaches: columns ``node``, ``component``.

    Labels spread to neighbours and then jump to their label's own label, so that the number of
    passes grows with the logarithm of the longest path.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct(), "edges")
    labels = saved(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = edges.join(labels.toDF("other", "component"), "other").select("node", "component")
        spread = near.union(labels).groupBy("node").agg(F.min("component").alias("component"))
        jump = labels.toDF("component", "further")
        moved = spread.join(jump, "component", "left").select("node", F.least("component", "further").alias("component"))
        moved = saved(moved, "labels")
        if moved.join(labels.toDF("node", "old"), "node").where("component != old").isEmpty():
            return moved
        labels = moved


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose sets share at least ``percent`` of their union are linked, and
    ``component_id`` is the smallest ``doc_id`` that links reach. One pair with that similarity of
    0.75 meets in a band with a chance of 99.99 %.

    Null and empty texts have no shingles and stand alone. A null ``doc_id`` never names a
    component unless all its members are null; such rows are kept. Repeated rows fall in one
    component, and all rows with its smallest ``doc_id`` are kept. Only ``doc_id`` and ``text``
    are read; an empty table gives an empty result.
    """
    grouped = _grouped(docs, percent)
    first = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component`` (null without shingles) and the key of its row, if any."""
    ship_package(docs.sparkSession)
    key = row_columns(docs)
    texts = docs.select("doc_id", "text")
    schema = ", ".join(["doc_id long", *([ROW] if key else []), "n_shingles long, set_id long, bands array<long>, registers binary"])
    sketches = saved(docs.select("doc_id", *key, "text").mapInArrow(_sketches, schema), "sketches")
    # Equal sets are one node, so that groups of copies cost no comparisons.
    nodes = saved(
        sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.first("registers").alias("registers")
        ),
        "nodes",
    )
    places = nodes.select(F.col("set_id").alias("node"), F.explode("bands").alias("bucket"))
    crowds = places.groupBy("bucket").agg(F.count("*").alias("members"), F.min("node").alias("low"))
    shared = saved(places.join(crowds.where("members > 1"), "bucket"), "buckets")
    met = shared.groupBy("node").agg(F.sum("members").alias("met"))
    # Members of large groups are linked through a few hubs; pairs are formed of the rest only. The
    # member that meets the most others is a good hub, as the original of edited copies is.
    links = _link(texts, nodes, _to_first(shared), percent)
    shared = saved(_with_hub(shared.join(met, "node"), F.col("met")), "met")
    links = links.union(_link(texts, nodes, _to_hub(shared, connected_components(links)), percent))
    members = saved(_undecided(shared, connected_components(links)).drop("component").join(nodes.select(F.col("set_id").alias("node"), "size"), "node"), "undecided")
    sets = _sets(texts, nodes, members.select(F.col("node").alias("set_id")).distinct())
    rare = _rare_shingles(sets)
    members, close = _in_reach(members, rare, percent)
    shared = saved(_with_hub(members, -F.col("rare") / F.col("size"), F.col("met")), "reach")
    links = links.union(_link(texts, nodes, _to_hub(shared, connected_components(links)).union(close), percent))
    labels = connected_components(links)
    shared, close = _by_rarest(saved(_undecided(shared, labels), "undecided"), sets, percent)
    links = links.union(_link(texts, nodes, _across(shared, labels).union(close), percent))
    labels = connected_components(links)
    grouped = sketches.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    return saved(grouped.select("doc_id", *key, "n_shingles", "component"), "grouped")


def _to_first(shared: DataFrame) -> DataFrame:
    """Each member with the smallest node of all its buckets."""
    return shared.groupBy(F.col("node").alias("a")).agg(F.min("low").alias("b")).where("a != b")


def _with_hub(shared: DataFrame, *order: Column) -> DataFrame:
    """``shared`` with ``hub``, the member of each bucket that comes last in ``order``."""
    hubs = shared.groupBy("bucket").agg(F.max(F.struct(*(c.alias(f"by_{n}") for n, c in enumerate(order)), "node"))["node"].alias("hub"))
    return shared.drop("hub").join(hubs, "bucket")


def _to_hub(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Each member with the hub of each of its buckets, unless both are in one component already."""
    named = lambda side: labels.toDF(side, f"{side}_component")
    pairs = shared.select(F.col("node").alias("a"), F.col("hub").alias("b")).where("a != b").distinct()
    pairs = pairs.join(named("a"), "a", "left").join(named("b"), "b", "left")
    return pairs.where("coalesce(a_component, a) != coalesce(b_component, b)").select("a", "b")


def _undecided(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets that hold several components still, with their ``component``."""
    members = shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    return members.join(mixed.select("bucket"), "bucket")


def _in_reach(members: DataFrame, rare: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Members of buckets that may have a partner there, and the pairs (a, b) that share rare shingles and may be similar.

    Any other pair has only shingles in common that are not ``rare``. That bounds the size of a
    partner (``reach``), so near copies that have changed too much drop out by themselves, before
    any pair is formed. No link is lost.
    """
    held = rare.select(F.col("a").alias("node"), "common").union(rare.where("a != b").select("b", "common"))
    members = members.join(held.groupBy("node").agg(F.sum("common").alias("rare")), "node", "left").fillna(0, ["rare"])
    # Sets at the threshold share percent / (100 + percent) of their joint size.
    reach = lambda common, size: f"({common}) * {100 + percent} div {percent} - {size}"
    sets = members.select("node", "size", "rare").distinct()
    close = rare.where("a != b").join(sets.toDF("a", "a_size", "a_rare"), "a").join(sets.toDF("b", "b_size", "b_rare"), "b")
    close = close.where(f"b_size <= {reach('a_size - a_rare + common', 'a_size')} AND a_size <= {reach('b_size - b_rare + common', 'b_size')}")
    members = members.withColumn("reach", F.expr(reach("size - rare", "size")))
    least = members.groupBy("bucket").agg(F.min("size").alias("least"))
    return members.join(least, "bucket").where("reach >= least").drop("least"), close.select("a", "b")


def _by_rarest(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """``members`` with a shorter reach, and the pairs (a, b) that are compared by shingles instead.

    A member that meets many of other components is compared with all holders of those of its
    shingles that few have, at most the square root of that many. Any other partner shares the rest
    of its shingles at best, which bounds the partner's size (``reach``). No link is lost.
    """
    members = members.select("bucket", "node", "component", "size", "reach")
    crowds = members.groupBy("bucket").agg(F.count("*").alias("members"))
    own = members.groupBy("bucket", "component").agg(F.count("*").alias("own"))
    facts = members.join(crowds, "bucket").join(own, ["bucket", "component"]).groupBy("node", "component", "size", "reach")
    facts = saved(facts.agg(F.sum(F.col("members") - F.col("own")).alias("met")), "facts")
    elements = sets.join(facts.select(F.col("node").alias("set_id")), "set_id", "left_semi").mapInArrow(_elements, "node long, shingle long")
    elements = saved(elements, "elements")
    few = elements.groupBy("shingle").agg(F.count("*").alias("holders")).join(elements, "shingle").join(facts, "node").where("holders * holders <= met")
    few = few.groupBy("node", "size").agg(F.collect_list("shingle").alias("few"))
    few = saved(few.withColumn("rest", F.expr(f"(size - size(few)) * {100 + percent} div {percent} - size")).where("rest < size"), "few")
    pairs = few.select(F.col("node").alias("a"), F.explode("few").alias("shingle")).join(elements.withColumnRenamed("node", "b"), "shingle")
    side = lambda s: facts.select(F.col("node").alias(s), *(F.col(c).alias(f"{s}_{c}") for c in ("component", "size", "reach")))
    pairs = pairs.select("a", "b").distinct().join(side("a"), "a").join(side("b"), "b")
    pairs = pairs.where("a_component != b_component AND a_size <= b_reach AND b_size <= a_reach")
    members = members.drop("component").join(few.select("node", "rest"), "node", "left").withColumn("reach", F.least("reach", "rest")).drop("rest")
    least = members.groupBy("bucket").agg(F.min("size").alias("least"))
    return members.join(least, "bucket").where("reach >= least").drop("least"), pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _across(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """All pairs that share a bucket, are in different components still and in reach of each other."""
    members = saved(_undecided(shared, labels), "undecided")
    a, b = (members.select("bucket", *(F.col(c).alias(f"{side}_{c}") for c in ("node", "component", "size", "reach"))) for side in "ab")
    pairs = a.join(b, "bucket").where("a_node < b_node AND a_component != b_component AND a_size <= b_reach AND b_size <= a_reach")
    return pairs.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """How many shingles only ``a`` and ``b`` have among the ``sets`` (``common``); those of one node alone have it as both."""
    elements = sets.mapInArrow(_elements, "node long, shingle long")
    holders = elements.groupBy("shingle").agg(F.count("*").alias("nodes"), F.min("node").alias("a"), F.max("node").alias("b"))
    return saved(holders.where("nodes <= 2").groupBy("a", "b").agg(F.count("*").alias("common")), "rare")


def _sets(texts: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full sets of the ``wanted`` nodes, built again from their texts: ``set_id`` and ``shingles``."""
    wanted, ids = wanted.join(nodes.select("set_id", "doc_id"), "set_id"), F.col("doc_id")
    sets = flag_hits(texts, key_bits(wanted, ids), ids).where("__hit").select("text").mapInArrow(_full_sets, "set_id long, shingles binary")
    return saved(sets.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")


def _link(texts: DataFrame, nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    pairs = saved(pairs, "pairs")
    side = lambda s: nodes.select(F.col("set_id").alias(s), F.col("size").alias(f"{s}_size"), F.col("registers").alias(f"{s}_registers"))
    likely = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_likely(percent / 100), "a long, b long")
    likely = saved(likely, "likely")
    sets = _sets(texts, nodes, likely.select("a").union(likely.select("b")).distinct().toDF("set_id"))
    full = lambda s: sets.toDF(s, f"{s}_shingles")
    return saved(likely.join(full("a"), "a").join(full("b"), "b").mapInArrow(_confirmed(percent), "a long, b long"), "links")


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: one with the smallest ``doc_id``."""
    docs = with_rows(docs)
    members = _grouped(docs, percent).where("component IS NOT NULL")
    best = members.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))["__row"].alias("__row"))
    return drop_rows(docs, members.join(best, "__row", "left_anti"))
