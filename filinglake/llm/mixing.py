"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filinglake.llm.common import WORD, saved

#: A source is repeated at most so many times.
MOST_REPEATS = 3
#: Queues and finish times are summed in so many slices, so that no task holds a whole source.
SLICES = 1024


def targets(sizes: dict, weights: Sequence[float], most_repeats: int = MOST_REPEATS) -> dict:
    """Words wanted from each source: the sum of all ``sizes`` shared by weight.

    Sources in code-point order, null last, take the weights in turn. No target exceeds
    ``most_repeats`` times its source's size; the excess is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(order)}
    total, fixed, open_ = float(sum(sizes.values())), {}, set(order)
    while open_:
        share = (total - sum(fixed.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * share > most_repeats * sizes[s]}
        if not over:
            return fixed | {s: weight[s] * share for s in open_}
        fixed |= {s: float(most_repeats * sizes[s]) for s in over}
        open_ -= over
    return fixed


def target_table(spark: SparkSession, sizes: dict, wanted: dict) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``.

    It comes from Arrow, as Spark reads Python rows by a second set of Python workers, which then
    stay in each executor's memory beside those of the next steps.
    """
    columns = [pa.array(sizes, pa.string()), pa.array(sizes.values(), pa.int64()), pa.array([wanted[s] for s in sizes], pa.float64())]
    return spark.createDataFrame(pa.table(columns, ["source", "source_size", "target"]), "source string, source_size long, target double")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _order() -> Column:
    """The place of a document in its source's shuffled queue: a hash, so that reruns agree."""
    return F.expr("shiftrightunsigned(xxhash64(doc_id, 'queue'), 1)")


def _queue(docs: DataFrame, weights: Sequence[float], most_repeats: int) -> tuple[DataFrame, float]:
    """Per document its place, its source's target and its finish time; and the last time that the mix takes."""
    spark = docs.sparkSession
    rows = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _order().alias("place")), "sizes")
    rows = rows.withColumn("slice", F.shiftright("place", 53))
    parts = saved(rows.groupBy("source", "slice").agg(F.sum("size").alias("part")), "slices")
    # One row per source: the mix is set up by source, so their number is that of a configuration.
    sizes = {r["source"]: r["size"] for r in parts.groupBy("source").agg(F.sum("part").alias("size")).collect()}
    table = target_table(spark, sizes, targets(sizes, weights, most_repeats))
    before = parts.withColumn("before", F.sum("part").over(Window.partitionBy("source").orderBy("slice")) - F.col("part"))
    same = lambda a, b, *keys: [a[k].eqNullSafe(b[k]) for k in keys]
    before = before.join(F.broadcast(table), same(before, table, "source")).select(before["source"], "slice", "before", "source_size", "target")
    within = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("place"))
    rows = rows.withColumn("within", within)
    rows = rows.join(before, same(rows, before, "source", "slice")).select(
        "doc_id", rows["source"], "size", "place", "source_size", "target", F.try_divide(F.col("before") + F.col("within"), "target").alias("finish")
    )
    rows = saved(rows, "queue")
    return rows, _last_time(rows, sum(sizes.values()), most_repeats)


def _times(most_repeats: int) -> list[Column]:
    """When each repeat of a document finishes."""
    return [F.col("finish") + F.try_divide(F.lit(n) * F.col("source_size"), "target") for n in range(most_repeats)]


def _last_time(rows: DataFrame, budget: int, most_repeats: int) -> float:
    """The latest finish time at which all that finished so far still fits the budget."""
    copies = rows.where("size > 0").select("size", F.explode(F.array(*_times(most_repeats))).alias("time"))
    # Each source reaches its target at time 1, so the budget ends there or shortly after.
    copies = copies.withColumn("slice", F.least(F.floor(F.col("time") * SLICES), F.lit(4 * SLICES)))
    sums = sorted((r["slice"], r["size"]) for r in copies.groupBy("slice").agg(F.sum("size").alias("size")).collect())
    taken = 0
    for part, size in sums:
        if taken + size > budget:
            running = F.sum("size").over(Window.partitionBy("slice").orderBy("time")) + F.lit(taken)
            last = copies.where(F.col("slice") == part).select("time", running.alias("taken")).where(F.col("taken") <= budget)
            return last.agg(F.max("time")).first()[0] or part / SLICES
        taken += size
    return float("inf")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.

    The mix holds as many words as all documents. Each source queues its documents in shuffled
    order, again and again up to ``most_repeats`` times; a document finishes when the words queued
    so far, divided by the source's target, have passed. The mix takes what finishes first until
    it is full. ``taken`` counts the words that it takes from a document, repeats included.

    Null texts have no words and take nothing; a null source is a source of its own, the last.
    Repeated rows share their place in the queue and are taken together. Reruns agree.
    """
    rows, last = _queue(docs, weights, most_repeats)
    times = sum(((t <= F.lit(last)).cast("long") for t in _times(most_repeats)), F.lit(0))
    return rows.select("doc_id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("size") * times).otherwise(0).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    What the mix takes of a source is a stretch of its queue, so a few numbers per source decide
    about every row, and no text is shuffled. Documents without words are left out.
    """
    rows, last = _queue(docs, weights, most_repeats)
    ends = [F.max(F.when(t <= F.lit(last), F.col("place"))).alias(f"__end_{n}") for n, t in enumerate(_times(most_repeats))]
    cuts = saved(rows.where("size > 0").groupBy(F.col("source").alias("__source")).agg(*ends), "cuts")
    copies = sum((F.coalesce(_order() <= F.col(f"__end_{n}"), F.lit(False)).cast("int") for n in range(most_repeats)), F.lit(0))
    kept = docs.join(F.broadcast(cuts), docs["source"].eqNullSafe(cuts["__source"]))
    kept = kept.where(word_count(docs["text"]) > 0).withColumn("__copies", copies).where("__copies > 0")
    return kept.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*(docs[c] for c in docs.columns))
