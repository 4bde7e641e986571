"""The balanced running total against a plain cumulative sum, with one hot group that the
range partitioning spreads over several slices."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from filinglake.operators.windows import running_sum


def test_running_sum_matches_cumsum_with_hot_group(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{i % 40}")
        rows.append((group, i, rng.randint(0, 1000)))
    df = spark.createDataFrame(rows, "g string, k bigint, v bigint")
    got = {(r.g, r.k): r.total for r in running_sum(df, ["g"], ["k"], "v", "total", num_partitions=8).collect()}
    want, acc = {}, {}
    for g, k, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        acc[g] = acc.get(g, 0) + v
        want[(g, k)] = acc[g]
    assert got == want
    ranged = df.repartitionByRange(8, "g", "k").selectExpr("g", "spark_partition_id() AS slice")
    assert ranged.where("g = 'hot'").select("slice").distinct().count() > 1


def test_running_sum_without_exchange_reuse(spark):
    rows = spark.range(4000).select(F.lit(1).alias("g"), F.col("id").alias("k"), F.lit(1).cast("bigint").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        total = running_sum(rows, ["g"], ["k"], "v", "total", num_partitions=8)
        assert total.where("total != k + 1").isEmpty() and total.count() == 4000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
