"""Running totals, and latest earlier values, that stay balanced when one group holds a large share of the rows.

A plain ``sum(...).over(Window.partitionBy(g).orderBy(k))`` sends each group to one task, so
a group holding a third of the rows is summed by one task. Here the rows are first range
partitioned on ``(g, k)``, which splits a hot group over several partitions in key order.
Each partition sums its own slice of each group; the slice totals (at most groups x
partitions rows) give every slice the sum of the slices before it; adding the two gives the
running total. The slices are checkpointed, so both branches read the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinglake.session import checkpoint_root


def running_sum(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``out_col``: the sum of ``value_col`` over the rows of the same group up to
    and including this one in ``order_cols`` order. Order keys must be unique in a group."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = "__slice"
    ranged = df.repartitionByRange(n, *[F.col(c) for c in group_cols + order_cols]).withColumn(pid, F.spark_partition_id())
    checkpoint_root(spark)
    ranged = ranged.checkpoint()
    local_w = Window.partitionBy(pid, *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__local", F.sum(value_col).over(local_w))
    totals = local.groupBy(*group_cols, pid).agg(F.sum(value_col).alias("__slice_total"))
    before_w = Window.partitionBy(*group_cols).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.sum("__slice_total").over(before_w)).drop("__slice_total")
    o = offsets.select(*[F.col(c).alias(f"__o_{c}") for c in group_cols], F.col(pid).alias("__o_slice"), "__offset")
    cond = [local[pid] == o["__o_slice"]] + [local[c].eqNullSafe(o[f"__o_{c}"]) for c in group_cols]
    joined = local.join(o, on=cond, how="inner")
    zero = F.lit(0).cast(df.schema[value_col].dataType)
    return joined.select(
        *[local[c] for c in df.columns],
        (F.col("__local") + F.coalesce(F.col("__offset"), zero)).alias(out_col),
    )


def last_before(df: DataFrame, group_cols: list[str], order_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """``df`` with ``out_col``: the latest ``value_col`` that isn't null among the earlier rows of the same group in ``order_cols`` order.

    Groups are split over tasks in the same way as for :func:`running_sum`; the last value of each slice is
    handed on to the later ones."""
    pid, last = "__slice", "__last"
    ranged = df.repartitionByRange(*group_cols, *order_cols).withColumn(pid, F.spark_partition_id())
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint()
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.last(value_col, ignorenulls=True).over(earlier(Window.partitionBy(pid, *group_cols).orderBy(*order_cols))))
    place = F.when(F.col(value_col).isNotNull(), F.struct(*order_cols))
    ends = ranged.groupBy(*group_cols, pid).agg(F.max_by(value_col, place).alias(last))
    handed = ends.withColumn(last, F.last(last, ignorenulls=True).over(earlier(Window.partitionBy(*group_cols).orderBy(pid))))
    handed = handed.select(*[F.col(c).alias(f"__o_{c}") for c in [*group_cols, pid]], last)
    cond = [F.col(c).eqNullSafe(F.col(f"__o_{c}")) for c in [*group_cols, pid]]
    return local.join(handed, cond).select(*df.columns, F.coalesce("__local", last).alias(out_col))
