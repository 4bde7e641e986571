"""The paged lookup source: pages followed, filters pushed, date slices read in parallel."""

from __future__ import annotations

from pyspark.sql import functions as F

from filinglake.sources.paged import register
from tests.paged_fixture import ROWS, LocalPagedSource


def load(spark):
    return (spark.read.format("filinglake_paged_local").option("endpoint", "http://lookup.invalid").option("page_size", "3")
            .option("slices", "4").option("api_key", "key-made-up-for-this-test").load())


def test_pages_filters_and_slices(spark):
    register(spark, LocalPagedSource)
    sel = load(spark).where((F.col("cik") == 11) & F.col("filingDate").between("2020-01-05", "2020-02-05"))
    got = sorted(r.accessionNumber for r in sel.collect())
    want = sorted(r["accessionNumber"] for r in ROWS if r["cik"] == 11 and "2020-01-05" <= r["filingDate"] <= "2020-02-05")
    assert got == want and got
    assert sel.rdd.getNumPartitions() == 4
    assert load(spark).count() == len(ROWS)
    plan = sel._jdf.queryExecution().executedPlan().toString()
    assert "key-made-up-for-this-test" not in plan
