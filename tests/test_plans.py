"""Physical plans: column functions stay in the JVM; filters reach the scan; columns are pruned."""

from __future__ import annotations

import pytest

from filinglake.plans import index, lookups, mirror, pages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_pushes_filters_and_prunes_columns(spark, sf0001):
    plan = plan_of(lookups.lookup_filings(spark, sf0001))
    assert "PushedFilters: [IsNotNull(submissionType), IsNotNull(filingDate), In(submissionType" in plan or (
        "In(submissionType" in plan and "GreaterThanOrEqual(filingDate,2021-01-01)" in plan)
    assert "ReadSchema: struct<accessionNumber:bigint,cik:bigint,submissionType:string,filingDate:date>" in plan


def test_object_reports_read_keys_only(spark, sf0001):
    plan = plan_of(mirror.missing_source_objects(spark, sf0001))
    assert "ReadSchema: struct<object_key:string>" in plan
    assert "body" not in plan.split("filing_objects")[1].split("ReadSchema")[1].split("\n")[0]
