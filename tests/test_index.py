"""Index maintenance jobs against SQL; merge idempotence; year pruning; estimate error."""

from __future__ import annotations

import os
import tempfile

import pytest

from filinglake.operators import state
from filinglake.plans import index
from filinglake.plans.lookups import INDEX_COLUMNS
from filinglake.sources.tables import read_table
from tests.oracle import assert_same_rows, duck, rows_of_spark

CASES = [
    (index.publish_filing_index, index.PUBLISH_FILING_INDEX_SQL),
    (index.upsert_filing_index, index.UPSERT_FILING_INDEX_SQL),
    (index.validate_filing_index, index.VALIDATE_FILING_INDEX_SQL),
    (index.shared_accessions, index.SHARED_ACCESSIONS_SQL),
    (index.late_index_rows, index.LATE_INDEX_ROWS_SQL),
    (index.link_amendments, index.LINK_AMENDMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_merge_twice_changes_nothing(spark, odd):
    path = os.path.join(tempfile.mkdtemp(), "t")
    rows = read_table(spark, odd, "filing_index").select(*INDEX_COLUMNS)
    state.merge_latest(rows, path, ["accessionNumber", "cik"], ["indexed_at"])
    first = sorted(rows_of_spark(state.read_merged(spark, path).select(*INDEX_COLUMNS)), key=repr)
    state.merge_latest(rows.where("filingDate >= '2020-01-01'"), path, ["accessionNumber", "cik"], ["indexed_at"])
    assert sorted(rows_of_spark(state.read_merged(spark, path).select(*INDEX_COLUMNS)), key=repr) == first


def test_published_lookup_reads_only_matching_years(spark, sf001):
    table = index.publish_filing_index(spark, sf001, table_name="filings_pruning_check")
    published = spark.table("filings_pruning_check")
    df = index.lookup_published(published, {"filingDate": ("2020-03-01", "2021-02-01")})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "filing_year" in plan
    assert df.count() == table.where("filingDate BETWEEN '2020-03-01' AND '2021-02-01'").count()


def test_approx_filers_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(index.EXACT_FILERS_PER_YEAR_SQL).fetchall())
    got = {r.year: r.approx_filers for r in index.approx_filers_per_year(spark, sf001).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.05 * n


def test_publish_refuses_to_replace_a_managed_table(spark, odd):
    spark.range(3).write.mode("errorifexists").saveAsTable("managed_elsewhere")
    with pytest.raises(ValueError):
        index.publish_filing_index(spark, odd, table_name="managed_elsewhere")
    assert spark.table("managed_elsewhere").count() == 3
