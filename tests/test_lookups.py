"""Lookup jobs against their SQL statements, plus filter edge cases on built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from filinglake.operators.filters import table_query
from filinglake.operators.lookup import select_for_transfer
from filinglake.plans import lookups
from tests.oracle import assert_same_rows

CASES = [
    (lookups.annual_quarterly_manifest, lookups.ANNUAL_QUARTERLY_MANIFEST_SQL),
    (lookups.table_query_job, lookups.TABLE_QUERY_SQL),
    (lookups.filter_equals, lookups.FILTER_EQUALS_SQL),
    (lookups.filter_in, lookups.FILTER_IN_SQL),
    (lookups.filter_range, lookups.FILTER_RANGE_SQL),
    (lookups.filter_optional, lookups.FILTER_OPTIONAL_SQL),
    (lookups.lookup_filings, lookups.LOOKUP_FILINGS_SQL),
    (lookups.filings_by_day, lookups.FILINGS_BY_DAY_SQL),
    (lookups.transfer_manifest, lookups.TRANSFER_MANIFEST_SQL),
    (lookups.filing_urls, lookups.FILING_URLS_SQL),
    (lookups.destination_keys, lookups.DESTINATION_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.fixture(scope="module")
def tiny(spark):
    # Made-up index rows for the filter rules.
    rows = [
        (1, 10, "10-K", dt.date(2020, 1, 1), 0),
        (1, 10, "10-K", dt.date(2020, 1, 1), 0),
        (2, 11, "10-k", dt.date(2020, 6, 1), 1),
        (3, 12, None, dt.date(2021, 1, 1), None),
        (4, 0, "", dt.date(2022, 1, 1), 0),
    ]
    return spark.createDataFrame(rows, "accessionNumber bigint, cik bigint, submissionType string, filingDate date, containsXBRL int")


def count(df):
    return df.count()


def test_unset_filter_is_dropped_not_null(tiny):
    assert count(table_query(tiny, {"submissionType": None})) == 5


def test_zero_and_empty_are_real_values(tiny):
    assert count(table_query(tiny, {"cik": 0})) == 1
    assert count(table_query(tiny, {"submissionType": ""})) == 1


def test_empty_list_matches_nothing(tiny):
    assert count(table_query(tiny, {"submissionType": []})) == 0


def test_reversed_range_matches_nothing_and_open_end(tiny):
    assert count(table_query(tiny, {"filingDate": ("2021-01-01", "2020-01-01")})) == 0
    assert count(table_query(tiny, {"filingDate": ("2021-01-01", None)})) == 2


def test_null_fails_every_filter(tiny):
    assert count(table_query(tiny, {"containsXBRL": [0, 1]})) == 4


def test_repeats_stay(tiny):
    assert count(table_query(tiny, {"submissionType": "10-K"})) == 2


def test_select_for_transfer_guards(tiny):
    with pytest.raises(ValueError):
        select_for_transfer(tiny, "other_bucket", cik=10)
    with pytest.raises(ValueError):
        select_for_transfer(tiny, "filings_sgml_r2", accession_numbers=[1], cik=10)
    assert count(select_for_transfer(tiny, "sec_filings_sgml_r2", accession_numbers=[1, 3])) == 3


def test_filter_pushed_into_scan(spark, sf001):
    df = lookups.table_query_job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(cik,7000001)" in plan
