"""Operational reports: mirror backlog, lookup cost per table, dataset request outcomes,
form-type spelling variants and copy throughput per run."""

from __future__ import annotations

import pytest

from filinglake.plans import datasets, index, ledger, mirror, pages
from tests.oracle import assert_same_rows

CASES = [
    (mirror.mirror_backlog, mirror.MIRROR_BACKLOG_SQL),
    (pages.query_cost_by_table, pages.QUERY_COST_BY_TABLE_SQL),
    (datasets.dataset_request_outcomes, datasets.DATASET_REQUEST_OUTCOMES_SQL),
    (index.submission_type_variants, index.SUBMISSION_TYPE_VARIANTS_SQL),
    (ledger.copy_throughput_by_run, ledger.COPY_THROUGHPUT_BY_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
