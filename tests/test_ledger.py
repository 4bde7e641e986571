"""Ledger reports against SQL, and the merge laws of the per-key state table."""

from __future__ import annotations

import os
import tempfile

import pytest

from filinglake.operators import ledger as L
from filinglake.plans import ledger
from filinglake.sources.tables import read_table
from tests.oracle import assert_same_rows, rows_of_spark

CASES = [
    (ledger.transfer_summary, ledger.TRANSFER_SUMMARY_SQL),
    (ledger.failure_report, ledger.FAILURE_REPORT_SQL),
    (ledger.failure_breakdown, ledger.FAILURE_BREAKDOWN_SQL),
    (ledger.run_summary, ledger.RUN_SUMMARY_SQL),
    (ledger.running_transfer_bytes, ledger.RUNNING_TRANSFER_BYTES_SQL),
    (ledger.retry_failed_transfers, ledger.RETRY_FAILED_TRANSFERS_SQL),
    (ledger.mirror_state_upsert, ledger.MIRROR_STATE_UPSERT_SQL),
    (ledger.dest_key_conflicts, ledger.DEST_KEY_CONFLICTS_SQL),
    (ledger.verify_copied_sizes, ledger.VERIFY_COPIED_SIZES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_state_merge_in_batches_any_order_and_twice(spark, odd):
    rows = read_table(spark, odd, "transfer_attempts")
    one_shot = sorted(rows_of_spark(ledger.mirror_state_upsert(spark, odd, tempfile.mkdtemp() + "/s")), key=repr)
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=7)
    path = os.path.join(tempfile.mkdtemp(), "state")
    for batch in [parts[2], parts[0], parts[1], parts[0]]:
        L.merge_ledger_batch(batch, path)
    assert sorted(rows_of_spark(L.state_report(spark, path)), key=repr) == one_shot


def test_no_report_without_failures(spark, odd):
    ok_only = read_table(spark, odd, "transfer_attempts").where("success")
    folder = os.path.join(tempfile.mkdtemp(), "report")
    assert not L.write_failure_report(L.failed_rows(ok_only), folder)
    assert not os.path.exists(folder)


def test_failure_report_appends(spark, odd):
    rows = read_table(spark, odd, "transfer_attempts")
    folder = os.path.join(tempfile.mkdtemp(), "report")
    first, second = rows.where("dataset IS NULL"), rows.where("dataset IS NOT NULL")
    assert L.write_failure_report(L.failed_rows(first), folder)
    assert L.write_failure_report(L.failed_rows(second), folder)
    assert spark.read.json(folder).count() == L.failed_rows(first).count() + L.failed_rows(second).count()
