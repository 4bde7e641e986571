"""Reply-page jobs against SQL, and chain rules on built pages."""

from __future__ import annotations

import datetime as dt

import pytest

from filinglake.operators import pages as P
from filinglake.operators import state
from filinglake.operators.state import placed
from filinglake.operators.transfer import session_conf
from filinglake.plans import pages
from filinglake.streaming import jobs
from tests.oracle import assert_same_rows

CASES = [
    (pages.land_api_pages, pages.LAND_API_PAGES_SQL),
    (pages.decode_pages, pages.DECODE_PAGES_SQL),
    (pages.refetched_pages, pages.REFETCHED_PAGES_SQL),
    (pages.page_chain, pages.PAGE_CHAIN_SQL),
    (pages.query_usage, pages.QUERY_USAGE_SQL),
    (pages.running_query_charges, pages.RUNNING_QUERY_CHARGES_SQL),
    (pages.concat_pages, pages.CONCAT_PAGES_SQL),
    (pages.query_results, pages.QUERY_RESULTS_SQL),
    (pages.query_status, pages.QUERY_STATUS_SQL),
    (pages.resume_paged_queries, pages.RESUME_PAGED_QUERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


T0 = dt.datetime(2024, 1, 1)


def ok(n, more=True, charge="0.5"):
    recs = ",".join('{"accessionNumber":%d}' % i for i in range(n))
    return '{"success":true,"data":[%s],"metadata":{"billing":{"total_charge":%s,"remaining_balance":9},"pagination":{"hasMore":%s}}}' % (
        recs, charge, "true" if more else "false")


@pytest.fixture(scope="module")
def built(spark):
    # Made-up reply pages covering each way a chain can end.
    rows = [
        (1, 1, ok(2)), (1, 2, ok(1)), (1, 3, ok(1, more=False)), (1, 4, ok(5)),  # surplus page 4
        (2, 1, ok(1)), (2, 3, ok(1)),  # gap after page 1: unfinished
        (3, 1, ok(1)), (3, 2, '{"success":false}'),  # failed, no error text
        (4, 2, ok(1)),  # no page 1
        (5, 1, '{"success":true,"data":{"data":[{"accessionNumber":"0000000001-00-000002"}]}}'),  # hasMore missing
        (6, 1, '{"success":tr'),  # truncated
    ]
    df = spark.createDataFrame([(q, p, T0, b) for q, p, b in rows], "query_id bigint, page bigint, fetched_at timestamp, body string")
    return P.decode_page_status(P.latest_fetches(df))


def test_chain_states(built):
    got = {r.query_id: (r.chain_end, r.query_state, r.stop_error) for r in P.chain_summary(built).collect()}
    assert got == {
        1: (3, "complete", None), 2: (1, "unfinished", None), 3: (2, "failed", "Unknown error"),
        4: (0, "unfinished", None), 5: (1, "complete", None), 6: (1, "failed", "Unknown error"),
    }


def test_usage_and_records(built):
    usage = {r.query_id: (r.pages, r.rows, str(r.total_charge)) for r in P.query_usage(built).collect()}
    assert usage[1] == (3, 4, "1.500000")
    assert usage[4] == (0, 0, "0.000000")
    recs = P.chain_records(P.chain_pages(built), field_columns=False).where("query_id = 1").orderBy("ordinal").collect()
    assert [r.ordinal for r in recs] == [1, 2, 3, 4]
    assert [r.accessionNumber for r in recs] == [0, 1, 0, 0]
    five = P.chain_records(P.chain_pages(built), field_columns=False).where("query_id = 5").collect()
    assert [r.accessionNumber for r in five] == [100000002]


def test_status_without_bodies_matches_decoded_latest_fetch(spark):
    # Made-up refetches: a later fetch replaces an earlier one, and two fetches at the same
    # time with different bodies must resolve to the same row on both paths.
    t1 = T0 + dt.timedelta(hours=1)
    rows = [
        (1, 1, T0, '{"success":false,"error":"busy"}'), (1, 1, t1, ok(2)),
        (1, 2, t1, ok(1, more=False)), (1, 2, t1, ok(3, more=False, charge="0.25")),
        (2, 1, t1, ok(1)), (2, 1, T0, ok(4, more=False)),
        (3, 1, T0, ok(1)), (3, 1, T0, ok(1)), (3, 2, T0, '{"success":tr'),
    ]
    df = spark.createDataFrame(rows, "query_id bigint, page bigint, fetched_at timestamp, body string")
    cols = ["query_id", "page", "fetched_at", *P.STATUS_COLUMNS]
    decoded = P.decode_page_status(P.latest_fetches(df))
    assert sorted(P.latest_status(df).select(cols).collect()) == sorted(decoded.select(cols).collect())
    pages = placed(df, "fetch")
    via_bodies = P.chain_records(P.chain_pages(P.latest_status(pages)), bodies=pages)
    via_replies = P.chain_records(P.chain_pages(decoded))
    assert sorted(via_bodies.collect()) == sorted(via_replies.collect())
    per_query = dict(via_bodies.groupBy("query_id").count().collect())
    assert per_query[1] in (3, 5) and per_query[2] == 1 and per_query[3] == 1


def _inputs(df, kind):
    """The columns (name and type) entering each node of one kind in the executed (final adaptive) plan."""
    df.collect()
    found = []

    def walk(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return walk(node.plan())
        if name == kind:
            attrs = [node.child().output().apply(i) for i in range(node.child().output().size())]
            found.append([(a.name(), a.dataType().simpleString()) for a in attrs])
        kids = node.children()
        for i in range(kids.size()):
            walk(kids.apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return found


def test_status_jobs_shuffle_no_bodies(spark, sf001):
    # Bodies are the only top-level strings these jobs could shuffle.
    usage = _inputs(pages.query_usage(spark, sf001), "ShuffleExchangeExec")
    assert usage and not any(kind == "string" for columns in usage for _, kind in columns)


def test_no_job_sorts_bodies(spark, sf001, tmp_path):
    jobs.land_page_stream(jobs.table_stream(spark, sf001, "api_pages"), f"{tmp_path}/pages", f"{tmp_path}/cp")
    landed = state.read_merged(spark, f"{tmp_path}/pages", large=True)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        for df in (pages.concat_pages(spark, sf001), pages.land_api_pages(spark, sf001), pages.refetched_pages(spark, sf001), landed):
            sorted_ = _inputs(df, "SortExec")
            assert sorted_ and not any(name == "body" for columns in sorted_ for name, _ in columns)
