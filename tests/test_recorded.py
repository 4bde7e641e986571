"""Jobs over recorded replies: each matches its SQL, and incomplete answers are refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filinglake.plans import recorded, service
from tests.oracle import assert_same_rows

JOBS = [
    (service.paged_lookup_scan, service.PAGED_LOOKUP_SCAN_SQL),
    (service.sync_filing_index, service.SYNC_FILING_INDEX_SQL),
    (recorded.mirror_requested_filings, recorded.MIRROR_REQUESTED_FILINGS_SQL),
    (recorded.copy_large_objects, recorded.COPY_LARGE_OBJECTS_SQL),
    (recorded.repair_mirror, recorded.REPAIR_MIRROR_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), root, sql)


# Made up for the tests below: recorded replies of a lookup endpoint.
REPLY = '{{"success":{},"data":[{{"cik":{},"submissionType":null}}],"metadata":{{"pagination":{{"hasMore":{}}}}}}}'


def recorded_scan(spark, tmp_path, rows) -> list[int]:
    """What a scan for the types A and B with the flag 1 in 2025 finds."""
    schema = "slice_id bigint, page bigint, submissionType string, containsXBRL int, filingDate_START string, filingDate_END string, body string"
    replies = spark.createDataFrame(rows, schema)
    replies = replies.withColumns({c: F.col(c).cast("date") for c in ("filingDate_START", "filingDate_END")})
    replies.write.parquet(f"{tmp_path}/lookup_replies.parquet")
    found = service.paged_lookup_scan(spark, str(tmp_path), "A,B", 1, "2025-01-01", "2025-12-31")
    assert found.rdd.getNumPartitions() == len({r[0] for r in rows if r[2:4] == ("A,B", 1) and r[4] >= "2025"})
    return sorted(r.cik for r in found.collect())


def test_a_scan_sends_its_filters_and_stops_at_the_last_page(spark, tmp_path):
    own, year = ("A,B", 1), ("2025-01-01", "2025-06-30")
    rows = [(1, 1, *own, *year, REPLY.format("true", 11, "true")), (1, 2, None, 1, *year, REPLY.format("true", 12, "false")), (1, 3, *own, *year, "never read")]
    rows += [(2, 1, *own, "2025-07-01", "2025-12-31", REPLY.format("true", 21, "false"))]
    rows += [(n, 1, *sent, *dates, "never read") for n, sent, dates in [(3, ("A", 1), year), (4, ("A,B", 0), year), (5, ("A,B", None), year), (6, own, ("2024-12-31", "2025-06-30"))]]
    assert recorded_scan(spark, tmp_path, rows) == [11, 12, 21]


@pytest.mark.parametrize("second", [None, "{", REPLY.format("false", 1, "false")])
def test_a_scan_fails_without_a_needed_page(spark, tmp_path, second):
    about = ("A,B", 1, "2025-01-01", "2025-06-30")
    rows = [(1, 1, *about, REPLY.format("true", 1, "true"))] + ([(1, 2, *about, second)] if second else [])
    with pytest.raises(Exception, match="needed page|JSON|lookup request failed"):
        recorded_scan(spark, tmp_path, rows)


def test_a_second_sync_finds_nothing(spark, sf001, tmp_path):
    assert service.sync_filing_index(spark, sf001, path=str(tmp_path)).count() > 0
    wanted = F.col("submissionType").isNull() & F.col("containsXBRL").isNull() & (F.year("filingDate_START") == 2025) & (F.year("filingDate_END") == 2025)
    served = service.scan_slices(spark.read.parquet(f"{sf001}/lookup_replies.parquet"), wanted)
    assert service.index_changes(served, spark.read.parquet(f"{tmp_path}/index"), 2025).isEmpty()


@pytest.mark.parametrize("pages", [[(1, True)], [(1, True), (3, False)], [(2, False)]])
def test_a_missing_page_fails_the_scan(spark, pages):
    body = '{{"success":true,"data":[],"metadata":{{"pagination":{{"hasMore":{}}}}}}}'
    rows = [(7, page, body.format(str(more).lower())) for page, more in pages]
    day = F.lit("2025-01-01").cast("date")
    replies = spark.createDataFrame(rows, "slice_id bigint, page bigint, body string").withColumns(
        {"filingDate_START": day, "filingDate_END": day, "submissionType": F.lit("A"), "containsXBRL": F.lit(1)}
    )
    with pytest.raises(Exception, match="needed page"):
        service.scan_slices(replies, F.lit(True)).collect()


def test_requested_datasets_take_fresh_links_and_refuse_bad_requests(spark, tmp_path):
    # Made up for the test: link replies and downloads of a bulk host.
    link = '{{"success":true,"data":{{"download_url":"https://h/x{}","size_gb":1}},"metadata":{{"billing":{{"total_charge":0.5}}}}}}'
    tables = {
        "dataset_catalog": ([("a", "A")], "dataset string, title string"),
        "dataset_requests": ([(i, i % 2, name, prefix) for i, name, prefix in [(1, "a", "p/"), (2, "b", None), (3, "a", None), (4, "a", ""), (5, "a", None), (6, "a", None), (7, None, None)]],
                             "request_id bigint, batch_id bigint, dataset string, prefix string"),
        "dataset_links": ([(11, 1, 1, link.format("?path=d%2Fone.zip")), (12, 1, 2, link.format("?path=d%2Ftwo.zip")), (31, 3, 1, link.format("?path=..")),
                           (41, 4, 1, '{"success":true,"data":{}}'), (51, 5, 1, link.format("?path=cut.zip")), (61, 6, 1, '{"success":false}')],
                          "link_id bigint, request_id bigint, attempt int, body string"),
        "dataset_downloads": ([(11, 200, 9, b"cut"), (12, 200, 5, b"whole"), (31, 200, None, b"x"), (41, 200, None, b"y"), (51, 200, 9, b"cut")],
                              "link_id bigint, status int, content_length bigint, body binary"),
    }
    for name, (rows, schema) in tables.items():
        table = spark.createDataFrame(rows, schema)
        if name == "dataset_links":
            table = table.withColumn("fetched_at", F.lit("2025-01-01").cast("timestamp"))
        if name == "dataset_downloads":
            table = table.withColumn("content_type", F.lit(None).cast("string"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    result = recorded.mirror_requested_datasets(spark, str(tmp_path), str(tmp_path / "copies")).collect()
    found = {r.request_id: (r.known, r.dest_key, r.success, float(r.charge)) for r in result}
    assert found == {
        1: (True, "p/two.zip", True, 1.0), 2: (False, None, False, 0.0), 3: (True, "..", False, 0.5), 4: (True, "a.download", True, 0.0),
        5: (True, "cut.zip", False, 0.5), 6: (True, None, False, 0.0), 7: (False, None, False, 0.0),
    }
    assert {r.request_id: r.error for r in result}[7] == "Unknown dataset: None"
    copies = {str(p.relative_to(tmp_path / "copies")): p.read_bytes() for p in (tmp_path / "copies").rglob("*") if p.is_file() and not p.name.endswith(".crc")}
    assert copies == {"p/two.zip": b"whole", "a.download": b"y"}
