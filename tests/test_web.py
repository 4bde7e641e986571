"""Copies from the web and fresh links, with replies made up for the tests in place of a host."""

from __future__ import annotations

import io
import json
from decimal import Decimal

from filinglake.operators.transfer import NOT_FOUND
from filinglake.plans.datasets import mirror_dataset_requests
from filinglake.plans.mirror import mirror_selection
from filinglake.plans.snapshots import SNAPSHOT_DATASETS_SQL, read_snapshot, snapshot_datasets
from filinglake.sources.objects import Bucket, open_store
from filinglake.sources.tables import read_table
from filinglake.sources.web import LinkClient, WebObjectSource
from tests.oracle import assert_same_rows, duck


class Reply(io.BytesIO):
    """A reply of a web host that announces its length and type."""

    def __init__(self, body: bytes, promised: int | None = None, kind: str | None = "text/plain") -> None:
        super().__init__(body)
        self.headers = {"Content-Length": str(len(body) if promised is None else promised), "Content-Type": kind}


def host(url: str) -> Reply:
    number = int(url.rsplit("/", 1)[1][:18])
    if number == 2:
        raise FileNotFoundError(url)
    return Reply(b"x" * number, promised=9 if number == 3 else None, kind=None if number == 4 else "text/plain")


def test_filings_are_copied_from_web_addresses(spark, tmp_path):
    filings = spark.createDataFrame([(n, "2020-01-01") for n in (1, 2, 3, 4)], "accessionNumber bigint, filingDate string").selectExpr("accessionNumber", "CAST(filingDate AS DATE) AS filingDate")
    source = WebObjectSource(open_address=host)
    ledger = mirror_selection(filings, source, str(tmp_path / "dest"), str(tmp_path / "run"), "m", retries=1, read=source.read, sleep=lambda s: None)
    found = {int(r.dest_key[2:20]): r for r in ledger.collect()}
    assert {n: (r.success, r.attempts, r.size_bytes, r.content_type) for n, r in found.items()} == {
        1: (True, 1, 1, "text/plain"), 2: (False, 1, None, None), 3: (False, 2, None, None), 4: (True, 1, 4, "application/octet-stream"),
    }
    assert found[2].error == NOT_FOUND and "3 of 9 bytes" in found[3].error
    assert (tmp_path / "dest" / "m" / f"{4:018}.sgml").read_bytes() == b"xxxx"


def test_each_retry_gets_a_new_link_and_its_charge(spark, tmp_path):
    asked = tmp_path / "asked"

    def service(url: str) -> Reply:
        assert url.startswith("https://links.invalid/dataset/All%20Files?api_key=made-up")
        with open(asked, "a") as f:
            f.write("x")
        number = len(asked.read_text())
        data = {"success": True, "data": {"download_url": f"https://h/{number}?sig=s"}, "metadata": {"billing": {"total_charge": 0.25}}}
        return Reply(json.dumps(data).encode())

    def bulk(url: str) -> Reply:
        return Reply(b"whole") if url == "https://h/2?sig=s" else Reply(b"cut", promised=5)

    requests = spark.createDataFrame([(1, 1, "all", None)], "request_id bigint, batch_id bigint, dataset string, prefix string")
    catalog = spark.createDataFrame([("all", "All Files")], "dataset string, title string")
    first = '{"success":true,"data":{"download_url":"https://h/0?path=a.bin","size_gb":1},"metadata":{"billing":{"total_charge":0.25}}}'
    links = spark.createDataFrame([(1, 1, 1, first)], "link_id bigint, request_id bigint, attempt int, body string").selectExpr("*", "TIMESTAMP '2024-01-01' AS fetched_at")
    client = LinkClient("https://links.invalid", "made-up", service)
    result = mirror_dataset_requests(requests, catalog, links, str(tmp_path / "dest"), str(tmp_path / "run"), open_link=bulk, links_from=client, sleep=lambda s: None).first()
    assert result.success and result.charge == Decimal("0.75") and (tmp_path / "dest" / "a.bin").read_bytes() == b"whole"
    assert "made-up" not in repr(client)


def test_snapshots_are_the_newest_whole_files(spark, sf001, odd, tmp_path):
    for name, root in (("a", sf001), ("odd", odd)):
        found = snapshot_datasets(spark, root, f"{tmp_path}/{name}")
        assert_same_rows(found.select("dataset", "success", "size_bytes", "md5", "charge"), root, SNAPSHOT_DATASETS_SQL)
    row = snapshot_datasets(spark, sf001, f"{tmp_path}/a").where("success AND size_bytes > 0").first()
    body = (tmp_path / "a" / row.dest_key).read_bytes()
    assert bytes(read_snapshot(spark, f"{tmp_path}/a", row.dataset, "binaryFile").first().content) == body
    assert body in [bytes(b) for (b,) in duck(sf001).execute("SELECT body FROM dataset_downloads").fetchall()]


def test_a_failed_landing_keeps_the_former_snapshot(spark, sf001, tmp_path):
    names = "dataset_catalog", "dataset_requests", "dataset_links", "dataset_downloads"
    tables = {n: read_table(spark, sf001, n) for n in names}
    dest = f"{tmp_path}/dest"
    row = snapshot_datasets(spark, sf001, dest).where("success AND size_bytes > 0").first()
    for name, table in tables.items():
        (table.where("status <> 200") if name == "dataset_downloads" else table).write.parquet(f"{tmp_path}/later/{name}.parquet")
    assert snapshot_datasets(spark, f"{tmp_path}/later", dest).where("success").isEmpty()
    assert len(read_snapshot(spark, dest, row.dataset, "binaryFile").first().content) == row.size_bytes


def test_a_bucket_takes_storage_keys_and_never_shows_them():
    bucket = Bucket("s3://filings/mirror/", "made-up-id", "made-up-secret", "eu-west-1")
    fs, base = open_store(bucket)
    assert (base, fs.region) == ("filings/mirror", "eu-west-1") and "made-up" not in f"{bucket} {bucket!r}"
