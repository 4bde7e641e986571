"""Dataset jobs against SQL, worked naming examples, and the dataset mirror on built rows."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
from decimal import Decimal

import pyarrow.fs as pafs
import pytest

from filinglake.functions.urls import dataset_file_name, destination_key, join_prefix
from filinglake.operators.datasets import DatasetCopier
from filinglake.plans import datasets
from filinglake.sources.web import Link
from tests.oracle import assert_same_rows

CASES = [
    (datasets.resolve_catalog, datasets.RESOLVE_CATALOG_SQL),
    (datasets.resolve_dataset_links, datasets.RESOLVE_DATASET_LINKS_SQL),
    (datasets.current_dataset_links, datasets.CURRENT_DATASET_LINKS_SQL),
    (datasets.transfer_size_classes, datasets.TRANSFER_SIZE_CLASSES_SQL),
    (datasets.dataset_billing, datasets.DATASET_BILLING_SQL),
    (datasets.daily_spend, datasets.DAILY_SPEND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


NAMES = [
    ("https://h/get?path=bulk%2Ft%25207.parquet&sig=1", "t 7.parquet"),
    ("https://h/get?sig=x&path=a+b%2Bc.csv", "a b+c.csv"),
    ("https://h/get?path=100%25.csv", "100%.csv"),
    ("https://h/get?path=bulk/", "ds.download"),
    ("https://h/get?sig=x", "ds.download"),
    ("https://h/get?path=..%252Fx", "../x"),
    ("https://h/get?path=50%ZZ.csv", "50%ZZ.csv"),
    ("https://h/get?path=plain.csv&path=second.csv", "plain.csv"),
]


def test_dataset_file_names(spark):
    df = spark.createDataFrame([(u, "ds") for u, _ in NAMES], "u string, d string")
    assert [r[0] for r in df.select(dataset_file_name("u", "d")).collect()] == [n for _, n in NAMES]


def test_prefix_rules(spark):
    df = spark.createDataFrame([(None,), ("",), ("a/b//",), ("/",), ("filings/raw//",)], "p string")
    got = [r[0] for r in df.selectExpr("'k' AS k", "p").select(join_prefix("p", "k")).collect()]
    assert got == ["k", "k", "a/b/k", "/k", "filings/raw/k"]
    url = spark.createDataFrame([("https://h/x/000000000000000001.sgml?sig=1",)], "u string")
    assert url.select(destination_key("u", "m/")).first()[0] == "m/000000000000000001.sgml"


def test_mirror_datasets_outcomes(spark):
    # Made-up requests, catalog and link replies for the test.
    t = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame(
        [(1, 1, "alpha", "out/", t), (2, 1, "ALPHA", None, t), (3, 1, None, None, t), (4, 2, "beta", "", t), (5, 2, "alpha", "x", t)],
        "request_id bigint, batch_id bigint, dataset string, prefix string, requested_at timestamp")
    catalog = spark.createDataFrame([("alpha", "Alpha"), ("beta", "Beta")], "dataset string, title string")
    ok = '{"success":true,"data":{"download_url":"https://h/get?path=%s&sig=s","size_gb":0.1},"metadata":{"billing":{"total_charge":0.5}}}'
    links = spark.createDataFrame(
        [(1, 1, 1, t, ok % "a.bin"), (2, 1, 2, t, ok % "a2.bin"), (3, 4, 1, t, '{"success":false,"error":"gone"}'),
         (4, 5, 1, t, ok % "..%252Fescape.bin")],
        "link_id bigint, request_id bigint, attempt int, fetched_at timestamp, body string")
    folder = tempfile.mkdtemp()
    src = os.path.join(folder, "src.bin")
    with open(src, "wb") as f:
        f.write(os.urandom(3000))
    out = datasets.mirror_dataset_requests(requests, catalog, links, folder + "/dest", folder + "/run",
                                           open_link=lambda url: open(src, "rb"), sleep=lambda s: None)
    got = {r.request_id: r for r in out.collect()}
    assert got[1].success and got[1].dest_key == "out/a2.bin" and str(got[1].charge) == "1.000000"
    with open(os.path.join(folder, "dest", "out", "a2.bin"), "rb") as f, open(src, "rb") as g:
        assert f.read() == g.read()
    assert not got[2].known and got[2].error == "Unknown dataset: ALPHA" and str(got[2].charge) == "0.000000"
    assert got[3].error == "Unknown dataset: None"
    assert not got[4].success and got[4].dest_key is None
    assert not got[5].success and got[5].dest_key == "x/../escape.bin"
    assert not os.path.exists(os.path.join(folder, "escape.bin"))
    assert len(got) == 5


def _python_file_name(url: str, dataset):
    """The file-name rule written directly with the standard library, as a brute-force check."""
    from urllib.parse import unquote, unquote_plus

    query = url.split("?", 1)[1].split("#", 1)[0] if "?" in url else None
    value = None
    if query is not None:
        for pair in query.split("&"):
            name, eq, v = pair.partition("=")
            if name == "path":
                value = v if eq else ""
                break
    name = unquote(unquote_plus(value).split("/")[-1]) if value is not None else ""
    return name or f"{dataset}.download"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_names_and_unsafe_keys_match_python(spark, folder):
    import json

    from tests.conftest import data_dir
    from tests.oracle import duck

    root = os.path.join(data_dir(), folder)
    con = duck(root)
    requests = {r: (d, p) for r, d, p in con.execute("SELECT request_id, dataset, prefix FROM dataset_requests").fetchall()}
    want_names, want_unsafe = {}, set()
    for link_id, request_id, body in con.execute("SELECT link_id, request_id, body FROM dataset_links").fetchall():
        try:
            reply = json.loads(body)
        except ValueError:
            continue
        data = reply.get("data") if isinstance(reply, dict) else None
        url = data.get("download_url") if isinstance(data, dict) else None
        if reply.get("success") is not True or not isinstance(url, str):
            continue
        dataset, prefix = requests.get(request_id, (None, None))
        name = _python_file_name(url, dataset)
        want_names[link_id] = name
        key = f"{prefix.rstrip('/')}/{name}" if prefix else name
        if ".." in key.split("/"):
            want_unsafe.add((link_id, request_id, key))
    got_names = {r.link_id: r.file_name for r in datasets.dataset_file_names(spark, root).collect()}
    got_unsafe = {(r.link_id, r.request_id, r.dest_key) for r in datasets.unsafe_dest_keys(spark, root).collect()}
    assert got_names == want_names
    assert got_unsafe == want_unsafe


class MadeUpReply(io.BytesIO):
    """A reply of a bulk host that announces ``promised`` bytes."""

    def __init__(self, body: bytes, promised: int) -> None:
        super().__init__(body)
        self.headers = {"Content-Length": str(promised)}


@pytest.mark.parametrize("arrived, success, attempts", [([4, 10], True, 2), ([10], True, 1), ([4, 4, 4], False, 3)])
def test_a_cut_off_download_is_tried_again_with_a_fresh_link(tmp_path, arrived, success, attempts):
    opened, replies = [], iter(arrived)
    open_link = lambda url: opened.append(url) or MadeUpReply(b"x" * next(replies), 10)
    copier = DatasetCopier(str(tmp_path), "run", retries=2, sleep=lambda s: None, open_link=open_link, refresh=lambda row: Link(f"https://h/{len(opened)}", Decimal("0.5")))
    result = copier.copy_one(pafs.LocalFileSystem(), str(tmp_path), {"download_url": "https://h/0", "dest_key": "a/b"})
    assert (result["success"], result["attempts"], result["charge"]) == (success, attempts, Decimal("0.5") * (attempts - 1))
    assert opened == [f"https://h/{n}" for n in range(attempts)]
    assert [p.name for p in (tmp_path / "a").iterdir()] == (["b"] if success else [])


def test_a_failed_refresh_is_one_failed_row(tmp_path):
    def no_link(row):
        raise OSError("no link")

    copier = DatasetCopier(str(tmp_path), "run", retries=1, sleep=lambda s: None, open_link=lambda url: MadeUpReply(b"", 10), refresh=no_link)
    result = copier.copy_one(pafs.LocalFileSystem(), str(tmp_path), {"download_url": "https://h/0", "dest_key": "a"})
    assert not result["success"] and "no link" in result["error"]


def test_an_unsafe_key_is_a_failed_row(tmp_path):
    from pyarrow.fs import LocalFileSystem

    copier = DatasetCopier(str(tmp_path), "run", open_link=lambda url: pytest.fail("opened"))
    result = copier.copy_one(LocalFileSystem(), str(tmp_path), {"download_url": "https://h/x", "dest_key": "a/../.."})
    assert not result["success"] and "refused key" in result["error"]
