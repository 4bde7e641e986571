"""Mirroring jobs: results against SQL, bytes read back from the destination, faults."""

from __future__ import annotations

import hashlib
import os
import tempfile

import pytest

from filinglake.operators.manifest import build_manifest
from filinglake.operators.transfer import copy_objects as copy_rows_to
from filinglake.plans import mirror
from filinglake.sources.objects import TableObjectSource, put_object
from filinglake.sources.tables import read_table
from tests.oracle import assert_same_rows, duck

CASES = [
    (mirror.mirror_filings, mirror.MIRROR_FILINGS_SQL),
    (mirror.copy_objects, mirror.COPY_OBJECTS_SQL),
    (mirror.daily_backfill, mirror.DAILY_BACKFILL_SQL),
    (mirror.write_objects, mirror.WRITE_OBJECTS_SQL),
    (mirror.fetch_objects, mirror.FETCH_OBJECTS_SQL),
    (mirror.object_provenance, mirror.OBJECT_PROVENANCE_SQL),
    (mirror.unindexed_objects, mirror.UNINDEXED_OBJECTS_SQL),
    (mirror.missing_source_objects, mirror.MISSING_SOURCE_OBJECTS_SQL),
    (mirror.mirror_size_estimate, mirror.MIRROR_SIZE_ESTIMATE_SQL),
    (mirror.mirror_coverage, mirror.MIRROR_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_copies_are_byte_identical(spark, odd):
    dest = tempfile.mkdtemp()
    rows = mirror.mirror_filings(spark, odd, dest=dest).where("success").collect()
    assert rows
    con = duck(odd)
    for r in rows:
        name = r.dest_key.split("/")[-1]
        body = con.execute("SELECT body FROM filing_objects WHERE object_key = ?", [name]).fetchone()[0]
        with open(os.path.join(dest, r.dest_key), "rb") as f:
            assert f.read() == body


def test_object_size_percentiles_within_rank_error(spark, sf001):
    got = {r.content_type: r for r in mirror.object_size_percentiles(spark, sf001).collect()}
    con = duck(sf001)
    for ctype, r in got.items():
        sizes = sorted(x for (x,) in con.execute(
            "SELECT octet_length(body) FROM filing_objects WHERE content_type IS NOT DISTINCT FROM ?", [ctype]).fetchall())
        n = len(sizes)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = -(-q * n // 1)
            ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


def _tiny_manifest(spark):
    # Made-up filing rows and bodies for the fault tests.
    filings = spark.createDataFrame([(1, "2020-01-01"), (2, "2020-01-02"), (3, "2020-01-02")], "accessionNumber bigint, filingDate string").selectExpr(
        "accessionNumber", "CAST(filingDate AS DATE) AS filingDate")
    objects = spark.createDataFrame([("000000000000000001.sgml", b"one", None), ("000000000000000002.sgml", b"", "text/plain")],
                                    "object_key string, body binary, content_type string")
    return TableObjectSource(objects).attach(build_manifest(filings, "https://x/", "m"))


def test_fail_then_succeed_and_always_fail(spark):
    calls = {"n": 0}

    def flaky(fs, base, key, data, ctype, meta):
        calls["n"] += 1
        if key.endswith("1.sgml") and calls["n"] < 3:
            raise OSError("connection reset")
        if key.endswith("2.sgml"):
            raise OSError("always broken")
        return put_object(fs, base, key, data, ctype, meta)

    out = tempfile.mkdtemp()
    log = os.path.join(out, "waits.txt")

    def record_wait(seconds):
        with open(log, "a") as f:
            f.write(f"{seconds}\n")

    rows = copy_rows_to(_tiny_manifest(spark).coalesce(1), out + "/d", out + "/ledger", "r1", retries=3,
                        sleep=record_wait, put=flaky).collect()
    waits = [int(x) for x in open(log).read().split()]
    by_key = {r.dest_key: r for r in rows}
    assert by_key["m/000000000000000001.sgml"].success and by_key["m/000000000000000001.sgml"].attempts == 3
    bad = by_key["m/000000000000000002.sgml"]
    assert not bad.success and bad.attempts == 4 and "always broken" in bad.error
    missing = by_key["m/000000000000000003.sgml"]
    assert not missing.success and missing.attempts == 1
    assert sorted(waits) == sorted([1, 2, 1, 2, 4])
    assert len(rows) == 3


def test_copy_from_files_under_a_uri(spark, odd, tmp_path):
    from filinglake.operators.lookup import select_for_transfer
    from filinglake.plans.mirror import mirror_selection
    from filinglake.sources.objects import FileSystemObjectSource

    store = tmp_path / "store"
    store.mkdir()
    con = duck(odd)
    bodies = dict(con.execute("SELECT object_key, body FROM filing_objects").fetchall())
    for key, body in bodies.items():
        (store / key).write_bytes(body)
    filings = read_table(spark, odd, "filing_index")
    selection = select_for_transfer(filings, "filings_sgml_r2", cik=7000001)
    ledger = mirror_selection(selection, FileSystemObjectSource(f"file://{store}"), str(tmp_path / "dest"), str(tmp_path / "run"),
                              prefix="m", sleep=lambda s: None).collect()
    want = {r[0] for r in con.execute(
        "SELECT DISTINCT lpad(CAST(accessionNumber AS VARCHAR), 18, '0') || '.sgml' FROM filing_index WHERE cik = 7000001").fetchall()}
    assert {r.dest_key for r in ledger} == {f"m/{k}" for k in want}
    for r in ledger:
        key = r.dest_key[2:]
        if key in bodies:
            assert r.success and r.attempts == 1 and (tmp_path / "dest" / r.dest_key).read_bytes() == bodies[key]
        else:
            assert not r.success and r.attempts == 1


def test_large_manifest_join_moves_only_the_manifest_with_a_bucketed_store(spark, odd, tmp_path):
    from filinglake.sources.objects import publish_object_store

    objects = read_table(spark, odd, "filing_objects")
    store = publish_object_store(objects, "filing_objects_by_key", str(tmp_path / "store"), buckets=8)
    manifest = build_manifest(read_table(spark, odd, "filing_index"), "https://x/", "m")
    source = TableObjectSource(store, broadcast_rows=0)
    with_bodies = source.attach(manifest)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = with_bodies._jdf.queryExecution().executedPlan().toString()
        body_scan = [line for line in plan.split("\n") if "FileScan" in line and "body" in line][0]
        assert "SelectedBucketsCount" in body_scan or "Bucketed: true" in body_scan
        present = duck(odd).execute(
            "SELECT count(DISTINCT f.accessionNumber) FROM filing_index f JOIN filing_objects o "
            "ON o.object_key = lpad(CAST(f.accessionNumber AS VARCHAR), 18, '0') || '.sgml'").fetchone()[0]
        assert with_bodies.where("__found").count() == present
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_daily_items_equal_one_shot_mirror(spark, odd, tmp_path):
    from filinglake.operators.lookup import select_for_transfer
    from filinglake.plans.mirror import mirror_selection

    days = mirror.daily_backfill(spark, odd, dest=str(tmp_path / "daily")).collect()
    selection = select_for_transfer(read_table(spark, odd, "filing_index"), "filings_sgml_r2", cik=7000001,
                                    filing_date=("2020-01-01", "2024-01-01"))
    one_shot = mirror_selection(selection, TableObjectSource(read_table(spark, odd, "filing_objects")),
                                str(tmp_path / "once"), str(tmp_path / "run"), prefix="daily").collect()
    assert len(days) == 1462
    assert sum(d.n_items for d in days) == len(one_shot)
    assert sum(d.n_succeeded for d in days) == sum(1 for r in one_shot if r.success)
    assert sum(d.bytes_succeeded for d in days) == sum(r.size_bytes for r in one_shot if r.success)


def test_rerun_gives_same_rows_and_objects(spark, odd, tmp_path):
    dest = str(tmp_path / "dest")
    first = sorted(tuple(r) for r in mirror.mirror_filings(spark, odd, dest=dest).collect())
    files = {p.relative_to(dest): p.read_bytes() for p in (tmp_path / "dest").rglob("*") if p.is_file()}
    second = sorted(tuple(r) for r in mirror.mirror_filings(spark, odd, dest=dest).collect())
    again = {p.relative_to(dest): p.read_bytes() for p in (tmp_path / "dest").rglob("*") if p.is_file()}
    assert first == second and files == again and files


def test_failed_local_write_leaves_no_partial_file(tmp_path):
    import pyarrow.fs as pafs

    class Broken:
        """Stands for a body whose bytes cannot be written."""

    with pytest.raises(Exception):
        put_object(pafs.LocalFileSystem(), str(tmp_path), "k/obj.sgml", Broken(), "text/plain", {})
    assert [p for p in tmp_path.rglob("*") if p.is_file()] == []


def test_keys_leaving_the_destination_are_refused(tmp_path):
    import pyarrow.fs as pafs

    from filinglake.sources.objects import UnsafeKey

    with pytest.raises(UnsafeKey):
        put_object(pafs.LocalFileSystem(), str(tmp_path / "d"), "a/../../x", b"1", "text/plain", {})
    assert not (tmp_path / "x").exists()
