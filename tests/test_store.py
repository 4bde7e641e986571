"""Stored copies: whole or absent, with what is known about them, and one failure stops no other."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from filinglake.operators.store import PARTS_AT_ONCE, body_parts, store_bodies, store_parts
from filinglake.plans import recorded
from filinglake.sources.objects import PART_BYTES, read_local_metadata
from tests.oracle import duck

SCHEMA = "dest_key string, source_url string, content_type string, body binary"


def files(folder) -> dict[str, bytes]:
    return {str(p.relative_to(folder)): p.read_bytes() for p in folder.rglob("*") if p.is_file()}


def test_a_large_file_moves_in_parts(spark, tmp_path):
    count, text = 50, "0123456789abcdef"
    data = F.expr(f"CAST(repeat('{text}', CAST(id * 0 + {PART_BYTES // 16} AS INT)) AS BINARY)")
    parts = spark.range(count).select(F.lit("big.bin").alias("dest_key"), F.lit("https://h/big").alias("source_url"), F.lit(None).cast("string").alias("content_type"), F.col("id").cast("int").alias("part"), data.alias("data"))
    stored = store_parts(parts, str(tmp_path)).first()
    digest = hashlib.md5(text.encode() * (PART_BYTES // 16 * count)).hexdigest()
    assert (stored.size_bytes, stored.md5, stored.attempts) == (200 << 20, digest, 1) and PARTS_AT_ONCE < count / 5
    with open(tmp_path / "big.bin", "rb") as copy:
        assert hashlib.file_digest(copy, "md5").hexdigest() == digest


def test_a_body_is_cut_into_parts(spark, tmp_path):
    body = os.urandom(5 * PART_BYTES // 2)
    rows = spark.createDataFrame([("x", None, "a/b", body), ("y", None, None, b"")], SCHEMA)
    assert [(r.dest_key, r.part, len(r.data)) for r in body_parts(rows).collect()] == [("x", 0, PART_BYTES), ("x", 1, PART_BYTES), ("x", 2, PART_BYTES // 2), ("y", 0, 0)]
    store_bodies(rows, str(tmp_path)).collect()
    assert files(tmp_path) == {"x": body, "y": b""}


def test_part_rows_are_joined_in_order(spark, tmp_path):
    rows = [(key, "https://h", None, n, f"{key}{n},".encode()) for n in range(40) for key in "ab" if (key, n) != ("b", 7)]
    parts = spark.createDataFrame(rows, "dest_key string, source_url string, content_type string, part int, data binary").repartition(5)
    found = {r.dest_key: r for r in store_parts(parts, str(tmp_path), retries=0).collect()}
    assert files(tmp_path) == {"a": b"".join(f"a{n},".encode() for n in range(40))}
    assert found["a"].md5 and "part 7 is missing" in found["b"].error


def test_one_unwritable_object_fails_alone(spark, tmp_path):
    (tmp_path / "taken" / "x").mkdir(parents=True)  # a folder that lies where an object should go
    rows = [("a/one", "https://h/1", "text/plain", b"one"), ("taken", "https://h/2", None, b"two" * PART_BYTES), ("../out", "https://h/3", None, b"3"), ("empty", None, None, b"")]
    waits: list[int] = []
    found = {r.dest_key: r for r in store_bodies(spark.createDataFrame(rows, SCHEMA).coalesce(1), str(tmp_path), retries=2, sleep=waits.append).collect()}
    assert {k: (r.md5 is not None, r.attempts) for k, r in found.items()} == {"a/one": (True, 1), "taken": (False, 3), "../out": (False, 1), "empty": (True, 1)}
    assert found["taken"].error and "outside" in found["../out"].error and waits == [1, 2]
    assert files(tmp_path) == {"a/one": b"one", "empty": b""}


def test_a_failed_object_is_stored_by_a_later_try(spark, tmp_path):
    (tmp_path / "late" / "x").mkdir(parents=True)
    rows = [("late", "https://h/1", None, b"1"), ("soon", "https://h/2", None, b"2")]
    free = lambda seconds: (tmp_path / "late").rename(tmp_path / "moved")
    found = store_bodies(spark.createDataFrame(rows, SCHEMA), str(tmp_path), sleep=free).collect()
    assert sorted((r.dest_key, r.attempts, r.error) for r in found) == [("late", 2, None), ("soon", 1, None)]
    assert files(tmp_path) == {"late": b"1", "soon": b"2"}


def test_keys_that_differ_in_slashes_are_different_objects(spark, tmp_path):
    keys = ["x", "/x", "a/x", "a//x"]
    store_bodies(spark.createDataFrame([(k, None, None, k.encode()) for k in keys], SCHEMA), str(tmp_path)).collect()
    assert sorted(files(tmp_path).values()) == sorted(k.encode() for k in keys)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bulk_copies_equal_the_downloads(spark, request, tmp_path, folder):
    root = request.getfixturevalue(folder)
    found = recorded.copy_large_objects(spark, root, str(tmp_path)).where("success").collect()
    bodies = dict(duck(root).execute("SELECT link_id, body FROM dataset_downloads").fetchall())
    assert files(tmp_path) == {f"datasets/{r.request_id}": bytes(bodies[r.link_id]) for r in found} and found
    about = read_local_metadata(str(tmp_path / f"datasets/{found[0].request_id}"))
    if about:
        assert about["source-url"].startswith("https://") and "?" not in about["source-url"] and {"content-type", "transfer-date"} <= set(about)


def test_requested_filings_equal_their_sources(spark, sf001, tmp_path):
    found = recorded.mirror_requested_filings(spark, sf001, str(tmp_path)).where("success").collect()
    bodies = dict(duck(sf001).execute("SELECT object_key, body FROM filing_objects").fetchall())
    assert files(tmp_path) == {r.dest_key: bytes(bodies[os.path.basename(r.dest_key)]) for r in found} and found


def test_a_second_repair_finds_nothing(spark, sf001, tmp_path):
    repaired = recorded.repair_mirror(spark, sf001, str(tmp_path)).collect()
    bodies = dict(duck(sf001).execute("SELECT object_key, body FROM filing_objects").fetchall())
    for r in repaired:
        assert (tmp_path / r.dest_key.lstrip("/")).read_bytes() == bytes(bodies[r.dest_key.rsplit("/", 1)[-1]])
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    new = spark.createDataFrame([(r.dest_key, r.size_bytes) for r in repaired], "dest_key string, size_bytes bigint")
    new = new.withColumns({"success": F.lit(True), "dataset": F.lit(None).cast("string"), "transferred_at": F.current_timestamp()})
    assert repaired and recorded.copies_to_repair(read("transfer_attempts").unionByName(new, allowMissingColumns=True), read("filing_objects")).isEmpty()
