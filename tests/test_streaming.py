"""Streaming jobs: final results against SQL, and restarts that neither lose nor repeat."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from filinglake.operators import state
from filinglake.streaming import jobs
from tests.oracle import assert_same_rows, rows_of_spark

CASES = [
    (jobs.stream_index_ingest, jobs.STREAM_INDEX_INGEST_SQL),
    (jobs.stream_page_decode, jobs.STREAM_PAGE_DECODE_SQL),
    (jobs.stream_query_usage, jobs.STREAM_QUERY_USAGE_SQL),
    (jobs.stream_transfer_summary, jobs.STREAM_TRANSFER_SUMMARY_SQL),
    (jobs.transfer_throughput_windows, jobs.TRANSFER_THROUGHPUT_WINDOWS_SQL),
    (jobs.incremental_mirror, jobs.INCREMENTAL_MIRROR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def split_by(root: str, table: str, order_col: str, parts: int, folder: str) -> list[str]:
    """Write a table as ``parts`` files in ``order_col`` order, as a stream would deliver it."""
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{root}/{table}.parquet'").fetchone()[0]
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        con.execute(
            f"COPY (SELECT * FROM '{root}/{table}.parquet' ORDER BY {order_col} LIMIT {-(-n // parts)} OFFSET {i * -(-n // parts)}) TO '{path}' (FORMAT PARQUET)"
        )
        files.append(path)
    return files


@pytest.mark.parametrize(
    "job,table,order_col",
    [
        (jobs.stream_index_ingest, "filing_index", "indexed_at"),
        (jobs.stream_query_usage, "api_pages", "fetched_at"),
        (jobs.stream_transfer_summary, "transfer_attempts", "transferred_at"),
        (jobs.incremental_mirror, "filing_index", "indexed_at"),
    ],
    ids=["index", "usage", "summary", "mirror"],
)
def test_restart_neither_loses_nor_repeats(spark, odd, job, table, order_col):
    staged, arrived = tempfile.mkdtemp(), tempfile.mkdtemp()
    files = split_by(odd, table, order_col, 4, staged)
    out = tempfile.mkdtemp()
    for f in files[:2]:
        os.link(f, os.path.join(arrived, os.path.basename(f)))
    job(spark, odd, out=out, source=arrived, max_files=1)
    for f in files[2:]:
        os.link(f, os.path.join(arrived, os.path.basename(f)))
    resumed = sorted(rows_of_spark(job(spark, odd, out=out, source=arrived, max_files=1)), key=repr)
    one_shot = sorted(rows_of_spark(job(spark, odd)), key=repr)
    assert resumed == one_shot


def test_incremental_mirror_keeps_earliest_date_of_late_rows(spark, odd, tmp_path):
    import datetime as dt

    from filinglake.operators.state import exists
    from filinglake.sources.objects import TableObjectSource
    from filinglake.sources.tables import read_table

    # Made-up index rows: accession 1 is indexed first with a later date, then again, later,
    # under a second filer with an earlier date.
    schema = read_table(spark, odd, "filing_index").schema
    first = [(1, 10, "10-K", dt.date(2020, 5, 1), 0, dt.datetime(2020, 5, 2))]
    second = [(1, 11, "10-K", dt.date(2020, 4, 1), 0, dt.datetime(2021, 1, 1))]
    src = tmp_path / "arrivals"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(src / "a"))
    objects = spark.createDataFrame([("000000000000000001.sgml", "text/plain", b"x", dt.datetime(2020, 5, 2))],
                                    read_table(spark, odd, "filing_objects").schema)
    done = spark.createDataFrame([], read_table(spark, odd, "transfer_attempts").schema)
    out = tmp_path / "run"

    def run_once():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(str(src))
        jobs.mirror_stream(stream, TableObjectSource(objects), done, str(out / "dest"), str(out / "ledger"), str(out / "cp"))

    run_once()
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(str(src / "b"))
    run_once()
    rows = jobs.mirror_results(spark, str(out / "ledger")).collect()
    assert exists(spark, str(out / "ledger"))
    assert [(r.dest_key, r.filingDate, r.success, r.size_bytes) for r in rows] == [
        ("mirror/000000000000000001.sgml", dt.date(2020, 4, 1), True, 1)]


def test_later_batches_need_no_ledger(spark, odd, tmp_path):
    import datetime as dt

    from filinglake.sources.objects import TableObjectSource
    from filinglake.sources.tables import read_table

    schema = read_table(spark, odd, "filing_index").schema
    objects = TableObjectSource(read_table(spark, odd, "filing_objects"))
    done = spark.createDataFrame([("mirror/000000000000000004.sgml", True)], "dest_key string, success boolean")
    for name, accessions in (("first", [1, 2]), ("second", [2, 3, 4])):
        day = dt.datetime(2020, 5, 2)
        spark.createDataFrame([(a, 10, "10-K", day.date(), 0, day) for a in accessions], schema).coalesce(1).write.parquet(f"{tmp_path}/arrivals/{name}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/arrivals")
        jobs.mirror_stream(stream, objects, done, f"{tmp_path}/dest", f"{tmp_path}/ledger", f"{tmp_path}/cp")
        copied = [r.dest_key[-6:] for r in jobs.mirror_results(spark, f"{tmp_path}/ledger").orderBy("dest_key").collect()]
        assert copied == {"first": ["1.sgml", "2.sgml"], "second": ["3.sgml"]}[name]
        (tmp_path / "ledger").rename(tmp_path / f"ledger-{name}")


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=lambda job: job.__name__)
def test_a_table_of_part_files_gives_the_same_rows(spark, sf0001, tmp_path, job):
    for name in ("filing_index", "api_pages", "transfer_attempts", "filing_objects"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    whole, parts = job(spark, sf0001), job(spark, str(tmp_path))
    assert whole.count() == parts.count() > 0
    assert whole.exceptAll(parts).isEmpty()


def test_mirror_restarts_after_a_batch_that_wrote_nothing(spark, sf0001, tmp_path):
    whole = jobs.incremental_mirror(spark, sf0001)
    (tmp_path / "ledger" / "batch=0").mkdir(parents=True)
    again = jobs.incremental_mirror(spark, sf0001, out=str(tmp_path))
    assert whole.exceptAll(again).isEmpty() and again.exceptAll(whole).isEmpty()


def test_compaction_keeps_the_rows(spark, tmp_path):
    path, rows = str(tmp_path), lambda *r: spark.createDataFrame(r, "k int, t int, v string")
    state.merge_latest(rows((1, 1, "a"), (2, 1, "b")), path, ["k"], ["t"])
    state.merge_latest(rows((1, 2, "c")), path, ["k"], ["t"])
    state.compact(spark, path)
    state.merge_latest(rows((3, 1, "d"), (2, 0, "old")), path, ["k"], ["t"])
    assert sorted(map(tuple, state.read_merged(spark, path).collect())) == [(1, 2, "c"), (2, 1, "b"), (3, 1, "d")]
