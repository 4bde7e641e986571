"""Landed filings against a plain reading of their headers, and reads that skip bodies."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from filinglake.operators.ranges import MOST_RANGES, near_keys
from filinglake.sources.objects import TableObjectSource
from filinglake.sources.tables import read_table
from tests.oracle import assert_same_rows
from tests.test_plans import plan_of


def fields(key: str, body: bytes) -> tuple:
    lines = body.split(b"\n")
    header = lines[: lines.index(b"<TEXT>")] if b"<TEXT>" in lines else lines

    def value(tag: bytes) -> str | None:
        found = [x[len(tag) :] for x in header if x.startswith(tag)]
        return found[0].decode(errors="replace") or None if found else None

    number = lambda text: int(text) if text and re.fullmatch("[0-9]{1,18}", text) else None
    accession = number((value(b"<ACCESSION-NUMBER>") or "").replace("-", ""))
    try:
        day = dt.datetime.strptime(re.fullmatch("[0-9]{8}", value(b"<FILED>") or "")[0], "%Y%m%d").date()
    except (TypeError, ValueError):
        day = None
    problem = "empty" if not body else "no_accession" if accession is None else "wrong_key" if f"{accession:018}.sgml" != key else None
    return accession, number(value(b"<FILER-ID>")), value(b"<TYPE>"), day, len(body), hashlib.md5(body).hexdigest(), problem


# Made up for the test: filings whose headers are damaged.
BODIES = [
    b"", b"<TEXT>", b"<TEXT>\n<ACCESSION-NUMBER>1", b"<ACCESSION-NUMBER>0000000001-20-000005\n<TYPE> 10-k \n<FILED>20200230\n<FILER-ID>12x",
    b"<X>\n<ACCESSION-NUMBER>5\n<ACCESSION-NUMBER>6\n<TYPE>\n<TYPE>8-K\n<FILED>20240229\n<TEXT> \n<FILER-ID>7\n<TEXT>\n<FILER-ID>8\xff",
    b"<ACCESSION-NUMBER>1234567890123456789\n", b"<ACCESSION-NUMBER>\xd9\xa1\n<TYPE>\xc3\xa9\n", b" <ACCESSION-NUMBER>5\n", b"\xff\xfe<TEXT>\n<TYPE>4\n",
]


def test_a_small_selection_reads_few_bodies(spark, sf001, tmp_path):
    objects = read_table(spark, sf001, "filing_objects")
    objects.orderBy("object_key").coalesce(1).write.option("parquet.block.size", 1 << 16).option("parquet.page.row.count.limit", 10).parquet(f"{tmp_path}/sorted")
    source = TableObjectSource(spark.read.parquet(f"{tmp_path}/sorted"))
    keys = objects.orderBy("object_key").limit(3).union(objects.orderBy(F.desc("object_key")).limit(2)).select("object_key")
    found = source.attach(keys)
    scan = next(x for x in plan_of(found).split("\n") if "__body" not in x and "FileScan" in x and "body" in x)
    assert "GreaterThanOrEqual(object_key" in scan and "LessThanOrEqual(object_key" in scan
    assert found.where("__found").count() == 5
    near = near_keys(spark.read.parquet(f"{tmp_path}/sorted"), "object_key", keys)
    assert 5 <= near.count() < objects.count() / 4


def test_ranges_lose_no_key(spark):
    table = spark.range(3 * MOST_RANGES).select(F.lpad(F.col("id").cast("string"), 12, "0").alias("k"), F.col("id"))
    for step, width in ((7, 10), (1, 12), (50, 11)):
        keys = table.where(F.col("id") % step == 3 % step).select("k")
        assert keys.join(near_keys(table, "k", keys, width), "k", "left_anti").isEmpty()
    assert near_keys(table, "k", table.limit(0).select("k")).isEmpty()
