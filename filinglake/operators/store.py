"""Storing bodies that a table holds as objects under a folder or bucket.

A body goes to the Python worker as numbered part rows, and one writer appends them, so a worker
holds a few parts however large the body is.
"""

from __future__ import annotations

import datetime as dt
import time

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.operators.transfer import session_conf
from filinglake.session import ship_package, work_dir
from filinglake.sources.objects import PART_BYTES, ObjectWriter, UnsafeKey, open_store

#: Content type of objects whose source names none.
DEFAULT_TYPE = "application/octet-stream"
#: Parts that a worker receives at once.
PARTS_AT_ONCE = 8

_ABOUT = ["dest_key", "source_url", "content_type"]
_STORED = "dest_key string, content_type string, size_bytes bigint, md5 string, error string, final boolean"


def body_parts(rows: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Each ``body`` cut into rows with ``part`` (from 0) and ``data``, one after another in one task.

    An empty body has one empty part.
    """
    last = F.greatest(F.lit(1), F.ceil(F.octet_length("body") / part_bytes)).cast("int") - 1
    cut = rows.select(*_ABOUT, "body", F.explode(F.sequence(F.lit(0), last)).alias("part"))
    return cut.select(*_ABOUT, "part", F.substring("body", F.col("part") * part_bytes + 1, F.lit(part_bytes)).alias("data"))


class _Copy:
    """One object being written; its first error ends it."""

    def __init__(self, fs, base: str, key: str, url: str | None, kind: str) -> None:
        self.key, self.kind, self.writer, self.error, self.final, self.parts = key, kind, None, None, False, 0
        about = {"source-url": url or "", "transfer-date": dt.datetime.now(dt.timezone.utc).isoformat()}
        self._try(lambda: setattr(self, "writer", ObjectWriter(fs, base, key, kind, about)))

    def _try(self, step) -> None:
        if self.error is None:
            try:
                step()
            except Exception as e:
                self.error, self.final = f"{type(e).__name__}: {e}", isinstance(e, UnsafeKey)
                if self.writer is not None:
                    self.writer.discard()

    def add(self, part: int, data: pa.Scalar) -> None:
        def write() -> None:
            if part != self.parts:
                raise OSError(f"part {self.parts} is missing")
            self.writer.write(memoryview(data.as_buffer()))

        self._try(write)
        self.parts += 1

    def finish(self) -> tuple:
        """The object's row of the report."""
        self._try(lambda: self.writer.finish())
        told = (self.kind, self.writer.size, self.writer.md5) if self.error is None else (None,) * 3
        return self.key, *told, self.error, self.final


def append_parts(dest: str):
    """The copy function for ``mapInArrow``: writes each object from its parts, which come in order.

    An object that can't be written gives a row with its error, and the next one is written.
    """

    def report(rows: list[tuple]) -> pa.RecordBatch:
        types = pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.bool_()
        columns = zip(*rows) if rows else ([],) * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in _STORED.split(", ")])

    def run(batches):
        fs, base = open_store(dest)
        copy = None
        for batch in batches:
            rows = []
            for key, url, kind, part, data in zip(*(batch.column(c) for c in (*_ABOUT, "part", "data"))):
                if copy is None or part.as_py() == 0 or key.as_py() != copy.key:
                    rows += [copy.finish()] if copy else []
                    copy = _Copy(fs, base, key.as_py(), url.as_py(), kind.as_py())
                copy.add(part.as_py(), data)
            yield report(rows)
        yield report([copy.finish()] if copy else [])

    return run


def _store(rows: DataFrame, in_parts, dest: str, retries: int, sleep) -> DataFrame:
    spark = rows.sparkSession
    ship_package(spark)
    path = work_dir(spark, "stored")
    rows = rows.withColumn("content_type", F.coalesce("content_type", F.lit(DEFAULT_TYPE)))
    todo = rows
    for attempt in range(1, retries + 2):
        with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(PARTS_AT_ONCE)}):
            in_parts(todo).mapInArrow(append_parts(dest), _STORED).write.parquet(f"{path}/attempt={attempt}")
        last = spark.read.schema(_STORED).parquet(f"{path}/attempt={attempt}")
        failed = last.where("error IS NOT NULL AND NOT final").select("dest_key")
        if attempt > retries or failed.isEmpty():
            break
        sleep(2 ** (attempt - 1))
        todo = rows.join(failed, "dest_key", "left_semi")
    tries = spark.read.schema(f"{_STORED}, attempt int").parquet(path)
    counts = F.col("error").isNull() | F.col("final") | (F.col("attempt") == attempt)
    return tries.where(counts).select("dest_key", "content_type", "size_bytes", "md5", "error", F.col("attempt").alias("attempts"))


def store_bodies(rows: DataFrame, dest: str, retries: int = 3, sleep=time.sleep) -> DataFrame:
    """Write ``body`` at ``dest_key`` for each row, with its content type, source and date.

    Returns one row for each key: ``dest_key``, ``content_type``, ``size_bytes`` and ``md5`` of what was
    stored, and ``attempts``. A key that can't be written has only an ``error``, leaves nothing behind
    and stops no other; after a pause it is tried again, up to ``retries`` times, with the others that
    failed. Each try writes its report once, so later readers copy nothing again. Keys are distinct.
    """
    return _store(rows.select(*_ABOUT, "body"), body_parts, dest, retries, sleep)


def store_parts(rows: DataFrame, dest: str, retries: int = 3, sleep=time.sleep) -> DataFrame:
    """Like :func:`store_bodies`, for files that a table holds as rows of ``part`` (from 0) and ``data``.

    Such a file may be larger than any task's memory; its parts are brought together in order.
    """
    together = lambda parts: parts.repartition("dest_key").sortWithinPartitions("dest_key", "part")
    return _store(rows.select(*_ABOUT, "part", "data"), together, dest, retries, sleep)
