"""Copying objects on the executors: writing, copying with retries, and the ledger.

The manifest is a DataFrame; each partition is one copy task. A task opens the destination
once, then for each row reads the source bytes (already joined in for a table source, or
opened from the source URI), writes them, and emits one ledger row. Bodies never reach the
driver and are never shuffled after the join that brings them in.

Retries live inside the task: an item gets ``retries + 1`` tries with waits of ``2**attempt``
seconds between them; a missing source object fails at once. One failure never stops the
rest. Spark's own task retry would redo a whole partition; that is safe because keys are
deterministic and objects are overwritten, and the ledger is written by Spark's committer.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.operators.ledger import LEDGER_SCHEMA
from filinglake.session import ship_package
from filinglake.sources.objects import BODY, FOUND, SOURCE_TYPE, SOURCE_URI, UnsafeKey, object_path, open_store, put_object
from filinglake.sources.web import WebObjectSource

#: Error text of a missing source object.
NOT_FOUND = "404, message='Not Found'"
DEFAULT_CONTENT_TYPE = "application/octet-stream"


class MissingObject(LookupError):
    """The source holds no object for a key; never retried."""


def ledger_arrow_schema():
    """The ledger columns as an Arrow schema, for the copy workers."""
    import pyarrow as pa

    return pa.schema([
        ("run_id", pa.string()), ("filingDate", pa.date32()), ("dataset", pa.string()), ("source_url", pa.string()),
        ("dest_key", pa.string()), ("success", pa.bool_()), ("attempts", pa.int32()), ("size_bytes", pa.int64()),
        ("content_type", pa.string()), ("charge", pa.decimal128(18, 6)), ("error", pa.string()),
        ("transferred_at", pa.timestamp("us", tz="UTC")),
    ])


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class Copier:
    """The per-partition copy function given to ``mapInArrow``.

    ``sleep`` and ``clock`` are parameters so that tests run without waiting and repeat;
    ``put`` and ``read`` may be replaced to inject faults.
    """

    def __init__(self, dest_uri: str, run_id: str, retries: int = 3, sleep=time.sleep, clock=_utc_now, put=put_object, read=None):
        self.dest_uri, self.run_id, self.retries = dest_uri, run_id, retries
        self.sleep, self.clock, self.put, self.read = sleep, clock, put, read

    def _source(self, uri: str):
        """``(filesystem, path)`` for a source URI, with one client per source folder and task."""
        folder, _, name = uri.rpartition("/")
        cache = self.__dict__.setdefault("_stores", {})
        if folder not in cache:
            cache[folder] = open_store(folder)
        fs, base = cache[folder]
        return fs, f"{base}/{name}"

    def _read_uri(self, uri: str):
        import pyarrow.fs as pafs

        if uri.startswith(("http://", "https://")):
            return WebObjectSource().read(uri)
        fs, path = self._source(uri)
        try:
            with fs.open_input_stream(path, compression=None) as f:
                return f.read(), None
        except FileNotFoundError:
            raise
        except OSError as e:
            info = fs.get_file_info(path)
            if info.type == pafs.FileType.NotFound:
                raise MissingObject(str(e)) from e
            raise

    def copy_one(self, fs, base, row: dict) -> dict:
        stamp = self.clock()
        source_type = row.get(SOURCE_TYPE)
        content_type = source_type or DEFAULT_CONTENT_TYPE
        meta = {"source-url": row["source_url"], "transfer-date": stamp.isoformat()}
        last_error, attempt = None, 0
        for attempt in range(1, self.retries + 2):
            try:
                if SOURCE_URI in row:
                    reader = self.read or self._read_uri
                    try:
                        data, uri_type = reader(row[SOURCE_URI])
                    except FileNotFoundError as e:
                        raise MissingObject(str(e)) from e
                    content_type = uri_type or content_type
                else:
                    if not row.get(FOUND):
                        raise MissingObject(NOT_FOUND)
                    data = row[BODY] or b""
                size = self.put(fs, base, row["dest_key"], data, content_type, meta)
                return dict(success=True, attempts=attempt, size_bytes=size, content_type=content_type, error=None, transferred_at=self.clock())
            except MissingObject:
                return dict(success=False, attempts=attempt, size_bytes=None, content_type=None, error=NOT_FOUND, transferred_at=self.clock())
            except UnsafeKey as e:
                return dict(success=False, attempts=attempt, size_bytes=None, content_type=None, error=str(e), transferred_at=self.clock())
            except Exception as e:
                last_error = f"{type(e).__name__}: {e}"
                if attempt <= self.retries:
                    self.sleep(2 ** (attempt - 1))
        return dict(success=False, attempts=attempt, size_bytes=None, content_type=None, error=last_error, transferred_at=self.clock())

    def __call__(self, batches):
        import pyarrow as pa

        schema = ledger_arrow_schema()
        fs, base = open_store(self.dest_uri)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                result = self.copy_one(fs, base, row)
                out.append(
                    dict(
                        run_id=self.run_id, filingDate=row.get("filingDate"), dataset=row.get("dataset"),
                        source_url=row["source_url"], dest_key=row["dest_key"], charge=row.get("charge"), **result,
                    )
                )
            yield pa.RecordBatch.from_pylist(out, schema=schema)


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Set session settings for the duration of a block, then restore them."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def copy_rows(rows: DataFrame, copier: Copier, parallelism: int | None = None) -> DataFrame:
    """The lazy ledger of copying ``rows`` (manifest rows with their source attached).

    ``parallelism`` caps the number of concurrent copy tasks by coalescing partitions (no
    shuffle, so bodies stay where they were read); by default each partition of ``rows`` is
    one task. Run it once: every action on the result copies again.
    """
    ship_package(rows.sparkSession)
    wanted = [c for c in rows.columns if c in ("filingDate", "dataset", "source_url", "dest_key", "charge", BODY, SOURCE_TYPE, SOURCE_URI, FOUND)]
    rows = rows.select(*wanted)
    if parallelism:
        rows = rows.coalesce(parallelism)
    return rows.mapInArrow(copier, LEDGER_SCHEMA)


def copy_objects(
    rows: DataFrame,
    dest_uri: str,
    ledger_path: str,
    run_id: str,
    retries: int = 3,
    parallelism: int | None = None,
    partition_by: list[str] | None = None,
    batch_rows: int = 256,
    **copier_args,
) -> DataFrame:
    """Copy every row's object to ``dest_uri`` and append one ledger row per item to the
    ledger table at ``ledger_path``, written once. Returns this run's ledger rows, read back.

    With ``partition_by`` the (small) ledger rows are range partitioned on those columns after
    the copy stage into one slice per core, so each partition folder gets a few files rather
    than one per copy task, and the folders are written in parallel.
    """
    spark = rows.sparkSession
    ledger = copy_rows(rows, Copier(dest_uri, run_id, retries, **copier_args), parallelism)
    if partition_by:
        ledger = ledger.repartitionByRange(spark.sparkContext.defaultParallelism, *partition_by)
    writer = ledger.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}):
        writer.parquet(ledger_path)
    return read_ledger(spark, ledger_path).where(F.col("run_id") == run_id)


#: Partition folders listed on the driver before Spark lists them with a distributed job.
LISTING_THRESHOLD = 8192


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """A ledger table, read back. A day-partitioned ledger has one folder per day; those are
    listed on the driver, which is much faster than a listing job with one task per folder."""
    with session_conf(spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": str(LISTING_THRESHOLD)}):
        return spark.read.parquet(ledger_path)


def read_back(ledger: DataFrame, dest_uri: str) -> DataFrame:
    """Size, MD5 digest and content type of each successfully written key, read back from the
    destination by the executors (one task per ledger partition)."""
    ship_package(ledger.sparkSession)
    keys = ledger.where(F.col("success")).select("dest_key", "content_type")
    return keys.mapInArrow(_Reader(dest_uri), "dest_key string, size_bytes bigint, md5 string, content_type string")


class _Reader:
    def __init__(self, dest_uri: str):
        self.dest_uri = dest_uri

    def __call__(self, batches):
        import hashlib

        import pyarrow as pa
        import pyarrow.fs as pafs

        from filinglake.sources.objects import read_local_metadata

        fs, base = open_store(self.dest_uri)
        local = isinstance(fs, pafs.LocalFileSystem)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                path = object_path(base, row["dest_key"])
                digest, size = hashlib.md5(), 0
                with fs.open_input_stream(path, compression=None) as f:
                    while chunk := f.read(1 << 20):
                        digest.update(chunk)
                        size += len(chunk)
                stored = read_local_metadata(path).get("content-type") if local else None
                out.append(dict(dest_key=row["dest_key"], size_bytes=size, md5=digest.hexdigest(), content_type=stored or row["content_type"]))
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("dest_key", pa.string()), ("size_bytes", pa.int64()), ("md5", pa.string()), ("content_type", pa.string())]))
