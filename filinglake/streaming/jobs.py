"""Streaming jobs: index ingest, page decoding, query usage, ledger totals, hourly
throughput and the incremental filing mirror."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.operators import pages as P
from filinglake.operators import state
from filinglake.operators.ledger import LEDGER_SCHEMA
from filinglake.operators.manifest import build_manifest
from filinglake.operators.ranges import near_keys
from filinglake.operators.transfer import Copier, copy_rows, session_conf
from filinglake.plans.lookups import INDEX_COLUMNS, SOURCE_BASE_URL
from filinglake.session import work_dir
from filinglake.sources.objects import TableObjectSource
from filinglake.sources.tables import read_table, table_path

#: Columns of a landed reply page.
PAGE_SCHEMA = "query_id bigint, page bigint, fetched_at timestamp, body string"


def read_stream(spark: SparkSession, folder: str, glob: str | None, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` (those matching ``glob`` when given)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """A stream of table ``name``: its files under ``root``, or the files of folder
    ``source`` when the table arrives there as a stream of files."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    if source or state.is_folder(spark, path):
        return read_stream(spark, source or path, None, schema, max_files)
    return read_stream(spark, root.rstrip("/"), f"{name}.parquet", schema, max_files)


def run(stream: DataFrame, checkpoint: str, batch_fn=None, output_mode: str = "append", once: bool = True):
    """Run a streaming query to the end of its available input and wait for it.

    With ``once`` it uses ``availableNow`` (process what is there, then stop); the checkpoint
    lets the next run continue where this one stopped."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    q = writer.trigger(availableNow=True).start() if once else writer.start()
    q.awaitTermination()
    return q


def _dirs(spark: SparkSession, name: str, out: str | None) -> str:
    return out or work_dir(spark, name)


# --- filing index ingest -------------------------------------------------------------------

def ingest_index(stream: DataFrame, table: str, checkpoint: str):
    """Merge each batch of index rows into the deduplicated filings table at ``table``: one
    row per (accession, filer), the latest indexed. Late rows are kept (no watermark)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        state.merge_latest(batch.select(*INDEX_COLUMNS), table, ["accessionNumber", "cik"], ["indexed_at"])

    return run(stream, checkpoint, merge)


def stream_index_ingest(spark: SparkSession, root: str, out: str | None = None, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest the filing index as a stream into a deduplicated filings table that survives
    restarts; returns the table after all available input."""
    out = _dirs(spark, "stream_index_ingest", out)
    ingest_index(table_stream(spark, root, "filing_index", source, max_files), f"{out}/filings", f"{out}/checkpoint")
    schema = read_table(spark, root, "filing_index").select(*INDEX_COLUMNS).schema
    return state.read_merged(spark, f"{out}/filings", schema).select(*INDEX_COLUMNS)


# --- reply pages ----------------------------------------------------------------------------

def land_page_stream(stream: DataFrame, landed: str, checkpoint: str):
    """Keep the latest fetch of each (query, page) in the table at ``landed``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        state.merge_latest(batch.select("query_id", "page", "fetched_at", "body"), landed, ["query_id", "page"], ["fetched_at"], large=True)

    return run(stream, checkpoint, merge)


def stream_page_decode(spark: SparkSession, root: str, out: str | None = None, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Decode reply pages as they arrive, each page once: the latest fetch of a page replaces
    earlier ones. Returns the records of the landed pages."""
    out = _dirs(spark, "stream_page_decode", out)
    land_page_stream(table_stream(spark, root, "api_pages", source, max_files), f"{out}/pages", f"{out}/checkpoint")
    landed = state.read_merged(spark, f"{out}/pages", PAGE_SCHEMA, large=True)
    return P.page_records(landed).drop("fetched_at")


def stream_query_usage(spark: SparkSession, root: str, out: str | None = None, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep each query's records, pages and charges current as reply pages stream in: the status
    of each page is decoded once and merged by page; then usage is recomputed for the queries the batch
    touched and merged by query. No body is kept or read again."""
    out = _dirs(spark, "stream_query_usage", out)
    status_path, usage_path = f"{out}/status", f"{out}/usage"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        new = batch.sparkSession.read.parquet(state.merge_latest(P.latest_status(batch), status_path, ["query_id", "page"], ["fetched_at"]))
        touched = new.select("query_id").distinct()
        status = state.read_merged(batch.sparkSession, status_path).join(touched, "query_id", "left_semi")
        usage = P.query_usage(status).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        state.merge_latest(usage, usage_path, ["query_id"], ["batch_id"])

    run(table_stream(spark, root, "api_pages", source, max_files), f"{out}/checkpoint", refresh)
    usage_schema = "query_id bigint, pages bigint, rows bigint, total_charge decimal(18,6), last_balance decimal(18,6), batch_id bigint"
    return state.read_merged(spark, usage_path, usage_schema).select("query_id", "pages", "rows", "total_charge")


# --- ledger totals ---------------------------------------------------------------------------

def _merge_totals(path: str, key_cols: list[str]):
    def merge(batch: DataFrame, batch_id: int) -> None:
        state.merge_latest(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, key_cols, ["batch_id"])

    return merge


def _outcome_aggs():
    return [
        F.count_if(F.col("success")).alias("n_succeeded"),
        F.count_if(~F.col("success")).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("success"), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes_succeeded"),
    ]


def _with_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def stream_transfer_summary(spark: SparkSession, root: str, out: str | None = None, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-day copy totals kept current as ledger rows arrive. Exact repeats count once
    whenever they arrive (streaming deduplication, no watermark, so late rows count)."""
    out = _dirs(spark, "stream_transfer_summary", out)
    _with_rocksdb(spark)
    ledger = table_stream(spark, root, "transfer_attempts", source, max_files).dropDuplicates()
    totals = ledger.groupBy("filingDate").agg(F.count(F.lit(1)).alias("n_rows"), *_outcome_aggs())
    run(totals, f"{out}/checkpoint", _merge_totals(f"{out}/totals", ["filingDate"]), output_mode="update")
    schema = "filingDate date, n_rows bigint, n_succeeded bigint, n_failed bigint, bytes_succeeded bigint, batch_id bigint"
    return state.read_merged(spark, f"{out}/totals", schema).select("filingDate", "n_rows", "n_succeeded", "n_failed", "bytes_succeeded")


def transfer_throughput_windows(spark: SparkSession, root: str, out: str | None = None, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Hourly copy throughput in tumbling one-hour windows of transfer time (UTC, start
    included), late rows included and exact repeats counted once."""
    out = _dirs(spark, "transfer_throughput_windows", out)
    _with_rocksdb(spark)
    ledger = table_stream(spark, root, "transfer_attempts", source, max_files).dropDuplicates()
    hourly = F.window("transferred_at", "1 hour")
    totals = ledger.groupBy(hourly.alias("w")).agg(*_outcome_aggs()).select(F.col("w.start").alias("window_start"), "n_succeeded", "n_failed", "bytes_succeeded")
    run(totals, f"{out}/checkpoint", _merge_totals(f"{out}/windows", ["window_start"]), output_mode="update")
    schema = "window_start timestamp, n_succeeded bigint, n_failed bigint, bytes_succeeded bigint, batch_id bigint"
    return state.read_merged(spark, f"{out}/windows", schema).select("window_start", "n_succeeded", "n_failed", "bytes_succeeded")


# --- incremental mirror ------------------------------------------------------------------------

def finished_earlier(done: DataFrame, prefix: str, path: str) -> DataFrame:
    """The keys under ``prefix`` that the ledger ``done`` holds as copied, written sorted to ``path``, so that each batch reads only those near its own."""
    keys = done.where(F.col("success") & F.col("dest_key").startswith(prefix)).select("dest_key").distinct()
    keys.repartitionByRange("dest_key").sortWithinPartitions("dest_key").write.parquet(path)
    return done.sparkSession.read.parquet(path)


def mirror_stream(stream: DataFrame, source, done: DataFrame, dest_uri: str, ledger_path: str, checkpoint: str, prefix: str = "mirror/", retries: int = 3, **copier_args):
    """Mirror each newly indexed filing as its index rows arrive.

    The stream's state holds each accession with its earliest filing date and the times of the first
    and the latest batch that had it, so a batch knows which accessions are new without reading what
    was copied before. New ones become a manifest, lose the keys that earlier runs copied (``done``, as it
    is when the stream starts), and are copied; the ledger rows go to ``<ledger_path>/batch=<id>``. Dates
    of accessions that come again go to ``<ledger_path>_seen/batch=<id>``, as late rows may have an earlier one.

    A replayed batch copies and appends its rows again; results fold the rows of each key (any success,
    its size, the earliest date), so a restart neither loses nor repeats items. A filing whose copy failed
    after all tries is in the ledger and isn't tried again by the stream.
    """
    _with_rocksdb(stream.sparkSession)
    earlier = finished_earlier(done, prefix, work_dir(stream.sparkSession, "finished"))
    known = stream.select("accessionNumber", "filingDate", F.current_timestamp().alias("now")).groupBy("accessionNumber").agg(
        F.min("filingDate").alias("filingDate"), F.min("now").alias("first"), F.max("now").alias("latest")
    )

    def mirror(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{work_dir(spark, 'batches')}"
        new = F.col("first") == F.col("latest")
        batch.withColumn("new", new).write.partitionBy("new").parquet(path)
        rows = spark.read.schema("accessionNumber bigint, filingDate date, new boolean").parquet(path)
        build_manifest(rows.where("NOT new"), SOURCE_BASE_URL, prefix).select("dest_key", "filingDate").write.mode("append").parquet(f"{ledger_path}_seen/batch={batch_id}")
        manifest = build_manifest(rows.where("new"), SOURCE_BASE_URL, prefix)
        todo = manifest.join(near_keys(earlier, "dest_key", manifest.select("dest_key"), len(prefix) + 10), "dest_key", "left_anti")
        ledger = copy_rows(source.attach(todo), Copier(dest_uri, f"stream-{batch_id}", retries, **copier_args))
        with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "256"}):
            ledger.write.mode("append").parquet(f"{ledger_path}/batch={batch_id}")

    return run(known, checkpoint, mirror, output_mode="update")


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger of all batches; a batch that stopped before its first file adds no rows."""
    return spark.read.schema(f"{LEDGER_SCHEMA}, batch int").parquet(path)


def mirror_results(spark: SparkSession, ledger_path: str) -> DataFrame:
    """One row per key of a streaming mirror's ledger: whether it was copied, the bytes
    copied, and its earliest filing date, also among index rows that arrived after the key
    was done (recorded beside the ledger)."""
    rows = _read_ledger(spark, ledger_path) if state.exists(spark, ledger_path) else spark.createDataFrame([], LEDGER_SCHEMA)
    outcome = rows.groupBy("dest_key").agg(
        F.min("filingDate").alias("filingDate"),
        F.bool_or("success").alias("success"),
        F.max(F.when(F.col("success"), F.col("size_bytes"))).alias("size_bytes"),
    )
    seen_path = f"{ledger_path}_seen"
    if not state.exists(spark, seen_path):
        return outcome
    seen = spark.read.schema("dest_key string, filingDate date, batch int").parquet(seen_path).groupBy("dest_key").agg(F.min("filingDate").alias("__seen"))
    return outcome.join(seen, "dest_key", "left").select(
        "dest_key", F.least("filingDate", F.coalesce("__seen", F.col("filingDate"))).alias("filingDate"), "success", "size_bytes"
    )


def incremental_mirror(spark: SparkSession, root: str, out: str | None = None, source: str | None = None, max_files: int | None = None, **copier_args) -> DataFrame:
    """Read the filing index as a stream and mirror each newly indexed filing once, skipping
    keys an earlier run already copied and resuming after a stop."""
    out = _dirs(spark, "incremental_mirror", out)
    objects = TableObjectSource(read_table(spark, root, "filing_objects"))
    done = read_table(spark, root, "transfer_attempts")
    stream = table_stream(spark, root, "filing_index", source, max_files)
    mirror_stream(stream, objects, done, f"{out}/dest", f"{out}/ledger", f"{out}/checkpoint", **copier_args)
    return mirror_results(spark, f"{out}/ledger").select("dest_key", "filingDate", "success", "size_bytes")


# SQL statements stating the final result of each stream after all input.
STREAM_TRANSFER_SUMMARY_SQL = """
SELECT filingDate, count(*) AS n_rows, count(*) FILTER (WHERE success) AS n_succeeded, count(*) FILTER (WHERE NOT success) AS n_failed,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE success), 0) AS BIGINT) AS bytes_succeeded
FROM (SELECT DISTINCT * FROM transfer_attempts) GROUP BY filingDate
"""

TRANSFER_THROUGHPUT_WINDOWS_SQL = """
SELECT CAST(time_bucket(INTERVAL 1 HOUR, timezone('UTC', transferred_at)) AS TIMESTAMP) AS window_start,
       count(*) FILTER (WHERE success) AS n_succeeded, count(*) FILTER (WHERE NOT success) AS n_failed,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE success), 0) AS BIGINT) AS bytes_succeeded
FROM (SELECT DISTINCT * FROM transfer_attempts) GROUP BY 1
"""

INCREMENTAL_MIRROR_SQL = """
WITH m AS (
  SELECT min(filingDate) AS filingDate, lpad(CAST(accessionNumber AS VARCHAR), 18, '0') || '.sgml' AS name
  FROM filing_index GROUP BY accessionNumber)
SELECT 'mirror/' || m.name AS dest_key, m.filingDate, o.object_key IS NOT NULL AS success, CAST(octet_length(o.body) AS BIGINT) AS size_bytes
FROM m LEFT JOIN filing_objects o ON o.object_key = m.name
WHERE 'mirror/' || m.name NOT IN (SELECT dest_key FROM transfer_attempts WHERE success)
"""


def _stream_sql():
    from filinglake.plans import index, pages

    usage = pages.QUERY_USAGE_SQL.rstrip().replace(", t.last_balance\nFROM s", "\nFROM s")
    decode = pages.DECODE_PAGES_SQL.replace(
        "FROM api_pages)",
        "FROM (SELECT query_id, page, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body FROM api_pages GROUP BY ALL))",
    ).replace("SELECT query_id, page, fetched_at, CAST(pos", "SELECT query_id, page, CAST(pos")
    return index.UPSERT_FILING_INDEX_SQL, decode, usage


STREAM_INDEX_INGEST_SQL, STREAM_PAGE_DECODE_SQL, STREAM_QUERY_USAGE_SQL = _stream_sql()
