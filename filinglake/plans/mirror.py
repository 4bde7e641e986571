"""Mirroring jobs: copy filings from the source store to a destination, and the reports that
size and check a mirror before and after copying.

A mirror run is one Spark job: the selection is scanned once (filters pushed into the scan),
collapsed to one manifest row per accession, joined with the source objects on the object
key, and copied by the executors, which emit ledger rows. The ledger is written once as a
Parquet table and every report (failures, summaries) is read from it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.functions.urls import object_name
from filinglake.operators.ledger import failed_rows, transfer_summary, write_failure_report
from filinglake.operators.lookup import day_range, select_for_transfer
from filinglake.operators.manifest import build_manifest, object_provenance as attach_provenance
from filinglake.operators.transfer import copy_objects as copy_rows_to, read_back
from filinglake.plans.filings import read_catalog
from filinglake.plans.lookups import SOURCE_BASE_URL
from filinglake.session import work_dir
from filinglake.sources.objects import BODY, FOUND, SOURCE_TYPE, TableObjectSource
from filinglake.sources.tables import read_table

#: Columns of a filing mirror result.
MIRROR_COLUMNS = ["dest_key", "source_url", "filingDate", "success", "attempts", "size_bytes", "error"]


def mirror_selection(
    selection: DataFrame,
    source,
    dest_uri: str,
    out_dir: str,
    prefix: str | None = None,
    base_url: str = SOURCE_BASE_URL,
    run_id: str | None = None,
    retries: int = 3,
    parallelism: int | None = None,
    daily: bool = False,
    **copier_args,
) -> DataFrame:
    """Copy every filing of ``selection`` from ``source`` to ``dest_uri``.

    Writes the ledger to ``<out_dir>/ledger`` (partitioned by filing day when ``daily``),
    appends failures as JSON to ``<out_dir>/failures`` and a per-run (or per-day) summary to
    ``<out_dir>/summary``. Returns this run's ledger rows.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    manifest = build_manifest(selection, base_url, prefix)
    ledger = copy_rows_to(
        source.attach(manifest), dest_uri, f"{out_dir}/ledger", run_id, retries, parallelism,
        partition_by=["filingDate"] if daily else None, **copier_args,
    )
    write_failure_report(failed_rows(ledger), f"{out_dir}/failures")
    transfer_summary(ledger, by=("run_id", "filingDate") if daily else ("run_id",)).write.mode("append").parquet(f"{out_dir}/summary")
    return ledger


def _filing_source(spark: SparkSession, root: str, landed: str | None = None) -> TableObjectSource:
    """The source store, with the catalog that :func:`filinglake.plans.filings.load_filings` wrote to ``landed``."""
    return TableObjectSource(read_table(spark, root, "filing_objects"), catalog=read_catalog(spark, landed) if landed else None)


def mirror_filings(spark: SparkSession, root: str, cik: int = 7000001, submission_type: str = "N-PORT", prefix: str = "mirror/", dest: str | None = None, **kwargs) -> DataFrame:
    """Copy one filer's filings of one form type to a destination; one ledger row per key."""
    out = work_dir(spark, "mirror_filings")
    selection = select_for_transfer(read_table(spark, root, "filing_index"), "filings_sgml_r2", cik=cik, submission_type=submission_type)
    ledger = mirror_selection(selection, _filing_source(spark, root), dest or f"{out}/dest", out, prefix, **kwargs)
    return ledger.select(*MIRROR_COLUMNS)


_FOUND_SQL = """
WITH m AS (
  SELECT min(filingDate) AS filingDate, lpad(CAST(accessionNumber AS VARCHAR), 18, '0') || '.sgml' AS name
  FROM filing_index WHERE {where} GROUP BY accessionNumber)
"""

MIRROR_FILINGS_SQL = _FOUND_SQL.replace("{where}", "cik = 7000001 AND submissionType = 'N-PORT'") + """
SELECT 'mirror/' || m.name AS dest_key, 'https://filings.example.net/' || m.name AS source_url, m.filingDate,
       o.object_key IS NOT NULL AS success, 1 AS attempts, CAST(octet_length(o.body) AS BIGINT) AS size_bytes,
       CASE WHEN o.object_key IS NULL THEN '404, message=''Not Found''' END AS error
FROM m LEFT JOIN filing_objects o ON o.object_key = m.name
"""


def copy_objects(spark: SparkSession, root: str, submission_type: str = "10-K", prefix: str = "copy/", dest: str | None = None, **kwargs) -> DataFrame:
    """Copy a manifest (every distinct 10-K accession) with bounded parallelism and retries,
    one result per item."""
    out = work_dir(spark, "copy_objects")
    selection = read_table(spark, root, "filing_index").where(F.col("submissionType") == submission_type)
    ledger = mirror_selection(selection, _filing_source(spark, root), dest or f"{out}/dest", out, prefix, **kwargs)
    return ledger.select("dest_key", "source_url", "success", "attempts", "size_bytes", "error")


COPY_OBJECTS_SQL = _FOUND_SQL.replace("{where}", "submissionType = '10-K'") + """
SELECT 'copy/' || m.name AS dest_key, 'https://filings.example.net/' || m.name AS source_url,
       o.object_key IS NOT NULL AS success, 1 AS attempts, CAST(octet_length(o.body) AS BIGINT) AS size_bytes,
       CASE WHEN o.object_key IS NULL THEN '404, message=''Not Found''' END AS error
FROM m LEFT JOIN filing_objects o ON o.object_key = m.name
"""


def daily_backfill(spark: SparkSession, root: str, cik: int = 7000001, start: str = "2020-01-01", end: str = "2024-01-01", prefix: str = "daily", dest: str | None = None, **kwargs) -> DataFrame:
    """Mirror one filer's filings day by day over an inclusive range, as one job: the ledger is
    partitioned by filing day, failures of every day are kept, and each calendar day gets a
    summary row, empty days included."""
    out = work_dir(spark, "daily_backfill")
    selection = select_for_transfer(read_table(spark, root, "filing_index"), "filings_sgml_r2", cik=cik, filing_date=(start, end))
    ledger = mirror_selection(selection, _filing_source(spark, root), dest or f"{out}/dest", out, prefix, daily=True, **kwargs)
    per_day = transfer_summary(ledger, by=("filingDate",))
    days = day_range(spark, start, end)
    return days.join(per_day, "filingDate", "left").select(
        "filingDate",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_items", "n_succeeded", "n_failed", "bytes_succeeded")],
    )


DAILY_BACKFILL_SQL = _FOUND_SQL.replace("{where}", "cik = 7000001 AND filingDate BETWEEN DATE '2020-01-01' AND DATE '2024-01-01'") + """
, d AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 DAY)) AS DATE) AS filingDate),
r AS (SELECT m.filingDate, o.object_key IS NOT NULL AS ok, octet_length(o.body) AS size FROM m LEFT JOIN filing_objects o ON o.object_key = m.name)
SELECT d.filingDate, CAST(count(r.filingDate) AS BIGINT) AS n_items, CAST(count(*) FILTER (WHERE r.ok) AS BIGINT) AS n_succeeded,
       CAST(count(r.filingDate) - count(*) FILTER (WHERE r.ok) AS BIGINT) AS n_failed,
       CAST(coalesce(sum(r.size) FILTER (WHERE r.ok), 0) AS BIGINT) AS bytes_succeeded
FROM d LEFT JOIN r ON r.filingDate = d.filingDate GROUP BY d.filingDate
"""


def write_objects(spark: SparkSession, root: str, prefix: str = "objects/", dest: str | None = None, **kwargs) -> DataFrame:
    """Write every source object to a fresh destination under ``prefix`` with its content type
    and provenance, and read sizes and digests back from the destination."""
    out = work_dir(spark, "write_objects")
    dest = dest or f"{out}/dest"
    objects = read_table(spark, root, "filing_objects")
    rows = objects.select(
        F.lit(None).cast("date").alias("filingDate"),
        F.concat(F.lit(SOURCE_BASE_URL), "object_key").alias("source_url"),
        F.concat(F.lit(prefix), "object_key").alias("dest_key"),
        F.col("body").alias(BODY), F.col("content_type").alias(SOURCE_TYPE), F.lit(True).alias(FOUND),
    )
    ledger = copy_rows_to(rows, dest, f"{out}/ledger", uuid.uuid4().hex[:12], **kwargs)
    return read_back(ledger, dest)


WRITE_OBJECTS_SQL = """
SELECT 'objects/' || object_key AS dest_key, CAST(octet_length(body) AS BIGINT) AS size_bytes, md5(body) AS md5,
       coalesce(content_type, 'application/octet-stream') AS content_type
FROM filing_objects
"""


def fetch_objects(spark: SparkSession, root: str, cik: int = 7000001, landed: str | None = None) -> DataFrame:
    """Body size, content type and MD5 behind each filing URL of one filer; null when missing.

    With the folder of landed filings these come from their catalog, and no body is read."""
    selection = read_table(spark, root, "filing_index").where(F.col("cik") == cik)
    manifest = build_manifest(selection, SOURCE_BASE_URL).select("object_key", "source_url")
    return _filing_source(spark, root, landed).describe(manifest).select("source_url", "found", "size_bytes", "content_type", "md5")


FETCH_OBJECTS_SQL = """
SELECT 'https://filings.example.net/' || m.name AS source_url, o.object_key IS NOT NULL AS found,
       CAST(octet_length(o.body) AS BIGINT) AS size_bytes, o.content_type, md5(o.body) AS md5
FROM (SELECT DISTINCT lpad(CAST(accessionNumber AS VARCHAR), 18, '0') || '.sgml' AS name FROM filing_index WHERE cik = 7000001) m
LEFT JOIN filing_objects o ON o.object_key = m.name
"""


def object_provenance(spark: SparkSession, root: str, clock: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Source URL, transfer time and content type attached to each object about to be stored."""
    return attach_provenance(read_table(spark, root, "filing_objects"), SOURCE_BASE_URL, clock)


OBJECT_PROVENANCE_SQL = """
SELECT object_key, coalesce(content_type, 'application/octet-stream') AS content_type,
       MAP {'source-url': 'https://filings.example.net/' || object_key, 'transfer-date': '2027-01-01T00:00:00+00:00'} AS metadata
FROM filing_objects
"""


# --- reports on the source store --------------------------------------------------------

def _object_keys(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "filing_objects").select("object_key")


def object_size_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of object sizes per content type."""
    objects = read_table(spark, root, "filing_objects").select("content_type", F.octet_length("body").alias("size"))
    agg = objects.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("p")
    )
    return agg.select("content_type", "n", *[F.col("p")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def unindexed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Source objects that match no indexed filing."""
    keys = read_table(spark, root, "filing_index").select(object_name("accessionNumber").alias("object_key")).distinct()
    objects = read_table(spark, root, "filing_objects").select(
        "object_key", F.octet_length("body").cast("bigint").alias("size_bytes"), "stored_at"
    )
    return objects.join(keys, "object_key", "left_anti")


UNINDEXED_OBJECTS_SQL = """
SELECT object_key, CAST(octet_length(body) AS BIGINT) AS size_bytes, stored_at FROM filing_objects
WHERE object_key NOT IN (SELECT lpad(CAST(accessionNumber AS VARCHAR), 18, '0') || '.sgml' FROM filing_index)
"""


def missing_source_objects(spark: SparkSession, root: str) -> DataFrame:
    """Per filer, indexed filings whose body is absent from the source store.

    Only the index's keys and the store's object keys are read; the per-filer counts are
    combined map-side, so a filer holding a large share of the index is not one task."""
    pairs = read_table(spark, root, "filing_index").select("cik", "accessionNumber").distinct()
    keyed = pairs.withColumn("object_key", object_name("accessionNumber"))
    present = _object_keys(spark, root).withColumn("__present", F.lit(True))
    joined = keyed.join(present, "object_key", "left")
    missing = F.col("__present").isNull()
    agg = joined.groupBy("cik").agg(
        F.count(F.lit(1)).alias("n_accessions"),
        F.count_if(missing).alias("n_missing"),
        F.min(F.when(missing, F.col("accessionNumber"))).alias("first_missing"),
    )
    return agg.where(F.col("n_missing") > 0)


MISSING_SOURCE_OBJECTS_SQL = """
SELECT cik, count(*) AS n_accessions, count(*) FILTER (WHERE o.object_key IS NULL) AS n_missing,
       min(accessionNumber) FILTER (WHERE o.object_key IS NULL) AS first_missing
FROM (SELECT DISTINCT cik, accessionNumber FROM filing_index) p
LEFT JOIN filing_objects o ON o.object_key = lpad(CAST(p.accessionNumber AS VARCHAR), 18, '0') || '.sgml'
GROUP BY cik HAVING count(*) FILTER (WHERE o.object_key IS NULL) > 0
"""


def mirror_size_estimate(spark: SparkSession, root: str, cik: int = 7000001, landed: str | None = None) -> DataFrame:
    """Before copying: objects and bytes a filer's mirror would transfer, per form type.

    With the folder of landed filings the sizes come from their catalog, and no body is read."""
    items = read_table(spark, root, "filing_index").where(F.col("cik") == cik).select("submissionType", "accessionNumber").distinct()
    joined = _filing_source(spark, root, landed).describe(items.withColumn("object_key", object_name("accessionNumber")))
    return joined.groupBy("submissionType").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count("size_bytes").alias("n_found"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes_found"),
    )


MIRROR_SIZE_ESTIMATE_SQL = """
SELECT submissionType, count(*) AS n_items, count(o.object_key) AS n_found, CAST(coalesce(sum(octet_length(o.body)), 0) AS BIGINT) AS bytes_found
FROM (SELECT DISTINCT submissionType, accessionNumber FROM filing_index WHERE cik = 7000001) i
LEFT JOIN filing_objects o ON o.object_key = lpad(CAST(i.accessionNumber AS VARCHAR), 18, '0') || '.sgml'
GROUP BY submissionType
"""


def mirror_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of indexed filings present in the source store, per filing year and form type."""
    items = read_table(spark, root, "filing_index").select(
        "accessionNumber", "submissionType", F.year("filingDate").alias("year")
    ).distinct()
    present = _object_keys(spark, root).withColumn("__present", F.lit(1))
    joined = items.withColumn("object_key", object_name("accessionNumber")).join(present, "object_key", "left")
    agg = joined.groupBy("year", "submissionType").agg(
        F.count(F.lit(1)).alias("n_accessions"), F.count("__present").alias("n_with_object")
    )
    return agg.withColumn("coverage", F.col("n_with_object") / F.col("n_accessions"))


MIRROR_COVERAGE_SQL = """
SELECT year, submissionType, count(*) AS n_accessions, count(o.object_key) AS n_with_object,
       count(o.object_key) / count(*) AS coverage
FROM (SELECT DISTINCT accessionNumber, submissionType, CAST(year(filingDate) AS INTEGER) AS year FROM filing_index) i
LEFT JOIN filing_objects o ON o.object_key = lpad(CAST(i.accessionNumber AS VARCHAR), 18, '0') || '.sgml'
GROUP BY year, submissionType
"""


def mirror_backlog(spark: SparkSession, root: str, prefix: str = "mirror/") -> DataFrame:
    """Per filer: indexed accessions, how many have been copied successfully under ``prefix``
    in any recorded run, how many are still waiting, and the oldest waiting filing date.

    The ledger's successful keys are reduced to distinct keys first; the index side is one
    row per (filer, accession); the per-filer counts combine map-side."""
    pairs = read_table(spark, root, "filing_index").groupBy("cik", "accessionNumber").agg(F.min("filingDate").alias("filingDate"))
    keyed = pairs.withColumn("dest_key", F.concat(F.lit(prefix), object_name("accessionNumber")))
    done = read_table(spark, root, "transfer_attempts").where(F.col("success")).select("dest_key").distinct().withColumn("__done", F.lit(True))
    joined = keyed.join(done, "dest_key", "left")
    waiting = F.col("__done").isNull()
    return joined.groupBy("cik").agg(
        F.count(F.lit(1)).alias("n_accessions"),
        F.count_if(~waiting).alias("n_mirrored"),
        F.count_if(waiting).alias("n_waiting"),
        F.min(F.when(waiting, F.col("filingDate"))).alias("oldest_waiting"),
    )


MIRROR_BACKLOG_SQL = """
SELECT p.cik, count(*) AS n_accessions, count(d.dest_key) AS n_mirrored, count(*) - count(d.dest_key) AS n_waiting,
       min(p.filingDate) FILTER (WHERE d.dest_key IS NULL) AS oldest_waiting
FROM (SELECT cik, accessionNumber, min(filingDate) AS filingDate FROM filing_index GROUP BY cik, accessionNumber) p
LEFT JOIN (SELECT DISTINCT dest_key FROM transfer_attempts WHERE success) d
  ON d.dest_key = 'mirror/' || lpad(CAST(p.accessionNumber AS VARCHAR), 18, '0') || '.sgml'
GROUP BY p.cik
"""
