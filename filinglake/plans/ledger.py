"""Copy-ledger jobs: summaries, failures, retries, running bytes and per-key state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.operators import ledger as L
from filinglake.session import work_dir
from filinglake.sources.tables import read_table


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transfer_attempts")


def transfer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and day: items tried, succeeded, failed and bytes of the successes."""
    return L.transfer_summary(_ledger(spark, root))


TRANSFER_SUMMARY_SQL = """
SELECT run_id, filingDate, count(*) AS n_items, count(*) FILTER (WHERE success) AS n_succeeded,
       count(*) FILTER (WHERE NOT success) AS n_failed,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE success), 0) AS BIGINT) AS bytes_succeeded
FROM (SELECT DISTINCT * FROM transfer_attempts) GROUP BY run_id, filingDate
"""


def failure_report(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Failed items of the ledger with run, day and last error, appended to a JSON report."""
    failures = L.failed_rows(_ledger(spark, root))
    L.write_failure_report(failures, report_dir or work_dir(spark, "failure_report"))
    return failures


FAILURE_REPORT_SQL = """
SELECT DISTINCT run_id, filingDate, dataset, source_url, dest_key, attempts, error, transferred_at
FROM (SELECT DISTINCT * FROM transfer_attempts) WHERE NOT success
"""


def failure_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Failed items counted by error text and kind of item across all runs."""
    return L.failure_breakdown(_ledger(spark, root))


FAILURE_BREAKDOWN_SQL = """
SELECT CASE WHEN dataset IS NOT NULL THEN 'dataset' ELSE 'filing' END AS kind, error,
       count(*) AS n, count(DISTINCT dest_key) AS n_keys, max(attempts) AS max_attempts
FROM (SELECT DISTINCT * FROM transfer_attempts) WHERE NOT success GROUP BY 1, 2
"""


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each copy run: items, outcomes, bytes and time span."""
    return L.run_summary(_ledger(spark, root))


RUN_SUMMARY_SQL = """
SELECT run_id, count(*) AS n_items, count(*) FILTER (WHERE success) AS n_succeeded,
       count(*) FILTER (WHERE NOT success) AS n_failed,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE success), 0) AS BIGINT) AS bytes_succeeded,
       min(transferred_at) AS first_at, max(transferred_at) AS last_at, count(DISTINCT filingDate) AS n_days
FROM (SELECT DISTINCT * FROM transfer_attempts) GROUP BY run_id
"""


def running_transfer_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative bytes copied within each run and day, in destination-key order."""
    return L.running_bytes(_ledger(spark, root)).select("run_id", "filingDate", "dest_key", "bytes", "running_bytes")


RUNNING_TRANSFER_BYTES_SQL = """
SELECT run_id, filingDate, dest_key, bytes,
       CAST(sum(bytes) OVER (PARTITION BY run_id, filingDate ORDER BY CAST(dest_key AS BLOB)
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_bytes
FROM (SELECT run_id, filingDate, dest_key, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes
      FROM (SELECT DISTINCT * FROM transfer_attempts) WHERE success GROUP BY run_id, filingDate, dest_key)
"""


def retry_failed_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of filing copies that failed and never succeeded, to rerun after a stop."""
    return L.retry_manifest(_ledger(spark, root))


RETRY_FAILED_TRANSFERS_SQL = """
SELECT dest_key, min(source_url) AS source_url, min(filingDate) AS filingDate,
       count(*) FILTER (WHERE NOT success) AS failures,
       arg_max_null(error, (transferred_at, coalesce(error, ''))) FILTER (WHERE NOT success) AS last_error
FROM (SELECT DISTINCT * FROM transfer_attempts WHERE filingDate IS NOT NULL)
GROUP BY dest_key HAVING NOT bool_or(success)
"""


def mirror_state_upsert(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Fold the ledger into a per-key state table (merged by key) and return the table."""
    state_path = state_path or work_dir(spark, "mirror_state")
    L.merge_ledger_batch(_ledger(spark, root), state_path)
    return L.state_report(spark, state_path)


MIRROR_STATE_UPSERT_SQL = """
SELECT dest_key, bool_or(success) AS success_ever, max(transferred_at) FILTER (WHERE success) AS last_success_at,
       max(size_bytes) FILTER (WHERE success AND transferred_at = m) AS size_bytes,
       count(DISTINCT run_id) AS runs, max(transferred_at) AS last_attempt_at
FROM (SELECT *, max(transferred_at) FILTER (WHERE success) OVER (PARTITION BY dest_key) AS m
      FROM (SELECT DISTINCT * FROM transfer_attempts))
GROUP BY dest_key
"""


def dest_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Destination keys that different sources would write in the same run."""
    return L.source_conflicts(_ledger(spark, root))


DEST_KEY_CONFLICTS_SQL = """
SELECT run_id, dest_key, count(DISTINCT (dataset, source_url)) AS n_sources,
       list_sort(list_distinct(list(dataset) FILTER (WHERE dataset IS NOT NULL))) AS datasets
FROM (SELECT DISTINCT * FROM transfer_attempts) GROUP BY run_id, dest_key
HAVING count(DISTINCT (dataset, source_url)) > 1
"""


def verify_copied_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Successful filing copies whose source object is missing or has another size."""
    return L.copied_size_problems(_ledger(spark, root), read_table(spark, root, "filing_objects"))


VERIFY_COPIED_SIZES_SQL = """
SELECT t.run_id, t.dest_key, t.transferred_at, t.size_bytes, o.source_bytes,
       CASE WHEN o.source_bytes IS NULL THEN 'missing_source' ELSE 'size_mismatch' END AS problem
FROM (SELECT DISTINCT * FROM transfer_attempts WHERE success AND filingDate IS NOT NULL) t
LEFT JOIN (SELECT object_key, CAST(octet_length(body) AS BIGINT) AS source_bytes FROM filing_objects) o
  ON o.object_key = regexp_extract(regexp_extract(t.source_url, '^[^?#]*'), '[^/]*$')
WHERE o.source_bytes IS NULL OR t.size_bytes IS NULL OR t.size_bytes <> o.source_bytes
"""


def copy_throughput_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per copy run: distinct items, successful objects and bytes, the seconds between its
    first and last recorded transfer, and objects and MiB per second over that span (null
    when the span is zero)."""
    rows = L.distinct_rows(_ledger(spark, root))
    agg = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if("success").alias("n_copied"),
        F.coalesce(F.sum(F.when(F.col("success"), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes_copied"),
        ((F.unix_micros(F.max("transferred_at")) - F.unix_micros(F.min("transferred_at"))) / F.lit(1e6)).alias("seconds"),
    )
    span = F.when(F.col("seconds") > 0, F.col("seconds"))
    return agg.select(
        "run_id", "n_items", "n_copied", "bytes_copied", "seconds",
        (F.col("n_copied") / span).alias("objects_per_second"),
        (F.col("bytes_copied") / F.lit(1024.0 * 1024.0) / span).alias("mib_per_second"),
    )


COPY_THROUGHPUT_BY_RUN_SQL = """
SELECT run_id, n_items, n_copied, bytes_copied, seconds,
       n_copied / CASE WHEN seconds > 0 THEN seconds END AS objects_per_second,
       bytes_copied / 1048576.0 / CASE WHEN seconds > 0 THEN seconds END AS mib_per_second
FROM (SELECT run_id, count(*) AS n_items, count(*) FILTER (WHERE success) AS n_copied,
             CAST(coalesce(sum(size_bytes) FILTER (WHERE success), 0) AS BIGINT) AS bytes_copied,
             (epoch_us(max(transferred_at)) - epoch_us(min(transferred_at))) / 1e6 AS seconds
      FROM (SELECT DISTINCT * FROM transfer_attempts) GROUP BY run_id)
"""
