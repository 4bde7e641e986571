"""Bulk-dataset jobs: catalog resolution, link replies, names, size classes, billing and the
dataset mirror."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.functions import replies as R
from filinglake.functions.dates import utc_date
from filinglake.operators import datasets as D
from filinglake.operators.ledger import failed_rows, transfer_summary, write_failure_report
from filinglake.operators.transfer import session_conf
from filinglake.session import ship_package
from filinglake.sources.tables import read_table


def resolve_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Requested dataset names mapped to catalog titles; unknown names marked as failures."""
    resolved = D.resolve_catalog(read_table(spark, root, "dataset_requests"), read_table(spark, root, "dataset_catalog"))
    return resolved.select("request_id", "dataset", "known", "title", "error")


RESOLVE_CATALOG_SQL = """
SELECT r.request_id, r.dataset, c.dataset IS NOT NULL AS known, c.title,
       CASE WHEN c.dataset IS NULL THEN 'Unknown dataset: ' || coalesce(r.dataset, 'None') END AS error
FROM dataset_requests r LEFT JOIN dataset_catalog c ON c.dataset = r.dataset
"""


def resolve_dataset_links(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded link reply decoded into link, size, charge, balance and error."""
    d = D.decode_links(read_table(spark, root, "dataset_links"))
    return d.select("link_id", "request_id", "attempt", "success", "download_url", "size_gb", "total_charge", "remaining_balance", "error")


_LINKS_CTE = """
WITH j AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM dataset_links),
d AS (
  SELECT link_id, request_id, attempt, fetched_at, j,
         coalesce(json_type(j, '$.success') = 'BOOLEAN' AND json_extract_string(j, '$.success') = 'true', false) AS success
  FROM j),
l AS (
  SELECT link_id, request_id, attempt, fetched_at, success,
         CASE WHEN success THEN json_extract_string(j, '$.data.download_url') END AS download_url,
         CASE WHEN success THEN TRY_CAST(json_extract(j, '$.data.size_gb') AS DOUBLE) END AS size_gb,
         success AND coalesce(json_type(j, '$.data.size_gb') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'HUGEINT'), false) AS numeric_size,
         CASE WHEN success THEN coalesce(CAST(json_extract_string(j, '$.metadata.billing.total_charge') AS DECIMAL(18,6)), 0)
              ELSE CAST(0 AS DECIMAL(18,6)) END AS total_charge,
         CASE WHEN success THEN CAST(json_extract_string(j, '$.metadata.billing.remaining_balance') AS DECIMAL(18,6)) END AS remaining_balance,
         CASE WHEN NOT success THEN coalesce(json_extract_string(j, '$.error'), 'Unknown error') END AS error
  FROM d)
"""

RESOLVE_DATASET_LINKS_SQL = _LINKS_CTE + """
SELECT link_id, request_id, attempt, success, download_url, size_gb, total_charge, remaining_balance, error FROM l
"""


def current_dataset_links(spark: SparkSession, root: str) -> DataFrame:
    """For each request, the freshest successful link reply to use for its next copy."""
    return D.current_links(D.decode_links(read_table(spark, root, "dataset_links")))


CURRENT_DATASET_LINKS_SQL = _LINKS_CTE + """
SELECT request_id, b.link_id, b.attempt, b.download_url, b.size_gb
FROM (SELECT request_id, arg_max({'link_id': link_id, 'attempt': attempt, 'download_url': download_url, 'size_gb': size_gb},
                                 (attempt, fetched_at, link_id)) AS b
      FROM l WHERE success GROUP BY request_id)
"""


def transfer_size_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset file routed to single or chunked copy, with its advertised bytes."""
    d = D.decode_links(read_table(spark, root, "dataset_links")).where(F.col("numeric_size"))
    chunked, advertised = D.size_class("size_gb")
    return d.select("link_id", "size_gb", chunked.alias("chunked"), advertised.alias("advertised_bytes"))


TRANSFER_SIZE_CLASSES_SQL = _LINKS_CTE + """
SELECT link_id, size_gb, size_gb * 1024 > 100 AS chunked, CAST(trunc(size_gb * 1073741824) AS BIGINT) AS advertised_bytes
FROM l WHERE numeric_size
"""


def dataset_file_names(spark: SparkSession, root: str) -> DataFrame:
    """The file name of each recorded dataset link, falling back to ``<dataset>.download``."""
    keyed = D.link_keys(D.decode_links(read_table(spark, root, "dataset_links")), read_table(spark, root, "dataset_requests"))
    return keyed.select("link_id", "file_name")


def unsafe_dest_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dataset destination keys that would leave the destination folder."""
    keyed = D.link_keys(D.decode_links(read_table(spark, root, "dataset_links")), read_table(spark, root, "dataset_requests"))
    return keyed.where(F.col("unsafe")).select("link_id", "request_id", "dest_key")


def dataset_billing(spark: SparkSession, root: str) -> DataFrame:
    """Link-service charges per request batch, refreshed links included."""
    d = D.decode_links(read_table(spark, root, "dataset_links"))
    per_request = d.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("replies"), F.sum("total_charge").alias("charge"), F.min("remaining_balance").alias("min_balance")
    )
    requests = read_table(spark, root, "dataset_requests").select("request_id", "batch_id")
    joined = requests.join(per_request, "request_id", "left")
    return joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("replies"), F.lit(0)).cast("bigint").alias("replies"),
        F.coalesce(F.sum("charge"), F.lit(0)).cast("decimal(18,6)").alias("total_charge"),
        F.min("min_balance").cast("decimal(18,6)").alias("min_balance"),
    )


DATASET_BILLING_SQL = _LINKS_CTE + """
SELECT r.batch_id, count(DISTINCT r.request_id) AS requests, count(l.link_id) AS replies,
       CAST(coalesce(sum(l.total_charge), 0) AS DECIMAL(18,6)) AS total_charge, min(l.remaining_balance) AS min_balance
FROM dataset_requests r LEFT JOIN l ON l.request_id = r.request_id GROUP BY r.batch_id
"""


def daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """What the lookup and link services charged per UTC day, with the lowest balance seen."""
    def charges(name: str, kind: str) -> DataFrame:
        t = read_table(spark, root, name).select("fetched_at", R.parse_reply("body").alias("v"))
        return t.where(R.reply_ok("v")).select(
            utc_date("fetched_at").alias("day"),
            F.lit(kind).alias("kind"), R.total_charge("v").alias("charge"), R.remaining_balance("v").alias("balance"),
        )

    both = charges("api_pages", "page").unionByName(charges("dataset_links", "link"))
    zero = F.lit(0).cast("decimal(18,6)")
    return both.groupBy("day").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "page", F.col("charge"))), zero).cast("decimal(18,6)").alias("page_charge"),
        F.coalesce(F.sum(F.when(F.col("kind") == "link", F.col("charge"))), zero).cast("decimal(18,6)").alias("link_charge"),
        F.count(F.lit(1)).alias("replies"),
        F.min("balance").cast("decimal(18,6)").alias("min_balance"),
    )


DAILY_SPEND_SQL = """
WITH a AS (
  SELECT fetched_at, CAST(body AS JSON) AS j, 'page' AS kind FROM api_pages WHERE json_valid(body)
  UNION ALL
  SELECT fetched_at, CAST(body AS JSON) AS j, 'link' AS kind FROM dataset_links WHERE json_valid(body)),
o AS (
  SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, kind,
         coalesce(CAST(json_extract_string(j, '$.metadata.billing.total_charge') AS DECIMAL(18,6)), 0) AS charge,
         CAST(json_extract_string(j, '$.metadata.billing.remaining_balance') AS DECIMAL(18,6)) AS balance
  FROM a WHERE json_type(j, '$.success') = 'BOOLEAN' AND json_extract_string(j, '$.success') = 'true')
SELECT day, CAST(coalesce(sum(charge) FILTER (WHERE kind = 'page'), 0) AS DECIMAL(18,6)) AS page_charge,
       CAST(coalesce(sum(charge) FILTER (WHERE kind = 'link'), 0) AS DECIMAL(18,6)) AS link_charge,
       count(*) AS replies, min(balance) AS min_balance
FROM o GROUP BY day
"""

#: Error text of a known request that has no successful link reply.
NO_LINK = "No successful link reply"

#: Columns of a dataset mirror result.
DATASET_RESULT_COLUMNS = ["request_id", "batch_id", "dataset", "known", "dest_key", "success", "charge", "error"]


def mirror_dataset_requests(
    requests: DataFrame,
    catalog: DataFrame,
    links: DataFrame,
    dest_uri: str,
    out_dir: str,
    run_id: str | None = None,
    retries: int = 3,
    parallelism: int | None = None,
    open_link=None,
    links_from=None,
    sleep=time.sleep,
) -> DataFrame:
    """Copy the requested datasets of every batch from the bulk host to ``dest_uri``, one result per request.

    The first try takes the freshest link in ``links``; before each further one, ``links_from`` (a
    :class:`filinglake.sources.web.LinkClient`) gets a new link, whose charge is added.

    Unknown names fail without any lookup; known ones take the file name of their freshest
    successful link; keys that would leave the destination are refused. Copies stream in
    chunks; the (small) request rows are spread round-robin over ``parallelism`` tasks (by
    default one per core), so large files copy side by side. Every outcome (copied or not) goes into one ledger written
    once to ``<out_dir>/ledger``; failures are appended to ``<out_dir>/failures`` and totals
    per batch to ``<out_dir>/batches``. Returns one row per request.
    """
    spark = requests.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    resolved = D.resolve_catalog(requests, catalog)
    decoded = D.decode_links(links)
    charges = decoded.groupBy("request_id").agg(F.sum("total_charge").alias("charge"))
    keyed = D.link_keys(decoded, requests.select("request_id", "dataset", "prefix"))
    current = D.current_links(decoded).select("request_id", "link_id").join(
        keyed.select("link_id", "download_url", "dest_key", "unsafe"), "link_id"
    )
    rows = (
        resolved.join(current, "request_id", "left")
        .join(charges, "request_id", "left")
        .withColumn("charge", F.when(F.col("known"), F.coalesce("charge", F.lit(0))).otherwise(F.lit(0)).cast("decimal(18,6)"))
        .withColumn("dest_key", F.when(F.col("known"), F.col("dest_key")))
    )
    copyable = F.col("known") & F.col("download_url").isNotNull() & ~F.coalesce(F.col("unsafe"), F.lit(False))
    ship_package(spark)
    copier = D.DatasetCopier(dest_uri, run_id, retries, sleep=sleep, open_link=open_link, refresh=links_from)
    to_copy = rows.where(copyable).select("request_id", "dataset", "title", "download_url", "dest_key", "charge")
    to_copy = to_copy.repartition(parallelism or spark.sparkContext.defaultParallelism)
    copied = to_copy.mapInArrow(copier, D.DATASET_LEDGER_SCHEMA)
    refused = rows.where(~copyable).select(
        F.lit(run_id).alias("run_id"), F.lit(None).cast("date").alias("filingDate"), "dataset",
        F.substring_index("download_url", "?", 1).alias("source_url"), "dest_key", F.lit(False).alias("success"),
        F.lit(0).alias("attempts"), F.lit(None).cast("bigint").alias("size_bytes"), F.lit(None).cast("string").alias("content_type"),
        "charge",
        F.when(~F.col("known"), F.col("error")).when(F.col("download_url").isNull(), F.lit(NO_LINK))
        .otherwise(F.concat(F.lit("refused key outside the destination: "), F.col("dest_key"))).alias("error"),
        F.current_timestamp().alias("transferred_at"), "request_id",
    )
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        copied.unionByName(refused).write.mode("append").parquet(f"{out_dir}/ledger")
    ledger = spark.read.parquet(f"{out_dir}/ledger").where(F.col("run_id") == run_id)
    write_failure_report(failed_rows(ledger), f"{out_dir}/failures")
    batches = requests.select("request_id", "batch_id")
    transfer_summary(ledger.join(batches, "request_id"), by=("batch_id",)).write.mode("append").parquet(f"{out_dir}/batches")
    result = resolved.select("request_id", "batch_id", "dataset", "known").join(
        ledger.select("request_id", "dest_key", "success", "charge", "error"), "request_id", "left"
    )
    return result.select(*DATASET_RESULT_COLUMNS)


def dataset_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per requested dataset name (as typed, null its own group): requests, whether the name
    is in the catalog, requests with a successful link, link attempts and their charge."""
    requests = read_table(spark, root, "dataset_requests").select("request_id", "dataset")
    resolved = D.resolve_catalog(requests, read_table(spark, root, "dataset_catalog"))
    d = D.decode_links(read_table(spark, root, "dataset_links"))
    per_request = d.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.bool_or("success").alias("linked"), F.sum("total_charge").alias("charge")
    )
    joined = resolved.join(per_request, "request_id", "left")
    return joined.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("requests"),
        F.bool_or("known").alias("known"),
        F.count_if(F.coalesce("linked", F.lit(False))).alias("linked_requests"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("bigint").alias("link_attempts"),
        F.coalesce(F.sum("charge"), F.lit(0)).cast("decimal(18,6)").alias("total_charge"),
    )


DATASET_REQUEST_OUTCOMES_SQL = _LINKS_CTE + """
, pr AS (SELECT request_id, count(*) AS attempts, bool_or(success) AS linked, sum(total_charge) AS charge FROM l GROUP BY request_id)
SELECT r.dataset, count(*) AS requests, bool_or(c.dataset IS NOT NULL) AS known,
       count(*) FILTER (WHERE coalesce(pr.linked, false)) AS linked_requests,
       CAST(coalesce(sum(pr.attempts), 0) AS BIGINT) AS link_attempts, CAST(coalesce(sum(pr.charge), 0) AS DECIMAL(18,6)) AS total_charge
FROM dataset_requests r LEFT JOIN dataset_catalog c ON c.dataset = r.dataset LEFT JOIN pr ON pr.request_id = r.request_id
GROUP BY r.dataset
"""
