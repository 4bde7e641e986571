"""Copy jobs whose sources are recorded replies of remote hosts: filings by address, bulk files by link, and repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filinglake.functions import replies as R
from filinglake.functions.accessions import accession_to_int, padded_accession
from filinglake.functions.urls import dataset_file_name, join_prefix, leaves_folder, strip_query
from filinglake.operators import datasets as D
from filinglake.operators.ledger import failed_rows, transfer_summary, write_failure_report
from filinglake.operators.store import store_bodies
from filinglake.plans.accessions import ACCESSION_TO_INT_SQL
from filinglake.session import work_dir
from filinglake.sources.tables import read_table

#: Where filings are published.
FILING_HOST = "https://filings.example.net/"
#: Links that are tried for one file.
MOST_TRIES = 4


def _ledger(rows: DataFrame, run: str, **own) -> DataFrame:
    """Rows of a copy job in the form of the copy ledger."""
    given = {"run_id": F.lit(run), "filingDate": F.lit(None).cast("date"), "dataset": F.lit(None).cast("string"), "attempts": F.lit(1), "charge": F.lit(0).cast("decimal(18,6)")} | own
    return rows.withColumns({**given, "transferred_at": F.current_timestamp()})


def mirror_requested_filings(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Copy the filings that users asked for by accession number from their web addresses to the mirror.

    ``filing_objects`` holds what the host replied: a row is a 200 reply, no row a 404. Each filing
    is copied once, however often and however spelled it was requested; one failure stops no other.
    The ledger and the failure report are written beside the objects.
    """
    out = work_dir(spark, "requested_filings")
    asked = read_table(spark, root, "accession_requests").select(accession_to_int("raw").alias("accessionNumber")).where("accessionNumber IS NOT NULL").distinct()
    indexed = asked.join(read_table(spark, root, "filing_index").select("accessionNumber"), "accessionNumber", "left_semi")
    name = F.concat(padded_accession("accessionNumber"), F.lit(".sgml"))
    wanted = indexed.select(name.alias("object_key")).select(
        "object_key", F.concat(F.lit("requested/"), "object_key").alias("dest_key"), F.concat(F.lit(FILING_HOST), "object_key").alias("source_url")
    )
    replies = read_table(spark, root, "filing_objects").select("object_key", "content_type", "body")
    stored = store_bodies(wanted.join(replies, "object_key"), dest or f"{out}/objects")
    missing = F.when(F.col("md5").isNull(), F.concat(F.lit("HTTP 404: "), "source_url"))
    result = wanted.join(stored, "dest_key", "left").select(
        "dest_key", "source_url", F.col("md5").isNotNull().alias("success"), "size_bytes", "md5", "content_type",
        F.coalesce("error", missing).alias("error"), F.coalesce("attempts", F.lit(1)).alias("attempts"),
    )
    _ledger(result, out.rsplit("/", 1)[1], attempts=F.col("attempts")).write.parquet(f"{out}/ledger")
    ledger = spark.read.parquet(f"{out}/ledger")
    write_failure_report(ledger.where("NOT success"), f"{out}/failures")
    return ledger.select(*(c for c in result.columns if c != "attempts"))


MIRROR_REQUESTED_FILINGS_SQL = f"""
WITH a AS (SELECT DISTINCT value FROM ({ACCESSION_TO_INT_SQL}) WHERE value IN (SELECT accessionNumber FROM filing_index)),
k AS (SELECT lpad(CAST(value AS VARCHAR), 18, '0') || '.sgml' AS name FROM a)
SELECT 'requested/' || name AS dest_key, 'https://filings.example.net/' || name AS source_url, o.object_key IS NOT NULL AS success,
       CAST(octet_length(o.body) AS BIGINT) AS size_bytes, md5(o.body) AS md5,
       CASE WHEN o.object_key IS NOT NULL THEN coalesce(o.content_type, 'application/octet-stream') END AS content_type,
       CASE WHEN o.object_key IS NULL THEN 'HTTP 404: https://filings.example.net/' || name END AS error
FROM k LEFT JOIN filing_objects o ON o.object_key = k.name
"""


def tried_links(links: DataFrame, downloads: DataFrame) -> DataFrame:
    """Per request the ``attempts`` made, the ``charge``, and the link that gave the whole file (else null): ``link_id`` and ``source_url``.

    Each try takes the request's next link. It counts only if the link's reply is successful, the
    host answered 200 and all announced bytes arrived. The charge covers the links of all tries made.
    """
    order = Window.partitionBy("request_id").orderBy("attempt", "fetched_at", "link_id")
    links = links.withColumn("try", F.row_number().over(order)).where(F.col("try") <= MOST_TRIES)
    links = links.withColumn("reply", R.parse_reply("body")).select(
        "request_id", "link_id", "try", R.reply_ok("reply").alias("linked"), R.total_charge("reply").alias("cost"), strip_query(R.get("reply", "$.data.download_url", "string")).alias("address"),
    )
    whole = F.col("content_length").isNull() | (F.col("content_length") == F.octet_length("body"))
    arrived = downloads.select("link_id", ((F.col("status") == 200) & whole).alias("arrived"))
    tries = links.join(arrived, "link_id", "left").withColumn("good", F.col("linked") & F.coalesce("arrived", F.lit(False)))
    first = tries.groupBy("request_id").agg(F.min(F.when(F.col("good"), F.col("try"))).alias("hit"), F.max("try").alias("most"))
    made = tries.join(first, "request_id").where(F.col("try") <= F.coalesce("hit", "most"))
    return made.groupBy("request_id").agg(
        F.max("try").alias("attempts"), F.max(F.when(F.col("good"), F.struct("link_id", F.col("address").alias("source_url")))).alias("hit"),
        F.sum(F.when(F.col("linked"), F.col("cost")).otherwise(0)).cast("decimal(18,6)").alias("charge"),
    ).select("request_id", "attempts", "charge", "hit.link_id", "hit.source_url")


def _store_downloads(files: DataFrame, downloads: DataFrame, dest: str) -> DataFrame:
    """Store what the link ``link_id`` of each file returned at its ``dest_key``, with the address of the link."""
    bodies = files.select("dest_key", "link_id", "source_url").join(downloads.select("link_id", "content_type", "body"), "link_id")
    return store_bodies(bodies, dest)


def copy_large_objects(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Copy the bulk file of each link request, with a fresh link for each try.

    ``dataset_downloads`` holds what each link returned; :func:`tried_links` says which tries
    count. Nothing is stored from the others. A file that can't be stored fails alone.
    """
    out = work_dir(spark, "large_objects")
    downloads = read_table(spark, root, "dataset_downloads")
    tried_links(read_table(spark, root, "dataset_links"), downloads).write.parquet(f"{out}/tries")
    result = spark.read.parquet(f"{out}/tries").withColumn("dest_key", F.concat(F.lit("datasets/"), F.col("request_id").cast("string")))
    stored = _store_downloads(result.where("link_id IS NOT NULL"), downloads, dest or f"{out}/objects")
    result = result.join(stored.drop("attempts"), "dest_key", "left")
    return result.select(
        "request_id", F.col("md5").isNotNull().alias("success"), "attempts", F.when(F.col("md5").isNotNull(), F.col("link_id")).alias("link_id"),
        "content_type", "size_bytes", "md5", "charge",
    )


def mirror_requested_datasets(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Copy the bulk dataset of each request to the mirror, with a fresh link for each try; one row per request.

    Unknown names fail without a lookup, and keys that would leave the destination are refused. The
    freshest successful link names the file. Requests that share a key share one object, that of the
    latest request. The ledger, the failure report and the totals per batch are written beside the objects.
    """
    out = work_dir(spark, "requested_datasets")
    links, downloads = read_table(spark, root, "dataset_links"), read_table(spark, root, "dataset_downloads")
    decoded = D.decode_links(links)
    named = D.current_links(decoded).select("request_id", "download_url", F.lit(True).alias("linked"))
    charges = decoded.groupBy("request_id").agg(F.sum("total_charge").alias("paid"))
    rows = D.resolve_catalog(read_table(spark, root, "dataset_requests"), read_table(spark, root, "dataset_catalog"))
    for part in (named, charges, tried_links(links, downloads).drop("charge", "source_url")):
        rows = rows.join(part, "request_id", "left")
    key = F.when(F.col("known") & F.col("linked"), join_prefix(F.col("prefix"), dataset_file_name("download_url", "dataset")))
    error = (
        F.when(~F.col("known"), F.col("error"))
        .when(F.col("dest_key").isNull(), "No successful link reply")
        .when(leaves_folder("dest_key"), F.concat(F.lit("refused key outside the destination: "), "dest_key"))
        .when(F.col("link_id").isNull(), "No link gave the whole file")
    )
    rows = rows.withColumn("dest_key", key).withColumn("error", error).select(
        "request_id", "batch_id", "dataset", "known", "dest_key", F.col("error").isNull().alias("success"),
        F.when(F.col("known"), F.coalesce("paid", F.lit(0))).otherwise(0).cast("decimal(18,6)").alias("charge"),
        "error", F.coalesce("attempts", F.lit(0)).alias("attempts"), "link_id", strip_query("download_url").alias("source_url"),
    )
    rows.write.parquet(f"{out}/requests")
    rows = spark.read.parquet(f"{out}/requests")
    latest = rows.where("success").groupBy("dest_key").agg(F.max(F.struct("request_id", "link_id", "source_url")).alias("last")).select("dest_key", "last.*")
    stored = _store_downloads(latest, downloads, dest or f"{out}/objects").drop("attempts").withColumnRenamed("error", "unstored")
    own = {c: F.col(c) for c in ("dataset", "attempts", "charge")}
    rows = rows.join(stored, "dest_key", "left").withColumns({"success": F.col("success") & F.col("unstored").isNull(), "error": F.coalesce("error", "unstored")})
    _ledger(rows.drop("unstored"), out.rsplit("/", 1)[1], **own).write.parquet(f"{out}/ledger")
    ledger = spark.read.parquet(f"{out}/ledger")
    write_failure_report(failed_rows(ledger), f"{out}/failures")
    transfer_summary(ledger, by=("batch_id",)).write.parquet(f"{out}/batches")
    return ledger.select("request_id", "batch_id", "dataset", "known", "dest_key", "success", "charge", "error")


COPY_LARGE_OBJECTS_SQL = """
WITH t AS (
  SELECT l.request_id, l.link_id, row_number() OVER (PARTITION BY l.request_id ORDER BY l.attempt, l.fetched_at, l.link_id) AS k,
         CASE WHEN json_valid(l.body) THEN CAST(l.body AS JSON) END AS j, d.status, d.content_length, d.content_type, d.body
  FROM dataset_links l LEFT JOIN dataset_downloads d ON d.link_id = l.link_id),
g AS (
  SELECT *, coalesce(json_extract_string(j, '$.success') = 'true', false) AS linked,
         coalesce(json_extract_string(j, '$.success') = 'true' AND status = 200 AND coalesce(content_length, octet_length(body)) = octet_length(body), false) AS good
  FROM t WHERE k <= 4),
f AS (SELECT request_id, coalesce(min(k) FILTER (WHERE good), max(k)) AS attempts FROM g GROUP BY request_id),
c AS (
  SELECT g.request_id, CAST(sum(CASE WHEN linked THEN coalesce(CAST(json_extract_string(j, '$.metadata.billing.total_charge') AS DECIMAL(18,6)), 0) ELSE 0 END) AS DECIMAL(18,6)) AS charge
  FROM g JOIN f ON f.request_id = g.request_id AND g.k <= f.attempts GROUP BY g.request_id)
SELECT f.request_id, g.good AS success, CAST(f.attempts AS INTEGER) AS attempts, CASE WHEN g.good THEN g.link_id END AS link_id,
       CASE WHEN g.good THEN coalesce(g.content_type, 'application/octet-stream') END AS content_type,
       CASE WHEN g.good THEN CAST(octet_length(g.body) AS BIGINT) END AS size_bytes, CASE WHEN g.good THEN md5(g.body) END AS md5, c.charge
FROM f JOIN g ON g.request_id = f.request_id AND g.k = f.attempts JOIN c ON c.request_id = f.request_id
"""


def copies_to_repair(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """``dest_key``, ``object_key`` and ``reason`` of each mirrored filing whose last copy has the wrong size or is older than its source."""
    done = ledger.where("success AND dataset IS NULL").groupBy("dest_key").agg(F.max(F.struct("transferred_at", "size_bytes")).alias("last"))
    done = done.select("dest_key", "last.*", F.substring_index("dest_key", "/", -1).alias("object_key"))
    sources = objects.select("object_key", F.octet_length("body").cast("bigint").alias("source_bytes"), "stored_at")
    reason = F.when(~F.col("size_bytes").eqNullSafe(F.col("source_bytes")), "size").when(F.col("stored_at") > F.col("transferred_at"), "outdated")
    return done.join(sources, "object_key").select("dest_key", "object_key", reason.alias("reason")).where("reason IS NOT NULL")


def repair_mirror(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Recopy every mirrored filing whose last copy has the wrong size or is older than its source, and append the new copies to a ledger.

    A copy that can't be written keeps its row, without size and digest; the next repair finds it again.
    """
    out = work_dir(spark, "repaired")
    objects = read_table(spark, root, "filing_objects")
    copies_to_repair(read_table(spark, root, "transfer_attempts"), objects).write.parquet(f"{out}/wanted")
    wanted = spark.read.parquet(f"{out}/wanted")
    bodies = wanted.join(objects.select("object_key", "content_type", "body"), "object_key").withColumn("source_url", F.concat(F.lit(FILING_HOST), "object_key"))
    stored = store_bodies(bodies, dest or f"{out}/objects")
    result = wanted.join(stored, "dest_key").withColumns({"source_url": F.concat(F.lit(FILING_HOST), "object_key"), "success": F.col("error").isNull()})
    _ledger(result, out.rsplit("/", 1)[1], attempts=F.col("attempts")).write.mode("append").parquet(f"{out}/ledger")
    return spark.read.parquet(f"{out}/ledger").select("dest_key", "reason", "size_bytes", "md5")


REPAIR_MIRROR_SQL = """
WITH d AS (
  SELECT dest_key, transferred_at, size_bytes,
         row_number() OVER (PARTITION BY dest_key ORDER BY transferred_at DESC, size_bytes DESC NULLS LAST) AS k
  FROM transfer_attempts WHERE success AND dataset IS NULL),
j AS (
  SELECT d.dest_key, o.body, CASE WHEN d.size_bytes IS DISTINCT FROM octet_length(o.body) THEN 'size' WHEN o.stored_at > d.transferred_at THEN 'outdated' END AS reason
  FROM d JOIN filing_objects o ON o.object_key = split_part(d.dest_key, '/', -1) WHERE d.k = 1)
SELECT dest_key, reason, CAST(octet_length(body) AS BIGINT) AS size_bytes, md5(body) AS md5 FROM j WHERE reason IS NOT NULL
"""
