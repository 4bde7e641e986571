"""Snapshots of the bulk datasets: the newest whole file of each, found by the dataset's name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.functions.urls import dataset_file_name, last_segment, strip_query
from filinglake.operators import datasets as D
from filinglake.operators import state
from filinglake.operators.store import store_bodies
from filinglake.session import work_dir
from filinglake.sources.tables import read_table

_CURRENT = "dataset string, dest_key string, size_bytes bigint, md5 string, link_id bigint, fetched_at timestamp"


def newest_files(requests: DataFrame, catalog: DataFrame, links: DataFrame, downloads: DataFrame) -> DataFrame:
    """Per catalog dataset the latest link that gave the whole file (null if none did), its file name and the ``charge`` of all links.

    Only lengths are read from the bodies here.
    """
    names = requests.join(D.broadcast_if_small(catalog.select("dataset")), "dataset").select("request_id", "dataset")
    whole = F.col("content_length").isNull() | (F.col("content_length") == F.octet_length("body"))
    arrived = downloads.where((F.col("status") == 200) & whole).select("link_id", F.lit(True).alias("arrived"))
    decoded = D.decode_links(links).join(names, "request_id").join(arrived, "link_id", "left")
    good = F.col("success") & F.col("arrived")
    name = last_segment(dataset_file_name("download_url", "dataset"))  # some links name a path that leaves its folder
    name = F.when(name.isin("", ".", ".."), F.concat("dataset", F.lit(".download"))).otherwise(name)
    file = F.struct("fetched_at", "attempt", "link_id", name.alias("file_name"), strip_query("download_url").alias("source_url"))
    newest = decoded.withColumn("file", F.when(good, file)).groupBy("dataset").agg(F.max("file").alias("file"), F.sum("total_charge").cast("decimal(18,6)").alias("charge"))
    return catalog.select("dataset").join(newest, "dataset", "left").select("dataset", "file.*", F.coalesce("charge", F.lit(0)).cast("decimal(18,6)").alias("charge"))


def snapshot_datasets(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Land the newest whole recorded file of each catalog dataset and make it the current one; one row per dataset.

    A file is stored at ``<dataset>/<link_id>/<file name>``. Only when it is there does the dataset's entry
    in the table of current files change, so :func:`read_snapshot` never meets a partial file, and a
    failed run leaves the former snapshot in force.
    """
    dest = dest or work_dir(spark, "snapshots")
    downloads = read_table(spark, root, "dataset_downloads")
    files = newest_files(read_table(spark, root, "dataset_requests"), read_table(spark, root, "dataset_catalog"), read_table(spark, root, "dataset_links"), downloads)
    run = work_dir(spark, "snapshot_runs")
    files.withColumn("dest_key", F.concat_ws("/", "dataset", F.col("link_id").cast("string"), F.col("file_name"))).write.parquet(f"{run}/files")
    files = spark.read.parquet(f"{run}/files")
    found = files.where("link_id IS NOT NULL")
    stored = store_bodies(found.select("link_id", "dest_key", "source_url").join(downloads.select("link_id", "content_type", "body"), "link_id"), dest)
    landed = stored.where("error IS NULL").join(found, "dest_key")
    state.merge_latest(landed.select(*(f.split()[0] for f in _CURRENT.split(", "))), f"{dest}/_current", ["dataset"], ["fetched_at", "link_id"])
    result = files.join(stored, "dest_key", "left")
    missing = F.when(F.col("link_id").isNull(), "No link gave the whole file")
    return result.select(
        "dataset", F.when(F.col("md5").isNotNull(), F.col("dest_key")).alias("dest_key"), F.col("md5").isNotNull().alias("success"),
        "size_bytes", "md5", "charge", F.coalesce("error", missing).alias("error"),
    )


def read_snapshot(spark: SparkSession, dest: str, dataset: str, fmt: str = "text", **options) -> DataFrame:
    """The current file of ``dataset``, read in the format ``fmt``."""
    current = state.read_merged(spark, f"{dest}/_current", _CURRENT).where(F.col("dataset") == dataset).first()
    if current is None:
        raise ValueError(f"No snapshot of dataset: {dataset}")
    return spark.read.format(fmt).options(**options).load(f"{dest.rstrip('/')}/{current.dest_key}")


SNAPSHOT_DATASETS_SQL = r"""
WITH l AS (
  SELECT r.dataset, l.fetched_at, l.attempt, l.link_id, CASE WHEN json_valid(l.body) THEN CAST(l.body AS JSON) END AS j, d.status, d.content_length, d.body
  FROM dataset_links l JOIN dataset_requests r ON r.request_id = l.request_id LEFT JOIN dataset_downloads d ON d.link_id = l.link_id),
g AS (
  SELECT *, coalesce(json_extract_string(j, '$.success') = 'true', false) AS linked,
         coalesce(json_extract_string(j, '$.success') = 'true' AND status = 200 AND coalesce(content_length, octet_length(body)) = octet_length(body), false) AS good
  FROM l),
n AS (SELECT dataset, arg_max(body, (fetched_at, attempt, link_id)) AS body FROM g WHERE good GROUP BY dataset),
c AS (SELECT dataset, sum(CASE WHEN linked THEN coalesce(CAST(json_extract_string(j, '$.metadata.billing.total_charge') AS DECIMAL(18,6)), 0) ELSE 0 END) AS charge FROM g GROUP BY dataset)
SELECT t.dataset, n.body IS NOT NULL AS success, CAST(octet_length(n.body) AS BIGINT) AS size_bytes, md5(n.body) AS md5, CAST(coalesce(c.charge, 0) AS DECIMAL(18,6)) AS charge
FROM dataset_catalog t LEFT JOIN n ON n.dataset = t.dataset LEFT JOIN c ON c.dataset = t.dataset
"""
