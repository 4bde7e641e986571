"""Jobs over the recorded replies of the paged lookup service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.functions import replies as R
from filinglake.operators import state
from filinglake.session import ship_package, work_dir
from filinglake.sources.paged import register
from filinglake.sources.recorded import RecordedLookupSource, record_replies, slice_filters
from filinglake.sources.tables import read_table

FIELDS = ["accessionNumber", "cik", "submissionType", "filingDate", "containsXBRL"]
KEY = ["accessionNumber", "cik"]


def scan_slices(replies: DataFrame, wanted: Column) -> DataFrame:
    """The records of the date slices whose filters meet ``wanted``, with their place: ``filingDate_START``, ``slice_id``, ``page``, ``pos``.

    Each slice is read from page 1 until a page has no more after it; later pages are ignored. The
    scan fails if a page that it needs is missing, malformed or unsuccessful, so no caller takes a
    partial answer for a whole one.
    """
    pages = replies.join(slice_filters(replies).where(wanted).select("slice_id"), "slice_id", "left_semi").select("slice_id", "page", "filingDate_START", R.parse_reply("body").alias("reply"))
    status = pages.select("slice_id", "page", R.reply_ok("reply").alias("ok"), R.has_more("reply").alias("more"))
    last = status.groupBy("slice_id").agg(F.min(F.when(~F.col("more"), F.col("page"))).alias("last"))
    good = status.join(last, "slice_id").where("ok AND page BETWEEN 1 AND last").groupBy("slice_id").agg(F.countDistinct("page").alias("good"))
    ends = last.join(good, "slice_id", "left").select(
        F.col("slice_id"),
        F.when(F.col("good") == F.col("last"), F.col("last"))
        .otherwise(F.raise_error(F.concat(F.lit("the reply lacks a needed page of slice "), F.col("slice_id").cast("string"))).cast("bigint"))
        .alias("last"),
    )
    rows = pages.join(ends, "slice_id").where(F.col("page").between(1, F.col("last")))
    records = rows.select("filingDate_START", "slice_id", "page", F.posexplode(R.reply_records("reply")).alias("pos", "record"))
    return records.select("filingDate_START", "slice_id", "page", "pos", *R.lookup_record_fields("record"))


def paged_lookup_scan(spark: SparkSession, root: str, types: str = "10-K,10-Q", xbrl: int = 1, start: str = "2009-01-01", end: str = "2026-12-31") -> DataFrame:
    """The answer of the lookup service to one set of filters, read page by page from its recorded replies.

    All filters go with the requests, each date slice is read by a task of its own, and no page
    after the last one is fetched. A missing, malformed or failed page fails the scan.
    """
    folder = work_dir(spark, "lookup_replies")
    record_replies(read_table(spark, root, "lookup_replies"), folder)
    ship_package(spark)
    register(spark, RecordedLookupSource)
    lookup = spark.read.format(RecordedLookupSource.name()).option("endpoint", folder).load()
    dates = F.col("filingDate").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return lookup.where(F.col("submissionType").isin(types.split(",")) & (F.col("containsXBRL") == xbrl) & dates).select(*FIELDS)


def index_changes(service: DataFrame, index: DataFrame, year: int) -> DataFrame:
    """What must change in ``index`` so that it holds the service's records of ``year``: ``action`` and the lookup fields."""
    new = state.latest_per_key(service, KEY, ["filingDate_START", "slice_id", "page", "pos"]).select(*FIELDS)
    old = index.select(*FIELDS).dropDuplicates(KEY)
    a, b = new.alias("new"), old.alias("old")
    both = a.join(b, (F.col("new.accessionNumber") == F.col("old.accessionNumber")) & (F.col("new.cik") == F.col("old.cik")), "full")
    known, served = F.col("old.cik").isNotNull(), F.col("new.cik").isNotNull()
    same = F.lit(True)
    for c in FIELDS[2:]:
        same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    action = F.when(served & ~known, "insert").when(served & ~same, "update").when(~served & (F.year("old.filingDate") == year), "delete")
    return both.select(action.alias("action"), *(F.when(served, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in FIELDS)).where("action IS NOT NULL")


def apply_changes(index: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Write the changed index as a new table at ``path`` and read it back."""
    kept = index.select(*FIELDS).join(changes.select(*KEY), KEY, "left_anti")
    kept.unionByName(changes.where("action != 'delete'").select(*FIELDS)).write.parquet(path)
    return index.sparkSession.read.parquet(path)


def sync_filing_index(spark: SparkSession, root: str, year: int = 2025, path: str | None = None) -> DataFrame:
    """Find the changes that bring the index in line with the lookup service for one year, apply them to a stored copy of the index and return them.

    If the service's answer is incomplete the job fails before anything is written.
    """
    path = path or work_dir(spark, "synced_index")
    bounds = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")
    wanted = F.col("submissionType").isNull() & F.col("containsXBRL").isNull() & (F.col("filingDate_START") >= bounds[0]) & (F.col("filingDate_END") <= bounds[1])
    index = read_table(spark, root, "filing_index")
    index_changes(scan_slices(read_table(spark, root, "lookup_replies"), wanted), index, year).write.parquet(f"{path}/changes")
    changes = spark.read.parquet(f"{path}/changes")
    apply_changes(index, changes, f"{path}/index")
    return changes


_RECORDS_SQL = """
WITH f AS (
  SELECT slice_id, max(submissionType) AS submissionType, max(containsXBRL) AS containsXBRL, max(filingDate_START) AS filingDate_START, max(filingDate_END) AS filingDate_END
  FROM lookup_replies GROUP BY slice_id),
r AS (
  SELECT slice_id, page, filingDate_START, CAST(body AS JSON) AS j FROM lookup_replies WHERE slice_id IN (SELECT slice_id FROM f WHERE {wanted})),
e AS (
  SELECT slice_id, min(page) FILTER (WHERE coalesce(json_extract_string(j, '$.metadata.pagination.hasMore'), 'false') <> 'true') AS last FROM r GROUP BY slice_id),
d AS (
  SELECT r.slice_id, r.page, r.filingDate_START,
         CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data') ELSE json_extract(j, '$.data.data') END AS rows
  FROM r JOIN e ON r.slice_id = e.slice_id AND r.page <= e.last),
p AS (SELECT slice_id, page, filingDate_START, rows, unnest(range(CAST(json_array_length(rows) AS BIGINT))) AS pos FROM d),
s AS (
  SELECT slice_id, page, filingDate_START, pos, json_extract(rows, '$[' || pos || ']') AS x FROM p),
records AS (
  SELECT slice_id, page, filingDate_START, pos, CAST(replace(json_extract_string(x, '$.accessionNumber'), '-', '') AS BIGINT) AS accessionNumber,
         CAST(json_extract_string(x, '$.cik') AS BIGINT) AS cik, json_extract_string(x, '$.submissionType') AS submissionType,
         CAST(json_extract_string(x, '$.filingDate') AS DATE) AS filingDate, CAST(json_extract_string(x, '$.containsXBRL') AS INTEGER) AS containsXBRL
  FROM s)
"""

PAGED_LOOKUP_SCAN_SQL = _RECORDS_SQL.replace(
    "{wanted}", "submissionType = '10-K,10-Q' AND containsXBRL = 1 AND filingDate_START >= DATE '2009-01-01' AND filingDate_END <= DATE '2026-12-31'"
) + "SELECT accessionNumber, cik, submissionType, filingDate, containsXBRL FROM records"

SYNC_FILING_INDEX_SQL = _RECORDS_SQL.replace(
    "{wanted}", "submissionType IS NULL AND containsXBRL IS NULL AND filingDate_START >= DATE '2025-01-01' AND filingDate_END <= DATE '2025-12-31'"
).rstrip() + """,
n AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY accessionNumber, cik ORDER BY filingDate_START DESC, slice_id DESC, page DESC, pos DESC) AS k FROM records) WHERE k = 1),
o AS (SELECT DISTINCT accessionNumber, cik, submissionType, filingDate, containsXBRL FROM filing_index)
SELECT CASE WHEN o.cik IS NULL THEN 'insert' ELSE 'update' END AS action, n.accessionNumber, n.cik, n.submissionType, n.filingDate, n.containsXBRL
FROM n LEFT JOIN o ON n.accessionNumber = o.accessionNumber AND n.cik = o.cik
WHERE o.cik IS NULL OR n.submissionType IS DISTINCT FROM o.submissionType OR n.filingDate IS DISTINCT FROM o.filingDate OR n.containsXBRL IS DISTINCT FROM o.containsXBRL
UNION ALL
SELECT 'delete', o.accessionNumber, o.cik, o.submissionType, o.filingDate, o.containsXBRL
FROM o LEFT JOIN n ON n.accessionNumber = o.accessionNumber AND n.cik = o.cik
WHERE n.cik IS NULL AND year(o.filingDate) = 2025
"""
