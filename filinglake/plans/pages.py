"""Reply-page jobs: landing, decoding, chains, usage and per-query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.functions import replies as R
from filinglake.functions.urls import redact_query_string
from filinglake.operators import pages as P
from filinglake.operators.state import placed
from filinglake.session import checkpoint_root, work_dir
from filinglake.sources.tables import read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def _fixed_status(pages: DataFrame) -> DataFrame:
    """The latest status of each page, written once to the shared checkpoint folder.

    Chain, usage and charge jobs read the status in several branches (chain ends, stopping
    pages, the pages kept); without this each branch would scan and parse the reply bodies
    again. The written table holds a few small columns per page, no bodies."""
    checkpoint_root(pages.sparkSession)
    return P.latest_status(pages).checkpoint(eager=True)


def _status(spark: SparkSession, root: str) -> DataFrame:
    return _fixed_status(_pages(spark, root))


def land_pages(pages: DataFrame, landing: str) -> None:
    """Append raw reply rows to a landing table. Appending the same rows again is harmless:
    readers keep one row per fetch time."""
    pages.select("query_id", "page", "fetched_at", "body").write.mode("append").parquet(landing)


def landed_pages(spark: SparkSession, landing: str) -> DataFrame:
    """One row per ``(query_id, page)`` of a landing table: the latest fetch, unchanged, with
    the number of fetches and whether the body is valid JSON."""
    latest = P.latest_fetches(spark.read.parquet(landing))
    return latest.select(
        "query_id", "page", "fetched_at", "body", "fetch_count",
        R.parse_reply("body").isNotNull().alias("valid_json"),
    )


def land_api_pages(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Store raw reply pages once per query and page, keeping the latest fetch, so decoding
    never needs a billed refetch."""
    landing = landing or work_dir(spark, "api_pages_landing")
    land_pages(_pages(spark, root), landing)
    return landed_pages(spark, landing)


LAND_API_PAGES_SQL = """
SELECT query_id, page, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body,
       count(DISTINCT fetched_at) AS fetch_count, coalesce(json_valid(arg_max(body, fetched_at)), false) AS valid_json
FROM api_pages GROUP BY query_id, page
"""


def decode_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every successful reply row (each fetch decoded), with its position."""
    return P.page_records(_pages(spark, root))


def refetched_pages(spark: SparkSession, root: str) -> DataFrame:
    """Reply pages fetched more than once, and whether the copies' bodies disagree."""
    fetches = _pages(spark, root).select("query_id", "page", "fetched_at", F.sha2("body", 256).alias("digest"))
    groups = fetches.groupBy("query_id", "page").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        (F.min("digest") == F.max("digest")).alias("same_body"),
    )
    return groups.where(F.col("fetches") >= 2)


REFETCHED_PAGES_SQL = """
SELECT query_id, page, count(*) AS fetches, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       count(DISTINCT body) = 1 AS same_body
FROM api_pages GROUP BY query_id, page HAVING count(*) >= 2
"""


def page_chain(spark: SparkSession, root: str) -> DataFrame:
    """The chain pages of each query, with each page's status and the query's final state."""
    kept = P.chain_pages(_status(spark, root))
    return kept.select("query_id", "page", "ok", "has_more", "query_state")


def query_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per query: chain length, records, total charge and last remaining balance."""
    return P.query_usage(_status(spark, root))


def running_query_charges(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative charge of each query's chain, page by page."""
    return P.running_charges(P.chain_pages(_status(spark, root))).select("query_id", "page", "charge", "running_charge")


def concat_pages(spark: SparkSession, root: str) -> DataFrame:
    """The records of each query's chain appended in order, duplicates kept."""
    pages = placed(_pages(spark, root), "fetch")
    return P.chain_records(P.chain_pages(_fixed_status(pages)), field_columns=False, bodies=pages)


def _logged_status(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    log = read_table(spark, root, "query_log")
    pages = _pages(spark, root).join(log.select("query_id"), "query_id", "left_semi")
    return log, _fixed_status(pages)


def query_status(spark: SparkSession, root: str) -> DataFrame:
    """Each logged query classified complete, failed or unfinished, with the failure text."""
    log, status = _logged_status(spark, root)
    summary = P.chain_summary(status)
    joined = log.select("query_id").join(summary, "query_id", "left")
    return joined.select(
        "query_id",
        F.coalesce("query_state", F.lit("unfinished")).alias("status"),
        F.coalesce("chain_end", F.lit(0)).cast("bigint").alias("pages"),
        F.when(F.col("query_state") == "failed", F.coalesce("stop_error", F.lit(R.UNKNOWN_ERROR))).alias("error"),
    )


def resume_paged_queries(spark: SparkSession, root: str) -> DataFrame:
    """For every unfinished logged query, the next page to fetch and its redacted parameters."""
    log, status = _logged_status(spark, root)
    summary = P.chain_summary(status)
    joined = log.select("query_id", "params").join(summary, "query_id", "left")
    unfinished = joined.where(F.col("query_state").isNull() | (F.col("query_state") == "unfinished"))
    done = F.coalesce("chain_end", F.lit(0)).cast("bigint")
    return unfinished.select(
        "query_id", (done + 1).alias("next_page"), done.alias("pages_done"), redact_query_string("params").alias("params")
    )


def query_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Result rows of every completed logged query, in page order with duplicates kept.

    Raw pages are landed first and decoded from the landing table; results and a report of
    failed and unfinished queries are written as two tables, and the results read back.
    """
    out = out or work_dir(spark, "query_results")
    log = read_table(spark, root, "query_log")
    land_pages(_pages(spark, root).join(log.select("query_id"), "query_id", "left_semi"), f"{out}/landing")
    landed = placed(spark.read.parquet(f"{out}/landing"), "fetch")
    status = _fixed_status(landed)
    summary = P.chain_summary(status)
    kept = P.chain_pages(status, summary)
    records = P.chain_records(kept.where(F.col("query_state") == "complete"), bodies=landed)
    records.write.parquet(f"{out}/results")
    report = log.select("query_id").join(summary, "query_id", "left").select(
        "query_id", F.coalesce("query_state", F.lit("unfinished")).alias("status"),
        F.coalesce("chain_end", F.lit(0)).cast("bigint").alias("pages"),
        F.when(F.col("query_state") == "failed", F.coalesce("stop_error", F.lit(R.UNKNOWN_ERROR))).alias("error"),
    )
    report.where(F.col("status") != "complete").write.parquet(f"{out}/incomplete")
    return spark.read.parquet(f"{out}/results")


# --- SQL statements over the same tables -------------------------------------------------

_STATUS_CTE = """
WITH latest AS (
  SELECT query_id, page, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body
  FROM {pages} GROUP BY query_id, page),
j AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM latest),
p AS (
  SELECT query_id, page, j,
         coalesce(json_type(j, '$.success') = 'BOOLEAN' AND json_extract_string(j, '$.success') = 'true', false) AS ok,
         coalesce(json_type(j, '$.metadata.pagination.hasMore') = 'BOOLEAN'
                  AND json_extract_string(j, '$.metadata.pagination.hasMore') = 'true', false) AS has_more,
         CAST(json_extract_string(j, '$.metadata.billing.total_charge') AS DECIMAL(18,6)) AS charge_raw,
         CAST(json_extract_string(j, '$.metadata.billing.remaining_balance') AS DECIMAL(18,6)) AS balance,
         json_extract_string(j, '$.error') AS err,
         CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data')
              WHEN json_type(j, '$.data') = 'OBJECT' AND json_type(j, '$.data.data') = 'ARRAY' THEN json_extract(j, '$.data.data')
         END AS recs
  FROM j),
c AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY page) AS rn FROM p WHERE page >= 1),
e AS (
  SELECT query_id,
         max(CASE WHEN page = 1 THEN 1 ELSE 0 END) AS has_first,
         coalesce(min(CASE WHEN page <> rn THEN rn END) - 1, max(page)) AS gap_free_end,
         min(CASE WHEN NOT (ok AND has_more) THEN page END) AS first_stop
  FROM c GROUP BY query_id),
s AS (
  SELECT e.query_id,
         CASE WHEN has_first = 0 THEN 0 WHEN first_stop <= gap_free_end THEN first_stop ELSE gap_free_end END AS chain_end,
         CASE WHEN has_first = 0 THEN 'unfinished'
              WHEN first_stop <= gap_free_end AND sp.ok THEN 'complete'
              WHEN first_stop <= gap_free_end THEN 'failed' ELSE 'unfinished' END AS query_state,
         CASE WHEN has_first = 1 AND first_stop <= gap_free_end AND NOT sp.ok THEN coalesce(sp.err, 'Unknown error') END AS stop_error
  FROM e LEFT JOIN p sp ON sp.query_id = e.query_id AND sp.page = e.first_stop),
k AS (
  SELECT p.*, s.chain_end, s.query_state,
         CASE WHEN ok THEN coalesce(charge_raw, 0) ELSE CAST(0 AS DECIMAL(18,6)) END AS charge,
         CASE WHEN ok THEN coalesce(json_array_length(recs), 0) ELSE 0 END AS n_records
  FROM p JOIN s ON s.query_id = p.query_id WHERE p.page BETWEEN 1 AND s.chain_end)
"""


def _status_sql(body: str, pages: str = "api_pages") -> str:
    return _STATUS_CTE.replace("{pages}", pages) + body


PAGE_CHAIN_SQL = _status_sql("SELECT query_id, page, ok, has_more, query_state FROM k")

QUERY_USAGE_SQL = _status_sql("""
SELECT s.query_id, CAST(s.chain_end AS BIGINT) AS pages, CAST(coalesce(t.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(t.total_charge, 0) AS DECIMAL(18,6)) AS total_charge, t.last_balance
FROM s LEFT JOIN (SELECT query_id, sum(n_records) AS rows, sum(charge) AS total_charge,
                         arg_max_null(CASE WHEN ok THEN balance END, page) AS last_balance FROM k GROUP BY query_id) t
  ON t.query_id = s.query_id
""")

RUNNING_QUERY_CHARGES_SQL = _status_sql("""
SELECT query_id, page, charge,
       CAST(sum(charge) OVER (PARTITION BY query_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,6)) AS running_charge
FROM k
""")

_RECORDS = """
r AS (
  SELECT query_id, page, query_state, unnest(CAST(recs AS JSON[])) AS rec, generate_subscripts(CAST(recs AS JSON[]), 1) AS idx
  FROM k WHERE ok AND recs IS NOT NULL),
rr AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY page, idx) AS ordinal FROM r)
"""

_ACCESSION_OF_REC = """
CASE WHEN regexp_full_match(replace(trim(json_extract_string(rec, '$.accessionNumber')), '-', ''), '[0-9]+')
      AND length(ltrim(replace(trim(json_extract_string(rec, '$.accessionNumber')), '-', ''), '0')) <= 18
     THEN CAST(coalesce(nullif(ltrim(replace(trim(json_extract_string(rec, '$.accessionNumber')), '-', ''), '0'), ''), '0') AS BIGINT) END
"""

CONCAT_PAGES_SQL = _status_sql(", " + _RECORDS.strip() + f"\nSELECT query_id, ordinal, {_ACCESSION_OF_REC} AS accessionNumber FROM rr")

QUERY_RESULTS_SQL = _status_sql(
    ", " + _RECORDS.strip().replace("WHERE ok AND recs", "WHERE ok AND query_state = 'complete' AND recs")
    + f"""
SELECT query_id, ordinal, {_ACCESSION_OF_REC} AS accessionNumber,
       TRY_CAST(json_extract(rec, '$.cik') AS BIGINT) AS cik,
       json_extract_string(rec, '$.submissionType') AS submissionType,
       TRY_CAST(json_extract_string(rec, '$.filingDate') AS DATE) AS filingDate,
       TRY_CAST(json_extract(rec, '$.containsXBRL') AS INTEGER) AS containsXBRL
FROM rr""",
    pages="(SELECT * FROM api_pages WHERE query_id IN (SELECT query_id FROM query_log))",
)

QUERY_STATUS_SQL = _status_sql(
    """
SELECT l.query_id, coalesce(s.query_state, 'unfinished') AS status, CAST(coalesce(s.chain_end, 0) AS BIGINT) AS pages,
       s.stop_error AS error
FROM query_log l LEFT JOIN s ON s.query_id = l.query_id""",
    pages="(SELECT * FROM api_pages WHERE query_id IN (SELECT query_id FROM query_log))",
)

RESUME_PAGED_QUERIES_SQL = _status_sql(
    """
SELECT l.query_id, CAST(coalesce(s.chain_end, 0) + 1 AS BIGINT) AS next_page, CAST(coalesce(s.chain_end, 0) AS BIGINT) AS pages_done,
       array_to_string(list_filter(string_split(l.params, '&'), lambda x: split_part(x, '=', 1) <> 'api_key'), '&') AS params
FROM query_log l LEFT JOIN s ON s.query_id = l.query_id
WHERE coalesce(s.query_state, 'unfinished') = 'unfinished'""",
    pages="(SELECT * FROM api_pages WHERE query_id IN (SELECT query_id FROM query_log))",
)

DECODE_PAGES_SQL = """
WITH j AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM api_pages),
p AS (
  SELECT query_id, page, fetched_at,
         CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data')
              WHEN json_type(j, '$.data') = 'OBJECT' AND json_type(j, '$.data.data') = 'ARRAY' THEN json_extract(j, '$.data.data')
         END AS recs
  FROM j WHERE coalesce(json_type(j, '$.success') = 'BOOLEAN' AND json_extract_string(j, '$.success') = 'true', false)),
r AS (SELECT query_id, page, fetched_at, unnest(CAST(recs AS JSON[])) AS rec, generate_subscripts(CAST(recs AS JSON[]), 1) - 1 AS pos
      FROM p WHERE recs IS NOT NULL)
SELECT query_id, page, fetched_at, CAST(pos AS INTEGER) AS pos, """ + _ACCESSION_OF_REC.strip() + """ AS accessionNumber,
       TRY_CAST(json_extract(rec, '$.cik') AS BIGINT) AS cik,
       json_extract_string(rec, '$.submissionType') AS submissionType,
       TRY_CAST(json_extract_string(rec, '$.filingDate') AS DATE) AS filingDate,
       TRY_CAST(json_extract(rec, '$.containsXBRL') AS INTEGER) AS containsXBRL
FROM r
"""


def query_cost_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Per table name of the query log: logged queries, fetched reply rows (refetches
    included), successful replies and what they were charged."""
    log = read_table(spark, root, "query_log").select("query_id", "table_name")
    replies = _pages(spark, root).select("query_id", R.parse_reply("body").alias("v")).select(
        "query_id", R.reply_ok("v").alias("ok"), F.when(R.reply_ok("v"), R.total_charge("v")).alias("charge")
    )
    per_query = replies.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("ok").alias("ok_replies"), F.sum("charge").alias("charge")
    )
    joined = log.join(per_query, "query_id", "left")
    return joined.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("queries"),
        F.coalesce(F.sum("fetches"), F.lit(0)).cast("bigint").alias("fetches"),
        F.coalesce(F.sum("ok_replies"), F.lit(0)).cast("bigint").alias("ok_replies"),
        F.coalesce(F.sum("charge"), F.lit(0)).cast("decimal(18,6)").alias("total_charge"),
    )


QUERY_COST_BY_TABLE_SQL = """
WITH r AS (
  SELECT query_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM api_pages),
o AS (
  SELECT query_id, coalesce(json_type(j, '$.success') = 'BOOLEAN' AND json_extract_string(j, '$.success') = 'true', false) AS ok, j FROM r),
q AS (
  SELECT query_id, count(*) AS fetches, count(*) FILTER (WHERE ok) AS ok_replies,
         sum(CASE WHEN ok THEN coalesce(CAST(json_extract_string(j, '$.metadata.billing.total_charge') AS DECIMAL(18,6)), 0) END) AS charge
  FROM o GROUP BY query_id)
SELECT l.table_name, count(*) AS queries, CAST(coalesce(sum(q.fetches), 0) AS BIGINT) AS fetches,
       CAST(coalesce(sum(q.ok_replies), 0) AS BIGINT) AS ok_replies, CAST(coalesce(sum(q.charge), 0) AS DECIMAL(18,6)) AS total_charge
FROM query_log l LEFT JOIN q ON q.query_id = l.query_id GROUP BY l.table_name
"""
