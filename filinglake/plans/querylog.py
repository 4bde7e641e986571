"""Query-log jobs: decoded filters, date selections, redaction, and logged lookups re-run
against the local filing index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from filinglake.functions import replies as R
from filinglake.functions.urls import redact_query_string, strip_query
from filinglake.operators import pages as P
from filinglake.operators.windows import last_before
from filinglake.session import checkpoint_root
from filinglake.sources.tables import read_table

#: Table name that logged lookups of the filing index carry.
LOOKUP_TABLE = "filings-lookup"
#: The day of rows without a date, after all others.
NO_DAY = 2**31 - 1


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "query_log")


def redact_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Logged query strings without API keys, and recorded links without their signed query
    strings, ready to store or show."""
    log = _log(spark, root).select(F.lit("query_log").alias("source"), F.col("query_id").alias("id"), redact_query_string("params").alias("clean"))
    links = read_table(spark, root, "dataset_links").select(
        F.lit("dataset_links").alias("source"), F.col("link_id").alias("id"),
        strip_query(R.get(R.parse_reply("body"), "$.data.download_url", "string")).alias("clean"),
    )
    return log.unionByName(links)


REDACT_SECRETS_SQL = r"""
SELECT 'query_log' AS source, query_id AS id,
       array_to_string(list_filter(string_split(params, '&'), lambda x: split_part(x, '=', 1) <> 'api_key'), '&') AS clean
FROM query_log
UNION ALL
SELECT 'dataset_links', link_id, split_part(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.data.download_url'), '?', 1)
FROM dataset_links
"""


# --- logged lookups re-run as joins ------------------------------------------------------


def _listed(values: str, column: str) -> Column:
    return F.col(values).isNull() | F.coalesce(F.array_contains(F.col(values), F.col(column)), F.lit(False))


def _matches() -> Column:
    return (
        _listed("ciks", "cik") & _listed("types", "submissionType") & _listed("accessions", "accessionNumber")
        & _listed("xbrl", "containsXBRL") & _listed("dates", "filingDate")
        & (F.col("lo").isNull() | (F.col("filingDate") >= F.col("lo")))
        & (F.col("hi").isNull() | (F.col("filingDate") <= F.col("hi")))
    )


def _distinct_rows(index: DataFrame) -> DataFrame:
    """The distinct rows of the index with their number ``n`` and what is known of their accession.

    ``mixed``: its rows differ in more than the filer; ``shared``: it has several filers; ``first``
    marks one of its rows.
    """
    rows = index.repartition("accessionNumber").groupBy(*index.columns).agg(F.count(F.lit(1)).alias("n"))
    accession = Window.partitionBy("accessionNumber")
    differ = lambda *columns: ~F.min(F.struct(*columns)).over(accession).eqNullSafe(F.max(F.struct(*columns)).over(accession))
    return rows.select(
        "*",
        differ("submissionType", "filingDate", "containsXBRL").alias("mixed"),
        differ("cik").alias("shared"),
        (F.row_number().over(accession.orderBy("cik")) == 1).alias("first"),
    )


def _daily_counts(rows: DataFrame, ciks: DataFrame) -> DataFrame:
    """Rows and accessions per ``line`` and day, for accessions that aren't mixed.

    A line is a form type and XBRL flag, of all filers together (``cik`` null) and of each of ``ciks``.
    Lines of one filer keep accessions with several filers apart.
    """
    plain = rows.where("NOT mixed").withColumn("day", F.coalesce(F.unix_date("filingDate"), F.lit(NO_DAY)))

    def cells(part: DataFrame, cik: Column, shared: Column, accessions: Column) -> DataFrame:
        line = F.struct(cik.alias("cik"), shared.alias("shared"), "submissionType", "containsXBRL")
        return part.select(line.alias("line"), "day", "n", F.when(F.col("accessionNumber").isNotNull(), accessions).otherwise(0).alias("accessions"))

    together = cells(plain, F.lit(None).cast("bigint"), F.lit(False), F.col("first").cast("int"))
    alone = cells(plain.join(ciks, "cik", "left_semi"), F.col("cik"), F.col("shared"), F.lit(1))
    return together.union(alone).groupBy("line", "day").agg(F.sum("n").alias("n_rows"), F.sum("accessions").alias("n_accessions"))


def _count_by_day(filters: DataFrame, cells: DataFrame) -> DataFrame:
    """What each query matches in ``cells``: the running total at the end of its dates less that before their start."""
    day = lambda c: F.unix_date(c)
    inside = lambda d: d.isNotNull() & F.coalesce(d >= F.col("lo"), F.lit(True)) & F.coalesce(d <= F.col("hi"), F.lit(True))
    last = F.coalesce(day("hi"), F.when(F.col("lo").isNotNull(), NO_DAY - 1).otherwise(NO_DAY))
    one_day = lambda d: F.struct((day(d) - 1).alias("before"), day(d).alias("last"))
    periods = F.when(F.col("dates").isNotNull(), F.transform(F.array_distinct(F.filter("dates", inside)), one_day)).otherwise(
        F.array(F.struct((day("lo") - 1).alias("before"), last.alias("last")))
    )
    asked = filters.select("query_id", "ciks", "types", "xbrl", "several", periods.alias("periods"))
    lines = cells.select("line").distinct().select("line", "line.*")
    fits = _listed("types", "submissionType") & _listed("xbrl", "containsXBRL")
    # There are only as many common lines as form types and flags.
    common = asked.where("ciks IS NULL").join(F.broadcast(lines.where("cik IS NULL")), fits)
    own = asked.withColumn("cik", F.explode(F.array_distinct("ciks"))).join(lines, "cik").where(fits & ~(F.col("several") & F.col("shared")))
    found = common.select("query_id", "line", "periods").union(own.select("query_id", "line", "periods"))
    found = found.select("query_id", "line", F.explode("periods").alias("period"))
    ends = F.array(F.struct(F.col("period.last").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("period.before").alias("day"), F.lit(-1).alias("sign")))
    ends = found.select("query_id", "line", F.explode(ends).alias("end")).select("query_id", "line", "end.*").where("day IS NOT NULL")
    # A line has one row per day at most, so its running totals are short.
    days = cells.union(ends.select("line", "day", F.lit(0), F.lit(0)).distinct()).groupBy("line", "day")
    so_far = Window.partitionBy("line").orderBy("day")
    totals = days.agg(F.sum("n_rows").alias("n_rows"), F.sum("n_accessions").alias("n_accessions")).select(
        "line", "day", *(F.sum(c).over(so_far).alias(c) for c in ("n_rows", "n_accessions"))
    )
    return ends.join(totals, ["line", "day"]).select("query_id", *((F.col("sign") * F.col(c)).alias(c) for c in ("n_rows", "n_accessions")))


def _count_by_row(filters: DataFrame, rows: DataFrame, years: tuple[int, int]) -> DataFrame:
    """What each query matches among ``rows``, found on one of its filters and checked for the rest.

    Rows that aren't mixed count for queries of several filers only.
    """
    year = lambda c, end: F.coalesce(F.year(c), F.lit(end))
    start, stop = F.greatest(year("lo", years[0]), F.lit(years[0])), F.least(year("hi", years[1]), F.lit(years[1]))
    keys = {
        "cik": (F.col("ciks"), F.col("cik")),
        "day": (F.col("dates"), F.col("filingDate")),
        "type": (F.col("types"), F.col("submissionType")),
        "year": (F.when(F.col("lo").isNotNull() | F.col("hi").isNotNull(), F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<int>"))), F.year("filingDate")),
        "xbrl": (F.col("xbrl"), F.col("containsXBRL")),
    }
    named = lambda name: lambda value: F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))
    asked = F.coalesce(*(F.transform(F.array_distinct(values), named(name)) for name, (values, _) in keys.items()))
    offered = F.array(*(named(name)(value) for name, (_, value) in keys.items()))
    offered = F.when(F.col("mixed"), offered).otherwise(F.slice(offered, 1, 1))
    queries = filters.withColumn("key", F.explode(asked)).where("key.value IS NOT NULL")
    found = rows.withColumn("key", F.explode(offered)).join(queries, "key").where(_matches() & (F.col("mixed") | F.col("several")))
    return _per_query(found)


def _per_query(found: DataFrame) -> DataFrame:
    return found.groupBy("query_id").agg(F.sum("n").alias("n_rows"), F.count_distinct("accessionNumber").alias("n_accessions"))


# SQL statements over the same tables. The lookup re-run is stated as a plain filter of every
# (query, row) pair, which is fine for checking small tables.
_PAIRS_CTE = r"""
WITH s AS (
  SELECT query_id, table_name, unnest(string_split(params, '&')) AS pair, generate_subscripts(string_split(params, '&'), 1) AS pos
  FROM query_log),
p AS (
  SELECT query_id, table_name, pos, split_part(pair, '=', 1) AS name,
         url_decode(replace(CASE WHEN contains(pair, '=') THEN substr(pair, strpos(pair, '=') + 1) ELSE '' END, '+', '%20')) AS value
  FROM s WHERE split_part(pair, '=', 1) <> ''),
l AS (SELECT query_id, table_name, name, arg_max(value, pos) AS value FROM p GROUP BY ALL),
v AS (
  SELECT q.query_id, q.table_name,
         max(value) FILTER (WHERE name = 'cik') AS cik_v, max(value) FILTER (WHERE name = 'submissionType') AS type_v,
         max(value) FILTER (WHERE name = 'accessionNumber') AS acc_v, max(value) FILTER (WHERE name = 'containsXBRL') AS xbrl_v,
         max(value) FILTER (WHERE name = 'filingDate') AS date_v,
         max(value) FILTER (WHERE name = 'filingDate_START') AS lo_v, max(value) FILTER (WHERE name = 'filingDate_END') AS hi_v
  FROM query_log q LEFT JOIN l ON l.query_id = q.query_id GROUP BY q.query_id, q.table_name)
"""


def _list(v: str, cast: str) -> str:
    return f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} = '' THEN [] ELSE list_transform(string_split({v}, ','), lambda x: TRY_CAST(x AS {cast})) END"


def _date(v: str) -> str:
    return f"TRY_CAST(strptime({v}, '%Y-%m-%d') AS DATE)"


LOGGED_QUERY_MATCHES_SQL = _PAIRS_CTE + f"""
, t AS (
  SELECT query_id, {_list('cik_v', 'BIGINT')} AS ciks,
         CASE WHEN type_v IS NULL THEN NULL WHEN type_v = '' THEN [] ELSE string_split(type_v, ',') END AS types,
         {_list('acc_v', 'BIGINT')} AS accs, {_list('xbrl_v', 'INTEGER')} AS xbrl,
         CASE WHEN date_v IS NULL THEN NULL WHEN date_v = '' THEN [] ELSE list_transform(string_split(date_v, ','), lambda x: {_date('x')}) END AS dates,
         lo_v, hi_v, {_date('lo_v')} AS lo, {_date('hi_v')} AS hi
  FROM v WHERE table_name = 'filings-lookup'),
m AS (
  SELECT t.query_id, f.accessionNumber FROM t JOIN filing_index f ON
        (t.ciks IS NULL OR coalesce(list_contains(t.ciks, f.cik), false))
    AND (t.types IS NULL OR coalesce(list_contains(t.types, f.submissionType), false))
    AND (t.accs IS NULL OR coalesce(list_contains(t.accs, f.accessionNumber), false))
    AND (t.xbrl IS NULL OR coalesce(list_contains(t.xbrl, f.containsXBRL), false))
    AND (t.dates IS NULL OR coalesce(list_contains(t.dates, f.filingDate), false))
    AND (t.lo_v IS NULL OR f.filingDate >= t.lo) AND (t.hi_v IS NULL OR f.filingDate <= t.hi))
SELECT t.query_id, count(m.accessionNumber) AS n_rows, count(DISTINCT m.accessionNumber) AS n_accessions
FROM t LEFT JOIN m ON m.query_id = t.query_id GROUP BY t.query_id
"""

DATE_SPINE_SQL = _PAIRS_CTE + f"""
SELECT DISTINCT query_id, day FROM (
  SELECT query_id, {_date('date_v')} AS day FROM v
  UNION ALL
  SELECT query_id, CAST(unnest(generate_series({_date('lo_v')}, {_date('hi_v')}, INTERVAL 1 DAY)) AS DATE) AS day
  FROM v WHERE {_date('lo_v')} <= {_date('hi_v')})
WHERE day IS NOT NULL
"""
