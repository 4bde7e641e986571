"""Filing-index maintenance: publish, merge, validate, and profile the lookup table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filinglake.functions.dates import utc_date
from filinglake.operators import state
from filinglake.operators.filters import table_query
from filinglake.operators.windows import last_before
from filinglake.plans.lookups import INDEX_COLUMNS
from filinglake.session import work_dir
from filinglake.sources.tables import read_table

#: Partition column of the published index.
YEAR_COLUMN = "filing_year"
#: Key of a filing index row.
INDEX_KEY = ["accessionNumber", "cik"]


def _index(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "filing_index")


def replace_table_entry(spark: SparkSession, table_name: str) -> None:
    """Forget a table name so it can point at a new location. Only the catalog entry goes: the
    tables here are external, so their files stay where they are."""
    if spark.catalog.tableExists(table_name):
        kind = spark.catalog.getTable(table_name).tableType
        if kind not in ("EXTERNAL", "TEMPORARY", "VIEW"):
            raise ValueError(f"{table_name!r} names a {kind.lower()} table; choose another name")
        spark.sql(f"DROP TABLE {table_name}" if kind == "EXTERNAL" else f"DROP VIEW {table_name}")


def publish_index(index: DataFrame, path: str, table_name: str) -> DataFrame:
    """Land the index without exact repeats as a new table at ``path`` (which must not exist),
    partitioned by filing year, and register it under ``table_name``. Rows are range partitioned by (year, accession) before the write,
    so each task holds a contiguous slice of one or a few years and writes few files."""
    rows = index.select(*INDEX_COLUMNS).distinct().withColumn(YEAR_COLUMN, F.year("filingDate"))
    spark = index.sparkSession
    (
        rows.repartitionByRange(spark.sparkContext.defaultParallelism, YEAR_COLUMN, "accessionNumber")
        .sortWithinPartitions(YEAR_COLUMN, "filingDate")
        .write.partitionBy(YEAR_COLUMN)
        .parquet(path)
    )
    # The old entry goes only once the new files are there.
    replace_table_entry(spark, table_name)
    spark.catalog.createTable(table_name, path, "parquet")
    spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name)


def lookup_published(table: DataFrame, filters) -> DataFrame:
    """A lookup on a published index: the filters, plus the filing-year bounds implied by a
    ``filingDate`` filter, so only the matching year partitions are read."""
    filters = dict(filters or {})
    pred_table = table
    date = filters.get("filingDate")
    if isinstance(date, tuple) and len(date) == 2:
        lo, hi = (None if d is None else dt.date.fromisoformat(str(d)) for d in date)
        filters[YEAR_COLUMN] = (lo.year if lo else None, hi.year if hi else None)
    elif isinstance(date, (str, dt.date)):
        filters[YEAR_COLUMN] = dt.date.fromisoformat(str(date)).year
    elif isinstance(date, list) and date:
        filters[YEAR_COLUMN] = sorted({dt.date.fromisoformat(str(d)).year for d in date})
    return table_query(pred_table, filters).drop(YEAR_COLUMN)


def publish_filing_index(spark: SparkSession, root: str, table_name: str = "filings", path: str | None = None) -> DataFrame:
    """Land the raw index as a lake table without exact repeats, partitioned by filing year,
    registered under a name for filtered lookups."""
    path = path or work_dir(spark, "published_index")
    return publish_index(_index(spark, root), path, table_name).select(*INDEX_COLUMNS)


PUBLISH_FILING_INDEX_SQL = "SELECT DISTINCT * FROM filing_index"


def upsert_filing_index(spark: SparkSession, root: str, cutoff: str = "2026-01-01", path: str | None = None) -> DataFrame:
    """Merge newly arrived index rows into the current filing table by accession and filer;
    each pair keeps its latest indexed row. The table starts from the rows indexed before
    ``cutoff`` and the rest arrive as one batch."""
    path = path or work_dir(spark, "filing_table")
    index = _index(spark, root).select(*INDEX_COLUMNS)
    cut = F.lit(dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc))
    state.merge_latest(index.where(F.col("indexed_at") < cut), path, INDEX_KEY, ["indexed_at"])
    state.merge_latest(index.where(F.col("indexed_at") >= cut), path, INDEX_KEY, ["indexed_at"])
    return state.read_merged(spark, path).select(*INDEX_COLUMNS)


UPSERT_FILING_INDEX_SQL = """
SELECT accessionNumber, cik, submissionType, filingDate, containsXBRL, indexed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY accessionNumber, cik ORDER BY indexed_at DESC, submissionType DESC NULLS LAST,
                                 filingDate DESC NULLS LAST, containsXBRL DESC NULLS LAST) AS rn
  FROM filing_index) WHERE rn = 1
"""

#: Rule names of the index check, in the order they are reported.
INDEX_RULES = ["accession_range", "accession_year", "cik", "submission_type", "xbrl_flag", "date_order"]


def broken_rules(index: DataFrame) -> DataFrame:
    """The index rows with ``rules``: the names of the schema rules each breaks."""
    acc = F.col("accessionNumber")
    padded = F.lpad(acc.cast("string"), 18, "0")
    year2 = F.lpad((F.year("filingDate") % 100).cast("string"), 2, "0")
    st = F.col("submissionType")
    checks = {
        "accession_range": acc.between(1, 10**18 - 1),
        "accession_year": F.substring(padded, 11, 2) == year2,
        "cik": F.col("cik") > 0,
        "submission_type": st.isNotNull() & ~st.rlike(r"(?U)^\s|\s$") & ~st.rlike(r"\p{Ll}"),
        "xbrl_flag": F.col("containsXBRL").isin(0, 1),
        "date_order": F.col("filingDate") <= utc_date("indexed_at"),
    }
    flags = [F.when(~F.coalesce(checks[name], F.lit(False)), F.lit(name)) for name in INDEX_RULES]
    return index.withColumn("rules", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def validate_index(index: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write clean rows to ``<out>/status=clean`` and one row per broken rule to
    ``<out>/status=quarantined``, in one pass. Returns (clean, quarantined), read back."""
    checked = broken_rules(index.select(*INDEX_COLUMNS))
    rows = checked.select(
        *INDEX_COLUMNS,
        F.explode_outer(F.when(F.size("rules") > 0, F.col("rules"))).alias("rule"),
    ).withColumn("status", F.when(F.col("rule").isNull(), F.lit("clean")).otherwise(F.lit("quarantined")))
    rows.write.partitionBy("status").parquet(out)
    read = index.sparkSession.read.parquet(out)
    clean = read.where(F.col("status") == "clean").select(*INDEX_COLUMNS)
    quarantined = read.where(F.col("status") == "quarantined").select(*INDEX_COLUMNS, "rule")
    return clean, quarantined


def validate_filing_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check every index row against the lookup schema; clean rows go to the index table and
    broken rows, one per broken rule, to a quarantine table, which is returned."""
    _, quarantined = validate_index(_index(spark, root), out or work_dir(spark, "validated_index"))
    return quarantined


VALIDATE_FILING_INDEX_SQL = r"""
SELECT accessionNumber, cik, submissionType, filingDate, containsXBRL, indexed_at, rule FROM (
  SELECT *, unnest([
    CASE WHEN NOT coalesce(accessionNumber BETWEEN 1 AND 999999999999999999, false) THEN 'accession_range' END,
    CASE WHEN NOT coalesce(substr(lpad(CAST(accessionNumber AS VARCHAR), 18, '0'), 11, 2) = lpad(CAST(year(filingDate) % 100 AS VARCHAR), 2, '0'), false) THEN 'accession_year' END,
    CASE WHEN NOT coalesce(cik > 0, false) THEN 'cik' END,
    CASE WHEN submissionType IS NULL OR regexp_matches(submissionType, '^[\t\n\x{0b}\f\r\x{85}\pZ]|[\t\n\x{0b}\f\r\x{85}\pZ]$')
              OR regexp_matches(submissionType, '\p{Ll}') THEN 'submission_type' END,
    CASE WHEN NOT coalesce(containsXBRL IN (0, 1), false) THEN 'xbrl_flag' END,
    CASE WHEN NOT coalesce(filingDate <= CAST(timezone('UTC', indexed_at) AS DATE), false) THEN 'date_order' END
  ]) AS rule FROM filing_index) WHERE rule IS NOT NULL
"""


def shared_accessions(spark: SparkSession, root: str) -> DataFrame:
    """Accessions filed under more than one filer, with those filers and the first date."""
    pairs = _index(spark, root).select("accessionNumber", "cik", "filingDate")
    agg = pairs.groupBy("accessionNumber").agg(
        F.count_distinct("cik").alias("n_filers"),
        F.array_sort(F.collect_set("cik")).alias("ciks"),
        F.min("filingDate").alias("filingDate"),
    )
    return agg.where(F.col("n_filers") >= 2)


SHARED_ACCESSIONS_SQL = """
SELECT accessionNumber, count(DISTINCT cik) AS n_filers, list_sort(list_distinct(list(cik))) AS ciks, min(filingDate) AS filingDate
FROM filing_index GROUP BY accessionNumber HAVING count(DISTINCT cik) >= 2
"""


def late_index_rows(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per filing month, index rows that reached the index more than ``days`` days after
    00:00 UTC of their filing date."""
    idx = _index(spark, root).select("filingDate", "indexed_at")
    limit_micros = (F.unix_date("filingDate").cast("bigint") + F.lit(days)) * F.lit(86_400_000_000)
    late = F.unix_micros("indexed_at") > limit_micros
    agg = idx.groupBy(F.trunc("filingDate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, F.datediff(utc_date("indexed_at"), F.col("filingDate")))).alias("max_delay_days"),
    )
    return agg.where(F.col("n_late") > 0)


LATE_INDEX_ROWS_SQL = """
SELECT CAST(date_trunc('month', filingDate) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE late) AS n_late,
       CAST(max(date_diff('day', filingDate, CAST(timezone('UTC', indexed_at) AS DATE))) FILTER (WHERE late) AS INTEGER) AS max_delay_days
FROM (SELECT *, epoch_us(indexed_at) > (CAST(filingDate - DATE '1970-01-01' AS BIGINT) + 30) * 86400000000 AS late FROM filing_index)
GROUP BY 1 HAVING count(*) FILTER (WHERE late) > 0
"""


def approx_filers_per_year(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct filers per filing year (HyperLogLog++, relative
    standard deviation ``rsd``); sketches combine map-side, so a busy year is not one task."""
    idx = _index(spark, root)
    return idx.groupBy(F.year("filingDate").alias("year")).agg(F.approx_count_distinct("cik", rsd).cast("double").alias("approx_filers"))


EXACT_FILERS_PER_YEAR_SQL = "SELECT CAST(year(filingDate) AS INTEGER) AS year, count(DISTINCT cik) AS filers FROM filing_index GROUP BY 1"


def submission_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Form-type spellings that differ only in case, white space or dashes, grouped under one
    key (upper case, spaces and dashes removed): per key the number of spellings, the rows,
    the spellings in ascending order, and the most used spelling (ties to the smaller one) as
    the name lookups should use. Null types are left out."""
    types = _index(spark, root).where(F.col("submissionType").isNotNull()).groupBy("submissionType").agg(F.count(F.lit(1)).alias("n"))
    keyed = types.withColumn("form_key", F.upper(F.regexp_replace("submissionType", r"(?U)[\s\-]", "")))
    return keyed.groupBy("form_key").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.array_sort(F.collect_list("submissionType")).alias("spellings"),
        F.min(F.struct((F.lit(0) - F.col("n")).alias("neg_n"), F.col("submissionType").alias("t"))).alias("__top"),
    ).select("form_key", "n_spellings", "n_rows", "spellings", F.col("__top.t").alias("canonical"))


SUBMISSION_TYPE_VARIANTS_SQL = r"""
WITH t AS (SELECT submissionType, count(*) AS n FROM filing_index WHERE submissionType IS NOT NULL GROUP BY 1),
k AS (SELECT *, upper(regexp_replace(submissionType, '[\t\n\x{0b}\f\r\x{85}\pZ-]', '', 'g')) AS form_key FROM t)
SELECT form_key, count(*) AS n_spellings, CAST(sum(n) AS BIGINT) AS n_rows, list_sort(list(submissionType)) AS spellings,
       arg_min(submissionType, (-n, submissionType)) AS canonical
FROM k GROUP BY form_key
"""


def link_amendments(spark: SparkSession, root: str) -> DataFrame:
    """Each amendment with its filer's latest original of the same form, and its number among the amendments of that original.

    An amendment's type ends in ``/A``; an original has the type before that and was filed on the same
    day or earlier. Without one, ``original`` and ``version`` are null. Filings of one day go by accession.
    """
    rows = _index(spark, root).select("accessionNumber", "cik", "submissionType", "filingDate")
    amended = rows.where(F.col("submissionType").endswith("/A")).dropDuplicates(INDEX_KEY)
    amended = amended.withColumn("form", F.expr("left(submissionType, length(submissionType) - 2)")).drop("submissionType")
    filed = rows.withColumnRenamed("submissionType", "form").join(amended.select("cik", "form").distinct(), ["cik", "form"], "left_semi")
    both = amended.withColumn("amends", F.lit(True)).unionByName(filed.withColumn("amends", F.lit(False)))
    both = both.withColumn("filed", F.when(~F.col("amends"), F.struct("accessionNumber", "filingDate")))
    linked = last_before(both, ["cik", "form"], ["filingDate", "amends", "accessionNumber"], "filed", "original").where("amends")
    version = F.row_number().over(Window.partitionBy("cik", "original").orderBy("filingDate", "accessionNumber")).cast("bigint")
    return linked.select(
        "accessionNumber", "cik", "form", "filingDate", F.col("original.accessionNumber").alias("original"), F.col("original.filingDate").alias("original_date"),
        F.when(F.col("original").isNotNull(), version).alias("version"),
    )


LINK_AMENDMENTS_SQL = """
WITH a AS (
  SELECT DISTINCT accessionNumber, cik, submissionType[:-3] AS form, filingDate FROM filing_index WHERE submissionType LIKE '%/A'),
l AS (
  SELECT a.accessionNumber, a.cik, a.form, a.filingDate, max((o.filingDate, o.accessionNumber)) AS best
  FROM a LEFT JOIN filing_index o ON o.cik = a.cik AND o.submissionType = a.form AND o.filingDate <= a.filingDate GROUP BY ALL),
m AS (SELECT *, CASE WHEN best[1] IS NOT NULL THEN best[2] END AS original, best[1] AS original_date FROM l)
SELECT accessionNumber, cik, form, filingDate, original, original_date,
       CASE WHEN original IS NOT NULL THEN row_number() OVER (PARTITION BY cik, original ORDER BY filingDate, accessionNumber) END AS version
FROM m
"""
