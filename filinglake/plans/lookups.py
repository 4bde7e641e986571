"""Lookup jobs: filters on the filing index, selections for transfer and manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filinglake.functions.urls import destination_key, filing_url
from filinglake.operators.filters import table_query
from filinglake.operators.lookup import (
    day_range,
    filings_by_accession as semi_join_accessions,
    filings_by_day as count_filings_by_day,
    lookup_filings as select_filings,
    requested_accessions,
    select_for_transfer as choose_for_transfer,
)
from filinglake.operators.manifest import build_manifest
from filinglake.sources.tables import read_table

#: Address of the source store of raw filing objects.
SOURCE_BASE_URL = "https://filings.example.net/"

#: The six columns of a filing index row.
INDEX_COLUMNS = ["accessionNumber", "cik", "submissionType", "filingDate", "containsXBRL", "indexed_at"]


def annual_quarterly_manifest(spark: SparkSession, root: str, year: int = 2021, forms=("10-K", "10-Q"), prefix: str = "mirror/") -> DataFrame:
    """Which objects must be copied to mirror every annual and quarterly report of one year:
    one row per distinct accession with its earliest filing date, source URL and key."""
    filings = read_table(spark, root, "filing_index")
    selection = select_filings(filings, submission_type=list(forms), filing_date=(f"{year}-01-01", f"{year}-12-31"))
    return build_manifest(selection, SOURCE_BASE_URL, prefix).select("filingDate", "source_url", "dest_key")


ANNUAL_QUARTERLY_MANIFEST_SQL = """
SELECT min(filingDate) AS filingDate,
       'https://filings.example.net/' || lpad(CAST(accessionNumber AS VARCHAR), 18, '0') || '.sgml' AS source_url,
       'mirror/' || lpad(CAST(accessionNumber AS VARCHAR), 18, '0') || '.sgml' AS dest_key
FROM filing_index
WHERE submissionType IN ('10-K', '10-Q') AND filingDate BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
GROUP BY accessionNumber
"""


def table_query_job(spark: SparkSession, root: str, table: str = "filing_index", filters=None) -> DataFrame:
    """All columns of a named table's rows passing equality, list and range filters (AND)."""
    if filters is None:
        filters = {"cik": 7000001, "submissionType": "N-PORT", "filingDate": ("2024-01-01", "2024-12-31"), "containsXBRL": 1}
    return table_query(read_table(spark, root, table), filters)


TABLE_QUERY_SQL = """
SELECT * FROM filing_index
WHERE cik = 7000001 AND submissionType = 'N-PORT'
  AND filingDate BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND containsXBRL = 1
"""


def filter_equals(spark: SparkSession, root: str, column: str = "submissionType", value="10-K") -> DataFrame:
    """Index rows whose column equals a scalar exactly; repeats stay."""
    return table_query(read_table(spark, root, "filing_index"), {column: value})


FILTER_EQUALS_SQL = "SELECT * FROM filing_index WHERE submissionType = '10-K'"


def filter_in(spark: SparkSession, root: str, column: str = "submissionType", values=("10-K", "10-Q", "8-K")) -> DataFrame:
    """Index rows whose column is one of a list of values."""
    return table_query(read_table(spark, root, "filing_index"), {column: list(values)})


FILTER_IN_SQL = "SELECT * FROM filing_index WHERE submissionType IN ('10-K', '10-Q', '8-K')"


def filter_range(spark: SparkSession, root: str, column: str = "filingDate", bounds=("2020-01-01", "2020-12-31")) -> DataFrame:
    """Index rows whose column lies in an inclusive range."""
    return table_query(read_table(spark, root, "filing_index"), {column: tuple(bounds)})


FILTER_RANGE_SQL = "SELECT * FROM filing_index WHERE filingDate BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'"


def filter_optional(spark: SparkSession, root: str, filters=None) -> DataFrame:
    """Several optional filters joined by AND; unset ones are dropped, not ``IS NULL``."""
    if filters is None:
        filters = {"cik": 7000001, "submissionType": None, "containsXBRL": 0, "filingDate": None}
    return table_query(read_table(spark, root, "filing_index"), filters)


FILTER_OPTIONAL_SQL = "SELECT * FROM filing_index WHERE cik = 7000001 AND containsXBRL = 0"


def lookup_filings(spark: SparkSession, root: str, cik=None, submission_type=("10-K", "10-Q"), filing_date=("2021-01-01", "2021-12-31"), accession_number=None) -> DataFrame:
    """Filings by filer, form type, date and accession (scalar, list or range each)."""
    if isinstance(submission_type, tuple):
        submission_type = list(submission_type)
    rows = select_filings(read_table(spark, root, "filing_index"), cik=cik, submission_type=submission_type, filing_date=filing_date, accession_number=accession_number)
    return rows.select("accessionNumber", "cik", "submissionType", "filingDate")


LOOKUP_FILINGS_SQL = """
SELECT accessionNumber, cik, submissionType, filingDate FROM filing_index
WHERE submissionType IN ('10-K', '10-Q') AND filingDate BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
"""


def select_for_transfer(spark: SparkSession, root: str, collection: str = "filings_sgml_r2") -> DataFrame:
    """Filings chosen for a copy by the requested accession list (valid spellings only)."""
    requests = read_table(spark, root, "accession_requests").select("raw")
    rows = choose_for_transfer(read_table(spark, root, "filing_index"), collection, accession_numbers=requests)
    return rows.select("accessionNumber", "cik", "filingDate")


def filings_by_accession(spark: SparkSession, root: str) -> DataFrame:
    """Filings whose accession is in the requested set, after normalising the spellings."""
    keys = requested_accessions(read_table(spark, root, "accession_requests"), "raw")
    return semi_join_accessions(read_table(spark, root, "filing_index"), keys).select(*INDEX_COLUMNS)


def filings_by_day(spark: SparkSession, root: str, start: str = "2020-01-01", end: str = "2024-01-01", submission_type: str = "10-K") -> DataFrame:
    """Filings of each day of an inclusive range passing the type filter; empty days give 0."""
    days = day_range(spark, start, end)
    return count_filings_by_day(read_table(spark, root, "filing_index"), days, {"submissionType": submission_type, "filingDate": (start, end)})


FILINGS_BY_DAY_SQL = """
SELECT d.filingDate, CAST(count(f.accessionNumber) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT f.accessionNumber) AS BIGINT) AS n_accessions
FROM (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 DAY)) AS DATE) AS filingDate) d
LEFT JOIN (SELECT * FROM filing_index WHERE submissionType = '10-K') f ON f.filingDate = d.filingDate
GROUP BY d.filingDate
"""


def transfer_manifest(spark: SparkSession, root: str, cik: int = 7000001, prefix: str = "mirror/") -> DataFrame:
    """The objects to copy for one filer: one row per destination key."""
    selection = select_filings(read_table(spark, root, "filing_index"), cik=cik)
    return build_manifest(selection, SOURCE_BASE_URL, prefix).select("dest_key", "source_url", "filingDate")


TRANSFER_MANIFEST_SQL = """
SELECT 'mirror/' || lpad(CAST(accessionNumber AS VARCHAR), 18, '0') || '.sgml' AS dest_key,
       'https://filings.example.net/' || lpad(CAST(accessionNumber AS VARCHAR), 18, '0') || '.sgml' AS source_url,
       min(filingDate) AS filingDate
FROM filing_index WHERE cik = 7000001 GROUP BY accessionNumber
"""


def filing_urls(spark: SparkSession, root: str) -> DataFrame:
    """Source address of every indexed filing, one row per accession."""
    accessions = read_table(spark, root, "filing_index").select("accessionNumber").distinct()
    return accessions.select("accessionNumber", filing_url("accessionNumber", SOURCE_BASE_URL).alias("url"))


FILING_URLS_SQL = """
SELECT DISTINCT accessionNumber,
       'https://filings.example.net/' || lpad(CAST(accessionNumber AS VARCHAR), 18, '0') || '.sgml' AS url
FROM filing_index
"""


def destination_keys(spark: SparkSession, root: str, prefix: str | None = "filings/raw//") -> DataFrame:
    """Destination key of every indexed filing under a prefix (trailing slashes dropped)."""
    accessions = read_table(spark, root, "filing_index").select("accessionNumber").distinct()
    url = filing_url("accessionNumber", SOURCE_BASE_URL)
    return accessions.select("accessionNumber", destination_key(url, prefix).alias("dest_key"))


DESTINATION_KEYS_SQL = """
SELECT DISTINCT accessionNumber, 'filings/raw/' || lpad(CAST(accessionNumber AS VARCHAR), 18, '0') || '.sgml' AS dest_key
FROM filing_index
"""
