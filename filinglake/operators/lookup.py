"""Filing lookups: selections by attribute or accession, and per-day counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.accessions import accession_to_int
from filinglake.operators.filters import table_query

#: Collections of raw filing objects that a copy may name; they behave alike.
FILING_COLLECTIONS = ("filings_sgml_r2", "sec_filings_sgml_r2")

#: Lookup parameter names and the index columns they filter.
LOOKUP_COLUMNS = {
    "cik": "cik",
    "submission_type": "submissionType",
    "filing_date": "filingDate",
    "accession_number": "accessionNumber",
}


def lookup_filings(filings: DataFrame, cik=None, submission_type=None, filing_date=None, accession_number=None) -> DataFrame:
    """Filings selected by filer, form type, date and accession.

    Each parameter is a scalar (equality), a list (membership) or a pair (inclusive range);
    unset ones are dropped and the rest must all hold.
    """
    params = {"cik": cik, "submission_type": submission_type, "filing_date": filing_date, "accession_number": accession_number}
    return table_query(filings, {LOOKUP_COLUMNS[k]: v for k, v in params.items()})


def requested_accessions(requests: DataFrame, raw_col: str = "raw") -> DataFrame:
    """The distinct valid accession numbers of a column of raw spellings."""
    return (
        requests.select(accession_to_int(raw_col).alias("accessionNumber"))
        .where(F.col("accessionNumber").isNotNull())
        .distinct()
    )


def filings_by_accession(filings: DataFrame, accessions: DataFrame) -> DataFrame:
    """The filings whose accession is in ``accessions`` (a one-column frame of integers).

    A left semi join: each filing appears as often as in ``filings``, however often it was
    requested. Both sides shuffle on the accession unless one is small enough for Spark to
    broadcast by its measured size.
    """
    keys = accessions.select(F.col(accessions.columns[0]).cast("bigint").alias("accessionNumber"))
    return filings.join(keys, "accessionNumber", "left_semi")


def select_for_transfer(
    filings: DataFrame,
    collection: str,
    accession_numbers=None,
    cik=None,
    submission_type=None,
    filing_date=None,
) -> DataFrame:
    """Choose filings for a copy, either by accession or by attributes, never both.

    ``accession_numbers`` may be a list of integers or a DataFrame whose first column holds
    raw spellings. Requests naming an unknown collection, or mixing accessions with
    attribute filters, are rejected before any Spark job runs.
    """
    if collection not in FILING_COLLECTIONS:
        raise ValueError(f"unknown filing collection {collection!r}; expected one of {FILING_COLLECTIONS}")
    if accession_numbers is not None and any(p is not None for p in (cik, submission_type, filing_date)):
        raise ValueError("accession numbers cannot be combined with cik, submission_type or filing_date")
    if isinstance(accession_numbers, DataFrame):
        keys = requested_accessions(accession_numbers, accession_numbers.columns[0])
        return filings_by_accession(filings, keys)
    return lookup_filings(filings, cik=cik, submission_type=submission_type, filing_date=filing_date, accession_number=accession_numbers)


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def day_range(spark, start, end) -> DataFrame:
    """Every calendar day from ``start`` to ``end``, both included; none when
    ``start`` is after ``end``. One row per day, column ``filingDate``."""
    lo, hi = _as_date(start), _as_date(end)
    return spark.range(1).select(
        F.explode(
            F.when(F.lit(lo) <= F.lit(hi), F.sequence(F.lit(lo), F.lit(hi))).otherwise(F.array().cast("array<date>"))
        ).alias("filingDate")
    )


def filings_by_day(filings: DataFrame, days: DataFrame, filters=None) -> DataFrame:
    """Per requested day, the filings passing ``filters``: rows (repeats counted) and
    distinct accessions; days without a filing give 0 and 0.

    The index is filtered (pushed into the scan), aggregated to one row per day with partial
    aggregation, and only then joined to the day list, so the join sees at most one row per
    day on each side.
    """
    day_list = days.select(F.col(days.columns[0]).cast("date").alias("filingDate")).distinct()
    selected = table_query(filings, filters)
    counts = (
        selected.join(day_list, "filingDate", "left_semi")
        .groupBy("filingDate")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("accessionNumber").alias("n_accessions"))
    )
    return day_list.join(counts, "filingDate", "left").select(
        "filingDate",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_accessions", F.lit(0)).cast("bigint").alias("n_accessions"),
    )
