"""Decoding raw JSON replies of the lookup and link services.

A body is parsed once into a ``VARIANT`` with ``try_parse_json`` (null when it is not valid
JSON); fields are then read with ``try_variant_get``, so every step is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from filinglake.functions.accessions import accession_to_int

#: Error text of a failed reply that carries none.
UNKNOWN_ERROR = "Unknown error"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_reply(body) -> Column:
    """The body as a VARIANT; null when it is not valid JSON.

    The parser stops at the end of the first value. So the body is read as the first of two
    elements of a list: text after the value breaks the list or adds an element. Of repeated
    field names the last counts, which Spark allows by a session setting.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(",0]")))
    alone = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 2
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def get(v, path: str, dtype: str) -> Column:
    """Field ``path`` of variant ``v`` as ``dtype``; null when missing or not convertible."""
    return F.try_variant_get(_col(v), path, dtype)


def is_true(v, path: str) -> Column:
    """True exactly when field ``path`` is the JSON value ``true`` (not a string or number)."""
    field = get(v, path, "variant")
    return F.coalesce(
        (F.schema_of_variant(field) == "BOOLEAN") & get(v, path, "boolean"), F.lit(False)
    )


def reply_ok(v) -> Column:
    """The reply parsed and its ``success`` is ``true``."""
    return _col(v).isNotNull() & is_true(v, "$.success")


def reply_error(v) -> Column:
    """Error text of a reply, ``Unknown error`` when it has none or did not parse."""
    return F.coalesce(get(v, "$.error", "string"), F.lit(UNKNOWN_ERROR))


def has_more(v) -> Column:
    """``metadata.pagination.hasMore`` is ``true``; false when false or missing."""
    return is_true(v, "$.metadata.pagination.hasMore")


def total_charge(v) -> Column:
    """``metadata.billing.total_charge`` as DECIMAL(18,6), 0 when missing."""
    return F.coalesce(get(v, "$.metadata.billing.total_charge", "decimal(18,6)"), F.lit(0).cast("decimal(18,6)"))


def remaining_balance(v) -> Column:
    """``metadata.billing.remaining_balance`` as DECIMAL(18,6), null when missing."""
    return get(v, "$.metadata.billing.remaining_balance", "decimal(18,6)")


def reply_records(v) -> Column:
    """``array<variant>`` of the records of a reply: ``data`` when it is a list, else
    ``data.data`` when ``data`` is an object holding a list; empty otherwise."""
    return F.coalesce(
        get(v, "$.data", "array<variant>"),
        get(v, "$.data.data", "array<variant>"),
        F.array().cast("array<variant>"),
    )


def record_count(v) -> Column:
    """Number of records of a reply."""
    return F.size(reply_records(v))


def lookup_record_fields(rec) -> list[Column]:
    """The five lookup fields of a record variant; the accession also when written as a
    dashed or digit string; missing fields are null."""
    r = _col(rec)
    return [
        accession_to_int(get(r, "$.accessionNumber", "string")).alias("accessionNumber"),
        get(r, "$.cik", "bigint").alias("cik"),
        get(r, "$.submissionType", "string").alias("submissionType"),
        F.try_to_date(get(r, "$.filingDate", "string"), "yyyy-MM-dd").alias("filingDate"),
        get(r, "$.containsXBRL", "int").alias("containsXBRL"),
    ]
