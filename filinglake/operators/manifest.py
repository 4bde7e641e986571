"""Transfer manifests: a filing selection turned into the list of objects to copy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.urls import destination_key, filing_url, object_name

#: Content type stored when the source gives none.
DEFAULT_CONTENT_TYPE = "application/octet-stream"


def build_manifest(selection: DataFrame, base_url: str, prefix: str | None = None) -> DataFrame:
    """One row per distinct accession of ``selection``: ``filingDate`` (the earliest among
    its rows), ``object_key``, ``source_url`` and ``dest_key``.

    Repeated and co-registrant rows collapse in one aggregation on the accession, with partial
    aggregation before the shuffle; URLs and keys are then built from the surviving rows only.
    """
    items = selection.groupBy("accessionNumber").agg(F.min("filingDate").alias("filingDate"))
    url = filing_url("accessionNumber", base_url)
    return items.select(
        "accessionNumber",
        "filingDate",
        object_name("accessionNumber").alias("object_key"),
        url.alias("source_url"),
        destination_key(url, prefix).alias("dest_key"),
    )


def object_provenance(objects: DataFrame, base_url: str, transfer_time: dt.datetime, key_col: str = "object_key") -> DataFrame:
    """Attach the metadata stored with each object: ``source-url`` (base URL + key, with no
    query string) and ``transfer-date`` (ISO-8601 UTC), and the content type, by default
    ``application/octet-stream``. The clock is a parameter so that reruns repeat."""
    if transfer_time.tzinfo is None:
        transfer_time = transfer_time.replace(tzinfo=dt.timezone.utc)
    stamp = transfer_time.astimezone(dt.timezone.utc).isoformat()
    return objects.select(
        F.col(key_col).alias("object_key"),
        F.coalesce(F.col("content_type"), F.lit(DEFAULT_CONTENT_TYPE)).alias("content_type"),
        F.create_map(
            F.lit("source-url"),
            F.concat(F.lit(base_url), F.substring_index(F.col(key_col), "?", 1)),
            F.lit("transfer-date"),
            F.lit(stamp),
        ).alias("metadata"),
    )
