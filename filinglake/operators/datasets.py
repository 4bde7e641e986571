"""Bulk datasets: catalog resolution, link replies, file names, size classes and large copies.

A dataset is one opaque file reached through a signed link with an advertised size. Link
replies are decoded with built-in expressions; only the copy itself runs Python, one file
per task, streamed in fixed-size chunks so memory stays bounded whatever the file size.
"""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions import replies as R
from filinglake.functions.urls import dataset_file_name, join_prefix, leaves_folder
from filinglake.sources.objects import ObjectWriter, UnsafeKey, check_key, open_store
from filinglake.sources.web import open_address

#: Threshold above which a file is copied in chunks (in MiB), and the chunk size.
CHUNKED_THRESHOLD_MIB = 100
CHUNK_BYTES = 8 * 1024 * 1024

#: Columns of a dataset ledger row: the copy ledger plus the request it answers.
DATASET_LEDGER_SCHEMA = (
    "run_id string, filingDate date, dataset string, source_url string, dest_key string, success boolean, "
    "attempts int, size_bytes bigint, content_type string, charge decimal(18,6), error string, "
    "transferred_at timestamp, request_id bigint"
)

#: Most rows a side may have to be broadcast by :func:`broadcast_if_small`.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows (counted first);
    otherwise unchanged, so the join shuffles instead."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def resolve_catalog(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each request's catalog title (exact name match), ``known``, and for unknown names
    (null included) the error ``Unknown dataset: <name>``."""
    cat = broadcast_if_small(catalog.select(F.col("dataset").alias("__cat_name"), "title"))
    joined = requests.join(cat, requests["dataset"] == cat["__cat_name"], "left")
    known = F.col("__cat_name").isNotNull()
    return joined.select(
        *[requests[c] for c in requests.columns],
        known.alias("known"),
        F.col("title"),
        F.when(~known, F.concat(F.lit("Unknown dataset: "), F.coalesce(requests["dataset"], F.lit("None")))).alias("error"),
    )


def decode_links(links: DataFrame) -> DataFrame:
    """Recorded link replies decoded: per link row, success, download URL, advertised size,
    charge (0 when missing or failed), remaining balance and error."""
    v = "__reply"
    parsed = links.withColumn(v, R.parse_reply("body"))
    ok = R.reply_ok(v)
    size = R.get(v, "$.data.size_gb", "variant")
    numeric = F.coalesce(F.schema_of_variant(size).rlike("^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"), F.lit(False))
    return parsed.select(
        *links.columns,
        ok.alias("success"),
        F.when(ok, R.get(v, "$.data.download_url", "string")).alias("download_url"),
        F.when(ok, R.get(v, "$.data.size_gb", "double")).alias("size_gb"),
        (ok & numeric).alias("numeric_size"),
        F.when(ok, R.total_charge(v)).otherwise(F.lit(0).cast("decimal(18,6)")).alias("total_charge"),
        F.when(ok, R.remaining_balance(v)).alias("remaining_balance"),
        F.when(~ok, R.reply_error(v)).alias("error"),
    )


def current_links(decoded: DataFrame) -> DataFrame:
    """Per request, the freshest successful reply: highest attempt, then latest fetch, then
    highest link id."""
    ok = decoded.where(F.col("success"))
    best = F.max_by(F.struct("link_id", "attempt", "download_url", "size_gb"), F.struct("attempt", "fetched_at", "link_id"))
    return ok.groupBy("request_id").agg(best.alias("b")).select("request_id", "b.link_id", "b.attempt", "b.download_url", "b.size_gb")


def size_class(size_gb) -> tuple:
    """``(chunked, advertised_bytes)``: chunked strictly above 100 MiB; bytes are
    ``size_gb * 2**30`` truncated toward zero."""
    s = F.col(size_gb) if isinstance(size_gb, str) else size_gb
    return (s * 1024 > CHUNKED_THRESHOLD_MIB), (s * (1 << 30)).cast("bigint")


def link_keys(decoded: DataFrame, requests: DataFrame) -> DataFrame:
    """For successful replies with a URL: the file name and the destination key under the
    request's prefix, and whether that key would leave the destination."""
    ok = decoded.where(F.col("success") & F.col("download_url").isNotNull())
    req = requests.select("request_id", "dataset", "prefix")
    joined = ok.join(req, "request_id", "left")
    name = dataset_file_name("download_url", "dataset")
    return joined.withColumn("file_name", name).withColumn("dest_key", join_prefix(F.col("prefix"), F.col("file_name"))).withColumn(
        "unsafe", leaves_folder("dest_key")
    )


class DatasetCopier:
    """Copies one dataset file per row, streaming fixed-size chunks from its link to the
    destination. ``open_link`` opens a readable stream for a URL (over the web by default);
    ``refresh`` gives a fresh :class:`~filinglake.sources.web.Link` before a retry (the same link when
    None), and its charge is added to the row's."""

    def __init__(self, dest_uri: str, run_id: str, retries: int = 3, sleep=time.sleep, open_link=None, refresh=None, chunk_bytes: int = CHUNK_BYTES):
        self.dest_uri, self.run_id, self.retries, self.sleep = dest_uri, run_id, retries, sleep
        self.open_link, self.refresh, self.chunk_bytes = open_link or open_address, refresh, chunk_bytes

    def copy_one(self, fs, base: str, row: dict) -> dict:
        url, key, charge = row["download_url"], row["dest_key"], row.get("charge") or Decimal(0)
        last_error, attempt = None, 0
        for attempt in range(1, self.retries + 2):
            try:
                check_key(key)
                if attempt > 1 and self.refresh is not None:
                    url, more = self.refresh(row)
                    charge += more
                about = {"source-url": url.split("?", 1)[0], "transfer-date": dt.datetime.now(dt.timezone.utc).isoformat()}
                with self.open_link(url) as src, ObjectWriter(fs, base, key, "application/octet-stream", about) as out:
                    while chunk := src.read(self.chunk_bytes):
                        out.write(chunk)
                    promised = getattr(src, "headers", None) and src.headers.get("Content-Length")
                    if promised and int(promised) != out.size:
                        raise OSError(f"the download stopped after {out.size} of {promised} bytes")
                return dict(success=True, attempts=attempt, size_bytes=out.size, error=None, charge=charge)
            except UnsafeKey as e:
                return dict(success=False, attempts=0, size_bytes=None, error=str(e), charge=charge)
            except Exception as e:
                last_error = f"{type(e).__name__}: {e}"
                if attempt <= self.retries:
                    self.sleep(2 ** (attempt - 1))
        return dict(success=False, attempts=attempt, size_bytes=None, error=last_error, charge=charge)

    def __call__(self, batches):
        import pyarrow as pa

        from filinglake.operators.transfer import ledger_arrow_schema

        schema = ledger_arrow_schema().append(pa.field("request_id", pa.int64()))
        fs, base = open_store(self.dest_uri)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                result = self.copy_one(fs, base, row)
                out.append(dict(
                    run_id=self.run_id, filingDate=None, dataset=row["dataset"], source_url=row["download_url"].split("?", 1)[0],
                    dest_key=row["dest_key"], content_type="application/octet-stream",
                    transferred_at=dt.datetime.now(dt.timezone.utc), request_id=row["request_id"], **result,
                ))
            yield pa.RecordBatch.from_pylist(out, schema=schema)
