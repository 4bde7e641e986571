"""Reply pages of the lookup service: decoding, page chains and usage.

A logged query reads pages 1, 2, ... while the reply says ``hasMore``. Its **chain** is the
gap-free run of pages from 1 up to and including the first page that did not parse, did not
succeed, or does not say ``hasMore: true``. Where a page was fetched more than once, the
latest fetch counts.

Chains are found with aggregations instead of one window per query, so a query with a huge
number of pages is still spread over many tasks:

* the last gap-free page is one less than the smallest missing successor of a present page
  (an anti join on ``(query_id, page + 1)``);
* the first stopping page, and whether it succeeded, come from ``min`` / ``min_by`` per query,
  which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions import replies as R
from filinglake.operators.state import latest_large
from filinglake.operators.windows import running_sum

#: Per-page fields added by :func:`decode_page_status`.
STATUS_COLUMNS = ["ok", "has_more", "n_records", "charge", "balance", "error"]


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One row per ``(query_id, page)``: the body and time of its latest fetch, and ``fetch_count``, the
    number of distinct fetches (exact repeat rows count once). No body is sorted to find it."""
    count = F.count_distinct("fetched_at").alias("fetch_count")
    return latest_large(pages.select("query_id", "page", "fetched_at", "body"), ["query_id", "page"], ["fetched_at"], count)


def _fetch_order():
    """Which fetch of a page is the latest: the newest ``fetched_at``, ties broken by a hash
    of the body, so that :func:`latest_fetches` and :func:`latest_status` pick the same row."""
    return F.struct(F.col("fetched_at"), F.xxhash64("body"))


def _status_fields(v: str) -> list:
    ok = R.reply_ok(v)
    return [
        ok.alias("ok"),
        R.has_more(v).alias("has_more"),
        F.when(ok, R.record_count(v)).otherwise(F.lit(0)).alias("n_records"),
        F.when(ok, R.total_charge(v)).otherwise(F.lit(0).cast("decimal(18,6)")).alias("charge"),
        R.remaining_balance(v).alias("balance"),
        F.when(~ok, R.reply_error(v)).alias("error"),
    ]


def latest_status(pages: DataFrame) -> DataFrame:
    """One row per ``(query_id, page)``: ``fetched_at`` and the reply status
    (:data:`STATUS_COLUMNS`) of its latest fetch, without the body.

    Each fetch is decoded where it is read and only its few status values are shuffled, so
    jobs that need chains, usage or charges never move reply bodies across the network. If
    ``pages`` has ``fetch``, the place of each row, that of the latest fetch is kept."""
    v = "__reply"
    place = [c for c in pages.columns if c == "fetch"]
    decoded = pages.withColumn(v, R.parse_reply("body")).select(
        "query_id", "page", "fetched_at", _fetch_order().alias("__order"), F.struct(*_status_fields(v), *place).alias("__status")
    )
    latest = decoded.groupBy("query_id", "page").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by("__status", "__order").alias("__status")
    )
    return latest.select("query_id", "page", "fetched_at", *[F.col(f"__status.{c}").alias(c) for c in STATUS_COLUMNS + place])


def decode_page_status(pages: DataFrame) -> DataFrame:
    """Add the reply status of each page: ``ok`` (parsed, success true), ``has_more``,
    ``n_records``, ``charge`` (0 when missing or failed), ``balance`` and ``error``."""
    v = "__reply"
    parsed = pages.withColumn(v, R.parse_reply("body"))
    return parsed.select(*[c for c in pages.columns], *_status_fields(v), F.col(v))


def chain_summary(status: DataFrame) -> DataFrame:
    """Per query with at least one page: ``chain_end`` (last chain page, 0 when page 1 is
    missing), ``query_state`` (``complete``, ``failed`` or ``unfinished``) and
    ``stop_error`` (the error of a failed last page)."""
    present = status.select("query_id", "page").where(F.col("page") >= 1)
    successors = present.select("query_id", (F.col("page") + 1).alias("page"))
    missing = successors.join(present, ["query_id", "page"], "left_anti")
    gap_free_end = missing.groupBy("query_id").agg((F.min("page") - 1).alias("gap_free_end"))
    stop_page = F.when((F.col("page") >= 1) & ~(F.col("ok") & F.col("has_more")), F.col("page"))
    stops = status.groupBy("query_id").agg(
        F.max(F.col("page") == 1).alias("has_first"),
        F.min(stop_page).alias("first_stop"),
        F.min_by("ok", stop_page).alias("stop_ok"),
        F.min_by("error", stop_page).alias("stop_error"),
    )
    s = stops.join(gap_free_end, "query_id", "left").withColumn("has_first", F.coalesce("has_first", F.lit(False)))
    ends_on_stop = F.col("first_stop").isNotNull() & (F.col("first_stop") <= F.col("gap_free_end"))
    chain_end = F.when(~F.col("has_first"), F.lit(0)).when(ends_on_stop, F.col("first_stop")).otherwise(F.col("gap_free_end"))
    state = (
        F.when(~F.col("has_first"), F.lit("unfinished"))
        .when(ends_on_stop & F.col("stop_ok"), F.lit("complete"))
        .when(ends_on_stop, F.lit("failed"))
        .otherwise(F.lit("unfinished"))
    )
    return s.select(
        "query_id",
        chain_end.cast("bigint").alias("chain_end"),
        state.alias("query_state"),
        F.when(ends_on_stop & ~F.col("stop_ok") & F.col("has_first"), F.col("stop_error")).alias("stop_error"),
    )


def chain_pages(status: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """The pages of each query's chain, with the query's ``chain_end`` and ``query_state``.

    The join is on ``query_id``; the summary has one row per query, so Spark broadcasts it
    when its measured size allows and otherwise splits skewed queries with AQE."""
    summary = summary if summary is not None else chain_summary(status)
    return status.join(summary, "query_id").where((F.col("page") >= 1) & (F.col("page") <= F.col("chain_end")))


def query_usage(status: DataFrame) -> DataFrame:
    """Per query, chain length, records and charges of its successful chain pages, and
    the remaining balance of the last chain page (null when missing or failed)."""
    summary = chain_summary(status)
    kept = chain_pages(status, summary)
    totals = kept.groupBy("query_id").agg(
        F.sum("n_records").alias("rows"),
        F.sum("charge").alias("total_charge"),
        F.max_by(F.when(F.col("ok"), F.col("balance")), "page").alias("last_balance"),
    )
    return summary.join(totals, "query_id", "left").select(
        "query_id",
        F.col("chain_end").alias("pages"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("total_charge", F.lit(0)).cast("decimal(18,6)").alias("total_charge"),
        F.col("last_balance").cast("decimal(18,6)").alias("last_balance"),
    )


def running_charges(kept: DataFrame) -> DataFrame:
    """Cumulative charge of each query's chain, page by page."""
    return running_sum(kept.select("query_id", "page", "charge"), ["query_id"], ["page"], "charge", "running_charge")


def chain_records(kept: DataFrame, field_columns: bool = True, bodies: DataFrame | None = None) -> DataFrame:
    """The records of the successful chain pages, one row each, numbered 1, 2, ... per
    query in ``(page, position)`` order, duplicates kept.

    Page offsets are a running sum of per-page record counts, so numbering needs no sort of
    the records themselves; records are then exploded in place.

    ``kept`` either carries the parsed reply (from :func:`decode_page_status`) or only the
    status and the place ``fetch`` (from :func:`latest_status`); then the bodies are taken from
    those places of ``bodies``. Only those of chain pages go on, and none is sorted.
    """
    per_page = kept.where(F.col("ok")).select("query_id", "page", F.col("n_records").cast("bigint").alias("n_records"), *(["fetch"] if bodies is not None else []))
    offsets = running_sum(per_page, ["query_id"], ["page"], "n_records", "__upto")
    starts = offsets.withColumn("__before", F.col("__upto") - F.col("n_records")).drop("n_records", "__upto")
    if bodies is None:
        paged = kept.where(F.col("ok")).select("query_id", "page", "__reply").join(starts, ["query_id", "page"])
    else:
        paged = bodies.select("fetch", "body").join(starts.hint("shuffle_hash"), "fetch").withColumn("__reply", R.parse_reply("body"))
    exploded = paged.select("query_id", "page", "__before", F.posexplode(R.reply_records("__reply")).alias("pos", "rec"))
    out = [F.col("query_id"), (F.col("__before") + F.col("pos") + 1).alias("ordinal")]
    fields = R.lookup_record_fields("rec")
    return exploded.select(*out, *(fields if field_columns else fields[:1]))


def page_records(pages: DataFrame) -> DataFrame:
    """Every record of every parsed, successful reply row, with its 0-based position."""
    v = "__reply"
    parsed = pages.withColumn(v, R.parse_reply("body")).where(R.reply_ok(v))
    exploded = parsed.select("query_id", "page", "fetched_at", F.posexplode(R.reply_records(v)).alias("pos", "rec"))
    return exploded.select("query_id", "page", "fetched_at", F.col("pos").cast("int").alias("pos"), *R.lookup_record_fields("rec"))
