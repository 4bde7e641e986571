"""The copy ledger: one row per item and run, and the reports read from it.

Ledger rows are appended as items finish, so a retried task can write a row twice; every
report therefore counts **distinct** rows. Reports are aggregations with map-side partial
aggregation, so a run or day holding a large share of the rows is combined in every task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.urls import last_segment, url_path
from filinglake.operators import state
from filinglake.operators.windows import running_sum

#: Columns of a ledger row.
LEDGER_SCHEMA = (
    "run_id string, filingDate date, dataset string, source_url string, dest_key string, success boolean, "
    "attempts int, size_bytes bigint, content_type string, charge decimal(18,6), error string, transferred_at timestamp"
)

#: Columns of a failure report row.
FAILURE_COLUMNS = ["run_id", "filingDate", "dataset", "source_url", "dest_key", "attempts", "error", "transferred_at"]


def distinct_rows(ledger: DataFrame) -> DataFrame:
    """The ledger with exact repeat rows collapsed."""
    return ledger.distinct()


def _outcomes():
    return [
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("success")).alias("n_succeeded"),
        F.coalesce(F.sum(F.when(F.col("success"), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes_succeeded"),
    ]


def transfer_summary(ledger: DataFrame, by=("run_id", "filingDate")) -> DataFrame:
    """Per group, the items tried, succeeded and failed and the bytes of the successes."""
    agg = distinct_rows(ledger).groupBy(*by).agg(*_outcomes())
    return agg.select(
        *by, "n_items", "n_succeeded", (F.col("n_items") - F.col("n_succeeded")).alias("n_failed"), "bytes_succeeded"
    )


def failed_rows(ledger: DataFrame) -> DataFrame:
    """The distinct failed rows of the ledger, with the report columns."""
    return distinct_rows(ledger.where(~F.col("success"))).select(*FAILURE_COLUMNS)


def write_failure_report(failures: DataFrame, report_dir: str | None) -> bool:
    """Append failures as JSON records to ``report_dir``. Nothing is written when no item
    failed or no folder is given. Returns whether a report was written."""
    if not report_dir or failures.isEmpty():
        return False
    failures.write.mode("append").json(report_dir)
    return True


def failure_breakdown(ledger: DataFrame) -> DataFrame:
    """Failed items by kind (``dataset`` or ``filing``) and error text."""
    failed = distinct_rows(ledger.where(~F.col("success")))
    kind = F.when(F.col("dataset").isNotNull(), F.lit("dataset")).otherwise(F.lit("filing"))
    return failed.groupBy(kind.alias("kind"), "error").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("dest_key").alias("n_keys"), F.max("attempts").alias("max_attempts")
    )


def run_summary(ledger: DataFrame) -> DataFrame:
    """Per run: items, outcomes, bytes, time span and the number of filing days."""
    agg = distinct_rows(ledger).groupBy("run_id").agg(
        *_outcomes(),
        F.min("transferred_at").alias("first_at"),
        F.max("transferred_at").alias("last_at"),
        F.count_distinct("filingDate").alias("n_days"),
    )
    return agg.select(
        "run_id", "n_items", "n_succeeded", (F.col("n_items") - F.col("n_succeeded")).alias("n_failed"),
        "bytes_succeeded", "first_at", "last_at", "n_days",
    )


def running_bytes(ledger: DataFrame) -> DataFrame:
    """Per run and day, cumulative bytes of successful keys in key order."""
    per_key = (
        distinct_rows(ledger.where(F.col("success")))
        .groupBy("run_id", "filingDate", "dest_key")
        .agg(F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    )
    return running_sum(per_key, ["run_id", "filingDate"], ["dest_key"], "bytes", "running_bytes")


def retry_manifest(ledger: DataFrame) -> DataFrame:
    """Filing copies that failed and never succeeded in any recorded run: one row per key with
    its source, day, number of distinct failed rows and last error."""
    rows = distinct_rows(ledger.where(F.col("filingDate").isNotNull()))
    per_key = rows.groupBy("dest_key").agg(
        F.bool_or("success").alias("ever_ok"),
        F.min("source_url").alias("source_url"),
        F.min("filingDate").alias("filingDate"),
        F.count_if(~F.col("success")).alias("failures"),
        F.max_by(F.col("error"), F.when(~F.col("success"), F.struct("transferred_at", F.coalesce("error", F.lit(""))))).alias("last_error"),
    )
    return per_key.where(~F.col("ever_ok")).select("dest_key", "source_url", "filingDate", "failures", "last_error")


def source_conflicts(ledger: DataFrame) -> DataFrame:
    """Destination keys that more than one source writes in the same run."""
    rows = distinct_rows(ledger)
    agg = rows.groupBy("run_id", "dest_key").agg(
        F.count_distinct(F.struct("dataset", "source_url")).alias("n_sources"),
        F.array_sort(F.collect_set("dataset")).alias("datasets"),
    )
    return agg.where(F.col("n_sources") > 1)


# --- current state per destination key ------------------------------------------------

STATE_SCHEMA = (
    "dest_key string, success_ever boolean, last_success_at timestamp, size_bytes bigint, "
    "run_ids array<string>, last_attempt_at timestamp"
)


def _state_of(ledger: DataFrame) -> DataFrame:
    rows = distinct_rows(ledger)
    last_ok = F.max(F.when(F.col("success"), F.struct("transferred_at", "size_bytes")))
    return rows.groupBy("dest_key").agg(
        F.bool_or("success").alias("success_ever"),
        last_ok.alias("__last_ok"),
        F.array_sort(F.collect_set("run_id")).alias("run_ids"),
        F.max("transferred_at").alias("last_attempt_at"),
    ).select(
        "dest_key", "success_ever",
        F.col("__last_ok.transferred_at").alias("last_success_at"),
        F.col("__last_ok.size_bytes").alias("size_bytes"),
        "run_ids", "last_attempt_at",
    )


def combine_states(states: DataFrame) -> DataFrame:
    """Fold several state rows per key into one. The fold is associative, commutative and
    idempotent, so batches may be merged in any order, and a batch twice."""
    last_ok = F.max(F.when(F.col("last_success_at").isNotNull(), F.struct("last_success_at", "size_bytes")))
    return states.groupBy("dest_key").agg(
        F.bool_or("success_ever").alias("success_ever"),
        last_ok.alias("__last_ok"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("run_ids")))).alias("run_ids"),
        F.max("last_attempt_at").alias("last_attempt_at"),
    ).select(
        "dest_key", "success_ever",
        F.col("__last_ok.last_success_at").alias("last_success_at"),
        F.col("__last_ok.size_bytes").alias("size_bytes"),
        "run_ids", "last_attempt_at",
    )


def merge_ledger_batch(batch: DataFrame, state_path: str) -> str:
    """Merge a batch of ledger rows into the state table at ``state_path`` by ``dest_key``;
    writes the next version and returns its folder."""
    spark = batch.sparkSession
    current = state.read_latest(spark, state_path, STATE_SCHEMA)
    merged = combine_states(current.unionByName(_state_of(batch)))
    return state.write_next(merged, state_path)


def state_report(spark, state_path: str) -> DataFrame:
    """The current state table: per key, whether and when it was copied, its size, runs and
    last attempt."""
    current = state.read_latest(spark, state_path, STATE_SCHEMA)
    return current.select(
        "dest_key", "success_ever", "last_success_at", "size_bytes",
        F.size("run_ids").cast("bigint").alias("runs"), "last_attempt_at",
    )


def copied_size_problems(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Successful filing copies whose source object is missing or has another size.

    Only the object keys and body lengths of the source are read; the join is on the key."""
    rows = distinct_rows(ledger.where(F.col("success") & F.col("filingDate").isNotNull()))
    keyed = rows.withColumn("__key", last_segment(url_path("source_url")))
    sizes = objects.select(F.col("object_key").alias("__key"), F.octet_length("body").cast("bigint").alias("source_bytes"))
    joined = keyed.join(sizes, "__key", "left")
    problem = (
        F.when(F.col("source_bytes").isNull(), F.lit("missing_source"))
        .when(F.col("size_bytes").isNull() | (F.col("size_bytes") != F.col("source_bytes")), F.lit("size_mismatch"))
    )
    return joined.select("run_id", "dest_key", "transferred_at", "size_bytes", "source_bytes", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )
