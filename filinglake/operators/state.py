"""Append-only tables for merges that must be repeatable.

Nothing here deletes or overwrites a file: every merge writes new folders, and readers pick
the newest complete ones. A folder counts once Spark's committer has written its
``_SUCCESS`` marker, so a failed write is never read and never has to be cleaned up by the
next run.

* **Versioned tables** (:func:`write_next`, :func:`read_latest`): each version is a whole
  table in ``v_000001``, ``v_000002``, ...; for small state tables.
* **Merge tables** (:func:`merge_latest`, :func:`read_merged`, :func:`compact`): each merge
  writes its batch as a delta, ``m_000001``, ``m_000002``, ...; readers keep the latest row of
  each key. Compaction writes the rows up to delta 7, say, as the whole table ``w_000007``.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.session import checkpoint_root

#: Columns that name the key and the order of a merge table's rows.
_KEYS, _ORDER = "__keys", "__order"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table of several part files."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def _numbered(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, str, bool]]:
    """``(number, folder, complete)`` for each ``<prefix>NNNNNN`` folder under ``path``."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = re.fullmatch(re.escape(prefix) + r"(\d+)", name)
        if st.isDirectory() and m:
            done = bool(fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
            found.append((int(m.group(1)), st.getPath().toString(), done))
    return sorted(found)


def _next_folder(spark: SparkSession, path: str, prefix: str) -> str:
    taken = _numbered(spark, path, prefix)
    return f"{path.rstrip('/')}/{prefix}{(taken[-1][0] if taken else 0) + 1:06d}"


# --- versioned tables -----------------------------------------------------------------------

def versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions of the table at ``path``, oldest first."""
    return [n for n, _, done in _numbered(spark, path, "v_") if done]


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest complete version, or None when the table has none yet (or an empty frame
    of ``schema`` when one is given)."""
    complete = [folder for _, folder, done in _numbered(spark, path, "v_") if done]
    if complete:
        return spark.read.parquet(complete[-1])
    if schema is not None:
        return spark.createDataFrame([], schema)
    return None


def write_next(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path`` (numbered above every existing
    folder, complete or not) and return its folder."""
    target = _next_folder(df.sparkSession, path, "v_")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


# --- merge tables ------------------------------------------------------------------------------

def latest_per_key(rows: DataFrame, key_cols: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (ties broken by the other
    columns, so the choice is repeatable). Partial aggregation combines rows map-side."""
    others = [c for c in rows.columns if c not in key_cols and c not in order_cols]
    best = F.max(F.struct(*[F.col(c) for c in order_cols + others])).alias("__best")
    agg = rows.groupBy(*key_cols).agg(best)
    return agg.select(*key_cols, *[F.col(f"__best.{c}").alias(c) for c in order_cols + others]).select(*rows.columns)


def placed(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with column ``name``, which tells each row apart: its file and its place in it.

    Other than Parquet tables are written once first, so that each pass sees the same places."""
    try:
        return rows.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))
    except AnalysisException:
        checkpoint_root(rows.sparkSession)
        return rows.checkpoint().withColumn(name, F.struct(F.lit("").alias("file"), F.monotonically_increasing_id().alias("row")))


def latest_large(rows: DataFrame, key_cols: list[str], order_cols: list[str], *counts) -> DataFrame:
    """Like :func:`latest_per_key`, for rows with large values: the latest are found from their keys,
    order and a hash alone, and only then taken from where they lie, so no large value is sorted.

    ``counts`` are further aggregates of each key."""
    others = [c for c in rows.columns if c not in key_cols and c not in order_cols]
    rows = placed(rows, "__place")
    narrow = rows.select(*key_cols, *order_cols, F.struct(*order_cols, F.xxhash64(*others).alias("hash"), "__place").alias("__best"))
    latest = narrow.groupBy(*key_cols).agg(F.max("__best")["__place"].alias("__place"), *counts).drop(*key_cols)
    return rows.join(latest.hint("shuffle_hash"), "__place").drop("__place")


def merge_latest(batch: DataFrame, path: str, key_cols: list[str], order_cols: list[str], large: bool = False) -> str:
    """Upsert ``batch`` into the merge table at ``path`` so that each key holds its latest row;
    returns the new folder. Only the batch itself is written, as a delta that names its keys;
    with ``large`` values it is written as it is, and readers find the latest rows."""
    target = _next_folder(batch.sparkSession, path, "m_")
    keys = F.lit(",".join(key_cols)), F.lit(",".join(order_cols))
    rows = batch if large else latest_per_key(batch, key_cols, order_cols)
    rows.withColumn(_KEYS, keys[0]).withColumn(_ORDER, keys[1]).write.parquet(target)
    return target


def read_merged(spark: SparkSession, path: str, schema=None, large: bool = False) -> DataFrame | None:
    """The latest row of each key over the newest whole table and the deltas since (None, or an
    empty frame of ``schema``, when nothing has been merged yet). Say so if rows hold ``large`` values."""
    folders = _current_folders(spark, path)
    rows = spark.read.parquet(*folders) if folders else None
    named = rows.select(_KEYS, _ORDER).first() if rows is not None else None
    if named is None:
        return rows.drop(_KEYS, _ORDER) if rows is not None else spark.createDataFrame([], schema) if schema is not None else None
    return (latest_large if large else latest_per_key)(rows.drop(_KEYS, _ORDER), named[0].split(","), named[1].split(","))


def compact(spark: SparkSession, path: str) -> str | None:
    """Write the current rows of a merge table as one whole table, so that readers open no older
    delta. Run it now and then; merges that were written meanwhile stay in force."""
    folders = _current_folders(spark, path)
    if len(folders) < 2:
        return None
    named = spark.read.parquet(*folders).select(_KEYS, _ORDER).first()
    if named is None:
        return None
    last = int(folders[-1].rsplit("_", 1)[1])
    target = f"{path.rstrip('/')}/w_{last:06d}"
    rows = spark.read.parquet(*folders).drop(_KEYS, _ORDER)
    rows = latest_per_key(rows, named[0].split(","), named[1].split(","))
    rows.withColumn(_KEYS, F.lit(named[0])).withColumn(_ORDER, F.lit(named[1])).write.parquet(target)
    return target


def _current_folders(spark: SparkSession, path: str) -> list[str]:
    """The newest complete whole table, if any, and the complete deltas after it."""
    whole = [(n, folder) for n, folder, done in _numbered(spark, path, "w_") if done][-1:]
    since = whole[0][0] if whole else 0
    return [folder for _, folder in whole] + [folder for n, folder, done in _numbered(spark, path, "m_") if done and n > since]
