"""Exact duplicates by progressive refinement: text length, then a short prefix, then the full digest."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.llm.common import drop_rows, flag_hits, key_bits, row_columns, saved, with_rows
from filinglake.session import ship_package

#: Characters compared before a whole text is read.
PREFIX = 64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _sha256(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text with A-Z lower-cased, in hexadecimal; null stays null."""
    return pa.array([None if t is None else hashlib.sha256(t.encode().lower()).hexdigest() for t in texts.to_pylist()], pa.string())


def text_digest(text: Column) -> Column:
    """The digest that equal texts share."""
    return F.arrow_udf(_sha256, "string")(text)


def exact_duplicates(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of equal
    texts, the row with the largest ``doc_id`` stays. A text is read in full only if another one
    has its length and its prefix, and only such texts form groups. The digest of the others is null;
    ``digest_all`` adds it for output.

    A null ``doc_id`` stays only if its whole group has none. Rows that repeat the ``doc_id`` that
    stays are kept too. Other columns are not read; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    key = row_columns(docs)
    rows = docs.select("doc_id", *key, F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text")
    prefix = F.translate(F.substring("text", 1, PREFIX), _UPPER, _LOWER)
    same_size = _repeated(rows.select(size.alias("size")), "size")
    rows = flag_hits(rows, same_size, size).withColumnRenamed("__hit", "same_size")
    heads = rows.where("same_size").select(size.alias("size"), F.xxhash64(prefix).alias("head"))
    rows = flag_hits(rows, _repeated(heads, "size", "head"), size, F.xxhash64(prefix))
    alike = F.col("same_size") & F.col("__hit")
    digest = text_digest(F.when(alike | F.lit(digest_all), F.col("text")))
    found = rows.select("doc_id", *key, alike.alias("alike"), digest.alias("text_sha256"))
    found = saved(found, "digests")
    groups = found.where("alike").groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return found.join(groups.where("group_size > 1"), "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
        *key,
    )


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """A bitmap of the keys that more than one row has; it is kept, as each later pass reads it."""
    return saved(key_bits(rows.groupBy(*keys).count().where("count > 1"), *map(F.col, keys)), "repeated")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts: one with the largest ``doc_id``."""
    docs = with_rows(docs)
    copies = saved(exact_duplicates(docs).where("group_size > 1").select("text_sha256", "doc_id", "__row"), "copies")
    best = copies.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "__row"))["__row"].alias("__row"))
    return drop_rows(docs, copies.join(best, "__row", "left_anti"))
