"""From raw documents to packed training sequences, in stages that each write a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filinglake.llm.common import documents, saved
from filinglake.llm.exact_duplicates import without_exact_duplicates
from filinglake.llm.mixing import mixed_documents
from filinglake.llm.near_duplicates import without_near_duplicates
from filinglake.llm.packing import pack_documents
from filinglake.llm.quality import without_rejected
from filinglake.llm.queries import reviews, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return without_rejected(docs, reviews(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources at their target weights; documents of small sources may come several times."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces and their places in sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next stage reads it."""
    docs = documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
