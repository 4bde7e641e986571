"""Each corpus operator applied to whole tables with the settings of production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.llm import centroids, licenses, mixing, ngram_model, packing, quality, repeated_lines, secrets, token_counts
from filinglake.llm.common import documents
from filinglake.llm.exact_duplicates import exact_duplicates
from filinglake.llm.near_duplicates import near_duplicates
from filinglake.llm.neighbours import nearest_neighbours


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    """What people said about some documents: ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of each fiftieth embedding."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).select(F.col("query_id"), "rank", "vec_id", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are fit for training, by a classifier that noisy labellers teach."""
    docs = documents(spark, folder)
    return quality.score_quality(docs, quality.train(docs, reviews(spark, folder)))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(documents(spark, folder))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the digest of every text."""
    return exact_duplicates(documents(spark, folder), digest_all=True)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that lose lines because earlier documents have them, with what stays and goes."""
    return repeated_lines.cut_repeated_lines(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind and all spans."""
    found = secrets.scan_secrets(documents(spark, folder))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = written(F.filter("secrets", lambda s: s["kind"] != "guess"))
    return found.select("doc_id", *map(number, secrets.KINDS[:3]), F.sha2(base, 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"), number("guess"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model trained on four fifths of them."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    return ngram_model.score_documents(documents(spark, folder), fold == 1)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1024 tokens."""
    return token_counts.token_counts(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing.mix_sources(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "source")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings of 64 components in 16 clusters, on a grid of 1/64, with the distances within them."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").where(finite)
    return centroids.cluster(vectors.select("vec_id", F.transform(vector, lambda x: F.floor(x * 64)).alias("point")), size=64)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses in each document: where phrases mention them, and all that are mentioned or granted.

    The score is 1 for a notice or a full wording, a half for a mere mention, else 0.
    """
    found = licenses.scan_licenses(documents(spark, folder)).withColumn("mentions", F.filter("matches", lambda m: m["phrase"]))
    labels = lambda matches: F.array_join(F.sort_array(F.array_distinct(F.col(f"{matches}.label"))), ",")
    return found.select(
        "doc_id", "n_words", F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"), F.array_max("mentions.start").alias("last_word"),
        labels("mentions").alias("base_labels"), labels("matches").alias("labels"),
        F.when(F.exists("matches", lambda m: ~m["phrase"]), 1.0).when(F.size("matches") > 0, 0.5).otherwise(0.0).alias("score"),
    )
