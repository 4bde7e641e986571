"""Shared by the corpus operators: word hashing with numpy, saved tables and bounded key filters."""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglake.session import work_dir

#: ASCII white space: the bytes that separate words.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: One pattern for the same words in SQL and in Python.
WORD = r"[^\x20\x09-\x0D]+"
#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
#: Rows go to Python workers in batches of about this many bytes.
BATCH_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@contextlib.contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What runs inside sends rows to Python workers in batches of ``BATCH_BYTES``, unless the session sets a size itself.

    Spark's own limit is 64 MB. Each task holds its batch several times: while it grows, on its way and
    in the worker. The executor keeps much of that memory for the steps that follow.
    """
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(size, None) is not None:
        yield
        return
    spark.conf.set(size, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(size)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def key_bits(wanted: DataFrame, *keys: Column, bits: int = 1 << 23) -> DataFrame:
    """A bitmap over the hashed ``keys`` of ``wanted``: at most ``bits / 64`` rows, whatever its size."""
    slot = F.pmod(F.xxhash64(*keys), F.lit(bits))
    return (
        wanted.select(F.floor(slot / 64).alias("__word"), (slot % 64).cast("int").alias("__bit"))
        .groupBy("__word")
        .agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits"))
    )


def flag_hits(df: DataFrame, wanted_bits: DataFrame, *keys: Column, bits: int = 1 << 23) -> DataFrame:
    """``df`` with ``__hit``: false only for rows whose keys are certainly not among the wanted ones.

    The bitmap is broadcast (2 MB at most), so no row of ``df`` is shuffled. A few rows are hit by
    chance; an exact join on the rows that were hit decides about them.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(bits))
    return (
        df.withColumn("__word", F.floor(slot / 64))
        .withColumn("__bit", (slot % 64).cast("int"))
        .join(F.broadcast(wanted_bits), "__word", "left")
        .withColumn("__hit", F.coalesce(F.expr("getbit(__bits, __bit)") == 1, F.lit(False)))
        .drop("__word", "__bit", "__bits")
    )


#: The type of the key that :func:`with_rows` adds.
ROW = "__row struct<file:string,at:long>"


def with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, a key that names each row: its file and its place in that file.

    Tables that aren't plain Parquet files are written once, as only then each pass sees the same rows.
    """
    row = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    if docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        try:
            return docs.withColumn("__row", row)
        except AnalysisException:  # files of another format have no row numbers
            pass
    return saved(docs, "rows").withColumn("__row", row)


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` of :func:`with_rows` without the rows in ``dropped`` and without the key; only texts in doubt are shuffled."""
    dropped, row = saved(dropped.select("__row"), "dropped"), F.col("__row")
    marked = flag_hits(docs, key_bits(dropped, row), row)
    doubtful = marked.where("__hit").join(dropped, "__row", "left_anti")
    return marked.where("NOT __hit").unionByName(doubtful).select(*(c for c in docs.columns if c != "__row"))


def row_columns(docs: DataFrame) -> list[str]:
    """The key of :func:`with_rows`, if ``docs`` has it."""
    return ["__row"] if "__row" in docs.columns else []


def text_blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of Arrow batches in blocks of about ``size`` bytes of text: the rows, their UTF-8 bytes, their offsets.

    The texts are in the column ``text``; null counts as empty. Only the block at hand is ever copied.
    """
    for batch in batches:
        text = batch.column(batch.schema.get_field_index("text"))
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(), dtype=np.int64)])
        row = 0
        while row < len(text):
            last = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
            part = pc.fill_null(text.slice(row, last - row), "").cast(pa.large_string())
            _, offsets, data = part.buffers()
            bounds = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
            data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
            yield batch.slice(row, last - row), data[bounds[0] : bounds[-1]], bounds - bounds[0]
            row = last
    free_memory()


def free_memory() -> None:
    """Give unused memory back to the system. Tasks end with this, as their Python workers live on between stages."""
    for which, powers in _powers.items():
        if len(powers) > BLOCK_BYTES + 1:
            _powers[which] = np.ones(1, np.uint64)
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError):  # other C libraries do so by themselves
        ctypes.CDLL(None).malloc_trim(0)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        base = _BASE if which == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, min(2 * len(_powers[which]), BLOCK_BYTES + 1)), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


class Words(NamedTuple):
    """Hashes of the lower-cased words of a block; ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    bounds: np.ndarray
    prefixes: tuple[np.ndarray, ...]
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # the byte after each word


def hash_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES, prefixes: tuple[int, ...] = ()) -> Words:
    """64-bit hashes of all words of a block in one pass, A-Z lower-cased.

    ``breaks`` says which bytes separate words. ``prefixes`` asks for hashes of the first so many
    bytes of each word as well (of the whole word, if it is shorter). A long text is hashed in
    pieces that end between words, so only what is returned grows with it.
    """
    if len(data) <= 2 * BLOCK_BYTES:
        return _hash_piece(data, offsets, breaks, prefixes)
    parts, at = [], 0
    while at < len(data):
        stop = after_word(data, at + BLOCK_BYTES, breaks)
        inside = offsets[(offsets >= at) & (offsets <= stop)] - at
        words = _hash_piece(data[at:stop], inside, breaks, prefixes)
        parts.append(words._replace(starts=words.starts + at, ends=words.ends + at))
        at = stop
    starts = np.concatenate([p.starts for p in parts])
    heads = tuple(np.concatenate(p) for p in zip(*(p.prefixes for p in parts)))
    return Words(np.concatenate([p.hashes for p in parts]), np.searchsorted(starts, offsets), heads, starts, np.concatenate([p.ends for p in parts]))


def after_word(data: np.ndarray, at: int, breaks: np.ndarray) -> int:
    """The first place from ``at`` on that lies in no word."""
    while at < len(data):
        found = np.flatnonzero(breaks[data[at : at + 4096]])
        if len(found):
            return at + int(found[0])
        at += 4096
    return len(data)


def _hash_piece(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray, prefixes: tuple[int, ...]) -> Words:
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), tuple(np.zeros(0, np.uint64) for _ in prefixes), none, none)
    solid = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = ~solid[:-1], ~solid[1:]
    starts = np.flatnonzero(solid & (before | edge[:-1]))
    ends = np.flatnonzero(solid & (after | edge[1:])) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * _power("up", len(data)), out=total[1:])
    shift = _power("down", len(data))[starts]
    part = lambda stop: mix((total[stop] - total[starts]) * shift + (stop - starts).astype(np.uint64))
    return Words(part(ends), np.searchsorted(starts, offsets), tuple(part(np.minimum(ends, starts + n)) for n in prefixes), starts, ends)


def hash_runs(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, salt: int = 0) -> np.ndarray:
    """64-bit hashes of the runs ``hashes[start:stop]``; each salt gives independent ones."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + np.uint64(salt)) * _power("up", len(hashes)), out=total[1:])
    return mix((total[stops] - total[starts]) * _power("down", len(hashes) + 1)[starts] + (stops - starts).astype(np.uint64))
