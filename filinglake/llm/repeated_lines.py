"""Passages that repeat across documents: adjacent whole lines, and long runs of words wherever they lie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.llm.common import Words, flag_hits, hash_runs, hash_words, key_bits, saved, text_blocks
from filinglake.session import ship_package

#: Adjacent lines with fewer words together (headings, licence names, greetings) may repeat.
MIN_WORDS = 15
#: Runs of so many words are found inside lines and across them.
RUN_WORDS = 50
#: A run is looked up by the least hash of its parts of so many words, which neighbouring runs share.
PART_WORDS = 15
_PARTS = RUN_WORDS - PART_WORDS + 1

_KEY = ["doc_id", "text_key"]
_FOUND = "doc_id long, text_key long, start long, end long, high long, low long"


def _line_spans(data: np.ndarray, offsets: np.ndarray, words: Words, min_words: int) -> tuple[np.ndarray, ...]:
    """Least runs of adjacent lines with ``min_words`` words together, from each line down and up.

    They cover every longer run. Returned are the first word, the word after the last, the first
    byte and the byte after the last of each; lines without words are passed over.
    """
    breaks = np.flatnonzero(data == 10)
    heads, tails = np.unique(np.concatenate([offsets[:-1], breaks + 1])), np.unique(np.concatenate([offsets[1:], breaks]))
    line = np.searchsorted(heads, words.starts, "right")
    first = np.flatnonzero(np.diff(line, prepend=-1))
    stop = np.append(first[1:], len(line))
    start, end = heads[line[first] - 1], tails[np.searchsorted(tails, words.starts[first], "right")]
    lines = np.arange(len(first))
    down = np.searchsorted(stop, first + min_words)
    up = np.searchsorted(first, stop - min_words, "right") - 1
    tops, ends = np.concatenate([lines, up]), np.concatenate([down, lines])
    tops, ends = np.unique(np.stack([tops, ends])[:, (tops >= 0) & (ends < len(lines))], axis=1)
    text = np.searchsorted(words.bounds, first, "right")
    within = text[tops] == text[ends]
    tops, ends = tops[within], ends[within]
    return first[tops], stop[ends], start[tops], end[ends]


def _least_parts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The runs within one text, by their first words, and the least hash among the parts of each."""
    n = len(words.hashes)
    if n < RUN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, width = np.arange(n - PART_WORDS + 1), 1
    least = hash_runs(words.hashes, at, at + PART_WORDS)
    while 2 * width <= _PARTS:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: n - RUN_WORDS + 1], least[_PARTS - width :])
    runs = np.arange(len(least))
    runs = runs[runs + RUN_WORDS <= np.repeat(words.bounds[1:], np.diff(words.bounds))[runs]]
    return runs, least[runs]


def _rows(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, words: Words, first, stop, start, end) -> pa.RecordBatch:
    """The places and 128-bit digests of runs of words; places are code points of their text."""
    text = np.searchsorted(words.bounds, first, "right") - 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    base = chars[offsets[text]]
    digests = [hash_runs(words.hashes, first, stop, salt).view(np.int64) for salt in (1, 2)]
    return pa.RecordBatch.from_arrays(
        [*(rows.column(c).take(pa.array(text)) for c in _KEY), *map(pa.array, (chars[start] - base, chars[end] - base, *digests))],
        [*_KEY, "start", "end", "high", "low"],
    )


def _stretches(words: Words) -> tuple[np.ndarray, ...]:
    """Neighbouring runs with the same least part as one: first word, word after the last, and that part."""
    runs, least = _least_parts(words)
    if not len(runs):
        return runs, runs, least
    text = np.searchsorted(words.bounds, runs, "right")
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(least, prepend=np.uint64(0)) != 0))
    # A part is in at most _PARTS runs: where more have it in a row, it comes again.
    since = np.arange(len(runs)) - np.repeat(new, np.diff(np.append(new, len(runs))))
    at = np.flatnonzero(since % _PARTS == 0)
    return runs[at], runs[np.append(at[1:], len(runs)) - 1] + RUN_WORDS, least[at]


def _lines_and_stretches(min_words: int):
    """All runs of lines, and all stretches with their ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            words = hash_words(data, offsets)
            if not len(words.hashes):
                continue
            lines = _rows(rows, data, offsets, words, *_line_spans(data, offsets, words, min_words))
            yield lines.append_column("part", pa.nulls(lines.num_rows, pa.int64()))
            first, stop, part = _stretches(words)
            if len(first):
                yield _rows(rows, data, offsets, words, first, stop, words.starts[first], words.ends[stop - 1]).append_column("part", pa.array(part.view(np.int64)))

    return run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs whose least part is among the ``parts`` of their row."""
    for rows, data, offsets in text_blocks(batches):
        words = hash_words(data, offsets)
        runs, least = _least_parts(words)
        edges = np.searchsorted(runs, words.bounds)
        parts = rows.column("parts")
        wanted = [np.isin(least[a:b], parts[i].values.to_numpy().view(np.uint64)) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]
        first = runs[np.concatenate(wanted)]
        yield _rows(rows, data, offsets, words, first, first + RUN_WORDS, words.starts[first], words.ends[first + RUN_WORDS - 1])


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with the key of their rows: different texts may share a ``doc_id``."""
    return docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def _judged(found: DataFrame, *others: str) -> DataFrame:
    """The places in ``found`` with the ``first`` one of equal digest, or null if none lies before them."""
    first = found.groupBy("high", "low").agg(F.min(F.struct(*_KEY, "start", "end")).alias("first"), F.count("*").alias("places")).where("places > 1")
    # Written on its own, so that a join on a very common passage can be split.
    joined = found.join(saved(first.drop("places"), "first"), ["high", "low"], "left")
    before = F.struct(*_KEY, "start") >= F.struct("first.doc_id", "first.text_key", "first.end")
    return saved(joined.select(*_KEY, "start", "end", *others, F.when(before, F.col("first")).alias("first")), "judged")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage that an earlier one repeats: ``doc_id``, ``text_key``, ``start``, ``end``, ``first_doc_id``, ``first_start``.

    Passages are adjacent lines with at least ``min_words`` words together, and all runs of
    ``RUN_WORDS`` words; they overlap where a longer passage repeats. Case of A-Z and the white space between words don't
    count; offsets are code points.

    Occurrences are ranked by ``doc_id`` and then by their place in the text; the first one stays,
    and so do those that overlap it. Null and empty texts have no passages, and rows without
    ``doc_id`` take no part, as no rank is theirs. Repeated rows have their passages at the same
    rank, so none of them is removed.
    """
    ship_package(docs.sparkSession)
    texts = _keyed(docs)
    found = _judged(saved(texts.mapInArrow(_lines_and_stretches(min_words), f"{_FOUND}, part long"), "lines"), "part")
    # Equal runs have equal least parts, and a repeated stretch needs no closer look: single runs
    # are compared only where other stretches with the same part are left.
    parts = found.where("first IS NULL AND part IS NOT NULL").select(*_KEY, "part")
    again = saved(parts.groupBy("part").count().where("count > 1").select("part"), "parts")
    parts = saved(parts.join(again, "part").groupBy(*_KEY).agg(F.collect_set("part").alias("parts")), "parts")
    keys = [F.col(c) for c in _KEY]
    texts = flag_hits(texts, key_bits(parts, *keys), *keys).where("__hit").drop("__hit")
    runs = _judged(saved(texts.join(parts, _KEY).mapInArrow(_runs, _FOUND), "runs"))
    later = found.drop("part").union(runs).where("first IS NOT NULL")
    return later.select(*_KEY, "start", "end", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with overlapping ones as one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start < found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


def _cut(text: str, removed: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without the removed spans, and the spans that stay."""
    kept, at = [], 0
    for start, end in removed:
        if start > at:
            kept.append((at, start))
        # The white space after a span goes with it, but a line that is kept in part keeps its break.
        inside = start > 0 and text[start - 1] != "\n"
        at = end if inside and text[end : end + 1] == "\n" else min(end + 1, len(text))
    if at < len(text):
        kept.append((at, len(text)))
    return "".join(text[a:b] for a, b in kept), kept


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    as_rows = lambda found: pa.array([[{"start": a, "end": b} for a, b in f] for f in found], spans)
    for batch in batches:
        ids, texts, removed = (batch.column(c).to_pylist() for c in ("doc_id", "text", "removed"))
        removed = [_joined([(s["start"], s["end"]) for s in r]) for r in removed]
        cut = [_cut(t or "", r) for t, r in zip(texts, removed)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([t for t, _ in cut], pa.string()), as_rows(k for _, k in cut), as_rows(removed), batch.column("first_doc_ids")],
            ["doc_id", "text", "kept", "removed", "first_doc_ids"],
        )


def cut_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents that lose passages, as they are without them.

    Columns: ``doc_id``, ``text``, ``kept`` and ``removed`` (spans of the original text) and
    ``first_doc_ids`` (where the removed passages occur first). All other documents stay as they
    are and are not returned. The rules are those of :func:`repeated_lines`.
    """
    removed = saved(repeated_lines(docs, min_words), "repeated_lines")
    per_document = removed.groupBy(*_KEY).agg(F.collect_set(F.struct("start", "end")).alias("removed"), F.collect_set("first_doc_id").alias("first_doc_ids"))
    keys = [F.col(c) for c in _KEY]
    hit = flag_hits(_keyed(docs), key_bits(removed, *keys), *keys).where("__hit").drop("__hit")
    schema = "doc_id long, text string, kept array<struct<start:long,end:long>>, removed array<struct<start:long,end:long>>, first_doc_ids array<long>"
    return hit.join(per_document, _KEY).mapInArrow(_cut_rows, schema)
