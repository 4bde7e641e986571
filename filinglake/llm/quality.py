"""A quality classifier from noisy labellers: their agreement weighs them, and their verdicts teach a linear scorer."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.llm.common import ROW, drop_rows, hash_words, row_columns, saved, small_batches, text_blocks, with_rows
from filinglake.session import ship_package

#: Documents that the scorer is trained on, at most.
SAMPLE_ROWS = 10_000
#: Bytes of text that are judged at once. Each takes up to a hundred bytes meanwhile, in every Python worker.
BLOCK = 1 << 18
#: Hashed features, as a power of two.
FEATURE_BITS = 20
#: A feature must occur in so many sampled documents, and so many standard deviations more often in
#: rejected ones than by chance.
LEAST_DOCUMENTS, LEAST_DEVIATION = 4, 3.0
#: How strongly weights are held down, as in ridge regression.
RIDGE = 0.1
#: Beginnings of words that are features beside the whole word.
PREFIXES = (4, 5)
#: Insults that hardly occur in clean prose.
INSULTS = "idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown imbecile bastard jerk".split()
#: The share of bad documents that is assumed where nobody votes.
PRIOR = 0.1
#: The labellers of form and of tone. Reviewers saw some documents only; the others read all texts and vote when they find a fault.
FORM = ("shouting", "symbols", "repetition", "reviewed_form")
TONE = ("insults", "reviewed_tone")

#: Kinds of bytes: capitals, other letters, digits, signs and white space.
_CAPITAL, _LETTER, _DIGIT, _SIGN, _SPACE = range(5)
_KIND = np.full(256, _SIGN, np.int8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = _DIGIT, _CAPITAL, _LETTER, _LETTER
#: Here words are runs of letters.
_BREAKS = ~np.isin(_KIND, (_CAPITAL, _LETTER))
_INSULTS = hash_words(np.frombuffer("".join(INSULTS).encode(), np.uint8), np.cumsum([0, *map(len, INSULTS)])).hashes


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def shares(data: np.ndarray, offsets: np.ndarray, words) -> np.ndarray:
    """For each text: capitals among letters, signs among characters, and words equal to the one before."""
    kinds = _KIND[data]
    capitals, signs, spaces = (_sums(kinds == k, offsets) for k in (_CAPITAL, _SIGN, _SPACE))
    letters = _sums(~_BREAKS[data], offsets)
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    return np.stack(
        [capitals / np.maximum(letters, 1), signs / np.maximum(np.diff(offsets) - spaces, 1), _sums(again, words.bounds) / np.maximum(np.diff(words.bounds), 1)], axis=1
    )


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, BLOCK):
        words = hash_words(data, offsets, _BREAKS)
        votes = [*(shares(data, offsets, words) > [0.5, 0.1, 0.3]).T, _sums(np.isin(words.hashes, _INSULTS), words.bounds) > 0]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(np.where(v, 1, -1).astype(np.int32)) for v in votes)], ["doc_id", *FORM[:3], TONE[0]])


def agree(patterns: np.ndarray, counts: np.ndarray, rounds: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over combinations of votes (1 reject, 0 keep, -1 none).

    Returns the chance that each combination means "reject", and the accuracy of each labeller:
    the share of its votes that are right. Labellers that overlap judge each other; one that
    doesn't vote says nothing.
    """
    voted, signs = patterns >= 0, np.where(patterns == 1, 1, -1)
    chance = np.where((patterns == 1).any(1), 0.9, 0.1)
    accuracy = np.zeros(patterns.shape[1])
    for _ in range(rounds):
        right = np.where(patterns == 1, chance[:, None], 1 - chance[:, None]) * voted
        accuracy = np.maximum((counts @ right + 1) / (counts @ voted + 2), 0.5)  # no worse than a coin
        odds = (voted * signs) @ np.log(accuracy / (1 - accuracy))
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return np.where(voted.any(1), chance, PRIOR), accuracy


class Scorer(NamedTuple):
    """A linear scorer over hashed features; documents with a positive score are rejected."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the words and shares of each text, as pairs of text and slot."""
    words = hash_words(data, offsets, _BREAKS, PREFIXES)
    steps = np.minimum(shares(data, offsets, words) * [10, 50, 10], 15).astype(np.int64) + [0, 16, 32]
    hashed = np.stack([h + np.uint64(k) for k, h in enumerate((words.hashes, *words.prefixes))], axis=1)
    slots = (hashed & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)
    text = np.arange(len(offsets) - 1)
    return np.concatenate([np.repeat(text, np.diff(words.bounds) * slots.shape[1]), np.repeat(text, 3)]), np.concatenate([slots.ravel(), steps.ravel()])


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, BLOCK):
        text, slots = _features(data, offsets)
        found = np.unique(text << FEATURE_BITS | slots)
        parts = np.split((found & ((1 << FEATURE_BITS) - 1)).astype(np.int32), np.searchsorted(found >> FEATURE_BITS, np.arange(1, len(rows))))
        yield pa.RecordBatch.from_arrays([rows.column("chance"), pa.array(parts, pa.list_(pa.int32()))], ["chance", "slots"])


def fit(chance: np.ndarray, row: np.ndarray, slots: np.ndarray, steps: int = 300) -> Scorer:
    """Logistic regression on the features that stand out in rejected documents."""
    size, prior = 1 << FEATURE_BITS, float(np.clip(chance.mean(), 1e-3, 1 - 1e-3)) if len(chance) else 0.001
    number, rejected = np.bincount(slots, minlength=size), np.bincount(slots, chance[row], minlength=size)
    deviation = (rejected - number * prior) / np.sqrt(np.maximum(number * prior * (1 - prior), 1e-9))
    used = np.flatnonzero((deviation >= LEAST_DEVIATION) & (number >= LEAST_DOCUMENTS))
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    column = place[slots]
    row, column = row[column >= 0], column[column >= 0]
    weights, bias, squares = np.zeros(len(used)), np.log(prior / (1 - prior)), np.full(len(used), 1e-8)
    for _ in range(steps):
        score = np.bincount(row, weights[column], len(chance)) + bias
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - chance
        slope = np.bincount(column, error[row], len(used)) + RIDGE * weights
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
        bias -= 0.5 * error.mean() if len(chance) else 0
    return Scorer(used, weights, float(bias))


def train(docs: DataFrame, reviews: DataFrame | None = None, sample_rows: int = SAMPLE_ROWS) -> Scorer:
    """Weigh the labellers on all documents and train the scorer on at most ``sample_rows`` of them.

    ``reviews`` has the verdicts of people on some documents: ``doc_id``, ``quality`` (0 is bad) and
    ``toxic`` (1 is bad). The sample is taken from documents with a clear verdict: those that a
    labeller rejects and those that were reviewed; without reviews, all documents.
    """
    ship_package(docs.sparkSession)
    votes = docs.select("doc_id", "text").mapInArrow(_votes, "doc_id long, shouting int, symbols int, repetition int, insults int")
    if reviews is None:
        votes = votes.withColumns({c: F.lit(-1) for c in (FORM[-1], TONE[-1])})
    else:
        verdicts = reviews.groupBy("doc_id").agg(F.max((F.col("quality") == 0).cast("int")).alias(FORM[-1]), F.max((F.col("toxic") == 1).cast("int")).alias(TONE[-1]))
        votes = votes.join(verdicts, "doc_id", "left").fillna(-1, [FORM[-1], TONE[-1]])
    votes = saved(votes, "votes")
    clear = F.lit(reviews is None)
    rejects = F.lit(1.0)
    for labellers in (FORM, TONE):
        # At most three votes of each labeller, so the combinations are few.
        found = votes.groupBy(*labellers).count().collect()
        patterns = np.array([r[:-1] for r in found], int).reshape(-1, len(labellers))
        chance, _ = agree(patterns, np.array([r["count"] for r in found]))
        key = F.concat_ws(",", *labellers)
        table = {",".join(map(str, p)): float(c) for p, c in zip(patterns, chance)}
        rejects *= 1 - (F.create_map(*(F.lit(x) for item in table.items() for x in item))[key] if table else F.lit(0.0))
        clear = clear | F.array_max(F.array(*labellers)).eqNullSafe(1) | (F.col(labellers[-1]) >= 0)
    sample = votes.where(clear & F.col("doc_id").isNotNull()).select("doc_id", (1 - rejects).alias("chance"))
    sample = saved(sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows), "sample")
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "chance")
    with small_batches(docs.sparkSession):
        found = rows.mapInArrow(_sampled, "chance double, slots array<int>").toArrow()
    slots = found.column("slots").combine_chunks()
    return fit(found.column("chance").to_numpy(), np.repeat(np.arange(len(slots)), slots.value_lengths()), slots.flatten().to_numpy())


def _scored(scorer: Scorer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[scorer.slots] = scorer.weights
        for rows, data, offsets in text_blocks(batches, BLOCK):
            text, slots = _features(data, offsets)
            matter = weights[slots] != 0
            found = np.unique(text[matter] << FEATURE_BITS | slots[matter])
            score = np.bincount(found >> FEATURE_BITS, weights[found & ((1 << FEATURE_BITS) - 1)], len(rows)) + scorer.bias
            keys = [c for c in rows.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*map(rows.column, keys), pa.array(score), pa.array(score <= 0)], [*keys, "reject_score", "kept"])

    return run


def score_quality(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """One row per document: ``doc_id``, ``reject_score`` (log odds) and ``kept``.

    Null and empty texts show no fault and are kept; a null ``doc_id`` stays null, and repeated
    rows are scored each.
    """
    ship_package(docs.sparkSession)
    key = row_columns(docs)
    schema = ", ".join(["doc_id long", *([ROW] if key else []), "reject_score double, kept boolean"])
    return docs.select("doc_id", *key, "text").mapInArrow(_scored(scorer), schema)


def without_rejected(docs: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    docs = with_rows(docs)
    return drop_rows(docs, score_quality(docs, train(docs, reviews)).where("NOT kept"))
