"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and pairs. The model is a folder of sorted arrays, which Python workers map into
memory, so that a worker touches only the pages that its texts need.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.llm.common import hash_words, saved, text_blocks
from filinglake.session import ship_package, work_dir
from filinglake.sources.objects import open_store, put_object

#: The hash that stands for the end of a text.
END = np.uint64(0x5851F42D4C957F2D)
#: Tokens that a task counts before it passes them on.
COUNT_TOKENS = 4_000_000
_open: dict[str, np.ndarray] = {}


class Model(NamedTuple):
    """Where the arrays are, and the few numbers that belong to all of them."""

    folder: str
    shards: int
    #: Index of the first word of each shard, and the number of distinct words at the end.
    firsts: np.ndarray
    tokens: int
    #: Discounts of pairs and of words that follow 1, 2, and 3 or more others.
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    #: Distinct pairs, and the discounted share of them that goes to all words alike.
    pairs: int
    spare: float


def _write(folder: str, name: str, values: np.ndarray) -> None:
    fs, path = open_store(folder)
    put_object(fs, path, name, values.tobytes(), "application/octet-stream", {})


def _mapped(folder: str, name: str, kind: type) -> np.ndarray:
    """An array of the model, mapped into memory; from a remote store it is copied once per worker."""
    import pyarrow.fs as pafs

    if f"{folder}/{name}" not in _open:
        fs, path = open_store(f"{folder}/{name}")
        if not isinstance(fs, pafs.LocalFileSystem):
            if "copies" not in _open:
                _open["copies"] = tempfile.mkdtemp(prefix="model-")
                atexit.register(shutil.rmtree, _open["copies"], ignore_errors=True)
            local = f"{_open['copies']}/{len(_open)}"
            pafs.copy_files(path, local, source_filesystem=fs, destination_filesystem=pafs.LocalFileSystem())
            path = local
        size = open_store(path)[0].get_file_info(path).size
        _open[f"{folder}/{name}"] = np.memmap(path, kind, "r") if size else np.zeros(0, kind)
    return _open[f"{folder}/{name}"]


def _pack(values: np.ndarray) -> bytes:
    """Sorted numbers byte by byte, all highest bytes last, as this compresses far better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block with an end after each text, and where each text begins."""
    words = hash_words(data, offsets)
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def _shard_of(values: np.ndarray, shards: int) -> np.ndarray:
    """Shards hold equal ranges of the hashes, so the shards in order are one sorted array."""
    return ((values >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _word_ids(found: np.ndarray, folder: str, shards: int, firsts: np.ndarray) -> np.ndarray:
    """The index of each word in the sorted vocabulary, or the number of words if it isn't there."""
    distinct, back = np.unique(found, return_inverse=True)
    ids = np.full(len(distinct), firsts[-1], np.int64)
    ends = np.searchsorted(_shard_of(distinct, shards), np.arange(shards + 1))
    for shard in np.flatnonzero(np.diff(ends)):
        part, words = slice(ends[shard], ends[shard + 1]), _mapped(folder, f"words-{shard}", np.uint64)
        if len(words):
            at = np.minimum(np.searchsorted(words, distinct[part]), len(words) - 1)
            ids[part] = np.where(words[at] == distinct[part], at + firsts[shard], firsts[-1])
    return ids[back]


def _pair_keys(ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Each token with the one before it; the first of a text follows the start, numbered ``size + 1``."""
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[starts[:-1]] = size + 1
    return before.astype(np.uint64) << np.uint64(32) | ids.astype(np.uint64)


def _counted(values: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
    """Counts of the distinct values, a row for each shard; ``cuts`` are the first values of shards."""
    found, counts = np.unique(values, return_counts=True)
    ends = np.append(np.searchsorted(found, cuts), len(found))
    rows = [(s, _pack(found[a:b]), _pack(counts[a:b].astype(np.uint32))) for s, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["shard", "found", "counts"])


def _count(of_block, cuts: np.ndarray):
    """Counts what ``of_block`` finds in each block of texts, many blocks at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0
        for _, data, offsets in text_blocks(batches):
            held.append(of_block(data, offsets))
            number += len(held[-1])
            if number >= COUNT_TOKENS:
                yield _counted(np.concatenate(held), cuts)
                held, number = [], 0
        if held:
            yield _counted(np.concatenate(held), cuts)

    return run


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """One shard's distinct values and their counts over all tasks."""
    values = np.concatenate([_unpack(v, np.uint64) for v in table.column("found").to_pylist()])
    counts = np.concatenate([_unpack(c, np.uint32) for c in table.column("counts").to_pylist()])
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return table.column("shard")[0].as_py(), values[first], np.add.reduceat(counts, first)


def _words(folder: str):
    def run(table: pa.Table) -> pa.Table:
        shard, values, counts = _merged(table)
        _write(folder, f"words-{shard}", values)
        _write(folder, f"counts-{shard}", counts)
        return pa.table({"shard": [shard], "size": [len(values)], "tokens": [int(counts.sum())]}, schema=pa.schema([("shard", pa.int32()), ("size", pa.int64()), ("tokens", pa.int64())]))

    return run


def _pairs(folder: str, firsts: np.ndarray):
    """Writes a shard of pairs and, for each first word, its total and the numbers of its followers.

    Passes on how many different words each second word follows, and how many pairs occur 1 to 4 times.
    """

    def run(table: pa.Table) -> pa.Table:
        shard, pairs, counts = _merged(table)
        _write(folder, f"pairs-{shard}", pairs)
        _write(folder, f"pair_counts-{shard}", counts.astype(np.uint32))
        before = (pairs >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        sums = [np.add.reduceat(x, first) for x in (counts, counts == 1, counts == 2, counts > 2)]
        _write(folder, f"contexts-{shard}", np.stack([before[first], *sums], axis=1).astype(np.int64))
        often = [int((counts == n).sum()) for n in (1, 2, 3, 4)]
        follows = _counted(pairs & np.uint64(0xFFFFFFFF), firsts[:-1].astype(np.uint64))
        often = pa.array([often if i == 0 else None for i in range(follows.num_rows)], pa.list_(pa.int64()))
        return pa.Table.from_batches([follows.append_column("often", often)])

    return run


def _follows(folder: str, firsts: np.ndarray):
    """Writes how many different words each word follows."""

    def run(table: pa.Table) -> pa.Table:
        shard, words, numbers = _merged(table)
        dense = np.zeros(firsts[shard + 1] - firsts[shard], np.int64)
        dense[words.astype(np.int64) - firsts[shard]] = numbers
        _write(folder, f"follows-{shard}", dense)
        return pa.table({"often": pa.array([[int((numbers == n).sum()) for n in (1, 2, 3, 4)] + [int((numbers > 2).sum()), int(numbers.sum())]], pa.list_(pa.int64()))})

    return run


def discounts(often: np.ndarray) -> np.ndarray:
    """The three discounts, from how many things were counted 1, 2, 3 and 4 times."""
    one, two, three, four = np.maximum(often.astype(float), 1e-9)
    share = one / (one + 2 * two)
    found = np.array([1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three])
    # Small corpora may lack some of these counts; then the usual values hold.
    return np.where((often > 0).all() & (found > 0) & (found < [1, 2, 3]), found, [0.5, 1.0, 1.5])


def train(docs: DataFrame) -> Model:
    """Count the words and pairs of all texts of ``docs`` and write the model to the shared folder."""
    spark = docs.sparkSession
    ship_package(spark)
    folder, shards = work_dir(spark, "word_pairs"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts, counted = docs.select("text"), "shard int, found binary, counts binary"
    cuts = np.array([-(-(s << 32) // shards) << 32 for s in range(shards)], np.uint64)
    words = texts.mapInArrow(_count(lambda data, offsets: _tokens(data, offsets)[0], cuts), counted)
    stats = words.groupBy("shard").applyInArrow(_words(folder), "shard int, size long, tokens long").collect()
    sizes = np.zeros(shards, np.int64)
    for row in stats:
        sizes[row["shard"]] = row["size"]
    for shard in np.flatnonzero(sizes == 0):
        for name in ("words", "counts", "follows"):
            _write(folder, f"{name}-{shard}", np.zeros(0, np.int64))
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    size = int(firsts[-1])

    def pairs_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        found, starts = _tokens(data, offsets)
        return _pair_keys(_word_ids(found, folder, shards, firsts), starts, size)

    edges = np.array([(s * (size + 2) // shards) << 32 for s in range(shards)], np.uint64)
    pairs = texts.mapInArrow(_count(pairs_of, edges), counted).groupBy("shard").applyInArrow(_pairs(folder, firsts), f"{counted}, often array<long>")
    pairs = saved(pairs, "follows")
    follows = pairs.select("shard", "found", "counts").groupBy("shard").applyInArrow(_follows(folder, firsts), "often array<long>").collect()
    total = lambda n, rows: np.sum([r["often"] for r in rows] or [[0] * n], axis=0)
    pair_often, word_often = total(4, pairs.where("often IS NOT NULL").select("often").collect()), total(6, follows)
    word_discounts = discounts(word_often[:4])
    spare = float(word_discounts @ word_often[[0, 1, 4]]) / max(1, word_often[5])
    return Model(folder, shards, firsts, sum(r["tokens"] for r in stats), discounts(pair_often), word_discounts, int(word_often[5]), spare if size else 1.0)


def _looked_up(model: Model, name: str, ids: np.ndarray) -> np.ndarray:
    """Values of a per-word array, 0 for unknown words."""
    out = np.zeros(len(ids), np.int64)
    shard = np.searchsorted(model.firsts, ids, "right") - 1
    for s in np.unique(shard[ids < model.firsts[-1]]):
        rows = np.flatnonzero((shard == s) & (ids < model.firsts[-1]))
        out[rows] = _mapped(model.folder, f"{name}-{s}", np.int64)[ids[rows] - model.firsts[s]]
    return out


def score_tokens(model: Model, found: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of a block, how often it was counted and the log10 of its probability."""
    size = int(model.firsts[-1])
    ids = _word_ids(found, model.folder, model.shards, model.firsts)
    distinct, back = np.unique(ids, return_inverse=True)
    counts, follows = (_looked_up(model, name, distinct) for name in ("counts", "follows"))
    cut = lambda n, d: np.maximum(n - np.where(n > 0, d[np.clip(n, 1, 3) - 1], 0), 0)
    # Unknown words share the spare part like any single known word.
    single = cut(follows, model.word_discounts) / max(1, model.pairs) + model.spare / (size + 1)
    keys, place = np.unique(_pair_keys(ids, starts, size), return_inverse=True)
    before = (keys >> np.uint64(32)).astype(np.int64)
    seen, total, followers = np.zeros(len(keys), np.int64), np.zeros(len(keys)), np.zeros((len(keys), 3))
    edges = [s * (size + 2) // model.shards for s in range(model.shards)] + [size + 2]
    ends = np.searchsorted(before, edges)
    for s in np.flatnonzero(np.diff(ends)):
        part = slice(ends[s], ends[s + 1])
        if not _exists(model.folder, f"pairs-{s}"):
            continue
        pairs = _mapped(model.folder, f"pairs-{s}", np.uint64)
        at = np.minimum(np.searchsorted(pairs, keys[part]), len(pairs) - 1)
        seen[part] = np.where(pairs[at] == keys[part], _mapped(model.folder, f"pair_counts-{s}", np.uint32)[at], 0)
        contexts = _mapped(model.folder, f"contexts-{s}", np.int64).reshape(-1, 5)
        at = np.minimum(np.searchsorted(contexts[:, 0], before[part]), len(contexts) - 1)
        known = contexts[at, 0] == before[part]
        total[part], followers[part] = np.where(known, contexts[at, 1], 0), np.where(known[:, None], contexts[at, 2:], 0)
    below = single[np.searchsorted(distinct, (keys & np.uint64(0xFFFFFFFF)).astype(np.int64))]
    whole = np.maximum(total, 1)
    chance = np.where(total > 0, cut(seen, model.pair_discounts) / whole + followers @ model.pair_discounts / whole * below, below)
    return counts[back], np.log10(chance)[place]


def _exists(folder: str, name: str) -> bool:
    import pyarrow.fs as pafs

    if f"{folder}/{name}" in _open:
        return True
    fs, path = open_store(f"{folder}/{name}")
    return fs.get_file_info(path).type == pafs.FileType.File


def _score(model: Model):
    size = int(model.firsts[-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            found, starts = _tokens(data, offsets)
            counts, logs = score_tokens(model, found, starts)
            base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (size + 1)))
            sums = [np.add.reduceat(x, starts[:-1]) for x in ((counts > 0).astype(np.int64), base, logs)]
            columns = [rows.column("doc_id"), rows.column("held_out"), pa.array(np.diff(starts)), pa.array(sums[0]), pa.array(np.full(len(rows), model.tokens))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums[1]), pa.array(sums[2])], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents that aren't ``held_out`` and score all of them.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequency) and ``score``
    (by this model). Words are split at ASCII white space with A-Z lower-cased; each text ends with
    one more token, so a null or empty text has one. A null ``held_out`` counts as false, a null
    ``doc_id`` stays null, and repeated rows are counted and scored each.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.mapInArrow(_score(train(rows.where("NOT held_out"))), schema)
