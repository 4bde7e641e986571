"""Packing tokenised documents into sequences: shortest-pack-first over the histogram of lengths."""

from __future__ import annotations

import string
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filinglake.llm.common import free_memory, saved
from filinglake.session import ship_package

LENGTH = 4096
END_ID = 2
#: Pieces of one length are ranked in so many parts, as one length may be that of most pieces.
SALTS = 512
#: Words whose ids a Python worker remembers.
CACHE_WORDS = 150_000

#: A run of these after a word is a token of its own; an apostrophe may start a contraction.
_SIGNS = "".join(set(string.punctuation) - {"'"})


class WordEncoder(dict):
    """Token ids of whole texts for a tokenizer that never joins text across white space.

    Ids are looked up word by word, and most words of a text were seen before. Words of plain
    Latin letters go straight to the tokenizer's model; all others take its full path. Ids are
    little-endian unsigned 32-bit numbers.
    """

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        #: How the model writes the bytes of Latin letters.
        self.letters = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(0x80, 0x250) if not chr(c).isspace()}

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_SIGNS)
        if stem.isalpha() and (stem.isascii() or max(stem) < "ɐ" and "İ" not in stem and unicodedata.is_normalized("NFC", stem)):
            letters = stem.lower()
            ids = [t.id for t in self.model.tokenize(letters if letters.isascii() else letters.translate(self.letters))]
            if len(stem) < len(word):
                ids += [t.id for t in self.model.tokenize(word[len(stem) :])]
            found = array("I", ids).tobytes()
        else:
            found = self._full(word)
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = found
        return found

    def _full(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text``."""
        # These control characters are white space for split(), but not for tokenizers.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self._full(text)
        return b"".join(map(self.__getitem__, text.split()))


def _pieces(spec: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(spec), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, names)
        del encoder
        free_memory()

    return run


def pack_lengths(histogram: dict[int, int], length: int = LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Packs and how often each is made, so that they hold every length as often as it occurs.

    Lengths are placed longest first. Each goes to the packs that it fills best, then to the
    emptiest ones that hold it, so that later and shorter pieces still fill the gaps. All packs
    alike are handled as one, so the work depends on the number of lengths and not of pieces.
    """
    open_: dict[int, Counter] = defaultdict(Counter)  # room -> packs with that room and their counts
    rooms: list[int] = []

    def put(pack: tuple[int, ...], count: int, room: int) -> None:
        if room not in open_:
            insort(rooms, room)
        open_[room][pack] += count

    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                # Nothing has room: as many copies as fit one pack start new ones.
                put((size,), left, length - size)
                if 2 * size > length:
                    break
                each = length // size
                open_[length - size][(size,)] -= left
                _tidy(open_, rooms, length - size)
                if left >= each:
                    put((size,) * each, left // each, length - each * size)
                if left % each:
                    put((size,) * (left % each), 1, length - left % each * size)
                break
            room = rooms[at] if rooms[at] == size else rooms[-1]
            pack, count = next(iter(open_[room].items()))
            used = min(left, count)
            open_[room][pack] -= used
            _tidy(open_, rooms, room)
            put((*pack, size), used, room - size)
            left -= used
    return [(pack, count) for packs in open_.values() for pack, count in packs.items() if count]


def _tidy(open_: dict[int, Counter], rooms: list[int], room: int) -> None:
    open_[room] = +open_[room]
    if not open_[room]:
        del open_[room]
        rooms.pop(bisect_left(rooms, room))


def _places(packs: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the first rank, first sequence and offset of each stretch of its pieces."""
    stretches: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    ranks: Counter = Counter()
    sequence = 0
    for pack, count in packs:
        offset = 0
        for size in pack:
            stretches[size].append((ranks[size], sequence, offset))
            ranks[size] += count
            offset += size
        sequence += count
    return {size: tuple(np.array(c, np.int64) for c in zip(*rows)) for size, rows in stretches.items()}


def _placed(places: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
            order = np.argsort(sizes, kind="stable")
            found, starts = np.unique(sizes[order], return_index=True)
            for size, rows in zip(found, np.split(order, starts[1:])):
                first, sequences, offsets = places[int(size)]
                at = np.searchsorted(first, ranks[rows], "right") - 1
                sequence[rows], offset[rows] = sequences[at] + ranks[rows] - first[at], offsets[at]
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``tokenizer`` is the path of a ``tokenizers`` file whose model never joins text across white
    space. Each document is its ids and then ``end_id``. Documents longer than ``length`` are cut
    into full sequences and a rest; the others stay whole. A null or empty text is ``end_id``
    alone, a null ``doc_id`` stays null, and repeated rows are packed as often as they occur.

    The driver holds the histogram of lengths and the packs, at most ``length`` lengths and a few
    packs for each; pieces are joined to their packs by their rank among those of the same length.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    pieces = docs.select("doc_id", "text").mapInArrow(_pieces(spec, length, end_id), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
    pieces = saved(pieces, "pieces").withColumn("salt", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(SALTS)))
    counts = saved(pieces.groupBy("length", "salt").count(), "lengths")
    histogram = {r["length"]: r["count"] for r in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    before = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = pieces.withColumn("within", within).join(counts.select("length", "salt", before.alias("before")), ["length", "salt"])
    ranked = ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("within")).alias("rank"))
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return ranked.mapInArrow(_placed(_places(pack_lengths(histogram, length))), schema)
