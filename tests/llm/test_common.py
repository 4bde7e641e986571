"""Word hashes of long texts, taken in pieces."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from filinglake.llm import common
from filinglake.llm.common import hash_words


def test_pieces_give_the_same_words(monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcDEé \n") for _ in range(rng.randint(0, 60))).encode() for _ in range(200)]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    whole = hash_words(data, offsets, prefixes=(2, 4))
    for size in (1, 7, 100):
        monkeypatch.setattr(common, "BLOCK_BYTES", size)
        pieces = hash_words(data, offsets, prefixes=(2, 4))
        for a, b in zip((*whole[:2], *whole.prefixes, *whole[3:]), (*pieces[:2], *pieces.prefixes, *pieces[3:])):
            assert np.array_equal(a, b)


def test_a_text_of_100_mb_takes_less_than_a_gigabyte():
    text = np.frombuffer(b"Words of some length " * 5_000_000, np.uint8)
    tracemalloc.start()
    words = hash_words(text, np.array([0, len(text)]))
    assert len(words.hashes) == 20_000_000 and tracemalloc.get_traced_memory()[1] < 1 << 30
    tracemalloc.stop()
    common.free_memory()
    assert max(map(len, common._powers.values())) <= common.BLOCK_BYTES + 1


def test_blocks_copy_no_whole_batch():
    texts = [None, "", "é", *["some text " * 1000] * 3000, None]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(len(texts))), "text": pa.array(texts, pa.string())}).slice(1)
    before, most, seen = pa.total_allocated_bytes(), 0, []
    for rows, data, offsets in common.text_blocks([batch], 1 << 18):
        most = max(most, pa.total_allocated_bytes() - before)
        seen += [(i, data[a:b].tobytes().decode()) for i, a, b in zip(rows.column("doc_id").to_pylist(), offsets, offsets[1:])]
    assert seen == [(i, t or "") for i, t in enumerate(texts)][1:]
    assert most < 4 << 20


def test_saved_tables_send_small_batches_to_python(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    texts = spark.range(0, 3000, 1, 1).selectExpr("id", "repeat('some text ', 1000) AS text").mapInArrow(sizes, "rows long, bytes long")
    found = common.saved(texts, "sizes").collect()
    assert sum(r["rows"] for r in found) == 3000
    assert max(r["bytes"] for r in found) < common.BATCH_BYTES + 100_000
    assert spark.conf.get(size, None) is None
    spark.conf.set(size, "1m")
    try:
        assert max(r["bytes"] for r in common.saved(texts, "sizes").collect()) < 1_200_000
        assert spark.conf.get(size) == "1m"
    finally:
        spark.conf.unset(size)
