"""Operators on texts, against brute-force versions over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from filinglake.llm import exact_duplicates, mixing, near_duplicates, ngram_model, packing, quality, repeated_lines, secrets, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, component long, size string, kept int"


def low(text: str) -> str:
    return text.encode().lower().decode()


def variants(seed: int, groups: int = 12) -> list[str | None]:
    """Texts with copies that differ in case or in a few words, and odd ones."""
    rng = random.Random(seed)
    prose = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 60)) for _ in range(n)]
    texts: list[str | None] = [None, "", " \n", "one", "One", "two words", "É é", "é É", "x " * 4000]
    for _ in range(groups):
        base = prose(rng.randint(3, 200))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = prose(1)[0]
            texts.append(rng.choice([str.upper, str])(" ".join(copy)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Rows whose other columns have the names that operators use themselves."""
    rows = [(i * 3, t, ["b", None, "a"][i % 3], i, "x", 0) for i, t in enumerate(variants(1))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark, docs):
    """The same with repeated rows, a row without id and a row of nulls."""
    return docs.union(docs.limit(12)).union(spark.createDataFrame([(None, "one", "a", 1, "", 1), (None,) * 6], SCHEMA))


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(low(text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_all_pairs(docs):
    texts = {r.doc_id: shingles(r.text) for r in docs.collect()}
    group = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if texts[a] and 100 * len(texts[a] & texts[b]) >= 75 * len(texts[a] | texts[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in texts.items()}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(group.values()))


def test_one_common_band_is_enough_in_a_large_bucket(spark):
    shared = spark.range(150).selectExpr("7L AS bucket", "id AS node", "100L AS size", "133L AS reach")
    labels = spark.createDataFrame([(1, 0), (0, 0)], "node long, component long")
    assert near_duplicates._across(shared, labels).count() == 150 * 149 // 2 - 1


def test_edited_copies_of_one_text_match_all_pairs(spark):
    """Copies around the threshold, some of which resemble the original only, or one other copy."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base)]
    for n in range(120):
        copy = list(base)
        for k in range(rng.randint(1, 7)):
            copy[rng.randrange(150)] = f"own{n}x{k}"
        texts += [" ".join(copy), " ".join(copy[:-1])] if n % 10 == 0 else [" ".join(copy)]
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    assert 20 < len(set(group)) < 120
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_far_edits_that_few_copies_share_form_few_pairs(spark, monkeypatch):
    """Copies just below the threshold share their edits with some others, but aren't compared with the whole group."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base)]
    for n in range(400):
        copy, (edits, word) = list(base), (5, "far") if n % 5 == 0 else (1, "near")
        for spot in rng.sample(range(5, 145, 5), edits):
            copy[spot] = f"{word}{rng.randrange(3)}"
        texts.append(" ".join(copy))
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    compared, link = [], near_duplicates._link
    monkeypatch.setattr(near_duplicates, "_link", lambda texts, nodes, pairs, percent: compared.append(pairs.count()) or link(texts, nodes, pairs, percent))
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))
    assert len(set(group)) > 20 and compared[-1] < 1000, (len(set(group)), compared)


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in near_duplicates.connected_components(links).collect()} == {0}


def test_exact_duplicates_match_grouping(docs):
    texts = {r.doc_id: low(r.text or "") for r in docs.collect()}
    rows = exact_duplicates.exact_duplicates(docs, digest_all=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    # Without the option, only texts that others resemble are read in full.
    for r in exact_duplicates.exact_duplicates(docs).collect():
        assert r.text_sha256 is not None or r.group_size == 1


def test_one_row_of_each_group_stays(spark, tmp_path):
    words = " ".join(f"w{i}" for i in range(40))
    rows = [(1, "same"), (1, "same"), (None, "same"), (1, "other"), (None, "lone"), (None, "Lone"), (2, words), (2, words + " end"), (None, words)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/docs")
    for table in (docs, spark.read.parquet(f"{tmp_path}/docs")):
        exact = [(r.doc_id, r.text.lower()) for r in exact_duplicates.without_exact_duplicates(table).collect()]
        assert Counter(exact) == Counter([(1, "same"), (1, "other"), (None, "lone"), (2, words), (2, words + " end")])
        near = [(r.doc_id, r.text.lower().split()[0]) for r in near_duplicates.without_near_duplicates(table).collect()]
        assert Counter(near) == Counter([(1, "same"), (1, "other"), (None, "lone"), (2, "w0")])


def test_later_lines_are_cut(spark):
    line, other = (" ".join(f"{w}{i}" for i in range(20)) for w in "ab")
    rows = [(1, f"head\n{line}\ntail"), (2, f"{line.upper()}\nown text"), (3, f"{other}\n{line}\n{line}"), (4, "clean"), (5, None), (None, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_lines.cut_repeated_lines(docs).collect()}
    assert {i: r.text for i, r in found.items()} == {2: "own text", 3: f"{other}\n"}
    originals = dict(rows)
    for i, r in found.items():
        assert "".join(originals[i][s.start : s.end] for s in r.kept) == r.text and r.first_doc_ids == [1]
        assert all(low(originals[i][s.start : s.end]) == line for s in r.removed)


def test_short_lines_are_cut_where_they_repeat_together(spark):
    a, b, c, d = "one two three four five six seven eight", "nine ten eleven twelve", "\nred green blue", "yellow pink"
    rows = [(1, "\n".join([a, b, c, d, "end"])), (2, "\n".join(["own", a, b, c, d, "mine"])), (3, "\n".join([a, b, "other", c, d]))]
    found = repeated_lines.cut_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.text, len(r.removed)) for r in found] == [(2, "own\nmine", 1)]


def test_long_runs_are_cut_inside_and_across_lines(spark):
    rng = random.Random(7)
    prose = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    run, short = prose(50), prose(49)
    wrapped = "\n".join(" ".join(run[i : i + 7]) for i in range(0, 50, 7))
    own = ["é" + " ".join(prose(n)) for n in (300, 8, 9, 30, 5, 6, 4, 3)]
    rows = [(1, f"{own[0]} {' '.join(run)} {' '.join(short)} {own[1]}"), (2, f"{own[2]} {' '.join(run).upper()} {own[3]}"), (3, f"{own[4]} {wrapped}\n{own[5]}")]
    rows += [(4, f"{own[6]} {' '.join(short)} {own[7]}"), (5, "x " * 400)]
    found = {r.doc_id: r for r in repeated_lines.cut_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.text for i, r in found.items() if i < 5} == {2: f"{own[2]} {own[3]}", 3: f"{own[4]} \n{own[5]}"}
    # Of a text that repeats itself, the first run stays whole.
    assert 50 <= len(found[5].text.split()) < 100


def test_secrets_follow_their_patterns():
    # Made-up credentials.
    text = 'é password: "abc123" token=x AKIA' + "Z9" * 8 + " " + "0a" * 12 + " pwd is Xk9#vQ2!mZ7p and secret: changeme! passphrase = 'correct horse 77 battery!'"
    found = [(kind, text[a:b]) for a, kind, b in secrets.find_secrets(text)]
    assert found == [
        ("assign", 'password: "abc123'), ("access", "AKIA" + "Z9" * 8), ("hex", "0a" * 12), ("guess", "Xk9#vQ2!mZ7p"), ("assign", "secret: changeme"), ("guess", "correct horse 77 battery!"),
    ]


def test_costly_values_are_found_beyond_their_pattern():
    # Made-up credentials.
    text = "password=Summer#9fK!x2vQ and password=Summer#1 and token=9fKx2vQ7mZpL4t"
    found = [(kind, text[a:b]) for a, kind, b in secrets.find_secrets(text)]
    assert found == [("assign", "password=Summer"), ("guess", "Summer#9fK!x2vQ"), ("assign", "password=Summer"), ("assign", "token=9fKx2vQ7mZpL4t")]


def test_a_failing_assignment_uses_up_its_text():
    assert secrets.find_secrets("secret=token:abcdefgh") == []


def test_guess_costs_rank_passwords():
    cost = secrets.guess_cost
    assert cost("password1") < cost("qwertyuiop99") < cost("Xk9#vQ2!mZ7p")
    assert cost("aaaaaaaaaaaaaaaa") < 4 and cost("2019-12-31") <= 4 and cost("") == 0


def test_token_counts_of_every_prefix_match_the_tokenizer(tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(open(path, encoding="utf-8").read())
    rng = random.Random(3)
    number = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    texts = ["".join(rng.choice("aeé .,'s\tl1_²\n<日́\x1f\x85 rv") for _ in range(rng.randint(0, 16))) for _ in range(1500)]
    texts += ["I'll we've 're", "x <|endoftext|> y<|endoftext|>", "a" * 70, "    \n\n  word", "The quick brown fox doesn't jump over 1234 dogs."]
    for text in texts:
        counts = [0, *counter.prefixes(text).tolist()]
        assert counts == [number(text[:i]) for i in range(len(text) + 1)], repr(text)
        assert counter.count(text) == counts[-1]
        assert counter.fitting(text, 3) == max(i for i, n in enumerate(counts) if n <= 3)


def test_words_that_begin_alike_are_counted_together(tokenizers_dir, monkeypatch):
    from tokenizers import Tokenizer

    class Lookups(dict):
        number = 0

        def __getitem__(self, key):
            self.number += 1
            return super().__getitem__(key)

    # A full cache must not bring back work on beginnings that many words share.
    monkeypatch.setattr(token_counts, "CACHE_WORDS", 100)
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(open(path, encoding="utf-8").read())
    rng = random.Random(8)
    join = lambda words: "".join(w + rng.choice([" ", " ", " ", ".\n", "\n", "\n\n", ", ", "\t", " \n"]) for w in words)
    words = ["international" + "".join(rng.choice("aeinrst") for _ in range(4)) for _ in range(2000)]
    texts = [" ".join(words[i : i + 100]) for i in range(0, len(words), 100)]
    counter.tails = Lookups(counter.tails)
    counter.count_all(texts)
    assert counter.tails.number < 12 * len(words)
    texts += [join(rng.choice(["Élan", "It's", "x1", "re", "'ve", "", "a<|endoftext|>b", "ab", "...", "日本", *words[:9]]) for _ in range(30)) for _ in range(300)]
    assert counter.count_all(texts) == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.count_all([]) == []


def test_pieces_hold_each_token_once(odd_docs, tokenizers_dir):
    from tokenizers import Tokenizer
    from zlib import crc32

    path, length = os.path.join(tokenizers_dir, "word_bpe_49k.json"), 64
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(odd_docs, path, length).collect()
    ids = {(r.doc_id, r.text): [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in odd_docs.collect()}
    wanted = Counter()
    for r in odd_docs.collect():
        tokens = ids[r.doc_id, r.text]
        for start in range(0, len(tokens), length):
            piece = tokens[start : start + length]
            wanted[r.doc_id, start, len(piece), crc32(np.array(piece, "<u4").tobytes()), len(tokens)] += 1
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows) == wanted
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length
    assert sum(r.length for r in rows) > 0.97 * length * (len(sequences) - 1)


def test_the_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    sizes = {None: 40, "a": 900, "b": 300, "é": 60}
    rows = [(n * 10 + k, "w " * rng.randint(0, 30), s) for k, (s, count) in enumerate(sizes.items()) for n in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    assert found and sorted(found) == sorted(mixing.mix_sources(docs).collect())
    taken, target = Counter(), {}
    for r in found:
        assert r.taken % max(r.size, 1) == 0 and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in found))
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)
    copies = Counter({r.doc_id: r.taken // r.size for r in found if r.taken})
    assert Counter(r.doc_id for r in mixing.mixed_documents(docs).collect()) == copies


def test_targets_stop_at_three_times_the_source():
    assert mixing.targets({"a": 100, "b": 10, None: 90}, (1, 2, 3)) == {"a": 42.5, "b": 30.0, None: 127.5}


def test_the_table_of_targets_needs_no_python_worker(spark):
    table = mixing.target_table(spark, {"a": 3, None: 1}, {"a": 2.5, None: 1.5})
    assert "ExistingRDD" not in table._jdf.queryExecution().toString()
    assert table.collect() == [("a", 3, 2.5), (None, 1, 1.5)]
    assert mixing.target_table(spark, {}, {}).collect() == []


def test_labellers_are_weighed_by_agreement():
    rng = np.random.default_rng(2)
    bad = rng.random(20_000) < 0.2
    votes = np.stack([np.where(rng.random(len(bad)) < right, bad, ~bad) for right in (0.95, 0.9, 0.6)], axis=1).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    _, accuracy = quality.agree(patterns, counts)
    assert np.allclose(accuracy, [0.95, 0.9, 0.6], atol=0.05)


def test_the_classifier_finds_bad_documents_that_it_never_saw(spark, sf001):
    read = lambda name: spark.read.parquet(f"{os.path.dirname(sf001)}/sf0.1/{name}.parquet")
    docs, reviews = read("documents"), read("labels")
    held_out = F.col("doc_id") % 3 == 0
    scored = quality.score_quality(docs, quality.train(docs, reviews.where(~held_out)))
    rows = scored.join(reviews.where(held_out), "doc_id").select("kept", "toxic", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("clean")).collect()
    share = lambda chosen: np.mean([r.kept for r in chosen])
    assert share([r for r in rows if r.clean]) > 0.98
    assert share([r for r in rows if r.toxic]) < 0.1 and share([r for r in rows if not r.clean]) < 0.1


def test_probabilities_sum_to_one_and_beat_word_frequency(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda: " ".join(f"{a} {a}x" for a in (rng.choice("abcdefghij") for _ in range(30)))
    rows = [(i, prose()) for i in range(60)] + [(60, None), (61, "unknown words only"), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in ngram_model.score_documents(docs, F.col("doc_id") >= 50).collect()}
    train = Counter(w for i, t in rows if i is None or i < 50 for w in [*(t or "").split(), None])
    total, kinds = sum(train.values()), len(train)
    for i, text in rows:
        words = [*(text or "").split(), None]
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in train for w in words), total)
        assert r.base_score == pytest.approx(sum(np.log10((train[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words))
    assert all(found[i].score > found[i].base_score for i in range(50, 60))
    model = ngram_model.train(docs.where("doc_id < 50"))
    words = [w for a in "abcdefghij" for w in (a, a + "x")] + ["unseen"]
    for before in ("a", "bx", "unseen"):
        data = np.frombuffer("".join(f"{before} {w}" for w in words).encode(), np.uint8)
        ends = np.cumsum([0, *(len(before) + 1 + len(w) for w in words)])
        tokens, starts = ngram_model._tokens(data, ends)
        logs = ngram_model.score_tokens(model, tokens, starts)[1]
        end = ngram_model.score_tokens(model, *ngram_model._tokens(np.frombuffer(before.encode(), np.uint8), np.array([0, len(before)])))[1][1]
        assert sum(10 ** logs[starts[:-1] + 1]) + 10**end == pytest.approx(1)


JOBS = {
    "near": near_duplicates.near_duplicates,
    "exact": exact_duplicates.exact_duplicates,
    "lines": repeated_lines.cut_repeated_lines,
    "secrets": secrets.scan_secrets,
    "model": lambda d: ngram_model.score_documents(d, F.col("doc_id") % 2 == 0),
    "packing": lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    "tokens": lambda d: token_counts.token_counts(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    "mix": mixing.mix_sources,
    "mixed": mixing.mixed_documents,
    "quality": lambda d: quality.score_quality(d, quality.train(d)),
}


@pytest.mark.parametrize("name", JOBS)
def test_odd_and_empty_tables(docs, odd_docs, name):
    rows = JOBS[name](odd_docs).count()
    if name not in ("lines", "packing", "mixed"):
        assert rows == odd_docs.count()
    assert JOBS[name](docs.limit(0)).count() == 0
