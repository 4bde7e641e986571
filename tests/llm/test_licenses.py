"""License matches against patterns over the words of a text."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from filinglake.llm import queries
from filinglake.llm.licenses import NOTICES, PHRASES, Template, find_licenses, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").encode().lower().decode())


def matches(text: str, piece: int = 1 << 20) -> list[tuple]:
    return [(start, end, t.label, t.phrase) for start, end, t in find_licenses(np.frombuffer(text.encode(), np.uint8), piece)[1]]


def phrase_places(text: str | None) -> list[tuple[int, str]]:
    have = words(text)
    all_ = [(label, p.split()) for label, phrases in PHRASES.items() for p in phrases]
    return sorted((i, label) for label, p in all_ for i in range(len(have)) if have[i : i + len(p)] == p)


def test_phrases_are_found_at_all_places(spark, tmp_path):
    rng = random.Random(1)
    pool = "under the mit license apache version 2 cc by nc é2 x".split()
    texts = [None, "", " \n", "CC-BY.NC", "under the MIT_license", "cc by nc", "apache license version 20"]
    texts += [rng.choice([" ", "-", ", "]).join(rng.choice(pool) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    texts += ["Under the MIT License! " * 500, "x" * 100_000 + " cc by nc"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)] + [(None, "cc by nc", "b")], "doc_id long, text string, labels string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_licenses(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts) + 1 and found[None].labels == "cc-by-nc"
    for i, text in enumerate(texts):
        places, r = phrase_places(text), found[i]
        assert (r.n_words, r.n_base) == (len(words(text)), len(places)), text
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) and bool(r.score) == bool(r.labels)
    assert scan_licenses(docs.limit(0)).count() == 0


def spelled(wording: str, rng: random.Random) -> list[tuple[str, bool]]:
    """One text that a wording allows, as words; true for those that may not be missing."""
    out = []
    for m in re.finditer(r"([\[{])([^\]}]*)[\]}]|[^\s\[\]{}]+", wording):
        if not m[1]:
            out.append((m[0], True))
        elif m[1] == "[":
            out += [(w, False) for w in rng.choice(["", *m[2].split("|")]).split()]
        elif "-" in m[2]:
            out += [(f"other{n}", False) for n in range(rng.randint(*map(int, m[2].split("-"))))]
        else:
            out.append((rng.choice(m[2].split("|")), True))
    return out


@pytest.mark.parametrize("label", NOTICES)
def test_wordings_match_only_when_nothing_mandatory_is_missing(label):
    rng = random.Random(label)
    for wording in NOTICES[label]:
        template = Template(label, wording)
        for _ in range(20):
            chosen = spelled(wording, rng)
            text = " ".join(w for w, _ in chosen)
            found = [m for m in matches(f"some text {text} some more") if m[2:] == (label, False)]
            assert any(start == 2 and end >= 2 + sum(1 for _ in chosen) - 1 for start, end, *_ in found), text
            assert matches(text, piece=7) == matches(text)
            spoilt = rng.choice([i for i, (_, needed) in enumerate(chosen) if needed])
            states = {0}
            for i, (word, _) in enumerate(chosen):
                states = template.step(states, b"spoilt" if i == spoilt else word.encode())
            assert not states & template.ends or "{" in wording


def test_a_granted_license_scores_more_than_a_mention(spark, tmp_path):
    rows = [(1, "This work is licensed under the GNU General Public License, version 3."), (2, "Unlike CC BY-NC, this"), (3, "mit license")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_licenses(spark, str(tmp_path)).orderBy("doc_id").select("labels", "n_base", "score").collect()
    assert [tuple(r) for r in found] == [("gpl-3", 0, 1.0), ("cc-by-nc", 1, 0.5), ("", 0, 0.0)]
    assert queries.document_licenses(spark, str(tmp_path)).where(F.col("score").isNull()).count() == 0
