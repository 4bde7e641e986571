"""Repairs of made-up conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from filinglake.llm.conversations import Repair, Turn, conversation_reports, repair_conversations


def flaws(rows: list[tuple[str, str]]) -> list[int]:
    """1 for blank, 2 for duplicate, 3 for truncated turns."""
    kinds = []
    for i, (role, text) in enumerate(rows):
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        kinds.append(1 if not solid else 2 if (role, text) in rows[:i] else 0 if solid[-1] in ".!?" else 3)
    return kinds


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits, found from the last turn backwards over all edits."""
    kinds = flaws(rows)
    next_ = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i: int, state: str, inserts: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(rows) and state in ("", "a") else []
        if inserts < 3:
            ways += [(2 + c, "I" + e) for r in next_[state] if r != "s" for c, e in [best(i, r, inserts + 1)]]
        if i < len(rows):
            c, e = best(i + 1, state, 0)
            ways.append((3 + c, "D" + e))
            for r in next_[state] if kinds[i] in (0, 3) else "":
                more = kinds[i] == 3
                c, e = best(i + 1, r, 0)
                if rows[i][0][:1] == r:
                    ways.append((more + c, "K" + e))
                if r != "s":
                    ways.append((more + 2 + c, "R" + e))
        return min(ways, default=(10**9, ""))

    return best(0, "", 0)


def repaired(rows: list[tuple[str, str]], edits: str) -> str:
    out, at = [], 0
    for e in edits:
        before = out[-1][0][:1] if out else ""
        role = "assistant" if before == "u" else "user"
        if e == "I":
            out.append((role, ""))
            continue
        if e != "D":
            out.append((rows[at][0] if e == "K" else role, rows[at][1]))
        at += 1
    assert at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out))
    return "\n".join(f"{r}:{t}" for r, t in out)


ROLES = ["user", "assistant", "user", "assistant", "system", " ", "Tool", ""]
TEXTS = ["Yes.", "No!", "Why?", "cut off", " \n", "", "é. ", "Well,\x0b"]


def conversation(rng: random.Random) -> list[tuple[str, str]]:
    return [(rng.choice(ROLES), rng.choice(TEXTS) + rng.choice(["", "", f" {rng.randint(0, 9)}."])) for _ in range(rng.randint(0, 9))]


def test_repairs_are_the_cheapest_and_first_of_all():
    rng = random.Random(2)
    for _ in range(4000):
        rows = conversation(rng)
        repair, edits = Repair(), []
        for i, ((role, text), flaw) in enumerate(zip(rows, flaws(rows))):
            edits += repair.add(Turn(1, i, role, text, flaw, False))
        cost, rest = repair.finish()
        assert (cost, "".join(e.kind for e in edits + rest)) == cheapest(rows), rows


def test_settled_edits_leave_memory():
    repair, open_ = Repair(), 0
    for i in range(20_000):
        repair.add(Turn(1, i, "user" if i % 2 == 0 or i % 97 == 0 else "assistant", "Yes.", 0, False))
        open_ = max(open_, *(edit.depth - repair.settled.depth for _, edit in repair.best.values()))
    assert open_ < 300


@pytest.fixture(scope="module")
def talks() -> dict[int | None, list[tuple[str, str]]]:
    rng = random.Random(4)
    found = {i: conversation(rng) for i in range(150)}
    found[150] = [("user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(12_000)]  # one long conversation
    found[None] = [("user", "Hi."), ("assistant", "Hello.")]
    return found


@pytest.fixture(scope="module")
def table(spark, talks):
    rows = [(i, 2 * n, role, None if text == "" else text, "x") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, flaw string")


def test_reports_match_a_search(table, talks):
    found = {r.conv_id: r for r in conversation_reports(table).collect()}
    assert set(found) == {i for i, talk in talks.items() if talk}
    for i, r in found.items():
        rows = [(role, text or " ") for role, text in talks[i]]
        kinds, pairs = flaws(rows), [a[:1] + b[:1] for (a, _), (b, _) in zip(rows, rows[1:])]
        assert (r.blank, r.duplicate, r.truncated) == tuple(kinds.count(k) for k in (1, 2, 3))
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs) and r.gaps == len(rows) - 1
        if len(rows) < 20:
            assert (r.cost, r.audit) == cheapest(rows)
        assert r.repaired_sha256 == hashlib.sha256(repaired(rows, r.audit).encode()).hexdigest()


def test_edits_give_the_repaired_turns(table):
    edits = repair_conversations(table)
    lines = F.transform(F.sort_array(F.collect_list(F.when(F.col("edit") != "D", F.struct("position", "role", "text")))), lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    written = edits.groupBy("conv_id").agg(F.sha2(F.array_join(lines, "\n"), 256).alias("written"), F.count("*").alias("n"))
    both = written.withColumnRenamed("conv_id", "id").join(conversation_reports(table), F.col("id").eqNullSafe(F.col("conv_id")))
    assert both.count() == written.count() == both.where("written = repaired_sha256 AND n = length(audit)").count()


def test_turns_without_number_come_first_and_copies_go(spark):
    rows = [(1, 5, "assistant", "Fine."), (1, None, "user", "How?"), (1, 7, "user", "How?"), (1, None, "user", "How?"), (1, 5, "assistant", "Fine."), (2, None, None, None)]
    found = {r.conv_id: r for r in conversation_reports(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[1].audit, found[1].duplicate, found[1].gaps, found[1].cost) == ("KDKDD", 3, 1, 9)
    assert (found[2].audit, found[2].blank, found[2].gaps, found[2].repaired_sha256) == ("D", 1, 0, hashlib.sha256(b"").hexdigest())
    assert conversation_reports(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
