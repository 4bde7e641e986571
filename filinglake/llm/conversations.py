"""Repair of chat conversations: the cheapest edits after which user and assistant take turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.llm.common import saved
from filinglake.session import ship_package

#: Initials of the roles that may follow: nothing yet, a system turn, a user turn, an assistant turn.
NEXT = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
#: States in which a conversation may end.
DONE = ("", "a")
#: Roles that a turn can be given.
ROLES = {"u": "user", "a": "assistant"}
#: What the edits cost. A truncated turn that stays costs ``TRUNCATED`` more.
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: ``BRIDGE[x][y]``: a repair in state ``x`` can go on like any in state ``y`` for so much more at most.
BRIDGE = {
    "": {"s": 0, "u": INSERT, "a": 0},
    "s": {"": 2 * INSERT, "u": INSERT, "a": 2 * INSERT},
    "u": {"": INSERT + DELETE, "s": INSERT, "a": INSERT},
    "a": {"": DELETE, "s": 0, "u": INSERT},
}
_FLAWS = (None, "blank", "duplicate", "truncated")
_SPACES = " \t\n\x0b\x0c\r"


class Turn(NamedTuple):
    """A turn of a conversation; ``flaw`` is an index into the kinds of flaws."""

    conv_id: int | None
    turn: int | None
    role: str
    text: str
    flaw: int
    seen: bool


class Edit:
    """An edit and the one before it. ``heirs`` counts the repairs and later edits that build on it."""

    __slots__ = ("before", "kind", "turn", "role", "heirs", "depth")

    def __init__(self, before: Edit | None, kind: str, turn: Turn | None, role: str) -> None:
        self.before, self.kind, self.turn, self.role, self.heirs = before, kind, turn, role, 0
        self.depth = before.depth + 1 if before else 0

    def written(self) -> tuple[str, str]:
        """The role and the text of the turn that it leaves."""
        return self.role, self.turn.text if self.turn else ""


def _earlier(one: Edit, other: Edit) -> bool:
    """Whether the edits up to ``one`` come first in ASCII order, compared back to their common ancestor.

    Both lead to one state over the same turns at the same cost, so neither begins with the other.
    """
    a, b = [], []
    while one is not other:
        if one.depth >= other.depth:
            a.append(one.kind)
            one = one.before
        else:
            b.append(other.kind)
            other = other.before
    return a[::-1] < b[::-1]


class Repair:
    """The cheapest edits of one conversation, given out as soon as no later turn can change them.

    For each state there is one cheapest repair of the turns so far. These form a tree of edits;
    what all of them share is settled, and only the rest is kept in memory.
    """

    def __init__(self) -> None:
        self.settled = Edit(None, "", None, "")
        self.settled.heirs = 1
        self.best: dict[str, tuple[int, Edit]] = {"": (0, self.settled)}

    @staticmethod
    def _offer(best: dict, state: str, cost: int, edit: Edit) -> None:
        if state not in best or cost < best[state][0] or cost == best[state][0] and _earlier(edit, best[state][1]):
            best[state] = cost, edit

    def _with_inserts(self) -> dict[str, tuple[int, Edit]]:
        """The repairs, also with turns inserted after the last one."""
        best = dict(self.best)
        for _ in ROLES:
            for state, (cost, edit) in list(best.items()):
                for role in NEXT[state]:
                    if role in ROLES:
                        self._offer(best, role, cost + INSERT, Edit(edit, "I", None, ROLES[role]))
        return best

    def add(self, turn: Turn) -> list[Edit]:
        """The edits that are settled once this turn is known."""
        best: dict[str, tuple[int, Edit]] = {}
        for state, (cost, edit) in self._with_inserts().items():
            self._offer(best, state, cost + DELETE, Edit(edit, "D", turn, ""))
            if turn.flaw in (0, 3):
                cost += TRUNCATED if turn.flaw else 0
                for role in NEXT[state]:
                    if turn.role[:1] == role:
                        self._offer(best, role, cost, Edit(edit, "K", turn, turn.role))
                    elif role in ROLES:
                        self._offer(best, role, cost + RENAME, Edit(edit, "R", turn, ROLES[role]))
        able = {s: b for s, b in best.items() if all(b[0] <= cost + BRIDGE[other][s] for other, (cost, _) in best.items() if other != s)}
        self._replace(able)
        return self._settle()

    def finish(self) -> tuple[int, list[Edit]]:
        """The cost of the whole repair, and the edits that were still open."""
        ends = self._with_inserts()
        best: dict[str, tuple[int, Edit]] = {}
        for state in DONE:
            if state in ends:
                self._offer(best, "", *ends[state])
        self._replace(best)
        return best[""][0], self._settle()

    def _replace(self, best: dict[str, tuple[int, Edit]]) -> None:
        """Count the new repairs as heirs of their edits, and forget the old ones."""
        for change, repairs in ((1, best), (-1, self.best)):
            for _, edit in repairs.values():
                edit.heirs += change
                while edit.before and edit.heirs == (1 if change > 0 else 0):
                    edit = edit.before
                    edit.heirs += change
        self.best = best

    def _settle(self) -> list[Edit]:
        """Take the edits that all repairs share off the tree."""
        if self.settled.heirs > 1:
            return []
        _, edit = next(iter(self.best.values()))
        path = []
        while edit is not self.settled:
            path.append(edit)
            edit = edit.before
        shared = []
        while path and self.settled.heirs == 1:
            self.settled = path.pop()
            shared.append(self.settled)
        self.settled.before = None
        return shared


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[Turn]:
    """Sorted turns; one that equals the turn before it is a duplicate."""
    last = None
    for batch in batches:
        for turn in map(Turn, *(batch.column(c).to_pylist() for c in Turn._fields)):
            same = last is not None and turn[:4] == last[:4]
            last = turn
            yield turn._replace(flaw=2) if (same or turn.seen) and turn.flaw != 1 else turn


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of :func:`repair_conversations`."""

    def rows() -> Iterator[tuple]:
        for conv_id, turns in groupby(_turns(batches), lambda t: t.conv_id):
            repair = Repair()
            for turn in turns:
                yield from ((conv_id, edit) for edit in repair.add(turn))
            yield from ((conv_id, edit) for edit in repair.finish()[1])

    part = []
    for conv_id, edit in rows():
        left = (None, None) if edit.kind == "D" else edit.written()
        turn, flaw = (edit.turn.turn, _FLAWS[edit.turn.flaw]) if edit.turn else (None, None)
        part.append((conv_id, edit.depth - 1, edit.kind, turn, flaw, *left))
        if len(part) == 1000:
            yield _batch(part, _EDITS)
            part = []
    yield _batch(part, _EDITS)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of :func:`conversation_reports`."""
    part = []
    for conv_id, turns in groupby(_turns(batches), lambda t: t.conv_id):
        repair, flaws, illegal, role = Repair(), [0] * 4, 0, None
        first = last = None
        numbers = 0
        audit, digest, mark = bytearray(), hashlib.sha256(), ""

        def write(edits: list[Edit]) -> None:
            nonlocal mark
            for edit in edits:
                audit.extend(edit.kind.encode())
                if edit.kind != "D":
                    digest.update((mark + ":".join(edit.written())).encode())
                    mark = "\n"

        for turn in turns:
            flaws[turn.flaw] += 1
            illegal += role is not None and role + turn.role[:1] not in ("su", "ua", "au")
            role = turn.role[:1]
            if turn.turn is not None and turn.turn != last:
                first, last, numbers = turn.turn if first is None else first, turn.turn, numbers + 1
            write(repair.add(turn))
        cost, rest = repair.finish()
        write(rest)
        gaps = last - first + 1 - numbers if numbers else 0
        part.append((conv_id, gaps, *flaws[1:], illegal, cost, audit.decode(), digest.hexdigest()))
        if len(part) == 1000:
            yield _batch(part, _REPORTS)
            part = []
    yield _batch(part, _REPORTS)


_EDITS = "conv_id long, position long, edit string, turn long, flaw string, role string, text string"
_REPORTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if t == "long" else pa.string()) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with their flaws, those of a conversation together and in order.

    Only the first turn of each text and role is looked up from other turns, so no task holds what
    a conversation has said.
    """
    ship_package(turns.sparkSession)
    text, role = (F.coalesce(c, F.lit(" ")) for c in ("text", "role"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    said = F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role"), "role", "text")
    ending = F.rtrim("text", F.lit(_SPACES))
    flaw = F.when(ending == "", 1).when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    rows = rows.withColumns({"flaw": flaw, "said": F.unhex(F.sha2(said, 256))})
    spread = rows.groupBy("said").agg(F.min("turn").alias("first"), F.max("turn").alias("last"), F.bool_or(F.col("turn").isNull()).alias("unplaced"))
    # Written first, as Spark then knows its size and can spare the texts a shuffle.
    spread = saved(spread.where("first < last OR unplaced AND first IS NOT NULL").drop("last"), "repeated_turns")
    later = F.coalesce(F.col("turn").isNotNull() & (F.col("unplaced") | (F.col("turn") > F.col("first"))), F.lit(False))
    rows = rows.join(spread, "said", "left").select("conv_id", "turn", "role", "text", "flaw", later.alias("seen"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make each conversation alternate between user and assistant at the least cost.

    A repaired conversation is empty, or an optional system turn and then pairs of a user and an
    assistant turn. Keeping a turn is free; renaming its role costs 2, deleting it 3, inserting an
    empty turn 2. Blank turns and those that repeat an earlier role and text must go; truncated ones
    (that don't end in ``.``, ``!`` or ``?``) cost 1 if they stay. Of equally cheap repairs, the one
    whose edits (``K``, ``R``, ``D``, ``I``) come first in ASCII order is taken.

    Columns: ``conv_id``, ``position``, ``edit``, ``turn`` (null for inserted ones), ``flaw``, and
    the ``role`` and ``text`` that are left (null if deleted).

    Turns go by number, null first, then role and text. A null role or text counts as one space, a
    null ``conv_id`` is a conversation of its own. Other columns are ignored; an empty table gives an
    empty result. A conversation passes through one task as a stream: it holds only the turns whose
    edits aren't settled.
    """
    return _in_order(turns).mapInArrow(_edits, _EDITS)


def conversation_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its flaws, and what :func:`repair_conversations` does about them.

    ``gaps`` counts the missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` the turns
    whose first flaw it is; ``illegal`` the neighbours whose roles may not follow one another.
    ``cost`` and ``audit`` are those of the repair, ``repaired_sha256`` is the digest of its
    ``role:text`` lines.
    """
    return _in_order(turns).mapInArrow(_reports, _REPORTS)
