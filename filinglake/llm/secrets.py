"""Secrets in texts: known patterns, and values in credential contexts that are costly to guess."""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame

from filinglake.session import ship_package

#: Kinds of spans in their order at one place.
KINDS = ("assign", "access", "hex", "guess")
#: Values that take at least 10 to this power guesses are secrets.
COSTLY = 10.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Names that announce a credential, then its value: quoted, or up to the next white space.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret)[_-]?key)\b["']?\x20{0,8}(?:[:=]|is\b)\x20{0,8}"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""",
    re.IGNORECASE | re.ASCII,
)
_HINTS = ("pass", "pwd", "secret", "token", "key", "credential")

#: Common passwords and placeholders, the most common first.
COMMON = (
    "password 123456 qwerty admin letmein welcome monkey dragon master login princess sunshine shadow "
    "football baseball iloveyou trustno michael superman batman secret token changeme change default example "
    "test demo user guest root pass word none null true false your here enter value string placeholder required "
    "summer winter spring autumn hello love hunter access server system private public company office"
).split()
_RANK = {word: log10(rank + 2) for rank, word in enumerate(COMMON)}
_LONGEST = max(map(len, COMMON))
#: Rows of a keyboard, the alphabet and the digits: neighbours in them make a walk.
_WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "01234567890")
_STEPS = {pair for row in _WALKS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d(?:[-/.]?[0-3]\d)?)?|[0-3]?\d[-/.][01]?\d[-/.](?:19|20)?\d\d")
_LEET = str.maketrans("@4310$57", "aaeiosst")


def guess_cost(value: str) -> float:
    """The power of ten of guesses for ``value``, cut in the way that is cheapest for the guesser.

    Each span is a common word, a date, a repeated character, a walk over neighbouring keys or
    plain brute force, at ten guesses a character. The cheapest cut of each prefix extends that of
    a shorter one, so the time is proportional to the length.
    """
    low = value.lower()
    plain = low.translate(_LEET) if len(low) == len(value) else low
    n = len(low)
    best = [0.0] + [float("inf")] * n
    same = walk = 0
    for i in range(n):
        best[i + 1] = min(best[i + 1], best[i] + 1)
        for text in (low, plain):
            for end in range(i + 3, min(n, i + _LONGEST) + 1):
                if (rank := _RANK.get(text[i:end])) is not None:
                    best[end] = min(best[end], best[i] + rank + 0.3)
        if low[i].isdigit() and (date := _DATE.match(low, i)):
            best[date.end()] = min(best[date.end()], best[i] + 4)
        # A run is opened where it begins; later characters are reached through its start.
        if i >= same:
            same = i + 1
            while same < n and low[same] == low[i]:
                same += 1
            for end in range(i + 3, same + 1):
                best[end] = min(best[end], best[i] + 1 + log10(end - i))
        if i >= walk - 1:
            walk = i + 1
            while walk < n and (low[walk - 1], low[walk]) in _STEPS:
                walk += 1
            for end in range(i + 3, walk + 1):
                best[end] = min(best[end], best[i] + 1.5 + log10(end - i))
    return best[n]


def find_secrets(text: str, costly: float = COSTLY) -> list[tuple[int, str, int]]:
    """All spans as (start, kind, end) in order; offsets are code points.

    The kinds ``assign``, ``access`` and ``hex`` follow fixed patterns. ``guess`` adds values in a
    credential context that are costly to guess and that no ``assign`` span covers whole.
    """
    found = []
    low = text.lower()
    if any(hint in low for hint in _HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        covered = [(a, b) for a, _, b in found]
        for m in _CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            if not any(a <= start and end <= b for a, b in covered) and guess_cost(m[m.lastindex]) >= costly:
                found.append((start, 3, end))
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(a, KINDS[kind], b) for a, kind, b in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])
    for batch in batches:
        found = [[dict(zip(("start", "kind", "end"), s)) for s in find_secrets(t or "")] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, its spans in order (start, kind, end).

    Texts are scanned whole. Null and empty texts have no spans, repeated rows are scanned each,
    and a null ``doc_id`` stays null.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_scan, "doc_id long, secrets array<struct<start:long,kind:string,end:long>>")
