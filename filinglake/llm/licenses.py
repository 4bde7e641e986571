"""Licenses in texts: wordings with optional and replaceable regions, matched word by word."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filinglake.llm.common import BLOCK_BYTES, LOWER, after_word, text_blocks
from filinglake.session import ship_package

#: Phrases that mention a license, by label.
PHRASES = {"mit": ("under the mit license",), "apache-2": ("apache license version 2",), "cc-by-nc": ("cc by nc",)}

_GRANT = "{licensed|released|distributed|available|published} under [the terms of] [the|a]"
_GNU = _GRANT + " gnu %s general public license [as published by the free software foundation] [either] version %s"
_BSD = """redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
[1|a] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
[2|b] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the
documentation and or other materials provided with the distribution """

#: Notices and full wordings, by label. ``[x|y]`` may be left out or be one of the alternatives,
#: ``{x|y}`` must be one of them, ``{2-5}`` stands for so many words of any kind; all else is mandatory.
NOTICES = {
    "mit": (
        _GRANT + " mit license",
        """permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
        the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish
        distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to
        the following conditions the above copyright notice and this permission notice [including the next paragraph] shall be included in
        all copies or substantial portions of the software""",
    ),
    "apache-2": (_GRANT + " apache license version 2 [0]",),
    "bsd-2": (_BSD + "this software is provided by {1-20} as is",),
    "bsd-3": (
        _BSD + """[3|c] neither the name of {1-20} may be used to endorse or promote products derived from this software without specific
        prior written permission""",
    ),
    "isc": (
        """permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted provided
        that the above copyright notice and this permission notice appear in all copies""",
    ),
    "gpl-2": (_GNU % ("", "2"),),
    "gpl-3": (_GNU % ("", "3"),),
    "lgpl-2.1": (_GNU % ("lesser", "2 1"),),
    "lgpl-3": (_GNU % ("lesser", "3"),),
    "agpl-3": (_GNU % ("affero", "3"),),
    "mpl-2": ("subject to the terms of the mozilla public license {v|version} 2 [0]",),
    "cc-by": (_GRANT + " cc by {1|2|3|4}", _GRANT + " creative commons attribution {1|2|3|4}"),
    "cc-by-sa": (_GRANT + " cc by sa", _GRANT + " creative commons attribution {sharealike|share} [alike]"),
    "cc-by-nc": (_GRANT + " cc by nc", _GRANT + " creative commons attribution {noncommercial|non} [commercial]"),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
}

#: Bytes of words once A-Z are lower-cased: digits, a-z and all of other scripts.
_SOLID = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_BREAKS = ~_SOLID[LOWER]
_MARKUP = re.compile(r"([\[{])([^\]}]*)[\]}]|[^\s\[\]{}]+")


class Template:
    """A wording compiled to an automaton over words.

    Each state but the first accepts a set of words (any word, if ``None``); ``follow`` lists the
    states that may come next. ``ends`` are the states in which nothing mandatory is missing.
    """

    def __init__(self, label: str, wording: str, phrase: bool = False) -> None:
        self.label, self.phrase = label, phrase
        self.accepts: list[frozenset[bytes] | None] = [None]
        self.follow: list[list[int]] = [[]]
        self.ends = {0}
        for m in _MARKUP.finditer(wording):
            if not m[1]:
                self._add(m[0])
            elif m[1] == "[":
                before, after = self.ends, set()
                for part in m[2].split("|"):
                    self.ends = before
                    for word in part.split():
                        self._add(word)
                    after |= self.ends
                self.ends = before | after
            elif size := re.fullmatch(r"(\d+)-(\d+)", m[2]):
                for n in range(int(size[2])):
                    before = self.ends
                    self._add(None)
                    self.ends |= before if n >= int(size[1]) else set()
            else:
                self._add(m[2])

    def _add(self, words: str | None) -> None:
        """A state for one more word after all that may come last so far."""
        for state in self.ends:
            self.follow[state].append(len(self.accepts))
        self.ends = {len(self.accepts)}
        self.accepts.append(None if words is None else frozenset(words.encode().split(b"|")))
        self.follow.append([])

    def step(self, states: set[int], word: bytes) -> set[int]:
        """The states reached from ``states`` by ``word``."""
        return {t for s in states for t in self.follow[s] if self.accepts[t] is None or word in self.accepts[t]}


TEMPLATES = [Template(label, w, kind is PHRASES) for kind in (PHRASES, NOTICES) for label, wordings in kind.items() for w in wordings]
_BY_FIRST: dict[bytes, list[Template]] = {}
for _template in TEMPLATES:
    for _word in {w for t in _template.follow[0] for w in _template.accepts[t]}:
        _BY_FIRST.setdefault(_word, []).append(_template)
_FIRST = re.compile(rb"(?<![0-9a-z\x80-\xff])(?:" + b"|".join(sorted(_BY_FIRST, key=len, reverse=True)) + rb")(?![0-9a-z\x80-\xff])")


def find_licenses(text: np.ndarray, piece: int = BLOCK_BYTES) -> tuple[int, list[tuple[int, int, Template]]]:
    """The number of words of a text (its UTF-8 bytes) and each match: first word, word after it, template.

    Words are runs of digits, a-z and characters beyond ASCII, numbered from 0. Of the ends that a
    match may have, the last counts. Texts are read in pieces, and unfinished matches go on in the
    next one, so memory stays bounded.
    """
    count, at, found, open_ = 0, 0, [], []
    while at < len(text):
        stop = after_word(text, at + piece, _BREAKS)
        low = LOWER[text[at:stop]]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], _SOLID[low], [False]]).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        data = low.tobytes()
        firsts = [(int(np.searchsorted(starts, m.start())), t) for m in _FIRST.finditer(data) for t in _BY_FIRST[m[0]]]
        runs = [(0, *run) for run in open_] + [(i, count + i, 0, t, {0}) for i, t in firsts]
        open_ = []
        for i, start, end, template, states in runs:
            while i < len(starts) and (states := template.step(states, data[starts[i] : ends[i]])):
                i += 1
                if states & template.ends:
                    end = count + i
            if states:
                open_.append((start, end, template, states))
            elif end:
                found.append((start, end, template))
        count, at = count + len(starts), stop
    found += [(start, end, template) for start, end, template, _ in open_ if end]
    return count, sorted(found, key=lambda m: (m[0], m[1], m[2].label))


_MATCH = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("phrase", pa.bool_())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        counts, matches = [], []
        for a, b in zip(offsets, offsets[1:]):
            count, found = find_licenses(data[a:b])
            counts.append(count)
            matches.append([{"start": s, "end": e, "label": t.label, "phrase": t.phrase} for s, e, t in found])
        columns = [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(matches, pa.list_(_MATCH))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "matches"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``matches`` in order of their place.

    A match has the places of its words (``start``, ``end``), the ``label`` of the license and
    ``phrase``: true for a mere mention, false for a notice or a full wording. Texts are read
    whole; null counts as empty. Repeated rows are read each, a null ``doc_id`` stays null, and
    other columns are ignored.
    """
    ship_package(docs.sparkSession)
    schema = "doc_id long, n_words long, matches array<struct<start:long,end:long,label:string,phrase:boolean>>"
    return docs.select("doc_id", "text").mapInArrow(_scan, schema)
