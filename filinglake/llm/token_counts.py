"""Token counts of every prefix of a text, by dynamic programming over its characters."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filinglake.session import ship_package

#: Words whose counts a Python worker remembers, and pairs of neighbouring tokens.
CACHE_WORDS, CACHE_PAIRS = 300_000, 500_000
#: White space as the tokenizer sees it. Tokens never reach from a word into the space after it.
_SPACE = r"\t-\r \x85\xa0  -     　"
_STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_LEADING = re.compile(f"[{_SPACE}]*")
#: Results are shared between pieces that begin with the same letters, so many at most.
SHARED_LETTERS = 24
#: The new words of about so many characters of text are counted together.
LEARNED_TEXT = 1 << 23
#: A run of these after a word is a piece of its own; an apostrophe may start a contraction.
_SIGNS = "".join(set(string.punctuation) - {"'"})
_counters: dict[str, PrefixCounter] = {}


class PrefixCounter(dict):
    """Exact token counts of prefixes for a byte-level BPE tokenizer with the usual word pattern.

    The tokens of a prefix are those of a shorter prefix and a last token. Only one token that ends
    there also stays apart from the shorter prefix's last one when pairs are merged. So one pass
    over the characters finds the last token of every prefix, and with it the count.

    As a dictionary it maps words to their number of tokens after a space.
    """

    def __init__(self, spec: str) -> None:
        import regex
        from tokenizers import pre_tokenizers

        super().__init__()
        data = json.loads(spec)
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        # Bytes are written as letters: printable ones as themselves, the rest as those from 256 on.
        plain = {ord(c) for c in alphabet if ord(c) < 256}
        rest = iter(range(256, 512))
        self.letters = {b: chr(b if b in plain else next(rest)) for b in range(256)}
        #: A token is named by the merge that makes it; single bytes have negative names.
        self.names = {letter: b - 256 for b, letter in self.letters.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for step, merge in enumerate(data["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.names[left], self.names[right]
            self.names[left + right], self.halves[step], self.merges[pair] = step, pair, step
        #: The ends of all tokens: the token's name for a whole one, else None.
        self.tails: dict[str, int | None] = {token[at:]: None for token in self.names for at in range(1, len(token))}
        self.tails |= self.names
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
        special = [re.escape(t["content"]) for t in data["added_tokens"]]
        self.special = re.compile("|".join(special) or "(?!)")
        self.apart: dict[tuple[int, int], bool] = {}
        self.begun: dict[str, tuple[list[int], list[int]]] = {"": ([0], [0])}
        #: The piece that was counted last, with the last token and the count of each of its prefixes.
        self.before, self.before_last, self.before_counts = "", [0], [0]
        self.loose = False

    @classmethod
    def of(cls, spec: str) -> PrefixCounter:
        if spec not in _counters:
            _counters[spec] = cls(spec)
        return _counters[spec]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are.

        Their touching halves are followed back in time, the last merge first. They would have
        joined if that merge came before the halves went into larger tokens.
        """
        left_until = right_until = len(self.merges)
        while True:
            step = self.merges.get((left, right))
            if step is not None and step < left_until and step <= right_until:
                return False
            if left < 0 and right < 0:
                return True
            if right >= left:
                right_until, right = right, self.halves[right][0]
            else:
                left_until, left = left, self.halves[left][1]

    def _extend(self, letters: str, last: list[int], counts: list[int]) -> None:
        """Add the last token and the count of each further prefix of ``letters``."""
        tails, apart = self.tails, self.apart
        for end in range(len(last), len(letters) + 1):
            # A single letter is always a token, and some token that ends here always fits.
            start = end - 1
            while True:
                name = tails[letters[start:end]]
                if name is not None:
                    if not start:
                        break
                    pair = last[start], name
                    fits = apart.get(pair)
                    if fits is None:
                        if len(apart) >= CACHE_PAIRS:
                            apart.clear()
                        fits = apart[pair] = self._stay_apart(*pair)
                    if fits:
                        break
                start -= 1
            last.append(name)
            counts.append(counts[start] + 1)

    def _total(self, letters: str) -> int:
        """The number of tokens of a piece. Only what differs from the beginning of the piece before it is new work."""
        before, last, counts = self.before, self.before_last, self.before_counts
        at = min(len(before), len(letters))
        while before[:at] != letters[:at]:
            at -= 1
        del last[at + 1 :], counts[at + 1 :]
        self._extend(letters, last, counts)
        self.before = letters
        return counts[-1]

    def _ends(self, letters: str) -> tuple[list[int], list[int]]:
        """The last token and the count of each prefix of a piece, from the empty one on.

        What was found for a short prefix serves all later pieces that begin with it.
        """
        known, at = self.begun, min(len(letters), SHARED_LETTERS)
        while at and letters[:at] not in known:
            at -= 1
        last, counts = known[letters[:at]]
        if at == len(letters):
            return last, counts
        last, counts = last[: at + 1], counts[: at + 1]
        self._extend(letters, last, counts)
        if len(known) >= CACHE_WORDS:
            known.clear()
            known[""] = ([0], [0])
        for end in range(at + 1, min(len(letters), SHARED_LETTERS) + 1):
            known[letters[:end]] = last, counts
        return last, counts

    def _written(self, piece: str) -> str:
        if piece.isascii() and piece.isalpha():
            return piece
        return piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)

    def _piece(self, piece: str) -> list[int]:
        """Counts after each character of a piece that the tokenizer merges by itself."""
        letters = self._written(piece)
        counts = self._ends(letters)[1]
        if len(letters) == len(piece):
            return counts[1 : len(piece) + 1]
        return [counts[end] for end in accumulate(len(c.encode("utf-8", "surrogatepass")) for c in piece)]

    def _plain(self, text: str) -> list[int]:
        """Counts after each character of a stretch without special tokens."""
        # White space is one piece as long as nothing follows; then its last character stands alone
        # or, if it is a space, belongs to the next piece.
        space = _LEADING.match(text).end()
        counts, before, at = self._piece(text[:space]), 0, 0
        if space == len(text):
            return counts
        for piece in self.words.findall(text):
            within = [1, 2, 1] if len(piece) == 3 and piece in ("'re", "'ve", "'ll") else self._piece(piece)
            counts += [before + n for n in within[max(0, space - at) :]]
            before, at = before + within[-1], at + len(piece)
        return counts

    def stretch(self, text: str) -> list[int]:
        """Counts after each character of white space and the word that follows it."""
        counts, before, at = [], 0, 0
        for found in self.special.finditer(text):
            plain = self._plain(text[at : found.end()])
            counts += [before + n for n in plain]
            length = found.start() - at
            # The text before a special token is tokenised as if it ended there.
            before = counts[-1] = before + (self._plain(text[at : found.start()])[-1] if length else 0) + 1
            at = found.end()
        return counts + [before + n for n in self._plain(text[at:])] if at < len(text) else counts

    def __missing__(self, word: str) -> int:
        if not word or word[-1].isspace():
            self.loose = True  # the next space continues this one
            return 0
        if len(self) >= CACHE_WORDS:
            self.clear()
        total = self[word] = self._after_space(word)
        return total

    def _after_space(self, word: str) -> int:
        """The number of tokens of a space and ``word``, which doesn't end in white space."""
        first, *lines = word.split("\n")
        # A word and the signs after it are one piece each, and so is a single line end between words.
        stem = first.rstrip(_SIGNS)
        if not stem.isalpha():
            return sum(self.stretch(s)[-1] for s in _STRETCH.findall(" " + word))
        total = self._total(self.letters[32] + self._written(stem))
        if len(stem) < len(first):
            total += self._ends(first[len(stem) :])[1][len(first) - len(stem)]
        for line in lines:
            stem = line.rstrip(_SIGNS)
            if not stem.isalpha():
                return sum(self.stretch(s)[-1] for s in _STRETCH.findall(" " + word))
            for letters in (self._written(stem), line[len(stem) :]):
                total += self._ends(letters)[1][len(letters)]
            total += 1
        return total

    def _learn(self, texts: list[str]) -> None:
        """Count the new words of ``texts`` in alphabetical order, so that neighbours begin alike."""
        words = set().union(*(text.split(" ") for text in texts))
        new = sorted(words - self.keys())
        if len(self) + len(new) > CACHE_WORDS:
            kept = {word: self[word] for word in words & self.keys()}
            self.clear()
            self.update(kept)
        for word in new[:CACHE_WORDS]:
            if word and not word[-1].isspace():
                self[word] = self._after_space(word)

    def count_all(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        counts, start, size = [], 0, 0
        for stop, text in enumerate(texts, 1):
            size += len(text)
            if size >= LEARNED_TEXT or stop == len(texts):
                self._learn(texts[start:stop])
                counts += map(self.count, texts[start:stop])
                start, size = stop, 0
        return counts

    def count(self, text: str) -> int:
        """The number of tokens of the whole text."""
        first, *words = text.split(" ")
        self.loose = False
        total = sum(map(self.__getitem__, words))
        if self.loose or not first or first[-1].isspace():
            first, total = text, 0
        return total + sum(self.stretch(s)[-1] for s in _STRETCH.findall(first))

    def prefixes(self, text: str) -> np.ndarray:
        """The number of tokens of each prefix, from one character to the whole text."""
        counts, before = [], 0
        for part in _STRETCH.findall(text):
            counts += [before + n for n in self.stretch(part)]
            before = counts[-1]
        return np.array(counts, np.int32)

    def fitting(self, text: str, limit: int) -> int:
        """The length of the longest prefix of at most ``limit`` tokens."""
        total = at = 0
        for part in _STRETCH.findall(text):
            counts = self.stretch(part)
            if total + counts[-1] > limit:
                return at + max((i for i, n in enumerate(counts, 1) if total + n <= limit), default=0)
            total, at = total + counts[-1], at + len(part)
        return at


def _counts(spec: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter.of(spec)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = counter.count_all(texts)
            columns = [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n > limit for n in tokens], pa.bool_())], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return run


def _read(tokenizer: str) -> str:
    with open(tokenizer, encoding="utf-8") as file:
        return file.read()


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a ``tokenizers`` file of the byte-level BPE kind. Counts are those
    of the whole text without added tokens. Null and empty texts have none; repeated rows are
    counted each, and a null ``doc_id`` stays null.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_counts(_read(tokenizer), limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def _prefixes(spec: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter.of(spec)
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                counts = counter.prefixes(text or "")
                fits = int(np.flatnonzero(np.concatenate([[0], counts]) <= limit)[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, 1), pa.array([counts], pa.list_(pa.int32())), pa.array([fits], pa.int64())], ["doc_id", "prefix_tokens", "fits"]
                )

    return run


def prefix_token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """One row per document: ``doc_id``, ``prefix_tokens`` and ``fits``.

    Element ``n`` of ``prefix_tokens`` is the exact token count of the first ``n`` characters, so
    any truncation or budget can be answered later without the tokenizer; ``fits`` is the length of
    the longest prefix of at most ``limit`` tokens. The rules are those of :func:`token_counts`.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_prefixes(_read(tokenizer), limit), "doc_id long, prefix_tokens array<int>, fits long")
