"""Character classes shared by the parsers, derived from the Unicode database by rule."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every Unicode decimal digit (category Nd), and the ASCII digit of the same value.
UNICODE_DIGITS = "".join(chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Nd")
ASCII_OF_UNICODE_DIGITS = "".join(str(unicodedata.decimal(ch)) for ch in UNICODE_DIGITS)

#: White space around a value, as Java's Unicode-aware ``\s``.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """``c`` without white space (any Unicode space character) at either end."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def ascii_digits(c: Column) -> Column:
    """``c`` with every Unicode decimal digit replaced by the ASCII digit of the same value."""
    return F.translate(c, UNICODE_DIGITS, ASCII_OF_UNICODE_DIGITS)


def render_sql(template: str) -> str:
    """Fill ``{unicode_digits}`` and ``{ascii_digits}`` in a SQL template with the digit
    tables above, so SQL statements can read Unicode digits the same way."""
    return template.replace("{unicode_digits}", UNICODE_DIGITS).replace("{ascii_digits}", ASCII_OF_UNICODE_DIGITS)
