"""Accession numbers: one identifier in three spellings.

* ``int`` -- the number itself, e.g. ``32019324000123``.
* ``no-dash`` -- 18 zero-padded digits, e.g. ``000032019324000123``.
* ``dash`` -- the padded digits split 10-2-6, e.g. ``0000320193-24-000123``.

A raw spelling is read by trimming white space around it and removing every ``-``; what is left
must be one or more decimal digits (any Unicode decimal digit counts by its value) with a value
below 10^18, so that it fits a ``BIGINT`` exactly. Anything else is invalid and reads as null,
or raises in strict mode. Null stays null. All expressions are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.text import ascii_digits, strip_space

#: Format names accepted by :func:`format_accession`.
FORMATS = ("int", "no-dash", "dash")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def accession_digits(raw) -> Column:
    """The digits part of a raw spelling: trimmed, dashes removed, digits made ASCII."""
    return ascii_digits(F.replace(strip_space(_col(raw)), F.lit("-"), F.lit("")))


def accession_reason(raw) -> Column:
    """Why a raw spelling cannot be read: ``null``, ``empty``, ``not_digits``, ``too_long``,
    or null when it is valid."""
    raw = _col(raw)
    digits = accession_digits(raw)
    significant = F.regexp_replace(digits, "^0+", "")
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(digits == "", F.lit("empty"))
        .when(~digits.rlike("^[0-9]+$"), F.lit("not_digits"))
        .when(F.length(significant) > 18, F.lit("too_long"))
    )


def accession_to_int(raw, strict: bool = False) -> Column:
    """The accession as a ``BIGINT``; null for null or invalid input (or an error if strict)."""
    raw = _col(raw)
    digits = accession_digits(raw)
    significant = F.regexp_replace(digits, "^0+", "")
    valid = digits.rlike("^[0-9]+$") & (F.length(significant) <= 18)
    value = F.when(valid, F.coalesce(F.nullif(significant, F.lit("")), F.lit("0")).cast("bigint"))
    if strict:
        value = F.when(
            raw.isNotNull() & ~F.coalesce(valid, F.lit(False)),
            F.raise_error(F.concat(F.lit("invalid accession number: "), raw)),
        ).otherwise(value)
    return value


def padded_accession(value) -> Column:
    """An integer accession as 18 zero-padded ASCII digits; null stays null."""
    return F.lpad(_col(value).cast("string"), 18, "0")


def dashed_accession(value) -> Column:
    """An integer accession as padded digits split 10-2-6 with dashes; null stays null."""
    p = padded_accession(value)
    return F.concat(F.substring(p, 1, 10), F.lit("-"), F.substring(p, 11, 2), F.lit("-"), F.substring(p, 13, 6))


def accession_to_no_dash(raw, strict: bool = False) -> Column:
    """A raw spelling written as 18 zero-padded digits."""
    return padded_accession(accession_to_int(raw, strict))


def accession_to_dash(raw, strict: bool = False) -> Column:
    """A raw spelling written in the dashed 10-2-6 form."""
    return dashed_accession(accession_to_int(raw, strict))


def format_accession(raw, fmt: str, strict: bool = False) -> Column:
    """Write a raw spelling in format ``fmt`` (``int``, ``no-dash`` or ``dash``)."""
    if fmt == "int":
        return accession_to_int(raw, strict)
    if fmt == "no-dash":
        return accession_to_no_dash(raw, strict)
    if fmt == "dash":
        return accession_to_dash(raw, strict)
    raise ValueError(f"unrecognized format: {fmt!r}; expected one of {FORMATS}")


def accession_format(raw) -> Column:
    """Classify a spelling without validating it: ``dash`` if it holds a dash, else
    ``no-dash`` at exactly 18 characters, else ``int``; null for null."""
    raw = _col(raw)
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(F.contains(raw, F.lit("-")), F.lit("dash"))
        .when(F.char_length(raw) == 18, F.lit("no-dash"))
        .otherwise(F.lit("int"))
    )
