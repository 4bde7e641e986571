"""Accession spellings: jobs against SQL, worked examples and round-trip laws."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filinglake.functions.accessions import (
    accession_format,
    accession_reason,
    accession_to_dash,
    accession_to_int,
    accession_to_no_dash,
    format_accession,
)
from tests.oracle import assert_same_rows


EXAMPLES = [
    ("0000320193-24-000123", 32019324000123, "000032019324000123", "0000320193-24-000123", "dash", None),
    ("000032019324000123", 32019324000123, "000032019324000123", "0000320193-24-000123", "no-dash", None),
    ("32019324000123", 32019324000123, "000032019324000123", "0000320193-24-000123", "int", None),
    ("320193-24-000123", 32019324000123, "000032019324000123", "0000320193-24-000123", "dash", None),
    ("-5", 5, "000000000000000005", "0000000000-00-000005", "dash", None),
    ("\t 12 ", 12, "000000000000000012", "0000000000-00-000012", "int", None),
    ("１２", 12, "000000000000000012", "0000000000-00-000012", "int", None),
    ("n/a", None, None, None, "int", "not_digits"),
    ("", None, None, None, "int", "empty"),
    ("1O2", None, None, None, "int", "not_digits"),
    ("1234567890123456789", None, None, None, "int", "too_long"),
    ("0001234567890123456", 1234567890123456, "001234567890123456", "0012345678-90-123456", "int", None),
    (None, None, None, None, None, "null"),
]


def test_worked_examples(spark):
    df = spark.createDataFrame([(r[0],) for r in EXAMPLES], "raw string")
    got = df.select(
        "raw",
        accession_to_int("raw"),
        accession_to_no_dash("raw"),
        accession_to_dash("raw"),
        accession_format("raw"),
        accession_reason("raw"),
    ).collect()
    assert [tuple(r) for r in got] == [tuple(e) for e in EXAMPLES]


def test_strict_mode_raises(spark):
    df = spark.createDataFrame([("n/a",)], "raw string")
    with pytest.raises(Exception):
        df.select(format_accession("raw", "int", strict=True)).collect()
    with pytest.raises(ValueError):
        format_accession("raw", "hex")


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=10**18 - 1))
def test_all_spellings_round_trip(spark, n):
    padded = str(n).zfill(18)
    spellings = [str(n), padded, f"{padded[:10]}-{padded[10:12]}-{padded[12:]}"]
    df = spark.createDataFrame([(s,) for s in spellings], "raw string")
    rows = df.select(accession_to_int("raw"), accession_to_no_dash("raw"), accession_to_dash("raw")).collect()
    assert {tuple(r) for r in rows} == {(n, padded, spellings[2])}
