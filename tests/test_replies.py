"""Which reply bodies count as valid JSON. The bodies are made up for this test."""

from __future__ import annotations

import pytest

from filinglake.functions.replies import parse_reply, reply_ok

BODIES = [
    ('{"success":true}', True),
    (' {"success":true}\n', True),
    ('{"success":true} trailing', False),
    ('{"success":true}{"success":true}', False),
    ('{"success":true},{"a":1}', False),
    ('{"success":true', False),
    ('{"success":false,"success":true}', True),
    ("", False),
    (None, False),
]


@pytest.mark.parametrize("body, ok", BODIES)
def test_reply_ok(spark, body, ok):
    row = spark.createDataFrame([(body,)], "body string").select(reply_ok(parse_reply("body")).alias("ok")).first()
    assert row.ok is ok
