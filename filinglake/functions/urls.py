"""Addresses: filing URLs, destination keys, dataset file names and secret redaction.

Query strings are split with string functions rather than ``parse_url``, which rejects a whole
URL over one malformed ``%`` escape; here malformed escapes are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.accessions import padded_accession

#: File extension of a stored filing object.
FILING_SUFFIX = ".sgml"

_BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def object_name(accession) -> Column:
    """Object key of a filing at the source store: 18 zero-padded digits + ``.sgml``."""
    return F.concat(padded_accession(_col(accession)), F.lit(FILING_SUFFIX))


def filing_url(accession, base_url: str) -> Column:
    """Address of a filing: ``base_url`` + 18 digits + ``.sgml``."""
    return F.concat(F.lit(base_url), object_name(accession))


def url_path(url) -> Column:
    """The path of a URL: after ``scheme://host``, before any ``?`` or ``#``."""
    u = _col(url)
    no_query = F.regexp_extract(u, r"^([^?#]*)", 1)
    return F.when(
        no_query.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"),
        F.regexp_extract(no_query, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*(.*)$", 1),
    ).otherwise(no_query)


def last_segment(path) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def join_prefix(prefix, name) -> Column:
    """``name`` under ``prefix``: the prefix loses its trailing slashes and one ``/`` joins
    the two; a null or empty prefix adds nothing (so ``'/'`` gives ``'/name'``)."""
    p = F.lit(None).cast("string") if prefix is None else _col(prefix)
    n = _col(name)
    return F.when(p.isNull() | (p == ""), n).otherwise(
        F.concat(F.regexp_replace(p, "/+$", ""), F.lit("/"), n)
    )


def destination_key(url, prefix) -> Column:
    """Destination key of an object: the last segment of its URL path under ``prefix``."""
    if prefix is None or isinstance(prefix, str):
        prefix = F.lit(prefix).cast("string")
    return join_prefix(prefix, last_segment(url_path(url)))


def query_string(url) -> Column:
    """The query string of a URL (after the first ``?``, before ``#``); null when it has none."""
    u = _col(url)
    return F.when(F.contains(u, F.lit("?")), F.regexp_extract(u, r"^[^?]*\?([^#]*)", 1))


def query_pairs(qs) -> Column:
    """``array<struct<name, value>>`` of a query string, split on ``&`` and each pair at its
    first ``=``; values stay encoded and a pair without ``=`` has an empty value."""
    return F.transform(
        F.split(_col(qs), "&", -1),
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("name"),
            F.when(F.contains(p, F.lit("=")), F.substr(p, F.instr(p, "=") + 1)).otherwise(F.lit(""))
            .alias("value"),
        ),
    )


def form_decode(c) -> Column:
    """Decode ``application/x-www-form-urlencoded`` text: ``+`` is a space, ``%XX`` a byte,
    bytes read as UTF-8; malformed ``%`` sequences stay as they are."""
    return F.url_decode(F.regexp_replace(_col(c), _BAD_ESCAPE, "%25"))


def percent_decode(c) -> Column:
    """Decode ``%XX`` escapes only; ``+`` stays and malformed ``%`` sequences stay."""
    return F.url_decode(F.regexp_replace(F.replace(_col(c), F.lit("+"), F.lit("%2B")), _BAD_ESCAPE, "%25"))


def first_query_value(url, name: str) -> Column:
    """The first raw (still encoded) value of query parameter ``name`` of a URL, or null."""
    pairs = F.filter(query_pairs(query_string(url)), lambda p: p["name"] == F.lit(name))
    return F.try_element_at(pairs, F.lit(1))["value"]


def dataset_file_name(url, dataset) -> Column:
    """File name of a dataset link: the first ``path`` value, form-decoded; its last ``/``
    segment, percent-decoded again; ``<dataset>.download`` when that is empty or absent."""
    once = form_decode(first_query_value(url, "path"))
    name = percent_decode(last_segment(once))
    return F.coalesce(F.nullif(name, F.lit("")), F.concat(_col(dataset), F.lit(".download")))


def leaves_folder(key) -> Column:
    """True when a key, split on ``/``, has a ``..`` segment and so would escape its folder."""
    return F.array_contains(F.split(_col(key), "/", -1), "..")


def strip_query(url) -> Column:
    """A URL cut before its ``?``, dropping any query string and the secrets in it."""
    return F.substring_index(_col(url), "?", 1)


def redact_query_string(qs, secret_names=("api_key",)) -> Column:
    """A query string without its secret pairs (and their separating ``&``), the other pairs
    unchanged and in order."""
    names = F.array(*[F.lit(n) for n in secret_names])
    kept = F.filter(F.split(_col(qs), "&", -1), lambda p: ~F.array_contains(names, F.substring_index(p, "=", 1)))
    return F.array_join(kept, "&")
