"""A paged lookup endpoint read as a Spark data source.

The endpoint answers ``GET <endpoint>/<table>?<filters>&page=N&pageSize=M&api_key=K`` with
the JSON reply envelope (``success``, ``data``, ``metadata.pagination.hasMore``). Reading
starts at page 1 and follows ``hasMore``; a failed reply fails the read.

Filters Spark can push and the endpoint can express exactly are sent with the request:
equality (``col=v``), membership (``col=a,b`` when no value holds a comma) and a closed range
(``col_START``/``col_END``, both bounds present). Everything else is left to Spark. With the
``slices`` option and a pushed ``filingDate`` range, the range is cut into that many
contiguous sub-ranges, each read by its own partition (pages stay sequential within one).
Pushdown needs ``spark.sql.python.filterPushdown.enabled``; :func:`register` sets it.

The API key is an option and never part of a plan string or an error text. Pushed filters
are held by the reader of one loaded DataFrame, so call ``load()`` once per query rather than
filtering one loaded DataFrame in several ways.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    LessThanOrEqual,
)

#: Columns of a lookup row.
LOOKUP_SCHEMA = "accessionNumber bigint, cik bigint, submissionType string, filingDate date, containsXBRL int"
_COLUMNS = ("accessionNumber", "cik", "submissionType", "filingDate", "containsXBRL")


def _text(v) -> str:
    return v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else str(v)


class DateSlice(InputPartition):
    def __init__(self, index: int, lo: str | None, hi: str | None):
        super().__init__(index)
        self.lo, self.hi = lo, hi


class PagedLookupReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.options = options
        self.params: dict[str, str] = {}
        self.date_range: tuple[str, str] | None = None

    def pushFilters(self, filters):
        self.params, self.date_range = {}, None
        lows, highs, present = {}, {}, []
        for f in filters:
            col = f.attribute[0] if len(f.attribute) == 1 else None
            if col not in _COLUMNS:
                yield f
            elif isinstance(f, IsNotNull):
                present.append(f)
            elif isinstance(f, EqualTo) and col not in self.params and _text(f.value) and "," not in _text(f.value):
                self.params[col] = _text(f.value)
            elif isinstance(f, In) and col not in self.params and all(_text(v) and "," not in _text(v) for v in f.value):
                self.params[col] = ",".join(_text(v) for v in f.value)
            elif isinstance(f, GreaterThanOrEqual) and col not in lows:
                lows[col] = f
            elif isinstance(f, LessThanOrEqual) and col not in highs:
                highs[col] = f
            else:
                yield f
        for col in set(lows) | set(highs):
            if col in lows and col in highs and col not in self.params:
                lo, hi = _text(lows[col].value), _text(highs[col].value)
                self.params[f"{col}_START"], self.params[f"{col}_END"] = lo, hi
                if col == "filingDate":
                    self.date_range = (lo, hi)
            else:
                for f in (lows.get(col), highs.get(col)):
                    if f is not None:
                        yield f
        # Spark adds these to each comparison; the endpoint has checked the columns it filtered by.
        yield from (f for f in present if not {f.attribute[0], f"{f.attribute[0]}_START"} & set(self.params))

    def partitions(self):
        n = int(self.options.get("slices", "1"))
        if not self.date_range or n <= 1:
            return [DateSlice(0, None, None)]
        lo, hi = (dt.date.fromisoformat(d) for d in self.date_range)
        days = (hi - lo).days + 1
        if days <= 0:
            return [DateSlice(0, None, None)]
        n = min(n, days)
        bounds = [lo + dt.timedelta(days=days * i // n) for i in range(n + 1)]
        return [DateSlice(i, bounds[i].isoformat(), (bounds[i + 1] - dt.timedelta(days=1)).isoformat()) for i in range(n)]

    def address(self, partition: InputPartition) -> str:
        """What the requests of a partition are sent to."""
        return f"{self.options['endpoint'].rstrip('/')}/{self.options.get('table', 'filings-lookup')}"

    def fetch_page(self, url: str, params: dict) -> dict:
        """One reply as a dict; replace to read from somewhere other than HTTP."""
        query = urllib.parse.urlencode(params)
        timeout = float(self.options.get("timeout", "7200"))
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as r:
            return json.loads(r.read().decode("utf-8"))

    def read(self, partition: DateSlice):
        url = self.address(partition)
        params = dict(self.params)
        if partition.lo is not None:
            params["filingDate_START"], params["filingDate_END"] = partition.lo, partition.hi
        page_size = int(self.options.get("page_size", "25000"))
        page, more = 1, True
        while more:
            request = {**params, "page": str(page), "pageSize": str(page_size)}
            if "api_key" in self.options:
                request["api_key"] = self.options["api_key"]
            reply = self.fetch_page(url, request)
            if reply.get("success") is not True:
                raise RuntimeError(f"lookup request failed on page {page}: {reply.get('error') or 'Unknown error'}")
            data = reply.get("data", [])
            if isinstance(data, dict):
                data = data.get("data", [])
            for rec in data or []:
                yield _row(rec)
            more = ((reply.get("metadata") or {}).get("pagination") or {}).get("hasMore") is True
            page += 1


def _row(rec: dict):
    acc = rec.get("accessionNumber")
    if isinstance(acc, str):
        digits = acc.strip().replace("-", "")
        acc = int(digits) if digits.isdigit() and len(digits.lstrip("0")) <= 18 else None
    day = rec.get("filingDate")
    try:
        day = dt.date.fromisoformat(day) if isinstance(day, str) else None
    except ValueError:
        day = None
    return (acc, rec.get("cik"), rec.get("submissionType"), day, rec.get("containsXBRL"))


class PagedLookupSource(DataSource):
    """``spark.read.format("filinglake_paged").option("endpoint", ...)``: a paged lookup table."""

    @classmethod
    def name(cls):
        return "filinglake_paged"

    def schema(self):
        return LOOKUP_SCHEMA

    def reader(self, schema):
        return PagedLookupReader(self.options, schema)


def register(spark, source=PagedLookupSource) -> None:
    """Register the paged source with the session and turn on Python filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(source)
