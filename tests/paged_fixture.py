"""A paged lookup source that answers from built replies instead of HTTP (made up for tests)."""

from __future__ import annotations

import datetime as dt

from filinglake.sources.paged import PagedLookupReader, PagedLookupSource

ROWS = [
    {"accessionNumber": i, "cik": 10 + i % 3, "submissionType": "10-K" if i % 2 else "8-K",
     "filingDate": (dt.date(2020, 1, 1) + dt.timedelta(days=i)).isoformat(), "containsXBRL": i % 2}
    for i in range(1, 41)
]


class LocalReader(PagedLookupReader):
    def fetch_page(self, url, params):
        rows = ROWS
        if "cik" in params:
            wanted = set(params["cik"].split(","))
            rows = [r for r in rows if str(r["cik"]) in wanted]
        if "filingDate_START" in params:
            rows = [r for r in rows if params["filingDate_START"] <= r["filingDate"] <= params["filingDate_END"]]
        page, size = int(params["page"]), int(params["pageSize"])
        chunk = rows[(page - 1) * size: page * size]
        data = {"data": chunk} if page % 2 == 0 else chunk
        return {"success": True, "data": data, "metadata": {"pagination": {"hasMore": page * size < len(rows)}}}


class LocalPagedSource(PagedLookupSource):
    @classmethod
    def name(cls):
        return "filinglake_paged_local"

    def reader(self, schema):
        return LocalReader(self.options, schema)
