"""Recorded replies of the paged lookup endpoint, read as if it were asked again.

:func:`record_replies` keeps each reply as a file and lists the date slices with the filters that
were sent. :class:`RecordedLookupSource` answers the same requests from these files: it reads the
slices that were recorded with the filters of a query, each in its own partition.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.operators.store import store_bodies
from filinglake.sources.objects import open_store, put_object
from filinglake.sources.paged import DateSlice, PagedLookupReader, PagedLookupSource

#: The file that lists the slices.
SLICES = "slices.json"


def slice_filters(replies: DataFrame) -> DataFrame:
    """Per slice the filters that were sent with it; a page that lost some takes them from the others."""
    sent = "submissionType", "containsXBRL", "filingDate_START", "filingDate_END"
    return replies.groupBy("slice_id").agg(*(F.max(c).alias(c) for c in sent))


def record_replies(replies: DataFrame, folder: str) -> None:
    """Write each reply to ``<folder>/<slice>/<page>.json``, and the list of slices, which are the partitions of later scans."""
    key = F.concat_ws("/", "slice_id", F.concat("page", F.lit(".json")))
    pages = replies.select(key.alias("dest_key"), F.lit(None).cast("string").alias("source_url"), F.lit("application/json").alias("content_type"), F.col("body").cast("binary").alias("body"))
    lost = store_bodies(pages, folder).where("error IS NOT NULL").first()
    if lost is not None:
        raise OSError(f"a reply could not be kept: {lost.error}")
    slices = [json.loads(line) for (line,) in slice_filters(replies).select(F.to_json(F.struct("*"))).collect()]
    fs, base = open_store(folder)
    put_object(fs, base, SLICES, json.dumps(slices).encode(), "application/json", {})


class RecordedSlice(DateSlice):
    """A slice that was read before, with its own dates."""

    def __init__(self, index: int, slice_id: int, lo: str, hi: str):
        super().__init__(index, lo, hi)
        self.slice_id = slice_id


class RecordedLookupReader(PagedLookupReader):
    """Answers from the folder of replies that the option ``endpoint`` names."""

    def partitions(self):
        fs, base = open_store(self.options["endpoint"])
        with fs.open_input_stream(f"{base}/{SLICES}") as f:
            slices = json.loads(f.read())
        dates = ("filingDate_START", "filingDate_END")
        sent = {k: v for k, v in self.params.items() if k not in dates}
        lo, hi = self.date_range or ("0000", "9999")
        matching = [
            s for s in slices
            if {k: str(v) for k, v in s.items() if k not in ("slice_id", *dates)} == sent and lo <= s[dates[0]] and s[dates[1]] <= hi
        ]
        return [RecordedSlice(i, s["slice_id"], s[dates[0]], s[dates[1]]) for i, s in enumerate(matching)]

    def address(self, partition):
        return f"{self.options['endpoint'].rstrip('/')}/{partition.slice_id}"

    def fetch_page(self, url, params):
        fs, base = open_store(url)
        try:
            with fs.open_input_stream(f"{base}/{params['page']}.json", compression=None) as f:
                return json.loads(f.read())
        except FileNotFoundError:
            raise RuntimeError(f"the reply lacks a needed page: {url}, page {params['page']}") from None

    def read(self, partition):
        return super().read(partition) if partition else iter(())  # no slice was recorded with these filters


class RecordedLookupSource(PagedLookupSource):
    """``spark.read.format("filinglake_recorded").option("endpoint", folder)``: the replies kept in a folder."""

    @classmethod
    def name(cls):
        return "filinglake_recorded"

    def reader(self, schema):
        return RecordedLookupReader(self.options, schema)
