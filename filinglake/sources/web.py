"""Sources on the web: filings by their addresses, and fresh download links of bulk datasets."""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.sources.objects import SOURCE_URI

#: Name that requests give.
USER_AGENT = "filinglake"
#: Seconds that a request may take.
TIMEOUT = 7200.0


def open_address(url: str, timeout: float = TIMEOUT):
    """The reply behind a web address as a readable stream with ``headers``; :class:`FileNotFoundError` for 404."""
    try:
        return urllib.request.urlopen(urllib.request.Request(url, headers={"User-Agent": USER_AGENT}), timeout=timeout)
    except urllib.error.HTTPError as e:
        if e.code == 404:
            raise FileNotFoundError(strip_secrets(url)) from None
        raise OSError(f"HTTP {e.code}: {strip_secrets(url)}") from None


def strip_secrets(url: str) -> str:
    """An address without its query string, which may hold a key or a signature."""
    return url.split("?", 1)[0]


def read_all(reply) -> bytes:
    """All bytes of a reply; an error if fewer arrived than it announced."""
    body = reply.read()
    promised = reply.headers.get("Content-Length")
    if promised and int(promised) != len(body):
        raise OSError(f"the download stopped after {len(body)} of {promised} bytes")
    return body


class WebObjectSource:
    """Objects at ``https://`` addresses: ``base_url`` and the key, or else the manifest's own ``source_url``.

    Each copy task opens its own addresses. ``open_address`` may be replaced to reach them in another way.
    """

    def __init__(self, base_url: str | None = None, open_address=open_address):
        self.base_url, self.open_address = base_url, open_address

    def attach(self, manifest: DataFrame, key_col: str = "object_key") -> DataFrame:
        """The manifest with the address each copy task reads its object from."""
        own = F.concat(F.lit(self.base_url.rstrip("/") + "/"), F.col(key_col)) if self.base_url else F.col("source_url")
        return manifest.withColumn(SOURCE_URI, own)

    def read(self, url: str) -> tuple[bytes, str | None]:
        """The body and the content type behind an address: the ``read`` function of a copy job."""
        with self.open_address(url) as reply:
            return read_all(reply), reply.headers.get("Content-Type")


class Link(NamedTuple):
    """A download link, and what the service charged for it."""

    url: str
    charge: Decimal


class LinkClient:
    """Asks the link service for a fresh download link of a dataset; runs in the copy tasks.

    The dataset is named by its catalog title, the row's ``title``. Errors don't show the key.
    """

    def __init__(self, endpoint: str, api_key: str, open_address=open_address):
        self.endpoint, self.api_key, self.open_address = endpoint.rstrip("/"), api_key, open_address

    def __repr__(self) -> str:
        return f"LinkClient({self.endpoint!r})"

    def __call__(self, row: dict) -> Link:
        url = f"{self.endpoint}/dataset/{urllib.parse.quote(row['title'])}?{urllib.parse.urlencode({'api_key': self.api_key})}"
        with self.open_address(url) as reply:
            data = json.loads(reply.read(), parse_float=Decimal)
        if data.get("success") is not True:
            raise OSError(f"no link: {data.get('error') or 'Unknown error'}")
        billing = (data.get("metadata") or {}).get("billing") or {}
        return Link(data["data"]["download_url"], Decimal(billing.get("total_charge") or 0))
