"""Providers that list and download archive files."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from html import unescape
from typing import Any, Protocol
from urllib.parse import unquote, urljoin, urlsplit
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 1 << 20

_LINK = re.compile(r"""href\s*=\s*["']([^"']+)""", re.IGNORECASE)


class ArchiveProvider(Protocol):
    """A source of station files. It is sent to the executors, so it must be picklable."""

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return one row per available ``file_name``, with any other columns ``fetch`` needs."""

    def fetch(self, entry: Mapping[str, Any]) -> Iterable[bytes]:
        """Download a listed file in blocks. Must raise if the transfer fails or is truncated."""


@dataclass(frozen=True)
class HttpIndexProvider:
    """Provides same-origin files linked from an index page, using the last link per file name."""

    index_url: str
    suffix: str = ".dly"
    timeout_seconds: float = 60.0

    def listing(self, spark: SparkSession) -> DataFrame:
        with urlopen(self.index_url, timeout=self.timeout_seconds) as page:
            links = _LINK.findall(page.read().decode(errors="replace"))
            urls = [urljoin(page.url, unescape(link)) for link in links]
            urls = [url for url in urls if urlsplit(url)[:2] == urlsplit(page.url)[:2]]
        urls_by_name = {
            unquote(url.rpartition("/")[2]): url
            for url in urls
            if url.endswith(self.suffix)
        }
        return spark.createDataFrame(
            list(urls_by_name.items()), "file_name string, url string"
        )

    def fetch(self, entry: Mapping[str, Any]) -> Iterator[bytes]:
        with urlopen(entry["url"], timeout=self.timeout_seconds) as response:
            content_length, bytes_received = response.headers.get("Content-Length"), 0
            while block := response.read(BLOCK_BYTES):
                bytes_received += len(block)
                yield block
        if content_length is not None and bytes_received != int(content_length):
            raise OSError(f"Received {bytes_received} of {content_length} bytes.")
