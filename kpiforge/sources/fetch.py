"""Fetch documents named by URL inside Spark tasks, recording status or error per URL."""

from __future__ import annotations

import http.client
from collections import deque
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
import urllib.error
import urllib.parse
import urllib.request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.sources.decoders import MAX_CONTENT_BYTES, extension

FETCH_SCHEMA = "doc_id long, url string, ext string, status int, error string, length long, content binary"
TIMEOUT_SECONDS = 10
FETCHES_PER_TASK = 8


def quoted(url: str) -> str:
    """The URL with spaces and non-ASCII characters percent-encoded."""
    return urllib.parse.quote(url, safe=":/?&=%#@+,;~!$'()*[]")


def _fetch(url: str) -> tuple[int | None, str | None, bytes | None]:
    try:
        with urllib.request.urlopen(quoted(url), timeout=TIMEOUT_SECONDS) as resp:
            status = getattr(resp, "status", None) or 200
            body = resp.read(MAX_CONTENT_BYTES + 1)
            if len(body) > MAX_CONTENT_BYTES:
                return status, "response too large", None
            return status, None, (body if status == 200 else None)
    except urllib.error.HTTPError as e:
        return e.code, str(e), None
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError, UnicodeError) as e:
        return None, f"{type(e).__name__}: {e}", None


def _fetched(pool: ThreadPoolExecutor, urls: list[str]) -> Iterator[tuple[int | None, str | None, bytes | None]]:
    """The results in order; a few downloads at a time are under way or wait to be taken."""
    waiting = deque()
    for url in urls:
        if len(waiting) == FETCHES_PER_TASK:
            yield waiting.popleft().result()
        waiting.append(pool.submit(_fetch, url))
    while waiting:
        yield waiting.popleft().result()


def _batches(batches):
    schema = pa.schema([("doc_id", pa.int64()), ("url", pa.string()), ("ext", pa.string()), ("status", pa.int32()),
                        ("error", pa.string()), ("length", pa.int64()), ("content", pa.binary())])
    # Downloads wait on the network, so each task keeps several in flight.
    with ThreadPoolExecutor(max_workers=FETCHES_PER_TASK) as pool:
        for batch in batches:
            d = batch.to_pydict()
            for doc_id, url, (status, error, body) in zip(d["doc_id"], d["url"], _fetched(pool, d["url"])):
                # A batch can't hold more than 2 GB of content, which one body may have alone.
                row = (doc_id, url, extension(url.split("?", 1)[0]), status, error, len(body or b""), body)
                yield pa.RecordBatch.from_pydict({n: [v] for n, v in zip(schema.names, row)}, schema=schema)


def fetch_urls(urls: DataFrame) -> DataFrame:
    """Download each (doc_id, url); content is kept only for status 200, the URL gives the extension."""
    return urls.where(F.col("url").isNotNull()).select("doc_id", "url").repartition(
        "doc_id"
    ).mapInArrow(_batches, FETCH_SCHEMA)
