"""Fetching one XML document per feed and day over HTTP.

Requests are a DataFrame of (feed_id, day, url), for example from
``plans.documents.request_urls``. They are spread over ``concurrency`` tasks,
which caps the number of requests in flight against the feeds, and each task
fetches its rows with ``mapInPandas``. Bytes are decoded on the executor with
the encoding the XML declaration names (utf-8 or windows-1251), so the text
reaching Spark is intact Unicode.

The output has the fetch log's schema (doc_id, feed_id, date, fetched_at,
http_status, xml). A failed request is recorded with its status, or with
status 0 when no response came; with ``fail_on_error`` any non-200 response
fails the task instead, so the day's run fails.
"""

from __future__ import annotations

import datetime as dt
import re
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.schemas import RATE_DOCS

_DECLARED = re.compile(rb"""^\s*<\?xml[^>]*encoding=["']([A-Za-z0-9._-]+)["']""")


def decode_document(body: bytes) -> str | None:
    """Decode a document with the encoding its XML declaration names (utf-8 by default).

    None if the encoding is unknown or the bytes don't fit it; such a document is then reported as malformed.
    """
    m = _DECLARED.match(body)
    encoding = m.group(1).decode("ascii") if m else "utf-8"
    try:
        return body.decode(encoding)
    except (LookupError, UnicodeDecodeError):
        return None


def fetch_one(url: str, timeout: float) -> tuple[int, str | None]:
    """(status, text) of one request; status 0 when no response came."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = resp.getcode() or 200  # file:// responses carry no status
            return status, decode_document(resp.read())
    except urllib.error.HTTPError as err:
        body = err.read()
        return err.code, body.decode("utf-8", errors="replace") if body else None
    except (urllib.error.URLError, OSError):
        return 0, None


# Columns of a fetch, and how many fetches a task holds before passing them on.
FETCHED = ["feed_id", "date", "fetched_at", "http_status", "xml"]
HELD = 20


def fetch_documents(
    requests: DataFrame,
    concurrency: int = 8,
    timeout: float = 30.0,
    fail_on_error: bool = True,
) -> DataFrame:
    """Fetch every (feed_id, day, url) request; one fetch-log row per request.

    An answer other than 200 fails the run, unless ``fail_on_error`` is off.
    Each action on the result fetches again, so write it before using it twice.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                status, text = fetch_one(row.url, timeout)
                if fail_on_error and status != 200:
                    raise RuntimeError(f"feed {row.feed_id} day {row.day}: HTTP status {status} from {row.url}")
                out.append((row.feed_id, row.day, dt.datetime.now(dt.timezone.utc), status, text))
                if len(out) == HELD:
                    yield pd.DataFrame(out, columns=FETCHED)
                    out = []
            yield pd.DataFrame(out, columns=FETCHED)

    schema = "feed_id long, date date, fetched_at timestamp, http_status int, xml string"
    fetched = requests.select("feed_id", "day", "url").repartition(concurrency).mapInPandas(fetch, schema)
    doc_id = F.xxhash64("feed_id", "date", "fetched_at")
    return fetched.select(doc_id.alias("doc_id"), *[c for c in RATE_DOCS.names if c != "doc_id"])
