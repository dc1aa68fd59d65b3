"""Parallel fetching of per-country timelines from the historical service.

Requests run on executors through ``mapInPandas``: the URL table is spread
over ``parallelism`` tasks, which bounds both the speed-up and the load put
on the service.  Every attempt becomes a row, with its status and body, or
with the transport error when no reply arrived, so failures are data, not
exceptions.  Fetching has side effects: materialise the result once (write
it, or ``checkpoint`` it) before using it in more than one action.
"""

from __future__ import annotations

import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (status, body, error): status and body of a reply, or the error text when
# no reply arrived.
Reply = tuple[int | None, str | None, str | None]
Transport = Callable[[str], Reply]

RETRY_STATUSES = (500, 502, 503, 504)

FETCH_SCHEMA = (
    "Country string, url string, attempt int, requested_at timestamp, status int, body string, error string"
)


class HttpTransport:
    """HTTP GET with a timeout; HTTP error statuses are replies, not errors."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def __call__(self, url: str) -> Reply:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"


class FolderTransport:
    """Replies recorded as files, for offline runs and replays.

    The reply for a URL is ``<root>/<country>.reply``, where the country is
    the last path segment of the URL, percent-decoded; the file holds the
    status on its first line and the body after it.  A URL without a file
    gets a 404.  The folder must be readable from every executor.
    """

    NOT_FOUND = '{"message":"Country not found or has no historical data"}'

    def __init__(self, root: str):
        self.root = root

    def __call__(self, url: str) -> Reply:
        name = urllib.parse.unquote(urllib.parse.urlsplit(url).path.rsplit("/", 1)[-1])
        path = os.path.join(self.root, f"{name}.reply")
        if not os.path.exists(path):
            return 404, self.NOT_FOUND, None
        with open(path, encoding="utf-8") as f:
            status, _, body = f.read().partition("\n")
        return int(status), body, None


def _fetch_batches(transport: Transport, max_attempts: int, retry_statuses: Sequence[int]):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for country, url in zip(pdf["Country"], pdf["url"]):
                for attempt in range(1, max_attempts + 1):
                    requested_at = pd.Timestamp.now(tz="UTC")
                    status, body, error = transport(url)
                    rows.append((country, url, attempt, requested_at, status, body, error))
                    if status is not None and status not in retry_statuses:
                        break
            out = pd.DataFrame(
                rows, columns=["Country", "url", "attempt", "requested_at", "status", "body", "error"]
            )
            out["status"] = out["status"].astype("Int32")
            yield out

    return fetch


def timeline_fetch(
    urls: DataFrame,
    transport: Transport | None = None,
    run_id: int = 0,
    parallelism: int = 8,
    max_attempts: int = 3,
    retry_statuses: Sequence[int] = RETRY_STATUSES,
) -> DataFrame:
    """Fetch every ``(Country, url)`` row; one output row per attempt.

    A request with no reply or a retryable status is tried again, up to
    ``max_attempts`` times.  Columns match the recorded-replies table:
    request_id, run_id, Country, url, requested_at, status, body, error.  The
    request_id is a hash of the run, the country, the url and the attempt, so
    runs don't share ids.
    """
    transport = transport or HttpTransport()
    fetched = urls.select("Country", "url").repartition(parallelism).mapInPandas(
        _fetch_batches(transport, max_attempts, list(retry_statuses)), FETCH_SCHEMA
    )
    return fetched.select(
        F.xxhash64(F.lit(run_id).cast("long"), "Country", "url", "attempt").alias("request_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        "Country",
        "url",
        "requested_at",
        "status",
        "body",
        "error",
    )
