"""Web source: fetch a DataFrame of URLs in parallel on the executors."""

import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from courselake.schemas import INT, TEXT, build_schema

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = build_schema(
    url=TEXT,
    attempts=INT,
    http_status=INT,
    redirect_url=TEXT,
    html=TEXT,
    fetch_error=TEXT,
)

# Matches the redirect limit of common HTTP clients.
MAX_HOPS = 30

_TOO_MANY_REQUESTS = 429
_FIRST_SERVER_ERROR = 500
_RESPONSES_PER_BATCH = 512


@dataclass(frozen=True)
class Response:
    """The result of one HTTP request. ``http_status`` is None after a network failure."""

    http_status: int | None = None
    redirect_url: str | None = None
    html: str | None = None
    fetch_error: str | None = None

    @property
    def is_transient(self) -> bool:
        """Whether this is a retryable failure: a network error, 429 or 5xx."""
        status = self.http_status
        return (
            status is None
            or status == _TOO_MANY_REQUESTS
            or status >= _FIRST_SERVER_ERROR
        )


def is_transient(status: Column) -> Column:
    """Column equivalent of :attr:`Response.is_transient`."""
    return (
        status.isNull()
        | (status == _TOO_MANY_REQUESTS)
        | (status >= _FIRST_SERVER_ERROR)
    )


Client = Callable[[dict, int, float], Response]
"""Sends one request, given the request row, the 1-based attempt number and a timeout in seconds."""


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, concurrency and retry settings. ``parallel_requests`` is a cluster-wide limit.

    Retries use exponential backoff, starting at ``backoff_seconds`` and doubling each time.
    """

    timeout_seconds: float = 30.0
    parallel_requests: int = 64
    max_attempts: int = 3
    backoff_seconds: float = 1.0

    def __post_init__(self):
        if self.parallel_requests < 1 or self.max_attempts < 1:
            raise ValueError("parallel_requests and max_attempts must be at least 1")


def http_get(request: dict, attempt: int, timeout: float) -> Response:
    """Send a GET without following redirects. This default client supports only HTTP and HTTPS."""
    opener = urllib.request.OpenerDirector()
    opener.add_handler(urllib.request.ProxyHandler())
    opener.add_handler(urllib.request.HTTPHandler())
    opener.add_handler(urllib.request.HTTPSHandler())
    opener.add_handler(urllib.request.UnknownHandler())
    with opener.open(request["url"], timeout=timeout) as response:
        location = response.headers.get("Location")
        if location and 300 <= response.status < 400:
            return Response(
                response.status, redirect_url=urljoin(request["url"], location)
            )
        charset = response.headers.get_content_charset("utf-8")
        return Response(
            response.status, html=response.read().decode(charset, errors="replace")
        )


def with_redirects(client: Client) -> Client:
    """Wrap ``client`` to follow up to ``MAX_HOPS`` redirects and return the final response."""

    def follow_redirects(request: dict, attempt: int, timeout: float) -> Response:
        response = client(request, attempt, timeout)
        for _ in range(MAX_HOPS):
            if response.redirect_url is None:
                break
            response = client(
                request | {"url": response.redirect_url}, attempt, timeout
            )
        return response

    return follow_redirects


def fetch_pages(requests: DataFrame, client: Client, policy: FetchPolicy) -> DataFrame:
    """Fetch each row's ``url`` and return one ``RESPONSE_SCHEMA`` row per input row.

    Failures are returned as rows rather than raised. The result is lazy and every action refetches
    the pages, so write it once and read it back.
    """
    num_partitions = min(
        policy.parallel_requests, requests.sparkSession.sparkContext.defaultParallelism
    )
    num_threads = policy.parallel_requests // num_partitions
    schema = to_arrow_schema(RESPONSE_SCHEMA)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    rows = batch.slice(start, _RESPONSES_PER_BATCH).to_pylist()
                    responses = pool.map(
                        lambda row: _fetch_page(row, client, policy), rows
                    )
                    yield pa.RecordBatch.from_pylist(list(responses), schema)

    return requests.repartition(num_partitions, "url").mapInArrow(
        fetch_batches, RESPONSE_SCHEMA
    )


def _fetch_page(request: dict, client: Client, policy: FetchPolicy) -> dict:
    for attempt in range(1, policy.max_attempts + 1):
        if attempt > 1:
            time.sleep(policy.backoff_seconds * 2 ** (attempt - 2))
        try:
            response = client(request, attempt, policy.timeout_seconds)
        except Exception as error:
            response = Response(fetch_error=f"{type(error).__name__}: {error}")
        if not response.is_transient:
            break
    return {"url": request["url"], "attempts": attempt, **vars(response)}
