"""Tests for page fetching, using fake clients with no network access."""

import io
import time
import urllib.request
from collections import Counter
from email.message import Message
from urllib.error import URLError
from urllib.response import addinfourl

import pytest

from courselake.plans.pages.fetch import (
    fetch_missing_pages,
    get_distinct_urls,
    refetch_due_pages,
)
from courselake.sources.tables import Table
from courselake.sources.web import (
    FetchPolicy,
    Response,
    with_redirects,
    http_get,
    fetch_pages,
)
from tests.support import InjectedFailure, march_datetime, inject_failure, table, values

NO_BACKOFF_POLICY = FetchPolicy(timeout_seconds=2, backoff_seconds=0)


def make_urls_df(spark, *links):
    return get_distinct_urls(
        table(spark, "course_loads", *({"link": link} for link in links))
    )


def make_logging_client(log_path):
    def client(request, attempt, timeout):
        with open(log_path, "a") as file:
            print(request["url"], file=file)
        return Response(200, html="page")

    return client


def test_transient_failures_are_retried_and_recorded(spark, lake):
    def client(request, attempt, timeout):
        if request["url"] == "down":
            raise TimeoutError(f"after {timeout}s")
        statuses = {"busy": [429, 503, 200], "gone": [404], "moved": [301]}
        return Response(statuses[request["url"]][attempt - 1])

    requests_df = make_urls_df(spark, "down", "busy", "busy", "gone", "moved", None)
    responses_df = fetch_missing_pages(lake, requests_df, client, NO_BACKOFF_POLICY)
    assert values(responses_df, "url", "attempts", "http_status", "fetch_error") == [
        ("busy", 3, 200, None),
        ("down", 3, None, "TimeoutError: after 2s"),
        ("gone", 1, 404, None),
        ("moved", 1, 301, None),
    ]


def test_restart_fetches_only_unsaved_pages(spark, lake, tmp_path, monkeypatch):
    links = [f"page{n}" for n in range(30)]
    log_path = tmp_path / "requests"
    args = (
        lake,
        make_urls_df(spark, *links),
        make_logging_client(log_path),
        NO_BACKOFF_POLICY,
    )
    inject_failure(monkeypatch, Table, "append", call=2)
    with pytest.raises(InjectedFailure):
        fetch_missing_pages(*args, urls_per_wave=10)
    assert 0 < len(log_path.read_text().split()) < len(links)
    for _ in range(2):
        assert fetch_missing_pages(*args).count() == len(links)
    assert Counter(log_path.read_text().split()) == Counter(links)
    assert fetch_missing_pages(*args, urls_per_wave=10, run_id="next").count() == len(
        links
    )
    assert lake.bronze.table("page_replies").read().count() == 60


@pytest.mark.parametrize("appends", [1, 2])
def test_refetch_reuses_plan_and_is_idempotent(
    spark, lake, tmp_path, monkeypatch, appends
):
    request_log_path = tmp_path / "requests"
    page_log = lake.bronze.table("page_log")
    failed_fetch = {
        "url": "b",
        "http_status": 503,
        "fetch_id": [7, 2**63 - 1][appends - 1],
    }
    page_log.replace(table(spark, "course_pages", {"url": "a"}, failed_fetch))
    loads_df = table(spark, "course_loads", *({"link": link} for link in "abcc"))

    def refetch(day):
        return refetch_due_pages(
            lake,
            loads_df,
            march_datetime(day),
            make_logging_client(request_log_path),
            policy=NO_BACKOFF_POLICY,
        )

    inject_failure(monkeypatch, Table, "append", call=appends, after=True)
    with pytest.raises(InjectedFailure):
        refetch(20)
    first = values(refetch(20))
    assert [(*row[:2], row[-1]) for row in first] == [
        ("b", "failed", 2),
        ("c", "never_fetched", 1),
    ]
    assert values(refetch(21), "url", "reason") == [("a", "stale")]
    assert values(refetch(20)) == first
    assert sorted(request_log_path.read_text().split()) == ["a", "b", "c"]
    assert page_log.read().count() == len(set(values(page_log.read(), "fetch_id"))) == 5


def test_fetch_respects_concurrency_limit(spark):
    def client(request, attempt, timeout):
        start_time = time.time()
        time.sleep(0.05)
        return Response(200, html=f"{start_time} {time.time()}")

    policy = FetchPolicy(parallel_requests=3)
    responses_df = fetch_pages(
        make_urls_df(spark, *map(str, range(40))), client, policy
    )
    intervals = [
        tuple(map(float, html.split())) for html in values(responses_df, "html")
    ]
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= 3
    )


@pytest.fixture
def site(monkeypatch):
    """Stub HTTPS requests with responses from a fake site, without opening a connection."""
    pages = {
        "/old": (301, {"Location": "../new"}, b""),
        "/loop": (302, {"Location": "/loop"}, b""),
        "/new": (200, {"Content-Type": "text/html; charset=latin-1"}, b"caf\xe9"),
    }

    def fake_https_open(handler, request):
        status, header_fields, body = pages.get(request.selector, (404, {}, b"none"))
        headers = Message()
        for name, value in header_fields.items():
            headers[name] = value
        return addinfourl(io.BytesIO(body), headers, request.full_url, status)

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", fake_https_open)
    return lambda client, path: client(
        {"url": f"https://courses.example{path}"}, 1, 1.0
    )


def test_http_get_returns_status_body_and_redirect_location(site):
    assert site(http_get, "/new") == Response(200, html="café")
    assert site(http_get, "/missing") == Response(404, html="none")
    assert site(http_get, "/old") == Response(301, "https://courses.example/new")


def test_redirects_are_followed_up_to_limit(site):
    assert site(with_redirects(http_get), "/old") == Response(200, html="café")
    assert site(with_redirects(http_get), "/loop").http_status == 302


def test_http_get_rejects_file_urls():
    with pytest.raises(URLError):
        http_get({"url": f"file://{__file__}"}, 1, 1.0)
