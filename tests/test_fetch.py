"""Tests for HTTP fetching, using mock transports instead of the network."""

import io
import json
import time
import urllib.error
import urllib.request

import pytest

from tarnhouse.plans import download, raw_layer
from tarnhouse.sources import endpoints, fetch
from tests.compare import assert_rows_equal
from tests.samples import (
    make_april_datetime,
    make_weather_response,
    make_feed_archive,
    make_indicator_response,
)


@pytest.mark.parametrize(
    ("answers", "status", "pauses"),
    [
        ([200], 200, []),
        ([404], 404, []),
        ([TimeoutError(), 429, 200], 200, [5, 10]),
        ([500, 502, 503], 503, [5, 10]),
        ([503, 503, ConnectionResetError()], None, [5, 10]),
    ],
)
def test_retries_only_transient_errors(monkeypatch, answers, status, pauses):
    sleep_calls, mock_responses = [], iter(answers)
    monkeypatch.setattr(fetch.time, "sleep", sleep_calls.append)

    def transport(url, timeout):
        outcome = next(mock_responses)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome, b""

    response = fetch.HttpResponseProvider(transport).get("https://service.example", 1)
    assert (response["status"], response["attempts"], sleep_calls) == (
        status,
        len(answers),
        pauses,
    )
    assert (response["error"] is None) == (status is not None)


def test_default_transport_returns_http_errors_and_rejects_file_urls(monkeypatch):
    def raise_forbidden(url, timeout):
        raise urllib.error.HTTPError(url, 403, "Forbidden", {}, io.BytesIO(b"no"))

    monkeypatch.setattr(urllib.request, "urlopen", raise_forbidden)
    assert fetch.http_get("https://service.example", 1) == (403, b"no")
    with pytest.raises(ValueError, match="not an HTTP address"):
        fetch.http_get("file:///etc/hostname", 1)


def test_failed_run_resumes_without_refetching_successful_requests(
    table, target, tmp_path
):
    def make_provider(body, failing_url=None):
        def transport(url, timeout):
            with open(tmp_path / "asked", "a") as request_log:
                request_log.write(url)
            return 404 if url == failing_url else 200, body

        return fetch.HttpResponseProvider(transport)

    requests_df = endpoints.cross_join_runs(
        table({"url": "string"}, ("a",), ("b",)), [make_april_datetime(1)]
    )
    with pytest.raises(fetch.FetchFailed, match="b: status 404"):
        fetch.fetch(
            requests_df,
            target,
            make_provider(b"first", failing_url="b"),
            on_failure="fail",
        )
    for body in (b"second", b"third"):
        responses_df = fetch.fetch(
            requests_df, target, make_provider(body), on_failure="fail"
        )
        assert_rows_equal(
            responses_df.select("url", "body"), [("a", b"first"), ("b", b"second")]
        )
    assert sorted((tmp_path / "asked").read_text()) == ["a", "b", "b"]


def test_builds_requests_from_csv_file(spark, tmp_path):
    cities_path = tmp_path / "cities.csv"
    cities_path.write_text(
        "city,country,lat,lon\nBrno,CZ,49.2,16.6\nBrno,CZ,49.2,16.6\n"
    )
    [request] = (
        download.WEB_SOURCES["weather"].requests(spark, str(cities_path)).collect()
    )
    assert request.city == "Brno" and "?latitude=49.2&longitude=16.6&" in request.url


@pytest.fixture
def requests(spark):
    return {
        name: source.requests(spark) for name, source in download.WEB_SOURCES.items()
    }


def test_default_request_urls(requests):
    urls = {name: [row.url for row in df.collect()] for name, df in requests.items()}
    counts = {name: len(set(source_urls)) for name, source_urls in urls.items()}
    assert counts == {"indicators": 115, "weather": 16, "statistics": 3, "transit": 1}
    assert urls["indicators"][0].endswith(
        "/AT/indicator/NY.GDP.MKTP.CD?format=json&per_page=1000"
    )
    assert (
        "?latitude=53.35&longitude=-6.26&current=temperature_2m," in urls["weather"][6]
    )
    assert urls["statistics"][0].endswith("/prc_hicp_manr?format=TSV")


def test_slow_response_does_not_block_other_requests(table, tmp_path):
    def transport(url, timeout):
        """Block the first request until all other requests have been sent."""
        (tmp_path / f"asked-{url}").touch(exist_ok=False)
        try:
            (tmp_path / "first").touch(exist_ok=False)
        except FileExistsError:
            return 200, url.encode() * 50_000
        deadline = time.monotonic() + timeout
        while len(list(tmp_path.glob("asked-*"))) < 100:
            if time.monotonic() > deadline:
                raise TimeoutError
            time.sleep(0.01)
        return 200, url.encode() * 50_000

    urls = [str(i) for i in range(100)]
    provider = fetch.HttpResponseProvider(transport, retries=0, tasks=1)
    responses_df = provider(table({"url": "string"}, *zip(urls)), 20)
    sizes_df = responses_df.selectExpr("url", "status", "length(body)")
    assert_rows_equal(sizes_df, [(url, 200, 50_000 * len(url)) for url in urls])
