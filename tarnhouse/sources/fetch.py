"""Send HTTP requests from executors and persist the raw responses before parsing."""

import http.client
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import partial
from typing import Literal, get_args

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64

from tarnhouse.functions.times import format_folder_timestamp
from tarnhouse.operators.rows import greatest_per_key, union_all
from tarnhouse.sources.runs import HTTP_OK, log_problems, status_problem
from tarnhouse.sources.tasks import map_to_batches
from tarnhouse.storage.scratch import materialize
from tarnhouse.storage.table import Table

RESPONSE_SCHEMA = {
    "status": "int",
    "body": "binary",
    "attempts": "int",
    "error": "string",
}

# Takes requests and a timeout in seconds, and adds the ``RESPONSE_SCHEMA`` columns to each request.
ResponseProvider = Callable[[DataFrame, float], DataFrame]

# Takes a URL and a timeout, and returns status and body; raises ``OSError`` on no response.
Transport = Callable[[str, float], tuple[int, bytes]]

# Takes responses and returns a ``problem`` for each ``reply_id``, null if the response is valid.
ResponseValidator = Callable[[DataFrame], DataFrame]

# Takes valid responses and returns follow-up requests, such as for additional pages.
Paginator = Callable[[DataFrame], DataFrame]

OnFailure = Literal["skip", "fail"]

# Status codes below 500 that indicate a transient failure.
_RETRYABLE_STATUSES = (http.client.REQUEST_TIMEOUT, http.client.TOO_MANY_REQUESTS)
_MAX_REPORTED_FAILURES = 20

# Responses are returned to Spark in batches of about this size, or individually if larger.
_BATCH_BYTES, _BYTES_BESIDE_BODY = 2**20, 2**9


class FetchFailed(Exception):
    """Raised when required requests have no valid response; ``failed`` holds those requests."""

    def __init__(self, failed: DataFrame):
        sample = failed.orderBy("url").take(_MAX_REPORTED_FAILURES)
        details = "; ".join(f"{request.url}: {request.problem}" for request in sample)
        super().__init__(f"{failed.count()} requests failed, among them {details}")
        self.failed = failed


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """Send a GET request (the default transport). HTTP(S) only, as URLs can come from a table."""
    if not url.startswith(("http://", "https://")):
        raise ValueError(f"not an HTTP address: {url}")
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as http_error:
        return http_error.code, http_error.read()


@dataclass(frozen=True)
class HttpResponseProvider:
    """Fetch responses over HTTP, with at most ``tasks * connections`` concurrent requests.

    Runs one task per cluster core by default; set ``tasks`` to limit the load on a service.
    Timeouts, connection errors and server errors are retried with exponential backoff.
    """

    transport: Transport = http_get
    retries: int = 2
    first_pause_s: float = 5.0
    tasks: int | None = None
    connections: int = 4

    def __call__(self, requests: DataFrame, timeout: float) -> DataFrame:
        cores = requests.sparkSession.sparkContext.defaultParallelism
        repartitioned = requests.repartition(self.tasks or cores)
        return map_to_batches(
            repartitioned,
            partial(self._send, timeout),
            dict(requests.dtypes) | RESPONSE_SCHEMA,
        )

    def _send(
        self, timeout: float, pending: Iterator[pa.StructScalar]
    ) -> Iterator[list[dict]]:
        """Yield response batches. Workers share one iterator, so a slow request blocks no others."""
        pending_lock = threading.Lock()

        def fetch_batch() -> list[dict]:
            responses, size_bytes = [], 0
            while size_bytes < _BATCH_BYTES:
                with pending_lock:
                    row = next(pending, None)
                if row is None:
                    break
                request = row.as_py()
                response = self.get(request["url"], timeout)
                responses.append(request | response)
                size_bytes += _BYTES_BESIDE_BODY + len(response["body"] or b"")
            return responses

        with ThreadPoolExecutor(self.connections) as pool:
            running = {pool.submit(fetch_batch) for _ in range(self.connections)}
            while running:
                finished, running = wait(running, return_when=FIRST_COMPLETED)
                for batch in filter(None, (future.result() for future in finished)):
                    running.add(pool.submit(fetch_batch))
                    yield batch

    def get(self, url: str, timeout: float) -> dict:
        """Send one request with retries and return the last result as a ``RESPONSE_SCHEMA`` dict."""
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.first_pause_s * 2 ** (attempt - 1))
            status = body = error = None
            try:
                status, body = self.transport(url, timeout)
            except (OSError, ValueError, http.client.HTTPException) as exc:
                error = f"{type(exc).__name__}: {exc}"
            if (
                status is not None
                and status < 500
                and status not in _RETRYABLE_STATUSES
            ):
                break
        return {"status": status, "body": body, "attempts": attempt + 1, "error": error}


@dataclass(frozen=True)
class ReplayResponseProvider:
    """Replay recorded responses, matching on ``keys`` and using the highest ``reply_id``."""

    replies: DataFrame
    keys: Sequence[str]

    def __call__(self, requests: DataFrame, timeout: float) -> DataFrame:
        body = col("body").cast("binary")
        recorded = self.replies.select(*self.keys, "reply_id", "status", body)
        latest = greatest_per_key(recorded, self.keys, ["reply_id"]).drop("reply_id")
        return requests.join(latest, list(self.keys), "left").withColumns(
            {
                "attempts": lit(1),
                "error": when(col("status").isNull(), "no recorded answer"),
            }
        )


def outcome() -> Column:
    """Classify a response as ``ok``, ``http_error`` or ``no_answer`` by its status alone."""
    http_outcome = when(col("status") == HTTP_OK, "ok").otherwise("http_error")
    return when(col("status").isNull(), "no_answer").otherwise(http_outcome)


def by_status(replies: DataFrame) -> DataFrame:
    """Accept any response with status 200. This is the default ``ResponseValidator``."""
    return replies.withColumn("problem", status_problem())


def fetch(
    requests: DataFrame,
    target: str,
    provider: ResponseProvider,
    timeout: float = 30.0,
    on_failure: OnFailure = "skip",
    judge: ResponseValidator = by_status,
    follow: Paginator | None = None,
) -> DataFrame:
    """Send the distinct ``requests`` (keys, ``run_at``, ``url``) and return their runs' responses.

    Responses are persisted before validation and the result reads from ``target``, so recomputing
    it sends no requests. A rerun sends only the requests that have no valid response yet. The
    result holds each request's latest response, its ``problem``, and its number of stored
    responses in ``tries``. With ``on_failure="fail"``, any problem raises ``FetchFailed``.
    """
    if on_failure not in get_args(OnFailure):
        raise ValueError(
            f"on_failure must be one of {get_args(OnFailure)}, not {on_failure!r}"
        )
    response_log = _ResponseLog(requests, target, judge)
    response_log.add(provider(response_log.pending(requests), timeout))
    if follow:
        follow_ups = response_log.pending(
            follow(response_log.last_answers().filter(col("problem").isNull()))
        )
        if not follow_ups.isEmpty():
            response_log.add(provider(follow_ups, timeout))

    responses = response_log.last_answers()
    if on_failure == "fail":
        raise_on_failed_replies(responses)
    log_problems(responses, "problem", "requests failed")
    return responses


def raise_on_failed_replies(replies: DataFrame) -> None:
    """Raise ``FetchFailed`` if any response has a ``problem``. Requires a ``url`` column."""
    failed = replies.filter(col("problem").isNotNull()).drop("body")
    if not failed.isEmpty():
        raise FetchFailed(failed)


class _ResponseLog:
    """Append-only response history for a set of runs, partitioned by ``run`` and ``sending``."""

    def __init__(self, requests: DataFrame, target: str, judge: ResponseValidator):
        self._keys, self._judge = requests.columns, judge
        requests = self._identified(requests)
        schema = dict(requests.dtypes) | RESPONSE_SCHEMA | {"sending": "int"}
        self._table = Table(
            requests.sparkSession, target, schema, ("run", "sending"), gather=False
        )
        self._runs = self._table.partitions_of(requests)
        self._stored = self._table.read(self._runs)
        self._sendings = self._stored.agg(F.max("sending")).first()[0] or 0
        self._verdicts = [self._judged(self._stored)] if self._sendings else []

    def pending(self, requests: DataFrame) -> DataFrame:
        """Return the requests that have no valid response yet."""
        requests = self._identified(requests)
        if not self._verdicts:
            return requests
        valid = union_all(self._verdicts).filter(col("problem").isNull())
        return materialize(requests.join(valid, "reply_id", "anti"))

    def add(self, responses: DataFrame) -> None:
        """Persist new responses, then validate them."""
        self._sendings += 1
        self._table.replace_partitions(
            responses.withColumn("sending", lit(self._sendings))
        )
        self._stored = self._table.read(self._runs)
        self._verdicts.append(
            self._judged(self._stored.filter(col("sending") == self._sendings))
        )

    def last_answers(self) -> DataFrame:
        """Return the latest response for each request.

        Only requests that failed at least once need a lookup, so bodies are rarely shuffled.
        """
        failed_or_retried = (
            union_all(self._verdicts)
            .groupBy("reply_id")
            .agg(
                F.max(struct("sending", "problem")).alias("last"),
                count("*").alias("tries"),
            )
            .filter((col("tries") > 1) | col("last.problem").isNotNull())
        )
        return (
            self._stored.join(materialize(failed_or_retried), "reply_id", "left")
            .filter(col("last").isNull() | (col("sending") == col("last.sending")))
            .withColumns(
                {"problem": col("last.problem"), "tries": coalesce("tries", lit(1))}
            )
            .drop("run", "sending", "last")
        )

    def _identified(self, requests: DataFrame) -> DataFrame:
        reply_id = xxhash64(*self._keys).alias("reply_id")
        return requests.select(
            *self._keys, reply_id, format_folder_timestamp("run_at").alias("run")
        )

    def _judged(self, responses: DataFrame) -> DataFrame:
        """Validate each response under its own ID, since retries share a ``reply_id``."""
        validation_id = xxhash64("reply_id", "sending")
        results = self._judge(responses.withColumn("reply_id", validation_id))
        results = results.select(col("reply_id").alias("number"), "problem")
        validated = responses.withColumn("number", validation_id).join(
            results, "number", "left"
        )
        problem = coalesce(status_problem(), "problem").alias("problem")
        return materialize(validated.select("reply_id", "sending", problem))
