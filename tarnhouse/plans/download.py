"""Download the four web sources, each with its own timeout and failure policy."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, xxhash64

from tarnhouse import domain, schemas
from tarnhouse.operators.rows import create_local_df
from tarnhouse.plans.lakehouse import Lakehouse
from tarnhouse.plans.raw_layer import LANDING_JOBS
from tarnhouse.sources import archives, endpoints, indicators, statistics, weather
from tarnhouse.sources.fetch import (
    ResponseProvider,
    Paginator,
    ResponseValidator,
    OnFailure,
    fetch,
    raise_on_failed_replies,
)
from tarnhouse.storage.ledger import Ledger
from tarnhouse.storage.scratch import IntermediateTables, materialize


@dataclass(frozen=True)
class WebSource:
    """Configuration for a web source. ``subject`` defines its request parameters, such as a city.

    Responses with the same ``landed_by`` value are landed as one batch. If ``only_whole`` is set,
    a batch is landed only once all of its responses are valid.
    """

    subject: schemas.Schema
    default_subjects: Collection[Sequence]
    to_requests: Callable[[DataFrame], DataFrame]
    timeout_s: float
    on_failure: OnFailure
    reply: schemas.Schema
    judge: ResponseValidator
    follow: Paginator | None = None
    landed_by: str = "run_at"
    only_whole: bool = False

    def as_replies(self, responses: DataFrame) -> DataFrame:
        """Rename the id column and cast the body of stored responses for the source's parser."""
        renamed = responses.withColumnRenamed("reply_id", next(iter(self.reply)))
        return renamed.withColumn("body", col("body").cast(self.reply["body"]))

    def problems(self, responses: DataFrame) -> DataFrame:
        """Validate the responses and return each ``reply_id`` with its ``problem``, if any."""
        validated = self.judge(self.as_replies(responses))
        return validated.select(
            col(next(iter(self.reply))).alias("reply_id"), "problem"
        )

    def requests(
        self, spark: SparkSession, subjects_csv: str | None = None
    ) -> DataFrame:
        """Build requests from a CSV whose header matches ``subject``, or from the defaults."""
        if not subjects_csv:
            return self.to_requests(
                create_local_df(spark, self.default_subjects, self.subject)
            )
        reader = spark.read.options(header=True, enforceSchema=False, mode="FAILFAST")
        return self.to_requests(
            reader.csv(subjects_csv, schemas.to_ddl(self.subject)).distinct()
        )


# Indicators and transit feeds are only usable if complete; a failed city or dataset can be skipped.
WEB_SOURCES = {
    "indicators": WebSource(
        subject={"country_code": "string"},
        default_subjects=list(zip(domain.COUNTRIES)),
        to_requests=endpoints.indicator_requests,
        timeout_s=30,
        on_failure="fail",
        reply=schemas.INDICATOR_REPLIES,
        judge=indicators.parse_replies,
        follow=endpoints.further_pages,
        only_whole=True,
    ),
    "weather": WebSource(
        subject=schemas.GEOCODED_LOCATION,
        default_subjects=domain.CAPITALS,
        to_requests=endpoints.weather_requests,
        timeout_s=15,
        on_failure="skip",
        reply=schemas.WEATHER_REPLIES,
        judge=weather.parse_replies,
    ),
    "statistics": WebSource(
        subject={"dataset_code": "string"},
        default_subjects=list(zip(domain.STATISTICS_DATASETS)),
        to_requests=endpoints.statistics_requests,
        timeout_s=60,
        on_failure="skip",
        reply=schemas.STATISTICS_REPLIES,
        judge=statistics.judge_replies,
    ),
    "transit": WebSource(
        subject={"feed": "string", "url": "string"},
        default_subjects=endpoints.TRANSIT_FEEDS.items(),
        to_requests=lambda feeds: feeds,
        timeout_s=120,
        on_failure="fail",
        reply=schemas.GTFS_ARCHIVES,
        judge=archives.verify,
        landed_by="archive_id",
    ),
}


def download(
    lake: Lakehouse, name: str, requests: DataFrame, provider: ResponseProvider
) -> DataFrame:
    """Fetch a source's requests, each with its ``run_at``, following pagination.

    Returns the stored responses, ready to be landed. Passing the same requests again resumes the
    download, fetching only those with a missing response, an error status or an invalid body.
    """
    source = WEB_SOURCES[name]
    paginator = source.follow and (
        lambda valid_df: source.follow(source.as_replies(valid_df))
    )
    target_path = lake.replies(name)
    timeout = source.timeout_s
    responses = fetch(
        requests,
        target_path,
        provider,
        timeout,
        judge=source.problems,
        follow=paginator,
    )
    return source.as_replies(responses)


def land(
    lake: Lakehouse,
    name: str,
    responses: DataFrame,
    on_failure: OnFailure | None = None,
) -> None:
    """Land the complete data in a source's responses, whether downloaded or pre-recorded.

    Afterwards, any invalid response raises ``FetchFailed`` if the source's policy is ``"fail"``;
    ``on_failure`` overrides that policy. Downloaded responses are landed incrementally.
    """
    source = WEB_SOURCES[name]
    if "problem" in responses.columns:
        _land_new_replies(lake, name, responses)
    else:
        LANDING_JOBS[name](lake, responses.select(*source.reply))
    if (on_failure or source.on_failure) == "fail":
        if "problem" not in responses.columns:
            label = format_string("reply %d", "reply_id")
            responses = materialize(source.problems(responses).withColumn("url", label))
        raise_on_failed_replies(responses)


def ingest(
    lake: Lakehouse,
    name: str,
    requests: DataFrame,
    provider: ResponseProvider,
    on_failure: OnFailure | None = None,
) -> None:
    """Run ``download`` and then ``land``. After a failure, retry with the same requests."""
    land(lake, name, download(lake, name, requests, provider), on_failure)


def _land_new_replies(lake: Lakehouse, name: str, responses: DataFrame) -> None:
    """Land the runs or archives that have new valid responses since the last successful load.

    The ledger is updated only afterwards, so an interrupted load is retried on the next call.
    """
    source = WEB_SOURCES[name]
    ledger = Ledger(lake.spark, lake.state(f"landed/{name}"), {"digest": "bigint"})
    batch_key = source.landed_by
    is_valid = col("problem").isNull()
    digest = xxhash64(*source.reply).alias("digest")
    with IntermediateTables() as intermediates:
        eligible = responses.filter(is_valid).select(batch_key, digest)
        if source.only_whole:
            incomplete = intermediates.store(
                responses.filter(~is_valid).select(batch_key).distinct()
            )
            eligible = eligible.join(incomplete, batch_key, "anti")
        new_digests = intermediates.store(
            eligible.join(ledger.read(), "digest", "anti")
        )
        if not new_digests.isEmpty():
            pending = responses.join(
                intermediates.store(new_digests.select(batch_key).distinct()),
                batch_key,
                "semi",
            )
            LANDING_JOBS[name](lake, pending.select(*source.reply))
            ledger.append(new_digests)
