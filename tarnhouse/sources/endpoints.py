"""Build requests for the four HTTP sources as DataFrames of request keys with a ``url`` column."""

from collections.abc import Collection, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    lit,
    sequence,
    when,
)

from tarnhouse.domain import HOME_FEED, INDICATORS
from tarnhouse.functions.json_values import parse_json
from tarnhouse.functions.times import wall_clock
from tarnhouse.sources.weather import MEASURES

# Default public endpoints, used unless the caller overrides them.
INDICATOR_SERVICE = "https://api.worldbank.org/v2"
WEATHER_SERVICE = "https://api.open-meteo.com/v1/forecast"
STATISTICS_SERVICE = (
    "https://ec.europa.eu/eurostat/api/dissemination/statistics/1.0/data"
)
TRANSIT_FEEDS = {HOME_FEED: "https://pid.cz/gtd/gtfs.zip"}

PAGE_SIZE = 1000


def indicator_url(
    service: str = INDICATOR_SERVICE, page_size: int = PAGE_SIZE
) -> Column:
    """Build the first-page URL of the series for each row's ``country_code`` and ``indicator``."""
    template = "%s/country/%s/indicator/%s?format=json&per_page=%d"
    return format_string(
        template, lit(service), "country_code", "indicator", lit(page_size)
    )


def indicator_requests(
    countries: DataFrame,
    service: str = INDICATOR_SERVICE,
    page_size: int = PAGE_SIZE,
    indicators: Collection[str] = tuple(INDICATORS),
) -> DataFrame:
    """Build one request per ``country_code`` and indicator."""
    request_keys = countries.withColumn("indicator", explode(lit(list(indicators))))
    return request_keys.withColumn("url", indicator_url(service, page_size))


def further_pages(replies: DataFrame) -> DataFrame:
    """Build requests for each series' remaining pages, using the page count on its first page."""
    parsed, body = parse_json(replies.filter(~col("url").contains("&page=")), "body")
    page_count = body[0]["pages"].as_type("int")
    pages = parsed.withColumn(
        "page", explode(when(page_count > 1, sequence(lit(2), page_count)))
    )
    return pages.withColumn("url", format_string("%s&page=%d", "url", "page"))


def weather_requests(cities: DataFrame, service: str = WEATHER_SERVICE) -> DataFrame:
    """Build one request per ``lat`` and ``lon`` for the current conditions, in local time."""
    url = format_string(
        "%s?latitude=%s&longitude=%s&current=%s&timezone=auto",
        lit(service),
        "lat",
        "lon",
        lit(",".join(MEASURES)),
    )
    return cities.withColumn("url", url)


def statistics_requests(
    datasets: DataFrame, service: str = STATISTICS_SERVICE
) -> DataFrame:
    """Build one request per ``dataset_code`` for data in TSV format."""
    url = format_string("%s/%s?format=TSV", lit(service), "dataset_code")
    return datasets.withColumn("url", url)


def cross_join_runs(requests: DataFrame, run_times: Iterable[datetime]) -> DataFrame:
    """Cross join the requests with the given UTC run start times, added as ``run_at``."""
    run_timestamps = array(*map(wall_clock, run_times)).cast("array<timestamp_ntz>")
    return requests.select(explode(run_timestamps).alias("run_at"), *requests.columns)
