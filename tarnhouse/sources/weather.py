"""Parse JSON responses from the weather service into one raw snapshot per day.

Cities are independent, so an invalid response drops only that city's reading.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tarnhouse.functions.json_values import parse_json
from tarnhouse.functions.times import parse_wall_clock
from tarnhouse.schemas import GEOCODED_LOCATION, WEATHER_READINGS
from tarnhouse.sources.runs import (
    LandingResult,
    log_problems,
    filter_to_latest_runs,
    get_stored_runs,
    status_problem,
)
from tarnhouse.storage.scratch import materialize
from tarnhouse.storage.table import Table, create_date_partitioned_table

# Maps the API's current-conditions fields to output column names.
MEASURES = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_kmh",
}


def raw_weather(spark: SparkSession, target: str) -> Table:
    """Return the raw weather table, which holds one snapshot per day."""
    return create_date_partitioned_table(
        spark, target, GEOCODED_LOCATION | WEATHER_READINGS
    )


def land_weather(replies: DataFrame, target: str) -> LandingResult:
    """Write daily snapshots from the responses, leaving other date partitions unchanged."""
    table = raw_weather(replies.sparkSession, target)
    result = build_daily_snapshots(replies, table)
    table.replace_partitions(result.rows)
    return result


def build_daily_snapshots(replies: DataFrame, table: Table) -> LandingResult:
    """Return the readings from each UTC day's latest non-empty run, and the skipped requests.

    Runs older than that day's existing snapshot in ``table`` produce no rows.
    """
    parsed = materialize(parse_replies(replies))
    log_problems(parsed, "problem", "weather replies skipped")
    valid = parsed.filter(col("problem").isNull()).drop("reply_id", "problem")
    rows = filter_to_latest_runs(valid, valid, get_stored_runs(table, valid))
    return LandingResult(
        rows.withColumnRenamed("run_at", "_ingested_at"), get_skipped_requests(parsed)
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each response into a reading, setting ``problem`` if it is invalid.

    The timestamp is the city's local time, falling back to ``run_at`` if the response has none.
    """
    parsed, body = parse_json(replies, "body")
    current = body["current"]
    timestamp = when(col("time").isNotNull(), parse_wall_clock(col("time")))
    problem = coalesce(
        status_problem(),
        when(~body.is_object(), "the body is not a JSON object"),
        when(~current.is_object() & current.is_present(), "no current conditions"),
    )
    return parsed.withColumn("time", current["time"].as_type("string")).select(
        "reply_id",
        "run_at",
        *GEOCODED_LOCATION,
        timestamp.otherwise(col("run_at")).alias("timestamp"),
        *[current[key].as_number().alias(name) for key, name in MEASURES.items()],
        problem.alias("problem"),
    )


def get_skipped_requests(parsed: DataFrame) -> DataFrame:
    """Return the parsed responses that produced no valid reading."""
    skipped = parsed.filter(col("problem").isNotNull())
    return skipped.select("reply_id", "run_at", "city", "country", "problem")
