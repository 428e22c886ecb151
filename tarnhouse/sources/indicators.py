"""Parse JSON responses from the indicator service into one raw snapshot per day.

Each snapshot holds the full history, so a single invalid response rejects the entire run.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    exists,
    inline,
    lit,
    struct,
    to_date,
    transform,
    when,
)

from tarnhouse.domain import INDICATORS
from tarnhouse.functions.json_values import parse_json
from tarnhouse.functions.text import lookup, parse_integer, parse_number
from tarnhouse.schemas import INDICATOR_VALUES
from tarnhouse.sources.runs import (
    LandingResult,
    log_problems,
    filter_to_latest_runs,
    get_stored_runs,
    status_problem,
)
from tarnhouse.storage.scratch import materialize
from tarnhouse.storage.table import Table, create_date_partitioned_table


def raw_indicators(spark: SparkSession, target: str) -> Table:
    """Return the raw indicator table, which holds one snapshot per day."""
    return create_date_partitioned_table(spark, target, INDICATOR_VALUES)


def land_indicators(replies: DataFrame, target: str) -> LandingResult:
    """Write each UTC day's latest successful run as its snapshot; report failed runs as problems.

    An existing snapshot is kept if that day's incoming runs are failed, empty or older.
    """
    parsed = materialize(parse_replies(replies))
    runs = materialize(compute_run_outcomes(parsed))
    failed_runs = runs.filter(col("outcome") == "failed")
    log_problems(failed_runs, "problem", "indicator runs failed")

    table = raw_indicators(replies.sparkSession, target)
    valid_runs = runs.filter(col("outcome") == "stored")
    latest = filter_to_latest_runs(
        parsed, valid_runs, get_stored_runs(table, valid_runs)
    )
    rows = latest.select("*", inline("figures")).withColumns(
        {
            "indicator_name": lookup(col("indicator"), INDICATORS),
            "ingestion_dt": col("run_at"),
        }
    )
    table.replace_partitions(rows)
    return LandingResult(rows.select(*table.schema), failed_runs)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each response into ``figures`` (year and value), setting ``problem`` if it is invalid.

    The expected body is ``[paging, records]``. Records with a null value are dropped.
    """
    parsed, body = parse_json(replies, "body")
    records = body[1].as_type("array<struct<date: string, value: string>>")
    figures = transform(
        F.filter("records", lambda record: record["value"].isNotNull()), _parse_record
    )
    has_parse_error = exists(
        "figures", lambda figure: figure["year"].isNull() | figure["value"].isNull()
    )
    problem = coalesce(
        status_problem(),
        when(
            col("figures").isNotNull(),
            when(has_parse_error, "an unreadable year or value"),
        )
        .when(~body.is_array(), "the body is not a JSON array")
        .when(body[1].has_value(), "no list of records"),
    )
    return (
        parsed.withColumn("records", records)
        .withColumn("figures", figures)
        .withColumn("problem", problem)
        .select("reply_id", "run_at", "country_code", "indicator", "figures", "problem")
    )


def compute_run_outcomes(parsed: DataFrame) -> DataFrame:
    """Compute each run's counts and ``outcome``: failed, empty, superseded that day, or stored."""
    is_valid = col("problem").isNull()
    runs = parsed.groupBy("run_at").agg(
        count("*").alias("replies"),
        count("problem").alias("failed_replies"),
        coalesce(F.sum(when(is_valid, array_size("figures"))), lit(0)).alias("records"),
        F.min("problem").alias("problem"),
    )
    valid_run_at = when(is_valid & (col("records") > 0), col("run_at"))
    latest_valid_run_at = F.max(valid_run_at).over(
        Window.partitionBy(to_date("run_at"))
    )
    outcome = (
        when(~is_valid, "failed")
        .when(col("records") == 0, "empty")
        .when(col("run_at") < latest_valid_run_at, "superseded")
        .otherwise("stored")
    )
    return runs.withColumn("outcome", outcome)


def _parse_record(record: Column) -> Column:
    return struct(
        parse_integer(record["date"]).alias("year"),
        parse_number(record["value"]).alias("value"),
    )
