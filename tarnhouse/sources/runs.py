"""Shared helpers for snapshot jobs: select each day's latest run and report rejected input."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, lit, to_date, when

from tarnhouse.schemas import load_time_column
from tarnhouse.storage.scratch import materialize
from tarnhouse.storage.table import Table

log = logging.getLogger(__name__)

HTTP_OK = 200


class LandingResult(NamedTuple):
    """A job's landed rows and its rejected inputs, with the reason in ``problem``."""

    rows: DataFrame
    problems: DataFrame


def status_problem() -> Column:
    """Return an error message for a missing or non-200 HTTP status, otherwise null."""
    message = concat(lit("status "), col("status").cast("string"))
    return when(col("status").isNull(), "no answer").when(
        col("status") != HTTP_OK, message
    )


def filter_to_latest_runs(
    responses: DataFrame, valid_runs: DataFrame, stored_runs: DataFrame
) -> DataFrame:
    """Keep responses from each UTC day's latest run in ``valid_runs`` and add ``ingest_date``.

    A day is skipped if ``stored_runs`` has a later run, so runs can be loaded in any order.

    All responses belong to a few runs, so a shuffle by run would be heavily skewed. The selected
    runs are broadcast instead, which is safe because there is only one per calendar day.
    """
    runs = valid_runs.select("run_at").union(stored_runs.select("run_at"))
    runs_by_date = runs.groupBy(to_date("run_at").alias("ingest_date"))
    latest_runs = materialize(runs_by_date.agg(F.max("run_at").alias("run_at")))
    return responses.join(broadcast(latest_runs), "run_at")


def get_stored_runs(table: Table, runs: DataFrame) -> DataFrame:
    """Return the ``run_at`` of each stored row in the date partitions that ``runs`` cover."""
    partitions = table.partitions_of(
        runs.select(to_date("run_at").alias("ingest_date"))
    )
    return table.read(partitions).select(
        col(load_time_column(table.schema)).alias("run_at")
    )


def log_problems(df: DataFrame, column: str, label: str) -> None:
    """Log a count for each problem. ``column`` must have low cardinality; nulls are ignored."""
    counts = df.filter(col(column).isNotNull()).groupBy(column).count()
    for problem, count in sorted(counts.collect()):
        log.warning("%d %s: %s", count, label, problem)
