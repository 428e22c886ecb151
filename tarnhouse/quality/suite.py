"""Run all data quality checks on the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tarnhouse.operators.rows import union_all
from tarnhouse.quality.checks import offenders, evaluate_checks
from tarnhouse.quality.rules import CHECKS_BY_TABLE


def run_all_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one result row per check, scanning each of the given raw tables once.

    Failures are reported as rows, so a failed check never prevents the others from running.
    """
    return union_all(
        evaluate_checks(df, CHECKS_BY_TABLE[name]) for name, df in tables.items()
    )


def get_failing_rows(tables: Mapping[str, DataFrame], check_name: str) -> DataFrame:
    """Return the failing rows or duplicate keys counted by the named check."""
    for table_name, df in tables.items():
        for check in CHECKS_BY_TABLE[table_name].checks:
            if check.name == check_name:
                return offenders(df, check)
    raise KeyError(f"none of the tables has a check named {check_name!r}")
