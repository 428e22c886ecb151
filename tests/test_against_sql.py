"""Check every query that has reference SQL against the result of running that SQL in DuckDB."""

from importlib import import_module

import pytest

from tarnhouse.reports import discover_queries
from tests.compare import assert_matches_sql

PACKAGES = ("models", "quality", "sources", "plans", "analytics", "learning")


@pytest.mark.parametrize("package", PACKAGES)
def test_queries_match_reference_sql(check_each, data_dir, package):
    queries = discover_queries(import_module(f"tarnhouse.{package}.queries"))
    statements = vars(import_module(f"tarnhouse.{package}.crosscheck_sql"))

    def check_query(spark, name):
        assert_matches_sql(
            queries[name](spark, data_dir), statements[name.upper()], data_dir
        )

    check_each([name for name in queries if name.upper() in statements], check_query)
