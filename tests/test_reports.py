"""Tests common to all reports: empty table handling and query plan scalability."""

import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from tarnhouse.reports import REPORTS
from tests.awkward_tables import write_empty_copy

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs and single-partition windows.
UNSCALABLE_PLAN_PATTERN = (
    r"Cartesian|NestedLoop|BatchEvalPython|Window .*\n(.*Sort .*\n)?.*SinglePartition"
)


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_copy(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        REPORTS[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan), plan


def test_detects_unscalable_plans(spark):
    ids_df = spark.range(0, 9, 1, 3)
    global_window_df = ids_df.select(row_number().over(Window.orderBy("id")))
    for df in (
        global_window_df,
        ids_df.join(ids_df.toDF("other"), col("id") < col("other")),
    ):
        with pytest.raises(AssertionError):
            assert_scalable_plan(df)


def test_sales_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("revenue_by_city")
    assert "GreaterThan(quantity,0), GreaterThan(unit_price,0.0)" in plan
    assert "product_name" not in plan and "Join" not in plan


def test_year_and_city_filters_are_pushed_down(plan_of):
    assert "GreaterThanOrEqual(year,2020)" in plan_of("gold_cost_of_living_comparison")
    assert "In(city, [Amsterdam," in plan_of("gold_city_economic_index")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("silver_sales", 0),
        ("silver_transport_stops", 0),
        ("silver_economic_indicators", 1),
        ("silver_weather_daily", 1),
        ("top_products", 2),
    ],
)
def test_models_have_expected_shuffle_count(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )


def test_top_products_applies_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of("top_products")


def test_quality_suite_scans_each_table_once(plan_of):
    assert (
        len(
            re.findall(r"^\(\d+\) Scan parquet", plan_of("quality_suite"), re.MULTILINE)
        )
        == 4
    )


@pytest.mark.parametrize(
    "name", ["gold_sales_analytics", "gold_population_growth_trends"]
)
def test_ranked_models_scan_source_table_once(spark, small_dir, name):
    report_df = REPORTS[name](spark, small_dir)
    report_df.collect()
    # Only executed scans get a ColumnarToRow node; the other branches reuse the shuffle exchange.
    assert (
        report_df._jdf.queryExecution().executedPlan().toString().count("ColumnarToRow")
        == 1
    )


def test_sales_sample_filters_rows_before_shuffle(spark, small_dir):
    plan = (
        REPORTS["sales_sample_by_city"](spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (
        "Exchange hashpartitioning" not in plan.toString().split("BroadcastHashJoin")[1]
    )
