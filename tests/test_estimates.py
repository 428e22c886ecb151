"""Check that estimates and samples are within their stated error bounds of the exact values."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from tarnhouse import schemas
from tarnhouse.analytics import approximate
from tarnhouse.inputs import read_table
from tarnhouse.models.crosscheck_sql import EXACT_SALES
from tarnhouse.reports import REPORTS
from tests.compare import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.samples import make_sale


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_products(spark, data_dir):
    exact_sql = f"""
        SELECT city, month, count(*), count(DISTINCT product_name) FROM ({EXACT_SALES})
        WHERE city IS NOT NULL AND product_name IS NOT NULL GROUP BY city, ROLLUP (month)
    """
    expected = {row[:3]: row[3] for row in fetch_sql_rows(exact_sql, data_dir)}
    result = REPORTS["approx_distinct_products"](spark, data_dir)
    actual = {row[:3]: row[3] for row in collect_rows(result)}
    assert actual == pytest.approx(expected, rel=0.05, abs=3)


def test_revenue_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT country_code, product_category, list_sort(list(revenue_eur)) FROM ({EXACT_SALES})
        WHERE currency IN ('EUR', 'CZK', 'PLN', 'HUF') GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in fetch_sql_rows(exact_sql, data_dir)}
    for row in collect_rows(REPORTS["approx_revenue_quantiles"](spark, data_dir)):
        revenues, count = groups.pop(row[:2]), row[2]
        assert count == len(revenues)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            lower_bound = revenues[max(math.floor((quantile - 0.005) * count), 1) - 1]
            upper_bound = revenues[
                min(math.ceil((quantile + 0.005) * count), count) - 1
            ]
            assert lower_bound <= estimate <= upper_bound
    assert not groups


def test_frequent_products(spark, data_dir):
    exact_sql = f"""
        SELECT country_code, product_name, count(*), sum(count(*)) OVER (PARTITION BY country_code)
        FROM ({EXACT_SALES}) WHERE country_code IS NOT NULL AND product_name IS NOT NULL
        GROUP BY 1, 2
    """
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(REPORTS["frequent_products"](spark, data_dir))
    }
    for country, product, count, total in fetch_sql_rows(exact_sql, data_dir):
        if (country, product) in actual:
            assert count >= 0.008 * total
            assert actual.pop((country, product)) == (
                pytest.approx(count, abs=0.002 * total),
                total,
            )
        else:
            assert count < 0.01 * total
    assert not actual


def test_frequent_products_are_detected_in_long_tail_distribution(spark):
    bucket = col("id") % 1000
    product = when(bucket < 10, "one in 100").when(bucket < 17, "seven in 1000")
    sales = spark.range(300_000).select(
        lit("CZ").alias("country_code"),
        product.otherwise(col("id").cast("string")).alias("product_name"),
    )
    expected = [("CZ", "one in 100", pytest.approx(3000, abs=600), 300_000)]
    assert collect_rows(approximate.frequent_products(sales)) == expected


def test_source_profile(spark, data_dir):
    actual = collect_rows(REPORTS["approx_source_profile"](spark, data_dir))
    assert len(actual) == 31
    for name, column, *metrics in actual:
        exact_sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {name}"
        [(row_count, null_count, distinct_count)] = fetch_sql_rows(exact_sql, data_dir)
        assert metrics == [
            row_count,
            null_count,
            pytest.approx(distinct_count, rel=0.05, abs=2),
        ]


def test_sample_is_stratified_by_city_and_independent_of_partitioning(
    spark, awkward_dir
):
    sales = read_table(spark, awkward_dir, "csv_sales")
    sample = collect_rows(approximate.sample_by_city(sales))
    assert_rows_equal(
        approximate.sample_by_city(sales.repartition(5, "quantity")), sample
    )

    assert Counter(row[:-2] for row in sample) <= Counter(collect_rows(sales))
    sizes = Counter(city for (city,) in collect_rows(sales.select("city")))
    expected = {
        (city, size, size / min(size, 50)): min(size, 50)
        for city, size in sizes.items()
    }
    assert Counter((row[2], *row[-2:]) for row in sample) == expected


def test_duplicate_and_distinct_rows_are_sampled_with_equal_probability(table):
    quantities = [0] * 60 + list(range(1, 61))
    rows = [
        make_sale(city=str(city), quantity=quantity)
        for city in range(200)
        for quantity in quantities
    ]
    sample = approximate.sample_by_city(table(schemas.CSV_SALES, *rows), size=10)
    duplicate_counts = sample.groupBy("city").agg(
        count_if(col("quantity") == 0).alias("drawn")
    )
    mean, variance = duplicate_counts.agg(avg("drawn"), F.variance("drawn")).first()
    assert mean == pytest.approx(5, abs=0.4) and variance == pytest.approx(2.3, abs=0.8)
