"""Queries that compute the silver and gold models directly from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.inputs import read_sales, read_table
from tarnhouse.models import bronze, gold_sales
from tarnhouse.models.views import publish_models


def _view(
    spark: SparkSession, data_dir: str, name: str, *models: bronze.BronzeModel
) -> DataFrame:
    inputs = {
        model.name: model.rows(read_table(spark, data_dir, model.source))
        for model in models
    }
    return publish_models(inputs, [name])[name]


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales lines with missing categories filled and revenue in euros."""
    return _view(spark, data_dir, "silver_sales", bronze.SALES)


def silver_economic_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five indicators pivoted into columns, by country and year."""
    return _view(spark, data_dir, "silver_economic_indicators", bronze.INDICATORS)


def silver_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather aggregates by city and local date."""
    return _view(spark, data_dir, "silver_weather_daily", bronze.WEATHER)


def silver_transport_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops inside the service area, labelled with their region."""
    return _view(spark, data_dir, "silver_transport_stops", bronze.STOPS)


def gold_sales_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's revenue, category shares and top five products, highest revenue first."""
    return _view(spark, data_dir, "gold_sales_analytics", bronze.SALES)


def gold_city_economic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capitals with their country's latest indicators and that year's daily weather."""
    return _view(
        spark, data_dir, "gold_city_economic_index", bronze.INDICATORS, bronze.WEATHER
    )


def gold_cost_of_living_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GDP per capita, inflation and unemployment by country and year, from 2020 onward."""
    return _view(spark, data_dir, "gold_cost_of_living_comparison", bronze.INDICATORS)


def gold_regional_development_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return development scores by country and year, from 2020 onward."""
    return _view(spark, data_dir, "gold_regional_development_score", bronze.INDICATORS)


def gold_population_growth_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's population growth from one available year to the next."""
    return _view(spark, data_dir, "gold_population_growth_trends", bronze.INDICATORS)


def gold_transport_hub_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop counts, fare zone counts and average coordinates by transit region."""
    return _view(spark, data_dir, "gold_transport_hub_analytics", bronze.STOPS)


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, active days and daily average by city. Revenue totals are safe to sum."""
    return gold_sales.revenue_by_city(read_sales(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue and its share of city revenue."""
    return gold_sales.category_share(read_sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top five products by revenue."""
    return gold_sales.top_products(read_sales(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products within each city by descending revenue."""
    return gold_sales.rank_products(read_sales(spark, data_dir))
