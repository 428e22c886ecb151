"""Queries that run the machine learning models on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.inputs import read_latest_snapshots, read_sales, read_table
from tarnhouse.learning import assortment, categories, clustering, forecast, regression
from tarnhouse.models import silver


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's known category and the category predicted from its name."""
    return categories.predict_categories(read_table(spark, data_dir, "csv_sales"))


def forecast_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's last four weeks of revenue, alongside actuals and a naive baseline."""
    return forecast.backtest(read_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return regression.estimate_price_elasticity(read_sales(spark, data_dir))


def seasonal_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's annual temperature curve, a baseline for imputation and outlier detection."""
    return regression.fit_seasonal_temperature(
        read_table(spark, data_dir, "weather_readings")
    )


def economy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group country-year pairs into four clusters by their economic indicators."""
    indicator_values = read_table(spark, data_dir, "indicator_values")
    return clustering.cluster_economies(silver.economic_indicators(indicator_values))


def stop_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current stops by location into twenty compact service areas."""
    return clustering.cluster_service_areas(
        *read_latest_snapshots(spark, data_dir, "gtfs_stops")
    )


def assortment_suggestions(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Recommend five new products per city as of ``cutoff`` and flag those it later sold."""
    return assortment.backtest(read_sales(spark, data_dir), cutoff)
