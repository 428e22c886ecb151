"""Gold models built on the silver economic indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lit, row_number, try_divide, year

from tarnhouse import domain
from tarnhouse.functions.numbers import percent_change, round_half_away
from tarnhouse.operators.ordering import with_preceding_weight
from tarnhouse.operators.rows import create_local_df, filter_to_max

# Score awarded for the highest GDP per capita, and per percentage point a rate is below 100.
GDP_SCORE_WEIGHT = 50
RATE_SCORE_WEIGHT = 0.25


def cost_of_living(
    indicators: DataFrame, since: int = domain.COMPARISON_START_YEAR
) -> DataFrame:
    """Return GDP per capita, inflation and unemployment by country and year."""
    gdp_per_capita = try_divide("gdp_usd", "population").alias("gdp_per_capita")
    df = indicators.filter(col("year") >= since)
    return df.select(
        "country_code", "year", gdp_per_capita, "inflation_pct", "unemployment_pct"
    )


def development_scores(comparison: DataFrame) -> DataFrame:
    """Score ``cost_of_living`` rows: 50% GDP per capita, 25% low inflation, 25% low unemployment.

    GDP per capita is normalized by its maximum across all countries and years. A null rate
    contributes 0, and deflation can push a score above 100.
    """
    max_gdp_per_capita = comparison.agg(F.max("gdp_per_capita")).scalar()
    score = (
        try_divide("gdp_per_capita", max_gdp_per_capita) * GDP_SCORE_WEIGHT
        + _inverse_rate_score("inflation_pct")
        + _inverse_rate_score("unemployment_pct")
    )
    return comparison.withColumn("development_score", round_half_away(score, 2))


def population_trends(indicators: DataFrame) -> DataFrame:
    """Compute population growth since the previous year with data, ordered by country and year."""
    population = col("population")
    prev_population = col("prev_year_population")
    country_window = Window.partitionBy("country_code").orderBy("year")
    valid_df = indicators.filter(population.isNotNull()).select(
        "country_code", "year", "population"
    )
    return (
        with_preceding_weight(valid_df, [col("country_code")], lit(1))
        .withColumn("prev_year_population", lag(population).over(country_window))
        .withColumn("growth_pct", percent_change(population, prev_population, 2))
        .withColumn("position", col("ahead") + row_number().over(country_window))
        .drop("ahead")
        .orderBy("position")
    )


def city_economic_index(
    indicators: DataFrame,
    weather_days: DataFrame,
    cities: Sequence[tuple[str, str]] = domain.INDEX_CITIES,
) -> DataFrame:
    """Join each (city, country) to the latest year's indicators and that year's daily weather.

    Each city has one row per day of weather data, or a single row if it has none. Cities whose
    country has no indicators for the latest year are dropped.
    """
    schema = {"city": "string", "country_code": "string"}
    cities_df = create_local_df(indicators.sparkSession, cities, schema)
    city_indicators_df = filter_to_max(indicators, "year").join(
        cities_df, "country_code"
    )
    # Filter on city explicitly, in addition to the join, so the predicate is pushed to the scan.
    weather_df = weather_days.filter(
        col("city").isin([name for name, _ in cities])
    ).select(
        "city",
        year("date").alias("year"),
        "avg_temperature_c",
        "total_precipitation_mm",
    )
    return city_indicators_df.join(weather_df, ["city", "year"], "left").select(
        "city", *indicators.columns, "avg_temperature_c", "total_precipitation_mm"
    )


def _inverse_rate_score(rate_column: str) -> Column:
    return greatest(100 - col(rate_column), lit(0.0)) * RATE_SCORE_WEIGHT
