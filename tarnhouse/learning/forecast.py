"""Forecast daily revenue per city as an exponentially weighted level times weekday seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tarnhouse.models.silver import total_revenue
from tarnhouse.storage.scratch import materialize

HORIZON_DAYS = 28

# Half-life of the exponential decay used to estimate the level.
HALF_LIFE_DAYS = 56

# Cap daily revenue at this multiple of the city's mean to limit outliers, e.g. misplaced decimals.
SPIKE_FACTOR = 4

# Minimum averaging window, so that a single sale does not inflate a new city's level.
MIN_HISTORY_DAYS = 28

# Number of sales days at which a city's own seasonality and the pooled one have equal weight.
POOLING_DAYS = 365


def compute_daily_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` by city and sale date, excluding null cities."""
    with_city = sales.filter(col("city").isNotNull())
    return with_city.groupBy("city", "sale_date").agg(
        total_revenue().cast("double").alias("revenue")
    )


def forecast(
    daily_revenue: DataFrame, start: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict ``forecast_eur`` for ``horizon`` days from ``start``, using only earlier data."""
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    age = datediff(lit(start), "sale_date")
    revenue_cap = SPIKE_FACTOR * avg("revenue").over(Window.partitionBy("city"))
    weighted = least("revenue", revenue_cap) * F.pow(lit(decay), age - 1)
    weekday_totals = [
        F.sum(when(F.weekday("sale_date") == weekday, col("weighted")).otherwise(0.0))
        for weekday in range(7)
    ]
    # Days without sales count as zero, so sum the weights of every day since the first sale.
    history_days = greatest(F.max(age), lit(MIN_HISTORY_DAYS))
    total_weight = (1 - F.pow(lit(decay), history_days)) / (1 - decay)
    city_stats = materialize(
        daily_revenue.filter(age > 0)
        .withColumn("weighted", weighted)
        .groupBy("city")
        .agg(
            array(*[7 * total / total_weight for total in weekday_totals]).alias(
                "own_week"
            ),
            (F.sum("weighted") / total_weight).alias("level"),
            (count("*") / (count("*") + POOLING_DAYS)).alias("trust"),
        )
    )
    factors = [
        try_divide(F.sum(col("own_week")[day]), F.sum("level")) for day in range(7)
    ]
    pooled_factors = lit([factor or 0.0 for factor in city_stats.agg(*factors).first()])

    weekday = F.weekday("sale_date")
    weight = col("trust")
    local = col("own_week")[weekday]
    pooled = col("level") * pooled_factors[weekday]
    return (
        city_stats.withColumn("ahead", explode(sequence(lit(0), lit(horizon - 1))))
        .withColumn("sale_date", date_add(lit(start), "ahead"))
        .select(
            "city",
            "sale_date",
            (weight * local + (1 - weight) * pooled).alias("forecast_eur"),
        )
    )


def backtest(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon`` days, alongside actuals and a weekly seasonal naive baseline."""
    daily = materialize(compute_daily_revenue(sales))
    (last_date,) = daily.agg(F.max("sale_date")).first()
    start = (last_date or date.today()) - timedelta(days=horizon - 1)
    naive_date = date_add(lit(start), datediff("sale_date", lit(start)) % 7 - 7)
    return (
        forecast(daily, start, horizon)
        .withColumn("naive_date", naive_date)
        .join(
            daily.toDF("city", "sale_date", "actual_eur"), ["city", "sale_date"], "left"
        )
        .join(
            daily.toDF("city", "naive_date", "naive_eur"),
            ["city", "naive_date"],
            "left",
        )
        .select("city", "sale_date", "actual_eur", "naive_eur", "forecast_eur")
        .fillna(0.0)
    )
