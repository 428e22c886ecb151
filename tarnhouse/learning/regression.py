"""Least-squares regressions computed from aggregates, so no group's rows are ever collected."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    greatest,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    sin,
    sqrt,
    to_date,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from tarnhouse.functions.numbers import EPSILON, snap_to_zero
from tarnhouse.models.silver import filter_valid_readings
from tarnhouse.schemas import LOCATION

DAYS_PER_YEAR = 365.25


def estimate_price_elasticity(sales: DataFrame) -> DataFrame:
    """Estimate the percentage change in quantity for a 1% price increase, per category.

    Prices are compared only within a product and currency. Elasticity is null if no price varies.
    """
    log_quantity = log("quantity")
    log_price = log("unit_price")
    product_stats = (
        sales.dropna(subset=["product_name", "currency"])
        .groupBy("product_category", "product_name", "currency")
        .agg(
            count("*").alias("lines"),
            regr_sxy(log_quantity, log_price).alias("covariation"),
            regr_sxx(log_quantity, log_price).alias("variation"),
        )
    )
    total_sxx = F.sum("variation")
    slope = when(total_sxx >= EPSILON, try_divide(F.sum("covariation"), total_sxx))
    return product_stats.groupBy("product_category").agg(
        F.sum("lines").alias("line_count"), snap_to_zero(slope).alias("elasticity")
    )


def fit_seasonal_temperature(readings: DataFrame, min_days: int = 30) -> DataFrame:
    """Fit ``mean_c + cos_c * cos(a) + sin_c * sin(a)`` to each city's daily mean temperatures.

    The angle ``a`` is 0 on 1 January 1970 and completes one cycle per year.
    """
    angle = 2 * math.pi * col("day") / DAYS_PER_YEAR
    daily_means = (
        filter_valid_readings(readings)
        .groupBy(*LOCATION, unix_date(to_date("timestamp")).alias("day"))
        .agg(avg("temperature_c").alias("t"))
        .withColumns({"cos": cos(angle), "sin": sin(angle)})
    )

    # Solve the normal equations for the centred variables using Cramer's rule.
    var_cos = var_pop("cos")
    var_sin = var_pop("sin")
    cov_cos_sin = covar_pop("cos", "sin")
    cov_cos_t = covar_pop("cos", "t")
    cov_sin_t = covar_pop("sin", "t")
    determinant = var_cos * var_sin - cov_cos_sin * cov_cos_sin
    cos_c = try_divide(cov_cos_t * var_sin - cov_sin_t * cov_cos_sin, determinant)
    sin_c = try_divide(cov_sin_t * var_cos - cov_cos_t * cov_cos_sin, determinant)
    residual_variance = var_pop("t") - cos_c * cov_cos_t - sin_c * cov_sin_t

    fits = daily_means.groupBy(*LOCATION).agg(
        count("*").alias("days"),
        (avg("t") - cos_c * avg("cos") - sin_c * avg("sin")).alias("mean_c"),
        cos_c.alias("cos_c"),
        sin_c.alias("sin_c"),
        sqrt(greatest(residual_variance, lit(0.0))).alias("rmse_c"),
    )
    return fits.filter(col("days") >= min_days)
