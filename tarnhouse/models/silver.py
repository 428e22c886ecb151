"""Silver models: bronze rows cleaned and reshaped for analysis."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, to_date, when

from tarnhouse import domain
from tarnhouse.functions.geo import is_in_box
from tarnhouse.functions.numbers import money_sum, snap_to_zero
from tarnhouse.functions.text import lookup
from tarnhouse.schemas import SALES_LINE


def sales(
    lines: DataFrame, rates: Mapping[str, float] = domain.RATES_TO_EUR
) -> DataFrame:
    """Keep sales lines with a date and a positive quantity and price, and add revenue columns.

    Lines whose currency has no exchange rate are kept with a ``revenue_eur`` of 0.
    """
    is_valid = (
        col("sale_date").isNotNull() & (col("quantity") > 0) & (col("unit_price") > 0)
    )
    revenue_local = col("quantity") * col("unit_price")
    exchange_rate = coalesce(lookup(col("currency"), rates), lit(0.0))
    return (
        lines.filter(is_valid)
        .fillna({"product_category": domain.UNKNOWN_CATEGORY})
        .select(
            *SALES_LINE,
            (revenue_local * exchange_rate).alias("revenue_eur"),
            revenue_local.alias("revenue_local"),
            "_filename",
            "_ingested_at",
        )
    )


def total_revenue() -> Column:
    """Return an aggregate expression for the exact sum of ``revenue_eur``."""
    return money_sum(col("revenue_eur"))


def economic_indicators(values: DataFrame) -> DataFrame:
    """Pivot indicators into columns by country and year, taking the max value across revisions."""
    agg_exprs = [
        F.max(when(col("indicator_name") == name, col("value"))).alias(name)
        for name in domain.INDICATORS.values()
    ]
    return (
        values.filter(col("year").isNotNull())
        .groupBy("country_code", "year")
        .agg(*agg_exprs)
    )


def weather_daily(readings: DataFrame, *more_measures: Column) -> DataFrame:
    """Average temperature, humidity and wind, and sum precipitation, by city and local date."""
    return (
        readings.filter(col("timestamp").isNotNull())
        .groupBy("city", "country", to_date("timestamp").alias("date"))
        .agg(
            snap_to_zero(avg("temperature_c")).alias("avg_temperature_c"),
            snap_to_zero(avg("humidity_pct")).alias("avg_humidity_pct"),
            snap_to_zero(F.sum("precipitation_mm")).alias("total_precipitation_mm"),
            snap_to_zero(avg("wind_speed_kmh")).alias("avg_wind_speed_kmh"),
            *more_measures,
        )
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null timestamp and a temperature in the plausible range."""
    is_plausible = col("temperature_c").between(*domain.PLAUSIBLE_TEMPERATURE_C)
    return readings.filter(col("timestamp").isNotNull() & is_plausible)


def transport_stops(
    stops: DataFrame,
    area: domain.BoundingBox = domain.SERVICE_AREA,
    regions: Sequence[tuple[str, domain.BoundingBox]] = domain.REGION_BOXES,
    elsewhere: str = domain.OUTLYING_REGION,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the stops inside ``area``, labelled with the first matching entry in ``regions``.

    ``elsewhere`` is the default label for unmatched stops. ``keep`` lists extra columns to pass
    through, such as the feed.
    """
    lat, lon = col("stop_lat"), col("stop_lon")
    labels = [when(is_in_box(box, lat, lon), name) for name, box in regions]
    region = coalesce(*labels, lit(elsewhere)).alias("region")
    return stops.filter(is_in_box(area, lat, lon)).select(
        *keep, "stop_id", "stop_name", "stop_lat", "stop_lon", "zone_id", region
    )
