"""Exact sales reports. Throughout this module, ``sales`` refers to silver-layer sales."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count_distinct,
    datediff,
    desc,
    grouping,
    last,
    lit,
    struct,
    to_date,
    trim,
    try_divide,
    unix_date,
    upper,
    when,
    year,
)

from tarnhouse.domain import RATES_TO_EUR
from tarnhouse.functions.times import month_of
from tarnhouse.models import bronze
from tarnhouse.models.silver import total_revenue
from tarnhouse.operators.joins import join_group_aggregates
from tarnhouse.operators.ordering import with_running_totals
from tarnhouse.operators.rows import cast_decimals_to_double
from tarnhouse.storage.scratch import materialize


def rollup(sales: DataFrame) -> DataFrame:
    """Roll up line count, revenue and distinct products by country, city and month.

    ``level`` distinguishes subtotal rows from groups whose key is null in the data.
    """
    level = (
        when(grouping("month") == 0, "month")
        .when(grouping("city") == 0, "city")
        .when(grouping("country_code") == 0, "country")
        .otherwise("total")
    )
    keys = ["country_code", "city", "month"]
    # The rollup expands each row into four, so pre-aggregate to monthly product totals first.
    product_totals = (
        sales.withColumn("month", month_of("sale_date"))
        .groupBy(*keys, "product_name")
        .agg(F.count("*").alias("lines"), total_revenue().alias("revenue"))
    )
    totals = product_totals.rollup(*keys).agg(
        level.alias("level"),
        F.sum("lines").alias("line_count"),
        F.sum("revenue").cast("double").alias("revenue_eur"),
        count_distinct("product_name").alias("products"),
    )
    return totals.select("level", *keys, "line_count", "revenue_eur", "products")


def compute_rolling_revenue(sales: DataFrame) -> DataFrame:
    """Compute daily, rolling (7 and 28 calendar days) and year-to-date revenue per city.

    Each rolling sum is the difference of two running totals, so cost is independent of window size.
    """
    city_keys = ["city", "country_code"]
    day = col("day")
    city_window = Window.partitionBy(*city_keys).orderBy(day)
    ytd_window = Window.partitionBy(*city_keys, year("sale_date")).orderBy(day)

    def rolling_sum(days: int) -> Column:
        prior_total = last("so_far").over(
            city_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return col("so_far") - coalesce(prior_total, lit(0))

    totals = (
        sales.groupBy(*city_keys, "sale_date")
        .agg(total_revenue().alias("revenue_eur"))
        .withColumn("day", unix_date("sale_date"))
        .withColumn("so_far", F.sum("revenue_eur").over(city_window))
        .withColumns(
            {"revenue_7d_eur": rolling_sum(7), "revenue_28d_eur": rolling_sum(28)}
        )
        .withColumn("revenue_ytd_eur", F.sum("revenue_eur").over(ytd_window))
    )
    return cast_decimals_to_double(totals.drop("day", "so_far"))


def assign_abc_classes(sales: DataFrame, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share.

    Class A covers the first ``a_pct`` percent of revenue, B up to ``b_pct``, and C the rest.
    """
    valid_sales = sales.filter(col("product_name").isNotNull())
    product_totals = valid_sales.groupBy("product_name").agg(
        total_revenue().alias("revenue")
    )
    measures = {"products": lit(1), "revenue": col("revenue")}
    ranked = with_running_totals(
        product_totals, [desc("revenue"), "product_name"], measures
    )

    running_total = col("running_revenue")
    total = col("total_revenue")
    scaled_prior_total = (running_total - col("revenue")) * 100
    abc_class = (
        when(scaled_prior_total < total * a_pct, "A")
        .when(scaled_prior_total < total * b_pct, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_name",
        col("revenue").cast("double").alias("revenue_eur"),
        col("running_products").alias("rank"),
        try_divide(running_total.cast("double"), total.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def summarize_unconverted_sales(
    sales: DataFrame, supported_currencies: Collection[str] = tuple(RATES_TO_EUR)
) -> DataFrame:
    """Summarize sales with no exchange rate (valued at 0 EUR) and suggest the likely currency."""
    currency = col("currency")
    normalized = upper(trim(currency))
    return (
        sales.filter(currency.isNull() | ~currency.isin(*supported_currencies))
        .groupBy("currency", "country_code", month_of("sale_date").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum("revenue_local").alias("revenue_local"),
        )
        .withColumn(
            "likely_currency", when(normalized.isin(*supported_currencies), normalized)
        )
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 10, min_group_size: int = 5
) -> DataFrame:
    """Find sales priced over ``factor`` times above or below the median per product and currency.

    The exact median is derived from cumulative counts over distinct prices. This avoids sorting a
    high-volume product's rows, which could otherwise end up in a single skewed task.
    """
    keys = ["product_name", "currency"]
    price = col("unit_price")
    median = col("median_price")
    sales = sales.dropna(subset=keys).select(
        "sale_date", "city", *keys, "unit_price", "_filename"
    )
    price_counts = sales.groupBy(*keys, "unit_price").count()
    cumulative_counts = with_running_totals(
        price_counts, ["unit_price"], {"lines": col("count")}, keys
    )

    running_count = col("running_lines")
    total = col("total_lines")
    is_median = (running_count * 2 >= total) & (
        (running_count - col("count")) * 2 < total
    )
    medians = materialize(
        cumulative_counts.filter(is_median & (total >= min_group_size)).select(
            *keys, price.alias("median_price"), total.alias("group_lines")
        )
    )
    sales_with_median = join_group_aggregates(sales, medians, keys, size="group_lines")
    return sales_with_median.filter(
        (price > median * factor) | (price * factor < median)
    )


def compute_arrival_delays(
    raw_sales: DataFrame, late_after_days: int = bronze.SALES.batch_size
) -> DataFrame:
    """Summarize the delay in days from sale to ingestion, per country and ingestion month.

    Delays are whole days, so counting rows per delay gives a small histogram from which exact
    quantiles can be computed.
    """
    keys = ["country_code", "ingest_month"]
    delay = col("delay")
    count = col("count")
    ingest_date = to_date("_ingested_at")
    window = Window.partitionBy(*keys)
    delay_counts = (
        raw_sales.filter(col("sale_date").isNotNull())
        .withColumn("ingest_month", month_of(ingest_date))
        .groupBy(*keys, datediff(ingest_date, "sale_date").alias("delay"))
        .count()
        .withColumn("so_far", F.sum(count).over(window.orderBy(delay)))
        .withColumn("total", F.sum(count).over(window))
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, delay))

    return delay_counts.groupBy(*keys).agg(
        F.sum(count).alias("line_count"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max(delay).alias("max_days"),
        F.sum(when(delay > late_after_days, count).otherwise(0)).alias("late_lines"),
        F.sum(when(delay < 0, count).otherwise(0)).alias("future_lines"),
    )


def compute_rain_effect(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate sales by country, category and daily weather (wet, dry or unknown)."""
    join_keys = ["city", "country_code", "sale_date"]
    daily_rain = readings.groupBy(
        "city",
        col("country").alias("country_code"),
        to_date("timestamp").alias("sale_date"),
    ).agg(F.max("precipitation_mm").alias("rain"))
    daily_sales = sales.groupBy(*join_keys, "product_category").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        total_revenue().alias("euros"),
    )
    day_kind = (
        when(col("rain").isNull(), "unknown")
        .when(col("rain") > 0, "wet")
        .otherwise("dry")
    )
    return (
        daily_sales.join(daily_rain, join_keys, "left")
        .groupBy("country_code", "product_category", day_kind.alias("day_kind"))
        .agg(
            F.sum("lines").alias("line_count"),
            (F.sum("units") / F.sum("lines")).alias("avg_quantity"),
            F.sum("euros").cast("double").alias("revenue_eur"),
        )
    )


def compute_revenue_per_capita(sales: DataFrame, indicators: DataFrame) -> DataFrame:
    """Compute monthly revenue per 1,000 people, using the latest population as of that year."""
    monthly_revenue = (
        sales.filter(col("country_code").isNotNull())
        .groupBy("country_code", month_of("sale_date").alias("month"))
        .agg(total_revenue().cast("double").alias("revenue_eur"))
    )
    # Each country has only one entry per year, so use an array lookup to avoid a range join.
    population_entry = struct(col("year").alias("population_year"), "population")
    population_history = (
        indicators.filter(col("population") > 0)
        .groupBy("country_code")
        .agg(collect_list(population_entry).alias("figures"))
    )
    eligible_entries = F.filter(
        "figures", lambda entry: entry["population_year"] <= year("month")
    )
    return (
        monthly_revenue.join(population_history, "country_code", "left")
        .withColumn("latest", array_max(eligible_entries))
        .select(*monthly_revenue.columns, "latest.*")
        .withColumn("revenue_per_1000", col("revenue_eur") * 1000 / col("population"))
    )
