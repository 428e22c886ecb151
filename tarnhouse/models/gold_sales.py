"""The gold sales report and its three component aggregations, built on silver sales.

Amounts stay decimal until output, so floating-point error cannot affect ties or rounding.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    inline_outer,
    lit,
    struct,
    when,
)

from tarnhouse.functions.numbers import rounded_quotient
from tarnhouse.models.silver import total_revenue
from tarnhouse.operators.ordering import with_row_number, with_preceding_weight
from tarnhouse.operators.rows import cast_decimals_to_double, top_per_group

TOP_PRODUCTS = 5

_BY_DAY = ["city", "country_code", "sale_date"]
_BY_CATEGORY = ["city", "product_category"]
_BY_PRODUCT = ["city", "product_name"]
_GRAINS = [_BY_DAY, _BY_CATEGORY, _BY_PRODUCT]


def revenue_by_city(sales: DataFrame) -> DataFrame:
    """Return total revenue, active days and average revenue per active day by city and country."""
    return cast_decimals_to_double(
        _aggregate_city_totals(_aggregate_revenue(sales, _BY_DAY))
    )


def category_share(sales: DataFrame) -> DataFrame:
    """Return each category's revenue and its percentage of city revenue.

    Cities with the same name in different countries are grouped together.
    """
    return cast_decimals_to_double(
        _compute_category_shares(_aggregate_revenue(sales, _BY_CATEGORY))
    )


def top_products(sales: DataFrame, count: int = TOP_PRODUCTS) -> DataFrame:
    """Return each city's top ``count`` products by revenue, breaking ties by product name."""
    top_df = _select_top_products(_aggregate_revenue(sales, _BY_PRODUCT), count)
    revenue = col("revenue").cast("double").alias("product_revenue_eur")
    return top_df.select("city", "rank", "product_name", revenue)


def rank_products(sales: DataFrame) -> DataFrame:
    """Rank all products as in ``top_products``, splitting skewed cities across several tasks."""
    ranked_df = with_row_number(
        _aggregate_revenue(sales, _BY_PRODUCT), _product_sort_order(), "rank", ["city"]
    )
    revenue = col("revenue").cast("double").alias("product_revenue_eur")
    return ranked_df.select("city", "rank", "product_name", revenue)


def sales_analytics(sales: DataFrame, count: int = TOP_PRODUCTS) -> DataFrame:
    """Return city totals with one row per combination of the city's categories and top products.

    Rows are ordered by ``position``: city revenue, then category revenue, both descending. Totals
    repeat across rows, so use ``revenue_by_city`` for sums. Evaluation is fully lazy, and reading
    the result scans the sales once.
    """
    city_total = col("total_revenue_eur")
    category_total = col("category_revenue_eur")
    # Each category row is later exploded into one row per top product of its city.
    row_weight = coalesce(array_size("products"), lit(1))
    sort_keys = [-city_total, category_total.isNull(), -category_total]
    summary_df = with_preceding_weight(
        _build_city_summary(sales, count), sort_keys, row_weight
    )
    ranked_df = summary_df.select(
        "city",
        "country_code",
        city_total,
        "active_days",
        _daily_average(city_total, col("active_days")),
        "product_category",
        category_total,
        _city_share_pct(category_total),
        inline_outer("products"),
        (col("ahead") + 1).alias("position"),
    )
    # Tiebreakers prevent skew when many rows share a position, e.g. all cities without revenue.
    return cast_decimals_to_double(ranked_df).orderBy(
        "position", *_BY_CATEGORY, desc("top_product_revenue_eur"), "top_product"
    )


def _aggregate_revenue(sales: DataFrame, keys: list[str]) -> DataFrame:
    return sales.groupBy(*keys).agg(total_revenue().alias("revenue"))


def _aggregate_city_totals(daily_df: DataFrame) -> DataFrame:
    total = F.sum("revenue")
    active_days = F.count("*")
    return daily_df.groupBy("city", "country_code").agg(
        total.alias("total_revenue_eur"),
        active_days.alias("active_days"),
        _daily_average(total, active_days),
    )


def _daily_average(total: Column, active_days: Column) -> Column:
    return rounded_quotient(total, active_days, 2).alias("daily_avg_revenue_eur")


def _compute_category_shares(categories_df: DataFrame) -> DataFrame:
    city_revenue = F.sum("revenue").over(Window.partitionBy("city"))
    return categories_df.withColumn("city_revenue", city_revenue).select(
        *_BY_CATEGORY,
        col("revenue").alias("category_revenue_eur"),
        _city_share_pct(col("revenue")),
    )


def _city_share_pct(revenue: Column) -> Column:
    return rounded_quotient(revenue * 100, col("city_revenue"), 1).alias(
        "category_share_pct"
    )


def _product_sort_order() -> list[Column]:
    return [desc("revenue"), asc_nulls_last("product_name")]


def _select_top_products(products_df: DataFrame, count: int) -> DataFrame:
    return top_per_group(products_df, ["city"], _product_sort_order(), count)


def _aggregate_by_grain(sales: DataFrame, count: int) -> DataFrame:
    """Aggregate each city's revenue by country, by category and by top product in a single scan.

    The ``grain`` column is the index in ``_GRAINS`` of the row's initial grouping keys.
    """
    keys = [*_BY_DAY, "product_category", "product_name"]

    def build_grain_key(grain: list[str]) -> Column:
        # A null city keeps its totals, but its categories and products collapse to a null key.
        keep_keys = lit(grain == _BY_DAY) | col("city").isNotNull()
        key_cols = [
            when(keep_keys & lit(key in grain), col(key)).alias(key) for key in keys
        ]
        return struct(*key_cols, lit(_GRAINS.index(grain)).alias("grain"))

    exploded_df = sales.select(
        "revenue_eur", inline(array(*map(build_grain_key, _GRAINS)))
    )
    # The top-N filter only affects products; each day or category is a single-row group.
    partition_keys = [*_BY_DAY, "product_category", "grain"]
    top_df = top_per_group(
        _aggregate_revenue(exploded_df, [*keys, "grain"]),
        partition_keys,
        _product_sort_order(),
        count,
    )
    return top_df.groupBy(
        "city", "country_code", "product_category", "product_name", "grain"
    ).agg(F.sum("revenue").alias("revenue"), F.count("sale_date").alias("active_days"))


def _build_city_summary(sales: DataFrame, count: int) -> DataFrame:
    """Combine each city's totals with each of its categories and an array of its top ``products``.

    Uses a window because each join would recompute the final aggregation. The collected arrays
    stay small: at most ``count`` products, and one total per country with a city of that name.
    """
    revenue = col("revenue")
    window = Window.partitionBy("city")
    has_city = col("city").isNotNull()

    def when_grain(grain: list[str], value: Column) -> Column:
        return when(col("grain") == _GRAINS.index(grain), value)

    totals = struct("country_code", revenue.alias("total_revenue_eur"), "active_days")
    product = struct(
        col("product_name").alias("top_product"),
        revenue.alias("top_product_revenue_eur"),
    )
    summary_df = _aggregate_by_grain(sales, count).select(
        *_BY_CATEGORY,
        "grain",
        when(has_city, revenue).alias("category_revenue_eur"),
        F.sum(when_grain(_BY_CATEGORY, revenue)).over(window).alias("city_revenue"),
        when(
            has_city, collect_list(when_grain(_BY_PRODUCT, product)).over(window)
        ).alias("products"),
        collect_list(when_grain(_BY_DAY, totals)).over(window).alias("totals"),
    )
    categories_df = summary_df.filter(col("grain") == _GRAINS.index(_BY_CATEGORY))
    return categories_df.select("*", inline("totals")).drop("grain", "totals")
