"""Approximate aggregations and sampling of sales data, using bounded-size summaries per task."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    call_function,
    col,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tarnhouse.domain import RATES_TO_EUR
from tarnhouse.functions.fingerprints import row_hash
from tarnhouse.functions.sketches import distinct_sketch
from tarnhouse.functions.times import month_of
from tarnhouse.operators.joins import join_group_aggregates, null_safe_join
from tarnhouse.session import SMALL_TASKS, preferring
from tarnhouse.storage.scratch import materialize, materialized
from tarnhouse.storage.table import Table

# With this many buckets, a 50-row sample touches just over 1% of a large city's rows.
_SAMPLE_BUCKETS = 4096

PRODUCT_SKETCHES = {
    "city": "string",
    "line_count": "bigint",
    "sketch": "binary",
    "month": "date",
}

# Line revenue quantiles to report, and their accuracy (1 / maximum relative rank error).
QUANTILE_PROBABILITIES = {"p50_eur": 0.5, "p90_eur": 0.9, "p99_eur": 0.99}
_QUANTILE_ACCURACY = 2000

# Tracking this many products keeps the count error below 0.05% of a country's line items.
_TRACKED_PRODUCTS = 6000


def product_sketches(spark: SparkSession, path: str) -> Table:
    """Return the table that stores one bounded-size HLL sketch per city and month."""
    return Table(spark, path, PRODUCT_SKETCHES, ("month",))


def write_product_sketches(sales: DataFrame, path: str) -> None:
    """Write product sketches per city and month, overwriting the partitions ``sales`` covers."""
    sketches = (
        sales.dropna(subset=["city", "product_name"])
        .groupBy("city", month_of("sale_date").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            distinct_sketch("product_name").alias("sketch"),
        )
    )
    product_sketches(sales.sparkSession, path).replace_partitions(sketches)


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products per city and month. Rows with a null month hold city totals.

    For a custom period, pass only the sketches for those months; sales are not rescanned.
    """
    city_totals = sketches.groupBy("city").agg(
        F.sum("line_count").alias("line_count"), hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(city_totals, allowMissingColumns=True).select(
        "city",
        "month",
        "line_count",
        hll_sketch_estimate("sketch").alias("approx_products"),
    )


def compute_revenue_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 line revenue per country and category for EUR-converted sales."""
    quantiles = percentile_approx(
        "revenue_eur", list(QUANTILE_PROBABILITIES.values()), _QUANTILE_ACCURACY
    )
    return (
        sales.filter(col("currency").isin(*RATES_TO_EUR))
        .groupBy("country_code", "product_category")
        .agg(
            F.count("*").alias("line_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(QUANTILE_PROBABILITIES)
            ],
        )
    )


def frequent_products(sales: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return products whose share of a country's line items is at least ``min_support``.

    Counts are approximate, so products just below that share may also be included.
    """
    threshold = 0.9 * min_support
    k = lit(2 * math.ceil(1 / threshold))
    max_items_tracked = lit(_TRACKED_PRODUCTS)
    top_k = call_function("approx_top_k", col("product_name"), k, max_items_tracked)
    return (
        sales.dropna(subset=["country_code", "product_name"])
        .groupBy("country_code")
        .agg(top_k.alias("counters"), F.count("*").alias("country_lines"))
        .select(
            "country_code",
            inline("counters").alias("product_name", "approx_lines"),
            "country_lines",
        )
        .filter(col("approx_lines") >= threshold * col("country_lines"))
    )


def sample_by_city(raw_sales: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` rows per city; ``weight`` is the inverse sampling fraction.

    Positions are sampled from a logical ordering of each city's rows by hash bucket, then by column
    values. The ordering is independent of storage layout and gives each duplicate row its own
    chance of selection. Bucket counts locate the positions, so only matching buckets are shuffled.
    """
    bucket_keys = ["city", "bucket"]
    bucketed = raw_sales.withColumn(
        "bucket", pmod(row_hash(raw_sales.columns, seed), _SAMPLE_BUCKETS)
    )

    with (
        preferring(raw_sales.sparkSession, SMALL_TASKS),
        materialized(bucketed.groupBy(*bucket_keys).count()) as bucket_counts,
    ):
        cities = bucket_counts.groupBy("city").agg(F.sum("count").alias("city_lines"))
        cities = cities.withColumn("places", _sample_positions(size, seed))
        # Sort the buckets before the join widens each row with its city's sampled positions.
        with_positions = null_safe_join(
            _with_start_offset(bucket_counts, ["city"], ["bucket"]), cities, ["city"]
        )
        sampled_buckets = materialize(_filter_sampled_runs(with_positions))

    candidates = join_group_aggregates(bucketed, sampled_buckets, bucket_keys, "count")
    row_counts = candidates.groupBy(
        *raw_sales.columns, "bucket", "city_lines", "places"
    ).count()
    with_offsets = _with_start_offset(row_counts, bucket_keys, raw_sales.columns)
    sampled = _filter_sampled_runs(with_offsets).withColumn("place", explode("places"))
    weight = col("city_lines") / least("city_lines", lit(size))
    return sampled.select(*raw_sales.columns, "city_lines", weight.alias("weight"))


def _sample_positions(size: int, seed: int) -> Column:
    """Sample up to ``size`` distinct positions in ``[0, city_lines)`` using Floyd's algorithm."""

    def append_position(positions: Column, upper_bound: Column) -> Column:
        candidate = pmod(xxhash64("city", upper_bound, lit(seed)), upper_bound + 1)
        position = when(array_contains(positions, candidate), upper_bound).otherwise(
            candidate
        )
        return array_append(positions, position)

    upper_bounds = sequence(
        greatest(col("city_lines") - size, lit(0)), col("city_lines") - 1
    )
    return aggregate(upper_bounds, array().cast("array<bigint>"), append_position)


def _with_start_offset(
    runs: DataFrame, group_by: list[str], order_by: list[str]
) -> DataFrame:
    """Add ``first``, the zero-based start offset of each run of ``count`` rows within its group."""
    count = col("count")
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return runs.withColumn("first", F.sum(count).over(window) - count)


def _filter_sampled_runs(runs: DataFrame) -> DataFrame:
    """Keep runs containing a sampled position and convert ``places`` to offsets within each run."""
    count = col("count")
    run_positions = F.filter(
        "places", lambda pos: (pos - col("first")).between(0, count - 1)
    )
    return (
        runs.withColumn(
            "places", transform(run_positions, lambda pos: pos - col("first"))
        )
        .filter(F.size("places") > 0)
        .drop("first")
    )
