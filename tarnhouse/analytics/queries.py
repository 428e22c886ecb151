"""Entry points that run the analytics reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarnhouse.analytics import (
    approximate,
    economy,
    feeds,
    network,
    sales,
    timetable,
    weather,
)
from tarnhouse.inputs import read_latest_snapshots, read_sales, read_table
from tarnhouse.models import silver
from tarnhouse.sources.statistics import unpivot_replies
from tarnhouse.storage.scratch import create_scratch_dir


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by country, city and month, with subtotals and a grand total."""
    return sales.rollup(read_sales(spark, data_dir))


def rolling_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per city with rolling and year-to-date totals."""
    return sales.compute_rolling_revenue(read_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return sales.assign_abc_classes(read_sales(spark, data_dir))


def unconverted_currency_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales reported as 0 EUR because their currency has no exchange rate."""
    return sales.summarize_unconverted_sales(read_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced far from the product's median, e.g. due to a misplaced decimal point."""
    return sales.find_price_outliers(read_sales(spark, data_dir))


def sales_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales ingestion delays, which determine the bronze refresh lookback window."""
    return sales.compute_arrival_delays(read_table(spark, data_dir, "csv_sales"))


def rain_effect_on_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales on wet and dry days per country and category."""
    readings = read_table(spark, data_dir, "weather_readings")
    return sales.compute_rain_effect(read_sales(spark, data_dir), readings)


def country_sales_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per country, normalized by its latest known population."""
    indicators = silver.economic_indicators(
        read_table(spark, data_dir, "indicator_values")
    )
    return sales.compute_revenue_per_capita(read_sales(spark, data_dir), indicators)


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products per city, by month and overall, from stored HLL sketches."""
    path = create_scratch_dir(spark, "product-sketches")
    approximate.write_product_sketches(read_sales(spark, data_dir), path)
    return approximate.estimate_distinct_products(
        approximate.product_sketches(spark, path).read()
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line revenue quantiles per country and category."""
    return approximate.compute_revenue_quantiles(read_sales(spark, data_dir))


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for roughly 1% or more of a country's line items."""
    return approximate.frequent_products(read_sales(spark, data_dir))


def sales_sample_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 50 raw sales rows per city for manual review."""
    return approximate.sample_by_city(read_table(spark, data_dir, "csv_sales"))


def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revisions to economic indicator values between consecutive loads."""
    return economy.revisions(read_table(spark, data_dir, "indicator_values"))


def population_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare population values from the statistics tables and the indicator service."""
    statistics = unpivot_replies(read_table(spark, data_dir, "statistics_replies"))
    indicator_values = read_table(spark, data_dir, "indicator_values")
    return economy.compare_population_sources(statistics, indicator_values)


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a city has no valid weather readings."""
    return weather.find_coverage_gaps(read_table(spark, data_dir, "weather_readings"))


def route_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, stops, and first and last departures per route in the latest timetable."""
    snapshots = read_latest_snapshots(
        spark, data_dir, "gtfs_routes", "gtfs_trips", "gtfs_stop_times"
    )
    return timetable.summarize_routes(*snapshots)


def busiest_stops_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stops per region by scheduled trip count."""
    snapshots = read_latest_snapshots(
        spark, data_dir, "gtfs_stops", "gtfs_trips", "gtfs_stop_times"
    )
    return timetable.find_busiest_stops(*snapshots)


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways (time between consecutive departures) at each stop."""
    return timetable.compute_headways(
        *read_latest_snapshots(spark, data_dir, "gtfs_trips", "gtfs_stop_times")
    )


def nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stop's nearest neighbor within walking distance."""
    return timetable.find_nearest_stops(
        *read_latest_snapshots(spark, data_dir, "gtfs_stops")
    )


def rides_from_main_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides from the busiest stop to each stop."""
    stop_times = network.deduplicate_stop_times(
        *read_latest_snapshots(spark, data_dir, "gtfs_stop_times")
    )
    hub = network.find_main_hub(stop_times)
    hub_col = lit(hub).cast("string").alias("hub_stop_id")
    return network.compute_min_rides(stop_times, hub).select(
        "stop_id", hub_col, "rides"
    )


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival at each stop, starting from the busiest stop at 08:00."""
    stop_times = network.deduplicate_stop_times(
        *read_latest_snapshots(spark, data_dir, "gtfs_stop_times")
    )
    return network.compute_earliest_arrivals(
        stop_times, network.find_main_hub(stop_times)
    )


def stop_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's PageRank centrality, with edges weighted by trip count."""
    stop_times = network.deduplicate_stop_times(
        *read_latest_snapshots(spark, data_dir, "gtfs_stop_times")
    )
    return network.compute_stop_pagerank(stop_times)


def scheduled_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips scheduled by each feed's calendar per service date."""
    return feeds.count_trips_per_day(read_table(spark, data_dir, "gtfs_archives"))


def transfer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's stops into interchanges linked by transfers."""
    return feeds.find_interchanges(read_table(spark, data_dir, "gtfs_archives"))
