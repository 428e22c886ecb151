"""Reconcile row counts and metrics across layers and between loads."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tarnhouse.functions.numbers import AMOUNT_LIMIT
from tarnhouse.models import bronze, silver
from tarnhouse.operators.rows import union_all
from tarnhouse.operators.sizing import get_shuffle_settings
from tarnhouse.plans.access import run_sql
from tarnhouse.plans.lakehouse import Lakehouse
from tarnhouse.plans.raw_layer import raw_tables
from tarnhouse.plans.sales import withdraw_files
from tarnhouse.session import SMALL_TASKS, preferring
from tarnhouse.storage.scratch import materialize

# Maps each monitored view to its (key columns, measure columns).
MONITORED_VIEWS = {
    "gold_sales_analytics": (
        ("country_code", "city"),
        ("total_revenue_eur", "daily_avg_revenue_eur"),
    ),
    "gold_population_growth_trends": (
        ("country_code", "year"),
        ("population", "growth_pct"),
    ),
}
_METRIC_KEYS = ("view_name", "measure", "country_code", "city", "year")

# Union the layers and aggregate once. Joining them would make each task hold three aggregations
# and three sorts at the same time.
_LAYER_COUNTS_SQL = f"""
WITH lines (_filename, _ingested_at, raw, undated, bronze, invalid, silver, euros) AS (
    SELECT _filename, _ingested_at, true, sale_date IS NULL, false, false, false, NULL
    FROM csv_sales
    UNION ALL
    SELECT _filename, NULL, false, false, true, (quantity > 0 AND unit_price > 0) IS NOT TRUE,
        false, NULL
    FROM bronze_sales WHERE _filename IS NOT NULL
    UNION ALL
    SELECT _filename, NULL, false, false, false, false, true,
        CAST(if(revenue_eur < {AMOUNT_LIMIT}, revenue_eur, 0) AS DECIMAL(28, 6))
    FROM silver_sales WHERE _filename IS NOT NULL
)
SELECT _filename, min(_ingested_at) AS first_ingested_at, count_if(raw) AS raw_lines,
    count_if(undated) AS undated_lines, count_if(bronze) AS bronze_lines,
    count_if(invalid) AS invalid_lines, count_if(silver) AS silver_lines,
    CAST(coalesce(sum(euros), 0) AS DOUBLE) AS revenue_eur
FROM lines GROUP BY _filename HAVING raw_lines > 0
"""


def reconcile_layer_counts(lake: Lakehouse) -> DataFrame:
    """Count each sales file's rows in raw, bronze and silver, and the rows each layer filters out.

    Layers are counted independently. Raw should equal bronze plus undated rows, and bronze should
    equal silver plus invalid rows; a mismatch means a missing or duplicated load. The result is
    materialized eagerly, using tasks of bounded size.
    """
    counts_df = run_sql(lake, _LAYER_COUNTS_SQL)
    with preferring(lake.spark, SMALL_TASKS | get_shuffle_settings(counts_df)):
        return materialize(counts_df)


def diff_metrics(spark: SparkSession, load_fn: Callable[[], object]) -> DataFrame:
    """Run ``load_fn`` and return the metrics it changed in the published ``MONITORED_VIEWS``.

    A before or after value is null if the view's value was null or the row did not exist.
    """
    before_df = materialize(_read_metrics(spark, "value_before"))
    load_fn()
    metrics_df = before_df.unionByName(
        _read_metrics(spark, "value_after"), allowMissingColumns=True
    )
    comparison_df = metrics_df.groupBy(*_METRIC_KEYS).agg(
        *[
            F.max(value_col).alias(value_col)
            for value_col in ("value_before", "value_after")
        ]
    )
    return comparison_df.filter(~col("value_before").eqNullSafe(col("value_after")))


def withdraw_and_report(lake: Lakehouse, filenames_df: DataFrame) -> DataFrame:
    """Withdraw the named sales files and report row counts and before/after revenue by sale date."""

    def read_bronze_sales() -> DataFrame:
        return bronze.SALES.read(lake.spark, lake.stored(bronze.SALES.name))

    def count_rows_by_date(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("sale_date").agg(count("*").alias(output_col))

    def sum_revenue_by_date(df: DataFrame, output_col: str) -> DataFrame:
        total = silver.total_revenue().cast("double").alias(output_col)
        return silver.sales(df).groupBy("sale_date").agg(total)

    before_df = materialize(
        sum_revenue_by_date(read_bronze_sales(), "revenue_before_eur")
    )
    withdrawn_df = withdraw_files(lake, filenames_df)
    raw_df = raw_tables(lake)[bronze.SALES.source].read()
    bronze_df = read_bronze_sales()
    count_dfs = [
        withdrawn_df,
        count_rows_by_date(raw_df, "raw_lines"),
        count_rows_by_date(bronze_df, "bronze_lines"),
    ]
    combined_df = union_all(
        [*count_dfs, before_df, sum_revenue_by_date(bronze_df, "revenue_after_eur")],
        fill=True,
    )
    agg_exprs = [
        coalesce(F.max(name), lit(0)).alias(name) for name in combined_df.columns[1:]
    ]
    return combined_df.groupBy("sale_date").agg(*agg_exprs)


def _read_metrics(spark: SparkSession, value_col: str) -> DataFrame:
    def unpivot_view(view_name: str) -> DataFrame:
        key_cols, measure_cols = MONITORED_VIEWS[view_name]
        metrics_df = spark.table(view_name).unpivot(
            list(key_cols), list(measure_cols), "measure", value_col
        )
        return metrics_df.withColumn("view_name", lit(view_name))

    return union_all(map(unpivot_view, MONITORED_VIEWS), fill=True).distinct()
