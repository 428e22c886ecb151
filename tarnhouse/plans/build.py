"""Build all fourteen models in one call."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tarnhouse.models import bronze
from tarnhouse.models.views import VIEWS, publish_models
from tarnhouse.operators.rows import union_all
from tarnhouse.plans.lakehouse import Lakehouse, Outcome
from tarnhouse.quality.checks import OnFailure
from tarnhouse.session import run_concurrently

MODEL_NAMES = (*bronze.MODELS, *VIEWS)


def build_models(
    lake: Lakehouse,
    raw_tables: Mapping[str, DataFrame],
    start: date = date.min,
    end: date = date.max,
    on_failure: OnFailure = "report",
) -> Outcome:
    """Audit and write the four bronze tables, then publish the ten downstream views.

    ``raw_tables`` maps table names to DataFrames. The result lists each model with its row count.
    """

    def refresh(model: bronze.BronzeModel) -> dict[str, int]:
        target_path = lake.stored(model.name)
        return bronze.refresh_range(
            model, raw_tables[model.source], target_path, start, end, on_failure
        )

    audit_results = run_concurrently(lake.spark, refresh, bronze.MODELS.values())
    violations = {
        name: count for counts in audit_results for name, count in counts.items()
    }
    return Outcome(count_model_rows(lake.spark, open_views(lake)), violations)


def open_views(
    lake: Lakehouse, names: Collection[str] = MODEL_NAMES
) -> dict[str, DataFrame]:
    """Publish the named models and their dependencies in the session without modifying tables."""

    def get_bronze_sources(name: str) -> set[str]:
        return (
            set().union(*map(get_bronze_sources, VIEWS[name].inputs))
            if name in VIEWS
            else {name}
        )

    def read_bronze(name: str) -> tuple[str, DataFrame]:
        return name, bronze.MODELS[name].live(lake.spark, lake.stored(name))

    bronze_names = sorted(set().union(*map(get_bronze_sources, names)))
    return publish_models(
        dict(run_concurrently(lake.spark, read_bronze, bronze_names)), names
    )


def count_model_rows(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Query each published model by name and return its layer and row count."""
    return union_all(
        spark.table(name).select(
            lit(name).alias("model"),
            lit(name.partition("_")[0]).alias("layer"),
            F.count("*").alias("row_count"),
        )
        for name in names
    )
