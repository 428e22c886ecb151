"""End-to-end pipeline that ingests all five sources and publishes the models."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarnhouse.models import bronze
from tarnhouse.plans import access, build, raw_layer, sales
from tarnhouse.plans.lakehouse import Lakehouse
from tarnhouse.quality.checks import OnFailure
from tarnhouse.session import run_concurrently
from tarnhouse.sources import compaction


class IngestionReport(NamedTuple):
    """Rejected inputs per source and violation counts per audit."""

    problems: dict[str, DataFrame]
    violations: dict[str, int]


def run_pipeline(
    lake: Lakehouse,
    landing_path: str,
    responses: Mapping[str, DataFrame],
    database: str = access.DEFAULT_DATABASE,
    on_failure: OnFailure = "report",
) -> IngestionReport:
    """Land the sales files and each web source's responses, then build every model from them.

    Invalid files, failed runs and skipped responses are reported without failing the pipeline. On
    completion, the raw tables are registered in ``database`` and all models are published. Every
    step is idempotent, so an interrupted run can be retried with the same arguments.

    Raw sales are compacted first, so the catalog gets one entry per day rather than per file.
    """

    def land_source(source: str) -> tuple[str, DataFrame]:
        if source in responses:
            return source, raw_layer.LANDING_JOBS[source](lake, responses[source])
        drop_folder = sales.sales_drop(lake, landing_path)
        drop_folder.poll()
        compaction.compact(drop_folder.raw)
        return source, drop_folder.manifest.read().filter(col("reason").isNotNull())

    errors = dict(run_concurrently(lake.spark, land_source, ["sales", *responses]))
    access.register(lake, database)
    raw_tables = raw_layer.read_raw(
        lake, [model.source for model in bronze.MODELS.values()]
    )
    return IngestionReport(
        errors, build.build_models(lake, raw_tables, on_failure=on_failure).violations
    )
