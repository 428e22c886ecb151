"""Registry of streaming jobs and an entry point for running them on Parquet directories."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tarnhouse.schemas import CSV_SALES, WEATHER_READINGS
from tarnhouse.storage.files import list_files
from tarnhouse.streaming import sales, weather
from tarnhouse.streaming.runner import StreamingTable, Sink, read_parquet_stream

# Maps each job name to its function and the schemas of its input streams.
JOBS = {
    "city_daily_revenue": (sales.city_daily_revenue, [CSV_SALES]),
    "sales_audit_counts": (sales.audit_counts, [CSV_SALES]),
    "sales_dedup": (sales.unique_lines, [CSV_SALES]),
    "weather_daily": (weather.daily_summary, [WEATHER_READINGS]),
    "latest_weather": (weather.latest_conditions, [WEATHER_READINGS]),
    "sales_weather_join": (weather.sales_with_weather, [CSV_SALES, WEATHER_READINGS]),
}


def start_job(
    spark: SparkSession, name: str, input_dirs: Sequence[str], sink: Sink
) -> StreamingTable:
    """Start the named job with one directory per input stream, sizing state for the backlog."""
    job, schemas = JOBS[name]
    if len(input_dirs) != len(schemas):
        raise ValueError(
            f"{name} reads {len(schemas)} folder(s), not {len(input_dirs)}"
        )
    sink = sink.sized_for(list_files(spark, input_dirs, "*"))
    inputs = zip(input_dirs, schemas, strict=True)
    return job(
        *[read_parquet_stream(spark, path, schema) for path, schema in inputs], sink
    )
