"""Streaming jobs that maintain tables from weather readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    to_date,
    xxhash64,
)

from tarnhouse.models import silver
from tarnhouse.operators.joins import null_safe_join, replace_by_key
from tarnhouse.schemas import LOCATION, WEATHER_DAILY, WEATHER_MEASURES
from tarnhouse.storage.scratch import IntermediateTables
from tarnhouse.storage.table import Table
from tarnhouse.streaming.runner import StreamingTable, Sink, start_upsert_stream, start


def daily_summary(readings: DataFrame, sink: Sink) -> StreamingTable:
    """Aggregate weather by city and day. Duplicates count once; corrections count as new readings.

    Distinct readings are stored in a table under the checkpoint directory, because streaming
    ``dropDuplicates`` would shuffle every copy of a reading to the same task. Each micro-batch
    reads only the matching daily partitions and recomputes only the cities and days it contains.
    """
    sink, keys = sink.by_day(), [*LOCATION, "period"]
    timestamped_df = readings.filter(col("timestamp").isNotNull())
    stream_df = sink.with_period(
        timestamped_df.select(*LOCATION, "timestamp", *WEATHER_MEASURES), "timestamp"
    )
    spark = stream_df.sparkSession
    schema = WEATHER_DAILY | {"readings": "bigint", "period": "string"}
    state_table = Table(
        spark, f"{sink.checkpoint}/readings", dict(stream_df.dtypes), ("period",)
    )

    def upsert_summaries(table: Table, batch: DataFrame) -> None:
        with IntermediateTables() as intermediates:
            incoming_df = intermediates.store(batch.distinct())
            existing_df = state_table.read(state_table.partitions_of(incoming_df))
            existing_df = intermediates.store(
                null_safe_join(existing_df, incoming_df.select(*keys), keys, "semi")
            )
            new_df = null_safe_join(incoming_df, existing_df, batch.columns, "anti")
            state_table.append(new_df)
            daily_df = silver.weather_daily(
                existing_df.unionByName(new_df), count("*").alias("readings")
            )
            table.upsert(sink.with_period(daily_df, "date"), replace_by_key(keys))

    return start(
        stream_df,
        Table(spark, sink.target, schema, ("period",)),
        upsert_summaries,
        sink,
    )


def latest_conditions(
    readings: DataFrame, sink: Sink, buckets: int = 16
) -> StreamingTable:
    """Maintain the latest valid reading for each city, regardless of arrival order.

    Cities are hashed into ``buckets`` partitions; the number must not change for an existing table.
    """
    reading = struct("timestamp", "_ingested_at", *WEATHER_MEASURES)
    latest_df = (
        silver.filter_valid_readings(readings)
        .groupBy(*LOCATION)
        .agg(F.max(reading).alias("reading"), count("*").alias("accepted_readings"))
        .select(*LOCATION, "reading.*", "accepted_readings")
        .drop("_ingested_at")
        .withColumn("bucket", pmod(xxhash64(*LOCATION), buckets))
    )
    return start_upsert_stream(latest_df, list(LOCATION), "bucket", sink)


def sales_with_weather(
    lines: DataFrame, readings: DataFrame, sink: Sink
) -> StreamingTable:
    """Combine sales and weather aggregates for every city and day that has both.

    A stream-stream join would keep every input row in state indefinitely and pair each sale with
    each reading. A union followed by one aggregation gives the same matches with one state row per
    city and day.
    """
    keys = ["city", "country_code", "sale_date"]
    sales_df = silver.sales(lines).select(
        *keys, "revenue_eur", lit(True).alias("is_sale")
    )
    weather_df = readings.select(
        "city",
        col("country").alias("country_code"),
        to_date("timestamp").alias("sale_date"),
        "temperature_c",
        "precipitation_mm",
        lit(False).alias("is_sale"),
    )
    matched_df = (
        sales_df.unionByName(weather_df, allowMissingColumns=True)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            count_if("is_sale").alias("line_count"),
            silver.total_revenue().cast("double").alias("revenue_eur"),
            count_if(~col("is_sale")).alias("readings"),
            F.max("temperature_c").alias("max_temperature_c"),
            F.sum("precipitation_mm").alias("total_precipitation_mm"),
        )
        .filter((col("line_count") > 0) & (col("readings") > 0))
    )
    return start_upsert_stream(
        sink.with_period(matched_df, "sale_date"), keys, "period", sink
    )
