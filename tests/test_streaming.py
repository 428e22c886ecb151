"""Tests that run each streaming job on two batches, with a crash and restart during the second."""

from datetime import datetime
from pathlib import Path

import pytest

from tarnhouse.schemas import CSV_SALES, WEATHER_READINGS
from tarnhouse.storage.table import Table
from tarnhouse.streaming import sales, weather
from tarnhouse.streaming.runner import Sink, read_parquet_stream
from tests.compare import assert_rows_equal
from tests.samples import (
    make_april_datetime,
    make_march_date,
    reading,
    make_sale,
    stop_at,
)


@pytest.fixture
def streamed(spark, table, tmp_path, target, state):
    """Return a function that runs a job on inputs given as (schema, early_rows, late_rows)."""

    def run_job(job, *inputs):
        input_dirs = [str(tmp_path / f"input-{i}") for i in range(len(inputs))]

        def write_batch(batch_index):
            for input_dir, (schema, *batches) in zip(input_dirs, inputs, strict=True):
                table(schema, *batches[batch_index]).coalesce(1).write.mode(
                    "append"
                ).parquet(input_dir)

        def process_available():
            streams = [
                read_parquet_stream(spark, input_dir, schema)
                for input_dir, (schema, *_) in zip(input_dirs, inputs, strict=True)
            ]
            return job(*streams, Sink(target, state)).when_done()

        write_batch(0)
        process_available()
        write_batch(1)
        with stop_at(Table, "replace_partitions"):
            process_available()
        return process_available()

    return run_job


def test_daily_revenue_includes_sales_arriving_a_year_late(streamed):
    early_rows = [
        make_sale(),
        make_sale(city=None),
        make_sale(sale_date=make_march_date(2)),
    ]
    late_rows = [
        make_sale(quantity=3, _ingested_at=make_april_datetime(1)),
        make_sale(city=None),
        make_sale(quantity=0),
    ]
    assert_rows_equal(
        streamed(sales.city_daily_revenue, (CSV_SALES, early_rows, late_rows)),
        [
            ("Prague", "CZ", make_march_date(1), 2, 4, 40.0),
            ("Prague", "CZ", make_march_date(2), 1, 1, 10.0),
            (None, "CZ", make_march_date(1), 2, 2, 20.0),
        ],
    )


def test_counts_invalid_lines_per_15_minute_window(streamed):
    boundary = datetime(2025, 3, 9, 2, 15)
    before_boundary = datetime(2025, 3, 9, 2, 14, 59, 999999)
    early_rows = [
        make_sale(_ingested_at=boundary),
        make_sale(_ingested_at=before_boundary, quantity=None),
    ]
    late_rows = [
        make_sale(
            _ingested_at=before_boundary, city=None, unit_price=0.0, currency="eur"
        )
    ]
    assert_rows_equal(
        streamed(sales.audit_counts, (CSV_SALES, early_rows, late_rows)),
        [(datetime(2025, 3, 9, 2), 2, 2, 1, 1), (boundary, 1, 0, 0, 0)],
    )


def test_deduplication_keeps_greatest_row_regardless_of_arrival_order(streamed):
    early_rows = [
        make_sale(quantity=2),
        make_sale(quantity=3),
        make_sale(sale_date=None, quantity=None),
    ]
    late_rows = [
        make_sale(quantity=1),
        make_sale(sale_date=None),
        *[make_sale(_filename="b.csv")] * 2,
    ]
    deduplicated_df = streamed(sales.unique_lines, (CSV_SALES, early_rows, late_rows))
    assert_rows_equal(
        deduplicated_df.select("sale_date", "_filename", "quantity"),
        [
            (make_march_date(1), "a.csv", 3),
            (None, "a.csv", 1),
            (make_march_date(1), "b.csv", 1),
        ],
    )


def test_daily_summary_ignores_duplicate_readings_and_counts_corrections(streamed):
    early_rows = [reading(temperature_c=0.0), reading(timestamp=None)]
    late_rows = [
        reading(temperature_c=-0.0, _ingested_at=make_april_datetime(1)),
        reading(temperature_c=5.0),
    ]
    summary_df = streamed(
        weather.daily_summary, (WEATHER_READINGS, early_rows, late_rows)
    )
    assert_rows_equal(
        summary_df, [("Prague", "CZ", make_march_date(1), 2.5, None, None, None, 2)]
    )


def test_stale_or_out_of_range_reading_does_not_replace_latest(streamed):
    noon = datetime(2024, 3, 1, 12)
    early_rows = [reading(timestamp=noon, temperature_c=50.0)]
    late_rows = [
        reading(humidity_pct=80.0),
        reading(timestamp=make_april_datetime(1), temperature_c=51.0),
    ]
    latest_df = streamed(
        weather.latest_conditions, (WEATHER_READINGS, early_rows, late_rows)
    )
    assert_rows_equal(latest_df, [("Prague", "CZ", noon, 50.0, None, None, None, 2)])


def test_joins_sales_and_weather_regardless_of_arrival_order(streamed):
    sales_input = (
        CSV_SALES,
        [make_sale(), make_sale(city="Kolín")],
        [make_sale(city="Brno"), make_sale(country_code=None)],
    )
    rain_readings = [
        reading(precipitation_mm=1.5),
        reading(precipitation_mm=1.0, temperature_c=12.0),
    ]
    weather_input = (WEATHER_READINGS, [reading(city="Brno")], rain_readings)
    assert_rows_equal(
        streamed(weather.sales_with_weather, sales_input, weather_input),
        [
            ("Prague", "CZ", make_march_date(1), 1, 10.0, 2, 12.0, 2.5),
            ("Brno", "CZ", make_march_date(1), 1, 10.0, 1, 10.0, None),
        ],
    )


@pytest.mark.parametrize(
    ("job", "schema", "row"),
    [
        (
            sales.unique_lines,
            CSV_SALES,
            lambda day, n: make_sale(sale_date=make_march_date(day), quantity=n),
        ),
        (
            weather.daily_summary,
            WEATHER_READINGS,
            lambda day, n: reading(timestamp=make_april_datetime(day), temperature_c=n),
        ),
    ],
    ids=["sales", "weather"],
)
def test_late_row_rewrites_only_its_date_partition(
    spark, table, tmp_path, target, state, job, schema, row
):
    def process_batch(*rows):
        table(schema, *rows).write.mode("append").parquet(f"{tmp_path}/input")
        job(
            read_parquet_stream(spark, f"{tmp_path}/input", schema), Sink(target, state)
        ).when_done()
        return set(Path(target).rglob("*.parquet"))

    initial_files = process_batch(row(1, 1), row(2, 1), row(3, 1))
    assert (
        len(initial_files) == 3 and len(initial_files & process_batch(row(2, 5))) == 2
    )
