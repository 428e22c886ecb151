"""Tests for ingesting indicator, weather and statistics responses, using synthetic bodies."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tarnhouse import schemas
from tarnhouse.sources import indicators, statistics, weather
from tests.compare import assert_rows_equal
from tests.samples import (
    make_april_datetime,
    indicator_replies,
    make_indicator_response,
    weather_replies,
)


def test_classifies_indicator_responses_as_stored_empty_or_failed(table):
    valid_bodies = {
        '[{}, [{"date": "2020", "value": 0}, {"date": 2021, "value": "1.5e2"}]]': 2,
        '[{}, [{"date": "soon", "value": null}, {"date": "2020"}]]': 0,
        '[{"page": 1, "page": 1}, [{"date": "2020", "value": null, "value": 2}]]': 1,
        **dict.fromkeys(["[]", '[{"message": "none"}]', "[{}, null]", "[{}, []]"], 0),
    }
    invalid_bodies = [
        *[None, "", "<html>", "{}", '"[]"', "[{}, [", "[] []", "[{}, {}]", "[{}, 7]"],
        '[{}, [{"date": "2020Q1", "value": 1}]]',
        '[{}, [{"value": 1}]]',
        *[
            f'[{{}}, [{{"date": "2020", "value": {value}}}]]'
            for value in ('"n/a"', "true", "[1]")
        ],
    ]
    runs = [
        (make_april_datetime(day), 200, body)
        for day, body in enumerate([*valid_bodies, *invalid_bodies], 1)
    ]
    parsed_df = indicators.parse_replies(
        table(schemas.INDICATOR_REPLIES, *indicator_replies(*runs))
    )

    expected_outcomes = [
        ("stored" if count else "empty", count) for count in valid_bodies.values()
    ]
    expected_outcomes += [("failed", 0)] * len(invalid_bodies)
    assert_rows_equal(
        indicators.compute_run_outcomes(parsed_df).select(
            "run_at", "outcome", "records"
        ),
        [
            (make_april_datetime(day), *outcome)
            for day, outcome in enumerate(expected_outcomes, 1)
        ],
    )


def test_only_fully_successful_rerun_replaces_indicator_snapshot(spark, table, target):
    def ingest(*runs):
        responses_df = table(schemas.INDICATOR_REPLIES, *indicator_replies(*runs))
        return indicators.land_indicators(responses_df, target)

    ingest(
        *[
            (make_april_datetime(day), 200, make_indicator_response(1))
            for day in (1, 2, 3, 4)
        ]
    )
    result = ingest(
        (make_april_datetime(1, 7), 200, make_indicator_response(2)),
        (make_april_datetime(1, 8), 200, make_indicator_response(3)),
        (make_april_datetime(2, 7), 200, make_indicator_response(4)),
        (make_april_datetime(2, 7), 503, "busy"),
        (make_april_datetime(3, 7), 200, "[]"),
    )
    stored_df = (
        indicators.raw_indicators(spark, target).read().select("ingestion_dt", "value")
    )
    assert_rows_equal(
        stored_df,
        [
            (make_april_datetime(1, 8), 3.0),
            (make_april_datetime(2), 1.0),
            (make_april_datetime(3), 1.0),
            (make_april_datetime(4), 1.0),
        ],
    )
    assert_rows_equal(
        result.problems.select("run_at", "problem"),
        [(make_april_datetime(2, 7), "status 503")],
    )


def test_parses_valid_weather_responses_and_reports_invalid_ones(table, target):
    valid_bodies = {
        '{"current": {"time": "2025-03-30T02:30", "temperature_2m": -1.5}}': (
            datetime(2025, 3, 30, 2, 30),
            -1.5,
        ),
        '{"current": {"time": "dawn", "temperature_2m": 7}}': (None, 7.0),
        '{"current": {"time": null, "temperature_2m": "7"}}': (
            make_april_datetime(1),
            None,
        ),
        '{"current": {"temperature_2m": 1, "temperature_2m": 2}}': (
            make_april_datetime(1),
            2.0,
        ),
        "{}": (make_april_datetime(1), None),
    }
    invalid_bodies = [
        '{"current": null}',
        '{"current": []}',
        "[{}]",
        '{"current": {',
        "{} {}",
        None,
    ]
    runs = [
        (make_april_datetime(1), 200, body) for body in [*valid_bodies, *invalid_bodies]
    ] + [(make_april_datetime(1), 500, "{}")]
    result = weather.land_weather(
        table(schemas.WEATHER_REPLIES, *weather_replies(*runs)), target
    )
    assert_rows_equal(
        result.rows.select("timestamp", "temperature_c"), valid_bodies.values()
    )
    assert result.problems.count() == len(invalid_bodies) + 1


def test_fully_failed_weather_run_leaves_partition_unchanged(spark, table, target):
    for runs in (
        [
            (make_april_datetime(1), 200, "{}"),
            (make_april_datetime(2), 200, "{}"),
            (make_april_datetime(2), 200, "{}"),
        ],
        [
            (make_april_datetime(1, 9), None, None),
            (make_april_datetime(2, 9), 200, "{}"),
            (make_april_datetime(3), 500, ""),
        ],
    ):
        weather.land_weather(
            table(schemas.WEATHER_REPLIES, *weather_replies(*runs)), target
        )
    weather_table = weather.raw_weather(spark, target)
    assert_rows_equal(
        weather_table.read().select("_ingested_at"),
        [(make_april_datetime(1),), (make_april_datetime(2, 9),)],
    )
    assert weather_table.stored_partitions() == ["2025-04-01", "2025-04-02"]


@pytest.fixture
def slices(table):
    def make_responses_df(*responses):
        rows = [
            (i, run_at, dataset_code, 200, body)
            for i, (run_at, dataset_code, body) in enumerate(responses)
        ]
        return table(schemas.STATISTICS_REPLIES, *rows)

    return make_responses_df


def test_statistics_rerun_replaces_only_successfully_loaded_datasets(
    spark, slices, target
):
    initial_responses = [
        (make_april_datetime(1), code, "geo\t2020\nAT\t1")
        for code in ("demo_pjan", "nama_10_gdp")
    ]
    statistics.land_statistics(slices(*initial_responses), target)
    rerun_df = slices(
        (make_april_datetime(1, 9), "demo_pjan", "geo\t2021 \r\n\r\nCZ\t 2 p\r\n"),
        (make_april_datetime(1, 9), "nama_10_gdp", "geo\t2021"),
        (make_april_datetime(1, 9), "nama_10_gdp", "geo\t2021\nAT\t1\t2"),
        (make_april_datetime(1, 9), "unheard_of", "geo\t2021\nAT\t1"),
    )
    assert statistics.land_statistics(rerun_df, target).problems.count() == 2

    population_df = spark.read.parquet(f"{target}/population")
    assert_rows_equal(
        population_df.select("ingest_date", "geo", "2021"),
        [(date(2025, 4, 1), "CZ", "2 p")],
    )
    assert "2020" not in population_df.columns
    gdp_df = spark.read.parquet(f"{target}/regional_gdp")
    assert_rows_equal(gdp_df.select("geo", "2020"), [("AT", "1")])


def test_unpivot_keeps_rows_with_missing_values(spark, slices, target):
    body = "freq,geo\\TIME_PERIOD\t2020 \t2021\t2022\nA, AT \t-1.5 p\t: c\t1,5\nCZ\t\t7"
    for _ in range(2):
        statistics.land_long_values(
            slices((make_april_datetime(1), "demo_pjan", body)), target
        )
    expected_by_geo = {"AT": [-1.5, None, None], "CZ": [None, 7.0, None]}
    assert_rows_equal(
        statistics.long_table(spark, target).read().select("geo", "time", "value"),
        [
            (geo, f"202{n}", value)
            for geo in expected_by_geo
            for n, value in enumerate(expected_by_geo[geo])
        ],
    )


def test_older_run_does_not_overwrite_newer_run(spark, table, slices, tmp_path):
    for hour in (9, 2):
        run_at = make_april_datetime(1, hour)
        indicators_df = table(
            schemas.INDICATOR_REPLIES,
            *indicator_replies((run_at, 200, make_indicator_response(hour))),
        )
        indicators.land_indicators(indicators_df, f"{tmp_path}/indicators")
        weather_df = table(
            schemas.WEATHER_REPLIES, *weather_replies((run_at, 200, "{}"))
        )
        weather.land_weather(weather_df, f"{tmp_path}/weather")
        statistics_df = slices((run_at, "demo_pjan", f"geo\t2020\nAT\t{hour}"))
        statistics.land_statistics(statistics_df, f"{tmp_path}/statistics")

    for subdir in ("indicators", "weather", "statistics/population"):
        stored_df = spark.read.parquet(f"{tmp_path}/{subdir}")
        assert_rows_equal(
            stored_df.select(schemas.load_time_column(stored_df.columns)),
            [(make_april_datetime(1, 9),)],
        )


def test_large_dataset_is_parsed_in_parallel(spark, slices, target):
    lines = [
        "\t".join(f"{line_no * 100 + column_no}" for column_no in range(100))
        for line_no in range(3001)
    ]
    responses_df = slices((make_april_datetime(1), "demo_pjan", "\n".join(lines)))
    assert (
        statistics.unpivot_replies(responses_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 3
    )

    statistics.land_statistics(responses_df, target)
    matches_position = (
        col("cell").cast("int") == col("line_no") * 100 + col("column_no") - 1
    )
    assert_rows_equal(
        statistics.read_stored_cells(spark, target).groupBy(matches_position).count(),
        [(True, 300_000)],
    )
