"""End-to-end tests that load and query a small shared lakehouse through the CLI."""

import uuid
from pathlib import Path

import pytest

from tarnhouse import cli, schemas
from tarnhouse.operators.rows import create_local_df
from tests import samples
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import make_april_datetime, make_march_date


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("cli")
    lake = str(base_dir / "lake")
    (base_dir / "landing").mkdir()
    lines = [
        "2024-03-01,CZ,Prague,Food,Bread,10,25,CZK",
        "2024-03-09,CZ,Prague,,,1,5,EUR",
    ]
    (base_dir / "landing" / "shop.csv").write_bytes(samples.make_sales_csv(*lines))
    assert cli.main(["poll", lake, str(base_dir / "landing")], spark) == 0

    indicator_rows = samples.indicator_replies(
        (make_april_datetime(1), 200, samples.make_indicator_response(2000, year=2025))
    )
    weather_rows = samples.weather_replies(
        (
            make_april_datetime(1),
            200,
            samples.make_weather_response("2025-04-01T08:00", 7),
        )
    )
    archive = samples.make_feed_archive(stops="stop_id,stop_lat,stop_lon\n1,50,14.4")
    responses_by_source = {
        "indicators": (indicator_rows, schemas.INDICATOR_REPLIES),
        "weather": (weather_rows, schemas.WEATHER_REPLIES),
        "transit": (
            [(1, make_april_datetime(1), "prague", 200, archive)],
            schemas.GTFS_ARCHIVES,
        ),
    }
    for source, responses in responses_by_source.items():
        create_local_df(spark, *responses).write.parquet(str(base_dir / source))
        assert (
            cli.main(
                ["ingest", lake, source, "--replies", str(base_dir / source)], spark
            )
            == 0
        )
    assert cli.main(["build", lake], spark) == 0
    return lake


@pytest.fixture
def result_of(spark, target):
    def run(*args):
        assert cli.main([*args, "--output", target], spark) == 0
        return spark.read.parquet(target)

    return run


def test_build_populates_every_model(lake, result_of):
    row_counts = [count for *_, count in collect_rows(result_of("build", lake))]
    assert len(row_counts) == 14 and all(row_counts)


def test_sql_can_query_models(lake, result_of):
    statement = (
        "SELECT city, population, avg_temperature_c FROM GOLD_CITY_ECONOMIC_INDEX"
    )
    assert_rows_equal(result_of("sql", lake, statement), [("Prague", 2000.0, 7.0)])


def test_reports_run_on_the_raw_layer(lake, result_of):
    report = result_of("report", "revenue_by_city", f"{lake}/raw")
    assert_rows_equal(report, [("Prague", "CZ", 15.0, 2, 7.5)])


def test_failed_checks_set_the_exit_status(spark, lake, result_of):
    assert cli.main(["check", lake], spark) == 1
    failing_rows = result_of("check", lake, "--offenders", "sales_not_null")
    assert_rows_equal(failing_rows.select("sale_date"), [(make_march_date(9),)])

    strict_refresh_args = ["refresh", lake, "bronze_sales", "--on-failure", "block"]
    assert cli.main(strict_refresh_args, spark) == 1
    assert cli.main([*strict_refresh_args, "--end", "2024-03-08"], spark) == 0


def test_merge_after_backfill_does_not_duplicate_rows(spark, lake, result_of):
    assert cli.main(["backfill", lake, "bronze_sales"], spark) == 0
    assert (
        cli.main(["merge", lake, "bronze_sales", "--until", "2999-01-01"], spark) == 0
    )
    assert_rows_equal(
        result_of("sql", lake, "SELECT count(*) AS n FROM bronze_sales"), [(2,)]
    )


def test_history_tables_are_built_from_the_raw_layer(spark, lake, result_of):
    assert_rows_equal(
        result_of("stop-history", lake).select("stop_id", "valid_from"),
        [("1", make_april_datetime(1))],
    )
    assert cli.main(["revisions", lake, "--start", "2025-04-01"], spark) == 0
    current = spark.read.parquet(f"{lake}/tables/current_indicators")
    assert_rows_equal(current.select("year", "value"), [(2025, 2000.0)])


def test_stream_processes_available_data_and_terminates(lake, result_of):
    daily_revenue = result_of(
        "stream", lake, "city_daily_revenue", f"{lake}/raw/csv_sales", "--daily"
    )
    assert_rows_equal(
        daily_revenue.select("sale_date", "revenue_eur"),
        [(make_march_date(1), 10.0), (make_march_date(9), 5.0)],
    )
    assert Path(lake, "tables/stream_city_daily_revenue/period=2024-03-09").is_dir()


def test_invalid_required_download_sets_the_exit_status(spark, table, tmp_path):
    indicator_rows = samples.indicator_replies((make_april_datetime(1), 200, "[{}, ["))
    truncated_response = table(schemas.INDICATOR_REPLIES, *indicator_rows)
    invalid_archive = table(
        schemas.GTFS_ARCHIVES, (1, make_april_datetime(1), "prague", 200, b"<html>")
    )
    for source, responses in {
        "indicators": truncated_response,
        "transit": invalid_archive,
    }.items():
        responses.write.parquet(f"{tmp_path}/{source}")
        command = [
            "ingest",
            f"{tmp_path}/lake",
            source,
            "--replies",
            f"{tmp_path}/{source}",
        ]
        assert cli.main(command, spark) == 1


def test_sql_can_query_raw_tables(lake, result_of):
    assert_rows_equal(
        result_of("sql", lake, "SELECT count(*) AS n FROM raw.csv_sales"), [(2,)]
    )


def test_noop_maintenance_leaves_all_layers_unchanged(spark, lake, result_of):
    assert (
        cli.main(["compact", lake], spark)
        == cli.main(["withdraw", lake, "x.csv"], spark)
        == 0
    )
    reconciliation = result_of("reconcile", lake).drop("first_ingested_at")
    assert_rows_equal(reconciliation, [("shop.csv", 2, 0, 2, 0, 2, 15.0)])


def test_the_raw_layer_can_be_registered(spark, lake):
    database = f"raw_{uuid.uuid4().hex}"
    assert cli.main(["register", lake, "--database", database], spark) == 0
    assert_rows_equal(
        spark.sql(f"SELECT _filename FROM {database}.csv_sales"), [("shop.csv",)] * 2
    )
    assert_rows_equal(
        spark.sql(f"SELECT stop_lat FROM {database}.gtfs_stops"), [(50.0,)]
    )

    # Simulate the catalog being lost when the process exits.
    spark.sql(f"DROP TABLE {database}.gtfs_stops")
    assert (
        cli.main(["sql", lake, f"TABLE {database}.gtfs_stops"], spark.newSession()) == 0
    )


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--help"])
    assert "top_products" in capsys.readouterr().out
