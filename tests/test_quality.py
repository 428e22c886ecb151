import pytest

from tarnhouse import schemas
from tarnhouse.quality import duplicates, suite
from tarnhouse.quality.quarantine import split_sales
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import make_april_datetime, figures, reading, make_sale, make_stop


def test_range_checks_allow_boundary_values_and_nulls(table):
    tables = {
        "csv_sales": table(schemas.CSV_SALES),
        "weather_readings": table(
            schemas.WEATHER_READINGS,
            *[reading(temperature_c=t) for t in (-50.0, 50.0, 50.1, None)],
        ),
        "indicator_values": table(
            schemas.INDICATOR_VALUES,
            *figures(
                "CZ",
                2020,
                gdp_usd=0,
                unemployment_pct=50,
                population=1000,
                inflation_pct=-3,
            ),
            *figures("AT", None, gdp_usd=-1, unemployment_pct=51, population=999),
        ),
        "gtfs_stops": table(
            schemas.GTFS_STOPS,
            make_stop("1", 49.8, 14.9),
            make_stop(None, None, 15.0),
            make_stop(None, None),
        ),
    }
    violations = {
        **dict.fromkeys(["sales_not_null", "sales_unique", "indicators_unique"], 0),
        **dict.fromkeys(
            ["weather_not_null", "temperature_range", "stop_coordinates"], 1
        ),
        **dict.fromkeys(
            ["gdp_non_negative", "unemployment_range", "population_minimum"], 1
        ),
        **{"stops_unique": 1, "stops_not_null": 2, "indicators_not_null": 3},
    }
    expected = [(name, count, count == 0) for name, count in violations.items()]
    assert_rows_equal(suite.run_all_checks(tables), expected)
    assert {
        name: suite.get_failing_rows(tables, name).count() for name in violations
    } == violations
    with pytest.raises(KeyError):
        suite.get_failing_rows(tables, "no_such_check")


def test_rerun_with_corrected_sales_clears_quarantine(table, target):
    dirty_df = table(
        schemas.CSV_SALES, make_sale(), *[make_sale(city=None, quantity=None)] * 2
    )
    valid_df, quarantined_df = split_sales(dirty_df, target)
    assert valid_df.count() == 1
    assert_rows_equal(
        quarantined_df.select("null_columns", "key_count"), [("city,quantity", 2)] * 2
    )

    corrected_df = table(
        schemas.CSV_SALES, make_sale(), make_sale(city="Brno", quantity=-1)
    )
    valid_df, quarantined_df = split_sales(corrected_df, target)
    assert_rows_equal(valid_df, collect_rows(corrected_df))
    assert quarantined_df.isEmpty()


def test_only_files_with_identical_rows_are_duplicates(table):
    bread_sale = make_sale()
    free_sale = make_sale(city=None, unit_price=0.0)
    files = {
        "z original": [bread_sale, bread_sale, free_sale],
        "reordered": [bread_sale, free_sale | {"unit_price": -0.0}, bread_sale],
        "other repeats": [bread_sale, free_sale, free_sale],
        "empty city": [bread_sale, bread_sale, free_sale | {"city": ""}],
    }
    rows = [
        row | {"_filename": name, "_ingested_at": make_april_datetime(day)}
        for day, (name, file_rows) in enumerate(files.items(), 1)
        for row in file_rows
    ]
    result_df = duplicates.find_duplicate_files(table(schemas.CSV_SALES, *rows))
    assert_rows_equal(result_df, [("reordered", "z original", 3)])
