from datetime import date, datetime
from pathlib import Path

import pytest

from tarnhouse import schemas
from tarnhouse.models import bronze
from tarnhouse.plans.backfill import backfill
from tarnhouse.plans.late_merge import (
    merge_late_arrivals,
    get_merge_history,
    watermark_ledger,
)
from tarnhouse.quality.checks import AuditFailed
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import figures, make_march_date, reading, make_sale


@pytest.fixture
def sales_on(table):
    def build(*days, **changes):
        return table(
            schemas.CSV_SALES,
            *[make_sale(sale_date=make_march_date(day), **changes) for day in days]
        )

    return build


def read_bronze_sales(spark, target):
    return bronze.SALES.read(spark, target)


def test_refresh_overwrites_range_and_clears_dates_missing_from_source(
    spark, sales_on, target
):
    bronze.refresh_range(bronze.SALES, sales_on(1, 2, 3, 4, 5), target)
    for _ in range(2):
        updated_source = sales_on(1, 2, 4, quantity=9)
        bronze.refresh_range(
            bronze.SALES, updated_source, target, make_march_date(2), make_march_date(4)
        )
    assert_rows_equal(
        read_bronze_sales(spark, target).select("sale_date", "quantity"),
        [
            (make_march_date(1), 1),
            (make_march_date(2), 9),
            (make_march_date(4), 9),
            (make_march_date(5), 1),
        ],
    )


def test_refreshing_adjacent_ranges_matches_full_load(spark, table, target):
    days = [
        date(1, 1, 1),
        date(224, 3, 1),
        make_march_date(2),
        make_march_date(2),
        make_march_date(3),
        date(9999, 12, 31),
        None,
    ]
    source = table(schemas.CSV_SALES, *[make_sale(sale_date=day) for day in days])
    bronze.refresh_range(bronze.SALES, source, target, end=make_march_date(2))
    bronze.refresh_range(bronze.SALES, source, target, start=make_march_date(3))
    assert_rows_equal(
        read_bronze_sales(spark, target),
        collect_rows(source.dropna(subset="sale_date")),
    )


def test_audit_reports_or_blocks_according_to_failure_policy(spark, sales_on, target):
    invalid_sales = sales_on(1, 1, 2, 9, city=None)
    with pytest.raises(AuditFailed) as exc_info:
        bronze.refresh_range(
            bronze.SALES,
            invalid_sales,
            target,
            make_march_date(1),
            make_march_date(2),
            "block",
        )
    assert read_bronze_sales(spark, target).isEmpty()

    violations = bronze.refresh_range(
        bronze.SALES,
        invalid_sales,
        target,
        make_march_date(1),
        make_march_date(2),
        "report",
    )
    assert (
        violations
        == exc_info.value.violations
        == {"sales_not_null": 3, "sales_unique": 1}
    )
    assert read_bronze_sales(spark, target).count() == 3


def test_refresh_rejects_reversed_range_or_unknown_policy(sales_on, target):
    with pytest.raises(ValueError, match="after its end"):
        bronze.refresh_range(
            bronze.SALES, sales_on(1), target, make_march_date(2), make_march_date(1)
        )
    with pytest.raises(ValueError, match="on_failure"):
        bronze.refresh_range(bronze.SALES, sales_on(1), target, on_failure="ignore")


def test_refresh_includes_full_start_and_end_days(spark, table, target):
    in_range = [datetime(2024, 3, 9), datetime(2024, 3, 10, 23, 59, 59, 999999)]
    out_of_range = [
        datetime(2024, 3, 8, 23, 59, 59, 999999),
        datetime(2024, 3, 11),
        None,
    ]
    source = table(
        schemas.WEATHER_READINGS,
        *[reading(timestamp=ts) for ts in in_range + out_of_range]
    )
    bronze.refresh_range(
        bronze.WEATHER, source, target, make_march_date(9), make_march_date(10)
    )
    assert_rows_equal(
        bronze.WEATHER.read(spark, target).select("timestamp"), zip(in_range)
    )


def test_indicators_are_refreshed_by_year(spark, table, target):
    def make_source(years, value):
        rows = [row for year in years for row in figures("CZ", year, gdp_usd=value)]
        return table(schemas.INDICATOR_VALUES, *rows)

    model = bronze.INDICATORS
    bronze.refresh_range(model, make_source([2019, 2020, 2021], 1), target)
    bronze.refresh_range(
        model, make_source([2019, 2020], 2), target, date(2020, 6, 1), date(2021, 1, 1)
    )
    assert_rows_equal(
        model.read(spark, target).select("year", "value"), [(2019, 1.0), (2020, 2.0)]
    )


def test_backfill_reprocesses_only_the_extended_batch(sales_on, target, state):
    backfill(bronze.SALES, sales_on(1, 9), target, state)
    first_batch_files = set(Path(target, "period=2024-03-01").iterdir())
    ledger = backfill(bronze.SALES, sales_on(1, 9, 10), target, state)
    assert_rows_equal(
        ledger.select("batch_end", "row_count"),
        [(make_march_date(7), 1), (make_march_date(10), 2)],
    )
    assert set(Path(target, "period=2024-03-01").iterdir()) == first_batch_files


def test_indicators_are_backfilled_by_decade(table, target, state):
    rows = figures("CZ", 2000, gdp_usd=None) + figures("CZ", 2012, gdp_usd=1)
    ledger = backfill(
        bronze.INDICATORS, table(schemas.INDICATOR_VALUES, *rows), target, state
    )
    assert_rows_equal(ledger, [(2000, 2009, 1, 1, 0), (2010, 2012, 1, 0, 0)])


def test_merge_appends_to_partitions_without_rewriting_existing_files(
    spark, sales_on, target, state
):
    may = datetime(2024, 5, 1)
    june = datetime(2024, 6, 1)
    source = sales_on(1, 2).union(sales_on(1, _ingested_at=may))
    merge_late_arrivals(bronze.SALES, source, target, state, until=may)
    initial_files = set(Path(target).rglob("*.parquet"))
    merge_late_arrivals(bronze.SALES, source, target, state, until=june)
    assert initial_files < set(Path(target).rglob("*.parquet"))
    assert_rows_equal(read_bronze_sales(spark, target), collect_rows(source))


def test_merge_does_not_duplicate_refreshed_rows(spark, sales_on, target, state):
    source = sales_on(1, 2, 2, 3)
    bronze.refresh_range(
        bronze.SALES, source, target, make_march_date(2), make_march_date(2)
    )
    merge_late_arrivals(bronze.SALES, source, target, state, until=datetime(2024, 5, 1))
    assert_rows_equal(read_bronze_sales(spark, target), collect_rows(source))


def test_merge_with_future_cutoff_does_not_skip_late_arrivals(
    spark, sales_on, target, state
):
    initial_sales = sales_on(1)
    late_sales = sales_on(2, _ingested_at=datetime(2024, 5, 1))
    for source in (initial_sales, initial_sales.union(late_sales)):
        merge_late_arrivals(
            bronze.SALES, source, target, state, until=datetime(2999, 1, 1)
        )
    assert read_bronze_sales(spark, target).count() == 2


def test_merge_blocks_on_duplicate_key_across_increments(
    spark, sales_on, target, state
):
    initial_sales = sales_on(1, 2, 2)
    duplicate_sales = sales_on(1, _ingested_at=datetime(2024, 5, 1))
    merge_late_arrivals(bronze.SALES, initial_sales, target, state, datetime.max)
    with pytest.raises(AuditFailed, match="sales_unique: 1"):
        merge_late_arrivals(
            bronze.SALES,
            initial_sales.union(duplicate_sales),
            target,
            state,
            datetime.max,
            "block",
        )
    assert read_bronze_sales(spark, target).count() == 3
