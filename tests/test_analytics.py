"""Tests for reports, using small synthetic inputs and hand-calculated expected results."""

from datetime import date

import pytest

from tarnhouse import schemas
from tarnhouse.analytics import network, sales, timetable
from tarnhouse.models import silver
from tests.compare import assert_rows_equal
from tests.samples import make_march_date, make_sale


@pytest.fixture
def sold(table):
    return lambda *rows: silver.sales(table(schemas.CSV_SALES, *rows))


@pytest.fixture
def calls(table):
    """Return a factory that builds GTFS stop times from trips like ``"A@8:00 B@8:10"``."""

    def build(*trips):
        rows = [
            (str(trip_id), f"{time}:00", f"{time}:00", stop_id, 10 * position, None)
            for trip_id, stops in enumerate(trips)
            for position, (stop_id, time) in enumerate(
                stop_time.split("@") for stop_time in stops.split()
            )
        ]
        return table(schemas.GTFS_STOP_TIMES, *rows)

    return build


def test_min_rides_respect_trip_direction(calls):
    stop_times = calls(
        "X@8:00 A@8:05 B@8:10 C@8:20", "C@6:00 D@6:10", "B@9:00 C@9:10", "Y@8:00 D@8:10"
    )
    rides = dict(network.compute_min_rides(stop_times, "A").collect())
    assert rides == {"A": 0, "B": 1, "C": 1, "D": 2, "X": None, "Y": None}


def test_earliest_arrivals_use_faster_transfers_and_ignore_missed_trips(calls):
    stop_times = calls(
        "A@8:00 C@9:00",
        "A@8:05 B@8:10",
        "B@8:10 C@8:30",
        "A@7:59 D@8:01",
        "C@8:29 E@8:40",
    )
    arrivals = dict(network.compute_earliest_arrivals(stop_times, "A").collect())
    assert arrivals == {"A": 28800, "B": 29400, "C": 30600, "D": None, "E": None}


def test_headways_deduplicate_times_and_extend_past_midnight(table, calls):
    stop_times = calls(
        "A@23:50", "A@23:50", "A@24:00", "A@24:30 B@24:40", "A@9:99", "A@23:55"
    )
    trips = [
        (str(trip_id), "r", "weekday", None, int(trip_id == 5), None)
        for trip_id in range(6)
    ]
    headways = timetable.compute_headways(table(schemas.GTFS_TRIPS, *trips), stop_times)
    assert_rows_equal(headways, [("A", "r", 0, "weekday", 3, 600, 1800, 1200.0)])


def test_price_outliers_differ_from_lower_median_by_more_than_10x(sold):
    rows = [
        make_sale(unit_price=price) for price in (0.9, 1.0, 10.0, 20.0, 100.0, 101.0)
    ]
    undersized_group = [
        make_sale(currency="CZK", unit_price=price) for price in (1.0, 1.0, 1.0, 999.0)
    ]
    outliers = sales.find_price_outliers(sold(*rows, *undersized_group))
    actual = outliers.select("unit_price", "median_price", "group_lines")
    assert_rows_equal(actual, [(0.9, 10.0, 6), (101.0, 10.0, 6)])


def test_rolling_revenue_uses_calendar_days_and_resets_year_to_date(sold):
    quantities = {
        date(2023, 12, 31): 1,
        date(2024, 1, 6): 2,
        date(2024, 1, 7): 4,
        date(2024, 1, 28): 8,
    }
    rows = [
        make_sale(sale_date=day, quantity=quantity)
        for day, quantity in quantities.items()
    ]
    assert_rows_equal(
        sales.compute_rolling_revenue(sold(*rows)).drop(
            "city", "country_code", "sale_date"
        ),
        [
            (10.0, 10.0, 10.0, 10.0),
            (20.0, 30.0, 30.0, 20.0),
            (40.0, 60.0, 70.0, 60.0),
            (80.0, 80.0, 140.0, 140.0),
        ],
    )


def test_rollup_distinguishes_subtotal_from_null_city(sold):
    sales_df = sold(
        make_sale(),
        make_sale(product_name="Mug", quantity=2),
        make_sale(city=None, quantity=4),
    )
    assert_rows_equal(
        sales.rollup(sales_df),
        [
            ("month", "CZ", "Prague", make_march_date(1), 2, 30.0, 2),
            ("month", "CZ", None, make_march_date(1), 1, 40.0, 1),
            ("city", "CZ", "Prague", None, 2, 30.0, 2),
            ("city", "CZ", None, None, 1, 40.0, 1),
            ("country", "CZ", None, None, 3, 70.0, 2),
            ("total", None, None, None, 3, 70.0, 2),
        ],
    )


def test_abc_class_uses_cumulative_revenue_of_higher_ranked_products(sold):
    quantities = {"a": 70, "b": 10, "c": 10, "d": 5, "e": 5, None: 900}
    rows = [
        make_sale(product_name=name, quantity=quantity)
        for name, quantity in quantities.items()
    ]
    assert_rows_equal(
        sales.assign_abc_classes(sold(*rows)),
        [
            ("a", 700.0, 1, 0.7, "A"),
            ("b", 100.0, 2, 0.8, "A"),
            ("c", 100.0, 3, 0.9, "B"),
            ("d", 50.0, 4, 0.95, "B"),
            ("e", 50.0, 5, 1.0, "C"),
        ],
    )
