"""Tests for the silver and gold models, using small inputs with hand-calculated results."""

from datetime import date, datetime
from functools import partial

import pytest

from tarnhouse import schemas
from tarnhouse.domain import BoundingBox
from tarnhouse.models import gold_economy, gold_sales, gold_transit, queries, silver
from tarnhouse.models.views import VIEWS, View, publish_models
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import figures, make_march_date, reading, make_sale, make_stop


@pytest.fixture
def sales(table):
    bronze_df = table(
        schemas.CSV_SALES,
        make_sale(quantity=10, unit_price=25.0, currency="CZK"),
        make_sale(
            sale_date=make_march_date(2),
            product_category=None,
            product_name="Mug",
            quantity=3,
        ),
        make_sale(city="Stockholm", country_code="SE", currency="SEK"),
        make_sale(city=None, unit_price=5000.0, currency="HUF"),
        make_sale(quantity=0),
        make_sale(unit_price=-1.0),
        make_sale(sale_date=None),
    )
    return silver.sales(bronze_df)


@pytest.fixture
def indicators(table):
    bronze_df = table(
        schemas.INDICATOR_VALUES,
        *figures(
            "CZ",
            2020,
            gdp_usd=2e7,
            population=2000,
            inflation_pct=4,
            unemployment_pct=4,
        ),
        *figures("CZ", 2020, datetime(2025, 1, 1), gdp_usd=1e7),
        *figures("CZ", 2021, gdp_usd=3e7, inflation_pct=8, unemployment_pct=4),
        *figures("CZ", 2022, gdp_usd=4.4e7, population=2200, unemployment_pct=8),
        *figures("AT", 2019, gdp_usd=-1, population=0),
        *figures(
            "AT",
            2022,
            gdp_usd=4e7,
            population=1000,
            inflation_pct=-4,
            unemployment_pct=0,
        ),
        *figures("DE", None, population=5),
    )
    return silver.economic_indicators(bronze_df)


def test_sales_analytics_joins_categories_with_top_products(sales):
    prague = ("Prague", "CZ", 40.0, 2, 20.0)
    assert_rows_equal(
        gold_sales.sales_analytics(sales),
        [
            (*prague, "Unknown", 30.0, 75.0, "Mug", 30.0, 1),
            (*prague, "Unknown", 30.0, 75.0, "Bread", 10.0, 1),
            (*prague, "Food", 10.0, 25.0, "Mug", 30.0, 3),
            (*prague, "Food", 10.0, 25.0, "Bread", 10.0, 3),
            (None, "CZ", 13.0, 1, 13.0, None, None, None, None, None, 5),
            ("Stockholm", "SE", 0.0, 1, 0.0, "Food", 0.0, None, "Bread", 0.0, 6),
        ],
    )


def test_same_name_cities_have_separate_totals_but_share_categories_and_products(table):
    def make_brest_sale(country, day, category, product, price):
        return make_sale(
            city="Brest",
            country_code=country,
            sale_date=date(2024, 1, day),
            product_category=category,
            product_name=product,
            quantity=1,
            unit_price=price,
            currency="EUR",
        )

    # Days and categories outnumber the top-N product limit, which must not truncate them.
    rows = [
        make_brest_sale("FR", 1, "Food", None, 6.0),
        make_brest_sale("FR", 2, "Home", "Mug", 3.0),
        make_brest_sale(None, 2, "Home", "Mug", 1.0),
    ]
    report_df = gold_sales.sales_analytics(
        silver.sales(table(schemas.CSV_SALES, *rows)), count=1
    )
    assert_rows_equal(
        report_df,
        [
            ("Brest", "FR", 9.0, 2, 4.5, "Food", 6.0, 60.0, None, 6.0, 1),
            ("Brest", "FR", 9.0, 2, 4.5, "Home", 4.0, 40.0, None, 6.0, 2),
            ("Brest", None, 1.0, 1, 1.0, "Food", 6.0, 60.0, None, 6.0, 3),
            ("Brest", None, 1.0, 1, 1.0, "Home", 4.0, 40.0, None, 6.0, 4),
        ],
    )


def test_top_products_breaks_ties_by_name_despite_floating_point_error(table):
    rows = [
        make_sale(product_name=name, unit_price=0.3) for name in (None, "b", "Z", "é")
    ]
    rows += [make_sale(product_name="c", unit_price=price) for price in (0.1, 0.2)]
    top_products_df = gold_sales.top_products(
        silver.sales(table(schemas.CSV_SALES, *rows)), count=4
    )
    assert_rows_equal(
        top_products_df.select("rank", "product_name"), enumerate("Zbcé", 1)
    )


def test_development_scores(indicators):
    scores_df = gold_economy.development_scores(gold_economy.cost_of_living(indicators))
    assert_rows_equal(
        scores_df.select("country_code", "year", "gdp_per_capita", "development_score"),
        [
            ("CZ", 2020, 10000.0, 60.5),
            ("CZ", 2021, None, None),
            ("CZ", 2022, 20000.0, 48.0),
            ("AT", 2022, 40000.0, 101.0),
        ],
    )


def test_population_growth_uses_previous_non_null_value(indicators):
    assert collect_rows(gold_economy.population_trends(indicators)) == [
        ("AT", 2019, 0.0, None, None, 1),
        ("AT", 2022, 1000.0, 0.0, None, 2),
        ("CZ", 2020, 2000.0, None, None, 3),
        ("CZ", 2022, 2200.0, 2000.0, 10.0, 4),
    ]


def test_exact_halves_round_away_from_zero(table):
    bronze_df = table(
        schemas.INDICATOR_VALUES,
        *figures("CZ", 2018, population=20000),
        *figures("CZ", 2019, population=20201),
        *figures("AT", 2019, population=20000),
        *figures(
            "AT",
            2020,
            population=19799,
            gdp_usd=1,
            inflation_pct=1.1,
            unemployment_pct=2.6,
        ),
    )
    indicators_df = silver.economic_indicators(bronze_df)
    growth_df = (
        gold_economy.population_trends(indicators_df).select("growth_pct").dropna()
    )
    assert collect_rows(growth_df) == [(-1.01,), (1.01,)]
    scores_df = gold_economy.development_scores(
        gold_economy.cost_of_living(indicators_df)
    )
    assert collect_rows(scores_df.select("development_score")) == [(99.08,)]


def test_out_of_range_prices_contribute_no_revenue(table):
    rows = [make_sale(unit_price=price, quantity=2) for price in (5.0, 1e26, 1.7e308)]
    sales_df = silver.sales(
        table(schemas.CSV_SALES, *rows, rows[-1] | {"currency": None})
    )
    assert_rows_equal(
        gold_sales.revenue_by_city(sales_df), [("Prague", "CZ", 10.0, 1, 10.0)]
    )


def test_city_index_has_one_row_per_weather_day_in_latest_year(table, indicators):
    readings_df = table(
        schemas.WEATHER_READINGS,
        reading(timestamp=datetime(2022, 6, 1, 0), precipitation_mm=0.5),
        reading(timestamp=datetime(2022, 6, 1, 23), temperature_c=20.0),
        reading(timestamp=datetime(2022, 6, 2, 0), temperature_c=50.0),
        reading(timestamp=datetime(2021, 12, 31, 23)),
        reading(timestamp=datetime(2022, 6, 1), city="Brussels", country="BE"),
    )
    index_df = gold_economy.city_economic_index(
        indicators, silver.weather_daily(readings_df)
    )
    assert_rows_equal(
        index_df.select("city", "avg_temperature_c", "total_precipitation_mm"),
        [("Prague", 15.0, 0.5), ("Prague", 50.0, None), ("Vienna", None, None)],
    )


def test_hub_analytics_counts_distinct_ids_but_averages_all_rows(table):
    stops_df = table(
        schemas.GTFS_STOPS,
        *[make_stop("U1", 50.08, 14.44, zone_id="P")] * 2,
        make_stop("U2", 49.9, 14.2, zone_id="0"),
        make_stop("U3", 50.3, 14.9),
        make_stop(None, 50.2999, 14.9),
        make_stop("U4", 50.31, 14.5),
        make_stop("U5", None, 14.5),
    )
    assert_rows_equal(
        gold_transit.hub_analytics(silver.transport_stops(stops_df)),
        [("Prague Centre", 2, 2, 50.02, 14.36), ("Prague Region", 1, 0, 50.3, 14.9)],
    )


def test_stops_are_assigned_to_first_matching_region(table):
    stops_df = table(
        schemas.GTFS_STOPS,
        *[make_stop(str(n), float(n), float(n)) for n in (1, 2, 3, 4)],
    )
    regions = [("core", BoundingBox(0, 1, 0, 1)), ("ring", BoundingBox(0, 2, 0, 2))]
    labelled_df = silver.transport_stops(
        stops_df, BoundingBox(0, 3, 0, 3), regions, "rest"
    )
    assert_rows_equal(
        labelled_df.select("stop_id", "region"),
        [("1", "core"), ("2", "ring"), ("3", "rest")],
    )


def test_views_can_be_published_with_custom_exchange_rates(spark, table):
    bronze_df = table(
        schemas.CSV_SALES, make_sale(currency="SEK"), make_sale(currency="EUR")
    )
    sek_sales_view = View(partial(silver.sales, rates={"SEK": 0.09}), ("bronze_sales",))
    views = VIEWS | {"silver_sales": sek_sales_view}
    publish_models({"bronze_sales": bronze_df}, ["gold_sales_analytics"], views)
    assert_rows_equal(
        spark.sql("SELECT total_revenue_eur FROM gold_sales_analytics"), [(0.9,)]
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name", ["gold_sales_analytics", "gold_population_growth_trends"]
)
def test_ranked_models_are_sorted_by_position(spark, small_dir, name):
    positions = [
        row.position for row in getattr(queries, name)(spark, small_dir).collect()
    ]
    assert positions[0] == 1 and positions == sorted(positions)
    assert spark.table(name).count() == len(positions)
