"""Tests that evaluate the ML models on held-out data."""

import zlib
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tarnhouse import schemas
from tarnhouse.analytics.crosscheck_sql import STOP_POSITIONS
from tarnhouse.learning import assortment, categories, clustering, forecast, queries
from tarnhouse.models import silver
from tarnhouse.models.crosscheck_sql import SILVER_SALES
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
)
from tests.samples import make_march_date, make_sale, make_stop


@pytest.fixture(params=["medium_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_category_accuracy_on_held_out_products(spark, data_dir):
    products = queries.fill_missing_categories(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(row.product_name.encode()) % 5 == 0)
        for row in products
    )
    test_rows = [row for row in products if row.held_out and row.known_category]
    assert (
        np.mean([row.predicted_category == row.known_category for row in test_rows])
        >= 0.7
    )


def test_held_out_labels_do_not_leak_into_training(table):
    names = [f"Tea {i}" for i in range(20)] + ["", "12"]
    held_out = {name: zlib.crc32(name.encode()) % 5 == 0 for name in names}
    rows = [
        make_sale(
            product_name=name, product_category="Secret" if held_out[name] else "Food"
        )
        for name in names
    ]
    result_df = categories.predict_categories(table(schemas.CSV_SALES, *rows))
    assert_rows_equal(result_df.select("predicted_category"), [("Food",)] * len(names))


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    forecast_df = queries.forecast_city_revenue(spark, data_dir).drop(
        "city", "sale_date"
    )
    actual, naive, predicted = np.array(collect_rows(forecast_df)).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert abs(predicted - actual).sum() < 0.95 * abs(naive - actual).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_forecast_excludes_test_period_from_training(table):
    days = [make_march_date(1) + timedelta(offset) for offset in range(98)]
    rows = [make_sale(sale_date=day) for day in days[:70]]
    rows += [
        make_sale(sale_date=days[-1], city=city, quantity=900)
        for city in ("Prague", "Brno")
    ]
    result_df = forecast.backtest(
        silver.sales(table(schemas.CSV_SALES, *rows))
    ).orderBy("sale_date")
    assert collect_rows(result_df) == [
        (
            "Prague",
            day,
            9000.0 if day == days[-1] else 0.0,
            10.0,
            pytest.approx(10, rel=0.05),
        )
        for day in days[70:]
    ]


def test_seasonal_model_matches_numpy_least_squares(spark, data_dir):
    daily_means_sql = """
        SELECT city, country, list([epoch(day) / 86400, mean]) FROM (
            SELECT city, country, timestamp::DATE AS day, avg(temperature_c) AS mean
            FROM weather_readings WHERE day IS NOT NULL AND abs(temperature_c) <= 50 GROUP BY ALL
        ) GROUP BY ALL HAVING count(*) >= 30
    """
    result_df = queries.seasonal_temperature_model(spark, data_dir)
    fits_by_city = {row[:2]: row[2:] for row in collect_rows(result_df)}
    for city, country, series in fetch_sql_rows(daily_means_sql, data_dir):
        days, means = np.array(series).T
        angle = 2 * np.pi * days / 365.25
        design_matrix = np.column_stack(
            [np.ones_like(angle), np.cos(angle), np.sin(angle)]
        )
        coefficients = np.linalg.lstsq(design_matrix, means)[0]
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - means) ** 2))
        assert fits_by_city.pop((city, country)) == pytest.approx(
            (len(days), *coefficients, rmse), rel=1e-8
        )
    assert not fits_by_city


def assert_compact_clusters(
    rows: list[tuple], clusters: int, unexplained: float
) -> None:
    """Check cluster labels, nearest-centroid agreement and the unexplained variance ratio.

    Each row holds a point's coordinates followed by its cluster label.
    """
    points = np.array(rows)[:, :-1]
    labels = np.array(rows)[:, -1].astype(int)
    assert set(labels) == set(range(clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(clusters)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.95
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert (
        (points - centroids[labels]) ** 2
    ).sum() <= unexplained * total_sum_of_squares


def test_economy_clusters(spark, data_dir):
    rows = collect_rows(
        queries.economy_clusters(spark, data_dir).drop("country_code", "year")
    )
    z_scores = np.array(rows)[:, :-1]
    assert np.allclose(z_scores.mean(axis=0), 0) and np.allclose(
        z_scores.std(axis=0), 1
    )
    assert_compact_clusters(rows, clusters=4, unexplained=0.6)


def test_service_areas(spark, data_dir):
    areas_df = queries.stop_service_areas(spark, data_dir)
    assert_matches_sql(areas_df.drop("area"), STOP_POSITIONS, data_dir)
    projected_points = [
        (111 * lat, 71 * lon, area) for _, lat, lon, area in collect_rows(areas_df)
    ]
    assert_compact_clusters(projected_points, clusters=20, unexplained=0.12)


def test_service_areas_with_fewer_points_than_clusters(table):
    stops_df = table(
        schemas.GTFS_STOPS, make_stop("a"), make_stop("b"), make_stop("c", 50.2)
    )
    areas = dict(
        collect_rows(
            clustering.cluster_service_areas(stops_df).select("stop_id", "area")
        )
    )
    assert areas["a"] == areas["b"] != areas["c"]


def test_suggestions_beat_random_and_popularity_baselines(spark, data_dir):
    train_products = defaultdict(set)
    test_products = defaultdict(set)
    city_products_sql = f"""
        SELECT DISTINCT city, product_name, year(sale_date) < 2025 FROM ({SILVER_SALES})
        WHERE city IS NOT NULL AND product_name IS NOT NULL
    """
    for city, product, is_train in fetch_sql_rows(city_products_sql, data_dir):
        (train_products if is_train else test_products)[city].add(product)
    city_counts = Counter(
        product for products in train_products.values() for product in products
    )
    by_popularity = sorted(
        city_counts, key=lambda product: (-city_counts[product], product)
    )

    random_hits = popularity_hits = 0
    for city, sold_products in train_products.items():
        hits = [
            product in test_products[city]
            for product in by_popularity
            if product not in sold_products
        ]
        random_hits = random_hits + 5 * np.mean(hits)
        popularity_hits = popularity_hits + sum(hits[:5])

    suggestions = collect_rows(queries.assortment_suggestions(spark, data_dir))
    assert (
        len({(city, product) for city, _, product, _ in suggestions})
        == 5 * len(train_products)
        == len(suggestions)
    )
    for city, _, product, sold_later in suggestions:
        assert product in city_counts and product not in train_products[city]
        assert sold_later == (product in test_products[city])
    hits = sum(row[-1] for row in suggestions)
    assert hits >= 2 * random_hits
    assert hits >= popularity_hits or len(train_products) < 300


def test_suggests_all_candidates_when_fewer_than_limit(table):
    city_products = {"Prague": "abc", "Brno": "a", None: "z"}
    rows = [
        make_sale(city=city, product_name=name)
        for city in city_products
        for name in city_products[city]
    ]
    rows += [
        make_sale(city="Brno", product_name=name, sale_date=date(2025, 1, 1))
        for name in "cd"
    ]
    result_df = assortment.backtest(
        silver.sales(table(schemas.CSV_SALES, *rows)), date(2025, 1, 1)
    )
    assert_rows_equal(result_df, [("Brno", 1, "b", False), ("Brno", 2, "c", True)])


def test_suggest_products_avoids_broadcast_joins(table):
    sales_df = table(
        schemas.CSV_SALES, make_sale(), make_sale(city="Brno", product_name="Tea")
    )
    result_df = assortment.suggest_products(sales_df)
    assert "Broadcast" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(result_df, [("Prague", 1, "Tea"), ("Brno", 1, "Bread")])
