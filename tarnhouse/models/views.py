"""Register the silver and gold models as temp views that ``spark.sql`` can query by name."""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tarnhouse.models import gold_economy, gold_sales, gold_transit, silver


class View(NamedTuple):
    """A model's build function and the names of the upstream models passed to it."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


VIEWS = {
    "silver_sales": View(silver.sales, ("bronze_sales",)),
    "silver_economic_indicators": View(
        silver.economic_indicators, ("bronze_indicators",)
    ),
    "silver_weather_daily": View(silver.weather_daily, ("bronze_weather",)),
    "silver_transport_stops": View(silver.transport_stops, ("bronze_stops",)),
    "gold_sales_analytics": View(gold_sales.sales_analytics, ("silver_sales",)),
    "gold_city_economic_index": View(
        gold_economy.city_economic_index,
        ("silver_economic_indicators", "silver_weather_daily"),
    ),
    "gold_cost_of_living_comparison": View(
        gold_economy.cost_of_living, ("silver_economic_indicators",)
    ),
    "gold_regional_development_score": View(
        gold_economy.development_scores, ("gold_cost_of_living_comparison",)
    ),
    "gold_population_growth_trends": View(
        gold_economy.population_trends, ("silver_economic_indicators",)
    ),
    "gold_transport_hub_analytics": View(
        gold_transit.hub_analytics, ("silver_transport_stops",)
    ),
}


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temp view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def publish_models(
    bronze_tables: Mapping[str, DataFrame],
    names: Iterable[str],
    views: Mapping[str, View] = VIEWS,
) -> dict[str, DataFrame]:
    """Register temp views for the bronze tables, the named models and their dependencies.

    To override rates, cities or regions, pass ``views`` with that model's parameters bound. Views
    are lazy: registering one does not read or write any data.
    """
    published = {name: publish_view(name, df) for name, df in bronze_tables.items()}

    def resolve_model(name: str) -> DataFrame:
        if name not in published:
            build, inputs = views[name]
            published[name] = publish_view(name, build(*map(resolve_model, inputs)))
        return published[name]

    for name in names:
        resolve_model(name)
    return published
