"""Data quality rules. Audits validate bronze tables; the full suites add plausibility checks."""

from math import inf

from tarnhouse.domain import PLAUSIBLE_TEMPERATURE_C, SERVICE_AREA
from tarnhouse.quality.checks import InRange, NotNull, Suite, Unique

SALES_NOT_NULL = NotNull(
    "sales_not_null",
    ("sale_date", "country_code", "city", "product_name", "quantity", "unit_price"),
)
SALES_UNIQUE = Unique(
    "sales_unique", ("sale_date", "city", "product_name", "_filename")
)

WEATHER_NOT_NULL = NotNull("weather_not_null", ("city", "timestamp", "temperature_c"))
TEMPERATURE_RANGE = InRange(
    "temperature_range", {"temperature_c": PLAUSIBLE_TEMPERATURE_C}
)

INDICATORS_NOT_NULL = NotNull(
    "indicators_not_null", ("country_code", "year", "indicator_name", "value")
)
INDICATORS_UNIQUE = Unique("indicators_unique", ("country_code", "year", "indicator"))
INDICATOR_RANGES = (
    InRange(
        "gdp_non_negative", {"value": (0, inf)}, only={"indicator_name": "gdp_usd"}
    ),
    InRange(
        "unemployment_range",
        {"value": (0, 50)},
        only={"indicator_name": "unemployment_pct"},
    ),
    InRange(
        "population_minimum",
        {"value": (1000, inf)},
        only={"indicator_name": "population"},
    ),
)

STOPS_NOT_NULL = NotNull("stops_not_null", ("stop_id",))
STOPS_UNIQUE = Unique("stops_unique", ("stop_id",))
STOP_COORDINATES = InRange(
    "stop_coordinates",
    {
        "stop_lat": (SERVICE_AREA.south, SERVICE_AREA.north),
        "stop_lon": (SERVICE_AREA.west, SERVICE_AREA.east),
    },
)

SALES_AUDITS = Suite((SALES_NOT_NULL,), SALES_UNIQUE)
WEATHER_AUDITS = Suite((WEATHER_NOT_NULL,))
INDICATOR_AUDITS = Suite((INDICATORS_NOT_NULL,), INDICATORS_UNIQUE)
STOP_AUDITS = Suite((STOPS_NOT_NULL,))

WEATHER_CHECKS = Suite((WEATHER_NOT_NULL, TEMPERATURE_RANGE))
INDICATOR_CHECKS = Suite((INDICATORS_NOT_NULL, *INDICATOR_RANGES), INDICATORS_UNIQUE)
STOP_CHECKS = Suite((STOPS_NOT_NULL, STOP_COORDINATES), STOPS_UNIQUE)

# Stop IDs are only unique within a feed, so a multi-feed table needs a composite key.
FEED_STOP_CHECKS = Suite(
    STOP_CHECKS.rules, Unique(STOPS_UNIQUE.name, ("feed", "stop_id"))
)

CHECKS_BY_TABLE = {
    "csv_sales": SALES_AUDITS,
    "weather_readings": WEATHER_CHECKS,
    "indicator_values": INDICATOR_CHECKS,
    "gtfs_stops": STOP_CHECKS,
}
