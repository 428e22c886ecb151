"""Default business values, which jobs accept as overridable parameters."""

from typing import NamedTuple


class City(NamedTuple):
    """A city with its country code and coordinates in degrees."""

    name: str
    country: str
    lat: float
    lon: float


class BoundingBox(NamedTuple):
    """A geographic bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float


# Countries whose economic indicators are fetched.
COUNTRIES = tuple(
    "AT BE BG CZ DE DK EE ES FI FR HR HU IE IT LT LV NL PL PT RO SE SI SK".split()
)

# Economic indicator codes, mapped to their lakehouse names.
INDICATORS = {
    "NY.GDP.MKTP.CD": "gdp_usd",
    "NY.GDP.MKTP.KD.ZG": "gdp_growth_pct",
    "FP.CPI.TOTL.ZG": "inflation_pct",
    "SL.UEM.TOTL.ZS": "unemployment_pct",
    "SP.POP.TOTL": "population",
}

# Statistics dataset codes, mapped to their lakehouse names.
STATISTICS_DATASETS = {
    "prc_hicp_manr": "hicp_inflation",
    "nama_10_gdp": "regional_gdp",
    "demo_pjan": "population",
}

# Capitals whose weather is fetched.
CAPITALS = (
    City("Amsterdam", "NL", 52.37, 4.89),
    City("Berlin", "DE", 52.52, 13.41),
    City("Bratislava", "SK", 48.15, 17.11),
    City("Brussels", "BE", 50.85, 4.35),
    City("Budapest", "HU", 47.50, 19.04),
    City("Copenhagen", "DK", 55.68, 12.57),
    City("Dublin", "IE", 53.35, -6.26),
    City("Helsinki", "FI", 60.17, 24.94),
    City("Lisbon", "PT", 38.72, -9.13),
    City("Madrid", "ES", 40.42, -3.70),
    City("Paris", "FR", 48.86, 2.35),
    City("Prague", "CZ", 50.08, 14.44),
    City("Rome", "IT", 41.90, 12.50),
    City("Stockholm", "SE", 59.33, 18.07),
    City("Vienna", "AT", 48.21, 16.37),
    City("Warsaw", "PL", 52.24, 21.01),
)

# The (city, country) pairs that the city economic index covers.
INDEX_CITIES = tuple(
    (city.name, city.country) for city in CAPITALS if city.name != "Brussels"
)

# Exchange rates used by the sales reports, in euros per currency unit.
RATES_TO_EUR = {"EUR": 1.0, "CZK": 0.04, "PLN": 0.23, "HUF": 0.0026}

# Fallback category for uncategorised sales.
UNKNOWN_CATEGORY = "Unknown"

# The first year that the cost-of-living comparison covers.
COMPARISON_START_YEAR = 2020

# Minimum and maximum plausible air temperature, in degrees Celsius.
PLAUSIBLE_TEMPERATURE_C = (-50, 50)

# The transit service area, its regions in match order, and the fallback region.
SERVICE_AREA = BoundingBox(49.8, 50.3, 14.0, 14.9)
REGION_BOXES = (
    ("Prague Centre", BoundingBox(49.9, 50.2, 14.2, 14.7)),
    ("Prague Outer", BoundingBox(50.0, 50.2, 14.3, 14.6)),
)
OUTLYING_REGION = "Prague Region"

# The transit feed whose stops and timetable the models cover.
HOME_FEED = "prague"

# Tables extracted from a GTFS archive, where each is stored as <entity>.txt.
GTFS_ENTITIES = (
    "agency",
    "calendar",
    "routes",
    "stop_times",
    "stops",
    "transfers",
    "trips",
)
