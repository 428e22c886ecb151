"""Schema definitions for the lakehouse tables."""

from collections.abc import Collection

# Maps column names to Spark SQL types, in column order. Extend a schema with the ``|`` operator.
Schema = dict[str, str]

SALES_LINE: Schema = {
    "sale_date": "date",
    "country_code": "string",
    "city": "string",
    "product_category": "string",
    "product_name": "string",
    "quantity": "int",
    "unit_price": "double",
    "currency": "string",
}
WEATHER_MEASURES: Schema = {
    "temperature_c": "double",
    "humidity_pct": "double",
    "precipitation_mm": "double",
    "wind_speed_kmh": "double",
}
INDICATOR_RECORD: Schema = {
    "country_code": "string",
    "year": "int",
    "indicator": "string",
    "indicator_name": "string",
    "value": "double",
}
STOP: Schema = {
    "stop_id": "string",
    "stop_name": "string",
    "stop_lat": "double",
    "stop_lon": "double",
    "stop_code": "string",
    "zone_id": "string",
}
LOCATION: Schema = {"city": "string", "country": "string"}
GEOCODED_LOCATION: Schema = LOCATION | {"lat": "double", "lon": "double"}
LOAD_TIME: Schema = {"_ingested_at": "timestamp_ntz"}

CSV_SALES = SALES_LINE | {"_filename": "string"} | LOAD_TIME
INDICATOR_VALUES = INDICATOR_RECORD | {"ingestion_dt": "timestamp_ntz"}
WEATHER_READINGS = (
    LOCATION | {"timestamp": "timestamp_ntz"} | WEATHER_MEASURES | LOAD_TIME
)
STATISTICS_VALUES = {
    "dataset": "string",
    "geo": "string",
    "time": "string",
    "value": "double",
}
GTFS_STOPS = STOP | LOAD_TIME
GTFS_ROUTES = {
    "route_id": "string",
    "route_short_name": "string",
    "route_long_name": "string",
    "route_type": "int",
} | LOAD_TIME
GTFS_TRIPS = {
    "trip_id": "string",
    "route_id": "string",
    "service_id": "string",
    "trip_headsign": "string",
    "direction_id": "int",
} | LOAD_TIME
GTFS_STOP_TIMES = {
    "trip_id": "string",
    "arrival_time": "string",
    "departure_time": "string",
    "stop_id": "string",
    "stop_sequence": "int",
} | LOAD_TIME
LANDING_FILES = {
    "delivery_id": "bigint",
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "modified_at": "timestamp_ntz",
    "content": "binary",
}

BRONZE_WEATHER = (
    LOCATION | WEATHER_MEASURES | {"timestamp": "timestamp_ntz"} | LOAD_TIME
)
BRONZE_INDICATORS = INDICATOR_RECORD | LOAD_TIME
WEATHER_DAILY = LOCATION | {
    "date": "date",
    "avg_temperature_c": "double",
    "avg_humidity_pct": "double",
    "total_precipitation_mm": "double",
    "avg_wind_speed_kmh": "double",
}

_REPLY = {"reply_id": "bigint", "run_at": "timestamp_ntz"}
_TEXT_RESPONSE = {"status": "int", "body": "string"}
INDICATOR_REPLIES = (
    _REPLY | {"country_code": "string", "indicator": "string"} | _TEXT_RESPONSE
)
WEATHER_REPLIES = _REPLY | GEOCODED_LOCATION | _TEXT_RESPONSE
STATISTICS_REPLIES = _REPLY | {"dataset_code": "string"} | _TEXT_RESPONSE
GTFS_ARCHIVES = {
    "archive_id": "bigint",
    "run_at": "timestamp_ntz",
    "feed": "string",
    "status": "int",
    "body": "binary",
}

INPUT_TABLES = {
    "csv_sales": CSV_SALES,
    "indicator_values": INDICATOR_VALUES,
    "weather_readings": WEATHER_READINGS,
    "gtfs_stops": GTFS_STOPS,
    "gtfs_routes": GTFS_ROUTES,
    "gtfs_trips": GTFS_TRIPS,
    "gtfs_stop_times": GTFS_STOP_TIMES,
    "landing_files": LANDING_FILES,
    "indicator_replies": INDICATOR_REPLIES,
    "weather_replies": WEATHER_REPLIES,
    "statistics_replies": STATISTICS_REPLIES,
    "gtfs_archives": GTFS_ARCHIVES,
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def load_time_column(columns: Collection[str]) -> str:
    """Return the name of a raw table's ingestion timestamp column."""
    return "ingestion_dt" if "ingestion_dt" in columns else "_ingested_at"
