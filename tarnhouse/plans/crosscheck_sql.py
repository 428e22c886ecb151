"""DuckDB reference queries that compute the expected results of the end-to-end jobs for tests."""

from tarnhouse.models import crosscheck_sql as models
from tarnhouse.quality.crosscheck_sql import REDROPPED_SALES_FILES
from tarnhouse.sources.crosscheck_sql import INGEST_INDICATORS, INGEST_WEATHER

BUILD_ALL_MODELS = " UNION ALL ".join(
    f"SELECT '{name}' AS model, split_part(model, '_', 1) AS layer, count(*) AS row_count"
    f" FROM ({query})"
    for name, query in {
        "bronze_sales": "FROM csv_sales WHERE sale_date IS NOT NULL",
        "bronze_weather": "FROM weather_readings WHERE timestamp IS NOT NULL",
        "bronze_indicators": "FROM indicator_values WHERE year IS NOT NULL",
        "bronze_stops": "FROM gtfs_stops",
        "silver_sales": models.SILVER_SALES,
        "silver_economic_indicators": models.SILVER_ECONOMIC_INDICATORS,
        "silver_weather_daily": models.SILVER_WEATHER_DAILY,
        "silver_transport_stops": models.SILVER_TRANSPORT_STOPS,
        "gold_sales_analytics": models.GOLD_SALES_ANALYTICS,
        "gold_city_economic_index": models.GOLD_CITY_ECONOMIC_INDEX,
        "gold_cost_of_living_comparison": models.GOLD_COST_OF_LIVING_COMPARISON,
        "gold_regional_development_score": models.GOLD_REGIONAL_DEVELOPMENT_SCORE,
        "gold_population_growth_trends": models.GOLD_POPULATION_GROWTH_TRENDS,
        "gold_transport_hub_analytics": models.GOLD_TRANSPORT_HUB_ANALYTICS,
    }.items()
)

INDICATOR_REPLIES_TO_SCORES = f"""
WITH indicator_values AS (FROM ({INGEST_INDICATORS}) QUALIFY ingest_date = max(ingest_date) OVER ())
FROM ({models.GOLD_REGIONAL_DEVELOPMENT_SCORE})
"""

WEATHER_REPLIES_TO_DAILY = f"""
SELECT {models.WEATHER_DAY_COLUMNS}, count(*) AS readings, count(ingest_date) AS new_readings
FROM (FROM weather_readings UNION ALL BY NAME FROM ({INGEST_WEATHER}))
WHERE timestamp IS NOT NULL GROUP BY ALL
"""

INDICATOR_REVISION_UPSERT = """
SELECT country_code, year, indicator, last(value ORDER BY ingestion_dt, value) AS value,
       min(ingestion_dt) AS first_ingested_at, max(ingestion_dt) AS last_ingested_at
FROM indicator_values WHERE year IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

STOP_HISTORY_MERGE = """
WITH snapshots AS (
    SELECT _ingested_at, row_number() OVER in_time AS number,
           lead(_ingested_at) OVER in_time AS next
    FROM (SELECT DISTINCT _ingested_at FROM gtfs_stops) WINDOW in_time AS (ORDER BY _ingested_at)
),
seen AS (
    FROM gtfs_stops JOIN snapshots USING (_ingested_at) WHERE stop_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stop_id, number
        ORDER BY stop_name DESC, stop_lat DESC, stop_lon DESC, stop_code DESC, zone_id DESC
    ) = 1
),
runs AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY stop_id, stop_name, stop_lat, stop_lon, stop_code, zone_id ORDER BY number
    ) AS run
    FROM seen
)
SELECT stop_id, stop_name, stop_lat, stop_lon, stop_code, zone_id,
       (row_number() OVER (PARTITION BY stop_id ORDER BY min(number)))::INT AS version,
       min(_ingested_at) AS valid_from, last(next ORDER BY number) AS valid_to
FROM runs GROUP BY stop_id, stop_name, stop_lat, stop_lon, stop_code, zone_id, run
"""

SQL_LAYER_RECONCILIATION = f"""
WITH earned AS (SELECT _filename, sum(euros) AS euros FROM ({models.EXACT_SALES}) GROUP BY ALL)
SELECT _filename, min(_ingested_at) AS first_ingested_at, count(*) AS raw_lines,
       count(*) - count(sale_date) AS undated_lines, count(sale_date) AS bronze_lines,
       count(sale_date) FILTER (NOT valid) AS invalid_lines,
       count(sale_date) FILTER (valid) AS silver_lines,
       coalesce(any_value(euros), 0)::DOUBLE AS revenue_eur
FROM (SELECT *, coalesce(quantity > 0 AND unit_price > 0, false) AS valid FROM csv_sales)
LEFT JOIN earned USING (_filename) GROUP BY _filename
"""

WITHDRAW_SALES_FILES = f"""
WITH unwanted AS (SELECT _filename FROM ({REDROPPED_SALES_FILES})),
lines AS (
    SELECT sale_date, _filename, 1 AS line, 0 AS euros FROM csv_sales
    UNION ALL SELECT sale_date, _filename, NULL, euros FROM ({models.EXACT_SALES})
)
SELECT sale_date, count(line) FILTER (gone) AS withdrawn_lines,
       count(line) FILTER (NOT gone) AS raw_lines,
       count(line) FILTER (NOT gone AND sale_date IS NOT NULL) AS bronze_lines,
       sum(euros)::DOUBLE AS revenue_before_eur,
       sum(if(gone, 0, euros))::DOUBLE AS revenue_after_eur
FROM (SELECT *, _filename IN (FROM unwanted) AS gone FROM lines) GROUP BY ALL
"""
