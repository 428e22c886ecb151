"""Reference DuckDB SQL implementations of the quality reports, used by the tests."""

SALES_LINE_HAS_NULL = """(sale_date IS NULL OR country_code IS NULL OR city IS NULL
    OR product_name IS NULL OR quantity IS NULL OR unit_price IS NULL)"""

CHECK_SALES_ROWS = f"""
SELECT 'sales_not_null' AS check_name, * FROM csv_sales WHERE {SALES_LINE_HAS_NULL}
"""

CHECK_STOP_ROWS = """
SELECT 'stops_not_null' AS check_name, * FROM gtfs_stops WHERE stop_id IS NULL
UNION ALL
SELECT 'stop_coordinates', * FROM gtfs_stops
WHERE NOT (stop_lat BETWEEN 49.8 AND 50.3 AND stop_lon BETWEEN 14.0 AND 14.9)
"""

CHECK_WEATHER_ROWS = """
SELECT 'weather_not_null' AS check_name, * FROM weather_readings
WHERE city IS NULL OR timestamp IS NULL OR temperature_c IS NULL
UNION ALL
SELECT 'temperature_range', * FROM weather_readings WHERE abs(temperature_c) > 50
"""

CHECK_INDICATOR_ROWS = """
SELECT 'indicators_not_null' AS check_name, * FROM indicator_values
WHERE country_code IS NULL OR year IS NULL OR indicator_name IS NULL OR value IS NULL
UNION ALL
SELECT check_name, indicator_values.*
FROM indicator_values JOIN (VALUES
    ('gdp_non_negative', 'gdp_usd', 0, NULL),
    ('unemployment_range', 'unemployment_pct', 0, 50),
    ('population_minimum', 'population', 1000, NULL)
) AS limits (check_name, indicator_name, low, high) USING (indicator_name)
WHERE value < low OR value > high
"""

AUDIT_DUPLICATE_SALES = """
SELECT sale_date, city, product_name, _filename, count(*) AS row_count,
       count(DISTINCT (country_code, product_category, quantity, unit_price, currency)) AS variants
FROM csv_sales GROUP BY ALL HAVING row_count > 1
"""

AUDIT_DUPLICATE_INDICATORS = """
SELECT country_code, year, indicator, count(*) AS row_count,
       count(DISTINCT ingestion_dt) AS loads, count(DISTINCT value) AS distinct_values
FROM indicator_values GROUP BY ALL HAVING row_count > 1
"""

CHECK_DUPLICATE_STOPS = """
SELECT stop_id, count(*) AS row_count, count(DISTINCT _ingested_at) AS snapshots,
       max(in_snapshot) AS most_in_snapshot
FROM (SELECT *, count(*) OVER (PARTITION BY stop_id, _ingested_at) AS in_snapshot FROM gtfs_stops)
GROUP BY ALL HAVING row_count > 1
"""

QUALITY_SUITE = f"""
WITH found AS (
    SELECT check_name FROM ({CHECK_SALES_ROWS})
    UNION ALL SELECT check_name FROM ({CHECK_STOP_ROWS})
    UNION ALL SELECT check_name FROM ({CHECK_WEATHER_ROWS})
    UNION ALL SELECT check_name FROM ({CHECK_INDICATOR_ROWS})
    UNION ALL SELECT 'sales_unique' FROM ({AUDIT_DUPLICATE_SALES})
    UNION ALL SELECT 'indicators_unique' FROM ({AUDIT_DUPLICATE_INDICATORS})
    UNION ALL SELECT 'stops_unique' FROM ({CHECK_DUPLICATE_STOPS})
)
SELECT checks.check_name, count(found.check_name) AS violations, violations = 0 AS passed
FROM unnest([
    'sales_not_null', 'sales_unique', 'weather_not_null', 'temperature_range',
    'indicators_not_null', 'indicators_unique', 'gdp_non_negative', 'unemployment_range',
    'population_minimum', 'stops_not_null', 'stops_unique', 'stop_coordinates'
]) AS checks (check_name)
LEFT JOIN found ON found.check_name = checks.check_name
GROUP BY 1
"""

SALES_AUDIT_QUARANTINE = """
SELECT *,
       concat_ws(',', if(sale_date IS NULL, 'sale_date', NULL),
                 if(country_code IS NULL, 'country_code', NULL), if(city IS NULL, 'city', NULL),
                 if(product_name IS NULL, 'product_name', NULL),
                 if(quantity IS NULL, 'quantity', NULL),
                 if(unit_price IS NULL, 'unit_price', NULL)) AS null_columns,
       count(*) OVER (PARTITION BY sale_date, city, product_name, _filename) AS key_count
FROM csv_sales
QUALIFY null_columns <> '' OR key_count > 1
"""

GTFS_ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT _ingested_at, '{problem}' AS problem, {id_col} AS missing_id, count(*) AS row_count
    FROM {source_table} ANTI JOIN {reference_table} USING (_ingested_at, {id_col})
    WHERE {id_col} IS NOT NULL GROUP BY ALL
    """
    for problem, source_table, reference_table, id_col in [
        ("call_without_trip", "gtfs_stop_times", "gtfs_trips", "trip_id"),
        ("call_without_stop", "gtfs_stop_times", "gtfs_stops", "stop_id"),
        ("trip_without_route", "gtfs_trips", "gtfs_routes", "route_id"),
        ("trip_without_calls", "gtfs_trips", "gtfs_stop_times", "trip_id"),
    ]
)

REDROPPED_SALES_FILES = """
WITH files AS (
    SELECT _filename, min(_ingested_at) AS loaded_at, count(*) AS line_count,
           list_sort(list((sale_date, country_code, city, product_category, product_name,
                           quantity, unit_price, currency))) AS lines
    FROM csv_sales GROUP BY ALL
)
SELECT _filename,
       first(_filename) OVER (PARTITION BY lines ORDER BY loaded_at, _filename)
           AS original_filename,
       line_count
FROM files
QUALIFY _filename <> original_filename
"""

SOURCE_FRESHNESS = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, max({load_time_col}) AS last_loaded_at,
           count(DISTINCT {load_time_col}::DATE) AS load_days,
           nullif(count(*) FILTER ({load_time_col} >= (SELECT max({load_time_col})::DATE FROM {table_name})), 0)
               AS last_day_rows,
           count(*) / nullif(load_days, 0) AS avg_day_rows
    FROM {table_name}
    """
    for table_name, load_time_col in [
        ("csv_sales", "_ingested_at"),
        ("weather_readings", "_ingested_at"),
        ("indicator_values", "ingestion_dt"),
        ("gtfs_stops", "_ingested_at"),
    ]
)
