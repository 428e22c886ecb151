"""DuckDB SQL reference implementations of the models, used by tests to verify Spark's results."""

SILVER_SALES = """
SELECT sale_date, country_code, city, coalesce(product_category, 'Unknown') AS product_category,
       product_name, quantity, unit_price, currency,
       quantity * unit_price * CASE currency
           WHEN 'EUR' THEN 1 WHEN 'CZK' THEN 0.04 WHEN 'PLN' THEN 0.23 WHEN 'HUF' THEN 0.0026 ELSE 0
       END AS revenue_eur,
       quantity * unit_price AS revenue_local, _filename, _ingested_at
FROM csv_sales
WHERE sale_date IS NOT NULL AND quantity > 0 AND unit_price > 0
"""

# Silver sales plus ``month`` and ``euros``, the revenue cast to decimal for exact sums.
EXACT_SALES = f"""
SELECT *, revenue_eur::DECIMAL(28, 6) AS euros, date_trunc('month', sale_date)::DATE AS month
FROM ({SILVER_SALES})
"""

SILVER_ECONOMIC_INDICATORS = """
PIVOT (FROM indicator_values WHERE year IS NOT NULL)
ON indicator_name
    IN ('gdp_usd', 'gdp_growth_pct', 'inflation_pct', 'unemployment_pct', 'population')
USING max(value)
GROUP BY country_code, year
"""

# Select list for the daily weather summary. Group by its first three columns.
WEATHER_DAY_COLUMNS = """
city, country, timestamp::DATE AS date,
mean(temperature_c) AS avg_temperature_c, mean(humidity_pct) AS avg_humidity_pct,
fsum(precipitation_mm) AS total_precipitation_mm, mean(wind_speed_kmh) AS avg_wind_speed_kmh
"""

SILVER_WEATHER_DAILY = f"""
SELECT {WEATHER_DAY_COLUMNS} FROM weather_readings WHERE timestamp IS NOT NULL GROUP BY ALL
"""

SILVER_TRANSPORT_STOPS = """
SELECT stop_id, stop_name, stop_lat, stop_lon, zone_id,
       if(stop_lat BETWEEN 49.9 AND 50.2 AND stop_lon BETWEEN 14.2 AND 14.7,
          'Prague Centre', 'Prague Region') AS region
FROM gtfs_stops
WHERE stop_lat BETWEEN 49.8 AND 50.3 AND stop_lon BETWEEN 14.0 AND 14.9
"""

# Use integer division on micro-euros, since DuckDB divides decimals as doubles.
REVENUE_BY_CITY = f"""
SELECT city, country_code, total::DOUBLE AS total_revenue_eur, days AS active_days,
       (((total * 1000000)::HUGEINT + 5000 * days) // (10000 * days)) / 100 AS daily_avg_revenue_eur
FROM (
    SELECT city, country_code, sum(euros) AS total, count(DISTINCT sale_date) AS days
    FROM ({EXACT_SALES}) GROUP BY ALL
)
"""

CATEGORY_SHARE = f"""
WITH parts AS (
    SELECT city, product_category, (sum(euros) * 1000000)::HUGEINT AS part
    FROM ({EXACT_SALES}) GROUP BY ALL
)
SELECT city, product_category, part / 1000000 AS category_revenue_eur,
       ((2000 * part + whole) // nullif(2 * whole, 0)) / 10 AS category_share_pct
FROM (SELECT *, sum(part) OVER (PARTITION BY city) AS whole FROM parts)
"""

PRODUCT_RANK = f"""
SELECT city, row_number() OVER best_first AS rank, product_name,
       total::DOUBLE AS product_revenue_eur
FROM (SELECT city, product_name, sum(euros) AS total FROM ({EXACT_SALES}) GROUP BY ALL)
WINDOW best_first AS (PARTITION BY city ORDER BY total DESC, product_name NULLS LAST)
"""

TOP_PRODUCTS = f"SELECT * FROM ({PRODUCT_RANK}) WHERE rank <= 5"

GOLD_SALES_ANALYTICS = f"""
SELECT * EXCLUDE (rank, product_name, product_revenue_eur),
       product_name AS top_product, product_revenue_eur AS top_product_revenue_eur,
       rank() OVER (ORDER BY total_revenue_eur DESC, category_revenue_eur DESC NULLS LAST)
           AS position
FROM ({REVENUE_BY_CITY})
LEFT JOIN ({CATEGORY_SHARE}) USING (city)
LEFT JOIN ({TOP_PRODUCTS}) USING (city)
"""

GOLD_CITY_ECONOMIC_INDEX = f"""
WITH capitals (city, country_code) AS (VALUES
    ('Amsterdam', 'NL'), ('Berlin', 'DE'), ('Bratislava', 'SK'), ('Budapest', 'HU'),
    ('Copenhagen', 'DK'), ('Dublin', 'IE'), ('Helsinki', 'FI'), ('Lisbon', 'PT'), ('Madrid', 'ES'),
    ('Paris', 'FR'), ('Prague', 'CZ'), ('Rome', 'IT'), ('Stockholm', 'SE'), ('Vienna', 'AT'),
    ('Warsaw', 'PL')
),
latest AS (FROM ({SILVER_ECONOMIC_INDICATORS}) QUALIFY year = max(year) OVER ()),
weather AS (
    SELECT city, year(date)::INT AS year, avg_temperature_c, total_precipitation_mm
    FROM ({SILVER_WEATHER_DAILY})
)
FROM capitals JOIN latest USING (country_code) LEFT JOIN weather USING (city, year)
"""

GOLD_COST_OF_LIVING_COMPARISON = f"""
SELECT country_code, year, if(population <> 0, gdp_usd / population, NULL) AS gdp_per_capita,
       inflation_pct, unemployment_pct
FROM ({SILVER_ECONOMIC_INDICATORS}) WHERE year >= 2020
"""

GOLD_REGIONAL_DEVELOPMENT_SCORE = f"""
WITH compared AS ({GOLD_COST_OF_LIVING_COMPARISON})
SELECT *, round((
    gdp_per_capita / (SELECT nullif(max(gdp_per_capita), 0) FROM compared) * 50
    + if(inflation_pct < 100, (100 - inflation_pct) / 4, 0)
    + if(unemployment_pct < 100, (100 - unemployment_pct) / 4, 0)
)::DECIMAL(38, 11), 2)::DOUBLE AS development_score
FROM compared
"""

GOLD_POPULATION_GROWTH_TRENDS = f"""
WITH known AS (FROM ({SILVER_ECONOMIC_INDICATORS}) WHERE population IS NOT NULL)
SELECT later.country_code, later.year, later.population, earlier.population AS prev_year_population,
       round(((later.population - earlier.population) * 100 / nullif(earlier.population, 0))
           ::DECIMAL(38, 11), 2)::DOUBLE AS growth_pct,
       row_number() OVER (ORDER BY later.country_code, later.year) AS position
FROM known AS later
ASOF LEFT JOIN known AS earlier
    ON later.country_code = earlier.country_code AND later.year > earlier.year
"""

# Coordinates are averaged as integer nanodegrees.
GOLD_TRANSPORT_HUB_ANALYTICS = f"""
SELECT region, count(DISTINCT stop_id) AS total_stops, count(DISTINCT zone_id) AS total_zones,
       (sum((stop_lat * 1e9)::BIGINT + 50000) // (100000 * count(*))) / 10000 AS avg_latitude,
       (sum((stop_lon * 1e9)::BIGINT + 50000) // (100000 * count(*))) / 10000 AS avg_longitude
FROM ({SILVER_TRANSPORT_STOPS}) GROUP BY ALL
"""
