"""Brute-force DuckDB reference queries used to cross-check the exact reports in tests."""

from tarnhouse.models.crosscheck_sql import EXACT_SALES, SILVER_ECONOMIC_INDICATORS
from tarnhouse.sources.crosscheck_sql import STATISTICS_UNPIVOT

SALES_ROLLUP = f"""
SELECT ['month', 'city', 'country', 'total'][1 + bit_count(grouping(country_code, city, month))]
           AS level,
       country_code, city, month, count(*) AS line_count, sum(euros)::DOUBLE AS revenue_eur,
       count(DISTINCT product_name) AS products
FROM ({EXACT_SALES}) GROUP BY ROLLUP (country_code, city, month) HAVING count(*) > 0
"""

ROLLING_CITY_REVENUE = f"""
SELECT city, country_code, sale_date, euros::DOUBLE AS revenue_eur,
       (sum(euros) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS revenue_7d_eur,
       (sum(euros) OVER (days RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS revenue_28d_eur,
       (sum(euros) OVER this_year)::DOUBLE AS revenue_ytd_eur
FROM (SELECT city, country_code, sale_date, sum(euros) AS euros FROM ({EXACT_SALES}) GROUP BY ALL)
WINDOW days AS (PARTITION BY city, country_code ORDER BY sale_date),
       this_year AS (PARTITION BY city, country_code, year(sale_date) ORDER BY sale_date)
"""

PRODUCT_ABC_CLASSES = f"""
WITH products AS (
    SELECT product_name, sum(euros) AS own, sum(own) OVER () AS total,
           row_number() OVER best AS rank, sum(own) OVER best AS so_far
    FROM ({EXACT_SALES}) WHERE product_name IS NOT NULL GROUP BY product_name
    WINDOW best AS (ORDER BY sum(euros) DESC, product_name)
)
SELECT product_name, own::DOUBLE AS revenue_eur, rank,
       so_far::DOUBLE / nullif(total, 0) AS cumulative_share,
       CASE WHEN so_far - own < 0.8 * total THEN 'A' WHEN so_far - own < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM products
"""

UNCONVERTED_CURRENCY_SALES = f"""
SELECT currency, country_code, month, count(*) AS line_count, sum(revenue_local) AS revenue_local,
       nullif(regexp_extract(upper(currency), '^ *(EUR|CZK|PLN|HUF) *$', 1), '') AS likely_currency
FROM ({EXACT_SALES}) WHERE revenue_eur = 0 GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
SELECT sale_date, city, product_name, currency, unit_price, _filename,
       quantile_disc(unit_price, 0.5) OVER product AS median_price,
       count(*) OVER product AS group_lines
FROM ({EXACT_SALES}) WHERE product_name IS NOT NULL AND currency IS NOT NULL
WINDOW product AS (PARTITION BY product_name, currency)
QUALIFY group_lines >= 5 AND (unit_price > 10 * median_price OR unit_price * 10 < median_price)
"""

SALES_ARRIVAL_DELAYS = """
SELECT country_code, ingest_month, n AS line_count, delays[(n + 1) // 2] AS median_days,
       delays[(95 * n + 99) // 100] AS p95_days, delays[n] AS max_days,
       len([days FOR days IN delays IF days > 7]) AS late_lines,
       len([days FOR days IN delays IF days < 0]) AS future_lines
FROM (
    SELECT country_code, date_trunc('month', _ingested_at)::DATE AS ingest_month, count(*) AS n,
           list_sort(list((_ingested_at::DATE - sale_date)::INT)) AS delays
    FROM csv_sales WHERE sale_date IS NOT NULL GROUP BY ALL
)
"""

RAIN_EFFECT_ON_SALES = f"""
SELECT country_code, product_category, day_kind, count(*) AS line_count,
       avg(quantity) AS avg_quantity, sum(euros)::DOUBLE AS revenue_eur
FROM (
    SELECT *, coalesce((
        SELECT max(if(precipitation_mm > 0, 'wet', 'dry')) FROM weather_readings AS reading
        WHERE reading.city = sale.city AND country = country_code AND timestamp::DATE = sale_date
            AND precipitation_mm IS NOT NULL
    ), 'unknown') AS day_kind
    FROM ({EXACT_SALES}) AS sale
)
GROUP BY ALL
"""

COUNTRY_SALES_PER_CAPITA = f"""
WITH months AS (
    SELECT country_code, month, sum(euros)::DOUBLE AS revenue_eur
    FROM ({EXACT_SALES}) WHERE country_code IS NOT NULL GROUP BY ALL
),
people AS (FROM ({SILVER_ECONOMIC_INDICATORS}) WHERE population > 0)
SELECT months.*, year AS population_year, population,
       revenue_eur * 1000 / population AS revenue_per_1000
FROM months ASOF LEFT JOIN people
    ON months.country_code = people.country_code AND year(month) >= people.year
"""

INDICATOR_REVISIONS = """
WITH loads AS (
    SELECT country_code, year, indicator, ingestion_dt, max(value) AS value
    FROM indicator_values WHERE year IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT later.*, earlier.ingestion_dt AS previous_ingestion_dt, earlier.value AS previous_value,
       later.value - earlier.value AS difference
FROM loads AS later ASOF JOIN loads AS earlier
    ON later.country_code = earlier.country_code AND later.year = earlier.year
    AND later.indicator = earlier.indicator AND later.ingestion_dt > earlier.ingestion_dt
WHERE later.value <> earlier.value
"""

POPULATION_SOURCE_COMPARISON = rf"""
WITH counted AS (
    SELECT geo AS country_code, try_cast(time AS INT) AS year,
           last(value ORDER BY run_at, value) AS statistics_population
    FROM ({STATISTICS_UNPIVOT})
    WHERE dataset = 'population' AND regexp_full_match(time, '\d\d\d\d') AND value IS NOT NULL
    GROUP BY ALL
),
indicated AS (
    SELECT country_code, year, last(value ORDER BY ingestion_dt, value) AS indicator_population
    FROM indicator_values
    WHERE indicator_name = 'population' AND year IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT *,
       (statistics_population - indicator_population) / nullif(indicator_population, 0) * 100
           AS gap_pct
FROM counted FULL JOIN indicated USING (country_code, year)
"""

WEATHER_COVERAGE_GAPS = """
SELECT city, country, day + 1 AS gap_start,
       lead(day) OVER (PARTITION BY city, country ORDER BY day) - 1 AS gap_end,
       (gap_end - day)::INT AS missing_days
FROM (
    SELECT DISTINCT city, country, timestamp::DATE AS day
    FROM weather_readings WHERE timestamp IS NOT NULL AND abs(temperature_c) <= 50
)
QUALIFY missing_days > 0
"""

_SECONDS = r"""if(regexp_full_match({0}, '\d\d?:[0-5]\d:[0-5]\d'),
    epoch(try_cast({0} AS INTERVAL))::INT, NULL)"""

# CTEs for the latest snapshot of each GTFS table and the network data derived from stop times.
_CURRENT_TIMETABLE = f"""
stops AS (
    SELECT *, if(stop_lat BETWEEN 49.9 AND 50.2 AND stop_lon BETWEEN 14.2 AND 14.7,
                 'Prague Centre', 'Prague Region') AS region
    FROM gtfs_stops
    WHERE _ingested_at = (SELECT max(_ingested_at) FROM gtfs_stops) AND stop_id IS NOT NULL
        AND stop_lat BETWEEN 49.8 AND 50.3 AND stop_lon BETWEEN 14.0 AND 14.9
),
routes AS (FROM gtfs_routes QUALIFY _ingested_at = max(_ingested_at) OVER ()),
trips AS (FROM gtfs_trips QUALIFY _ingested_at = max(_ingested_at) OVER ()),
stop_times AS (
    SELECT *, {_SECONDS.format("arrival_time")} AS arrival,
           {_SECONDS.format("departure_time")} AS departure
    FROM gtfs_stop_times QUALIFY _ingested_at = max(_ingested_at) OVER ()
),
calls AS (
    SELECT DISTINCT * FROM stop_times
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
),
served AS (SELECT stop_id, count(*) AS call_count FROM calls GROUP BY ALL),
hub AS (SELECT stop_id FROM served ORDER BY call_count DESC, stop_id LIMIT 1),
legs AS (
    SELECT board.stop_id AS origin, board.departure, leave.stop_id AS destination, leave.arrival
    FROM calls AS board JOIN calls AS leave
        ON board.trip_id = leave.trip_id AND board.stop_sequence < leave.stop_sequence
)
"""

ROUTE_SERVICE_SUMMARY = f"""
WITH {_CURRENT_TIMETABLE}
SELECT route_id, min(route_type) AS route_type, count(DISTINCT trip_id) AS trips,
       count(DISTINCT stop_id) AS stops, min(departure) AS first_departure_s,
       max(departure) AS last_departure_s
FROM routes LEFT JOIN trips USING (route_id) LEFT JOIN stop_times USING (trip_id)
WHERE route_id IS NOT NULL GROUP BY ALL
"""

BUSIEST_STOPS_BY_REGION = f"""
WITH {_CURRENT_TIMETABLE}
SELECT region, row_number() OVER (PARTITION BY region ORDER BY trips DESC, stop_id) AS rank,
       stop_id, trips, routes
FROM (
    SELECT region, stop_id, count(DISTINCT trip_id) AS trips, count(DISTINCT route_id) AS routes
    FROM stops JOIN stop_times USING (stop_id) LEFT JOIN trips USING (trip_id)
    WHERE trip_id IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 20
"""

STOP_HEADWAYS = f"""
WITH {_CURRENT_TIMETABLE},
lines AS (
    SELECT stop_id, route_id, direction_id, service_id, list_sort(list(DISTINCT departure)) AS times
    FROM stop_times JOIN trips USING (trip_id)
    WHERE stop_id IS NOT NULL AND departure IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (times, waits), len(times) AS departures, list_min(waits) AS min_wait_s,
       list_max(waits) AS max_wait_s, list_avg(waits) AS avg_wait_s
FROM (SELECT *, [times[i + 1] - times[i] FOR i IN range(1, len(times))] AS waits FROM lines)
WHERE len(times) > 1
"""

STOP_POSITIONS = f"""
WITH {_CURRENT_TIMETABLE}
SELECT DISTINCT ON (stop_id) stop_id, stop_lat, stop_lon FROM stops ORDER BY ALL
"""

NEAREST_STOP = f"""
WITH points AS (
    SELECT stop_id, radians(stop_lat) AS lat, radians(stop_lon) AS lon FROM ({STOP_POSITIONS})
),
distances AS (
    SELECT here.stop_id, there.stop_id AS nearest_stop_id,
           round(2 * 6371000 * asin(sqrt(sin((there.lat - here.lat) / 2) ^ 2
               + cos(here.lat) * cos(there.lat) * sin((there.lon - here.lon) / 2) ^ 2)))::INT
               AS distance_m
    FROM points AS here JOIN points AS there ON here.stop_id <> there.stop_id
)
SELECT DISTINCT ON (stop_id) stop_id, nearest_stop_id, distance_m
FROM points LEFT JOIN (FROM distances WHERE distance_m <= 500) USING (stop_id)
ORDER BY stop_id, distance_m, nearest_stop_id
"""

RIDES_FROM_MAIN_HUB = f"""
WITH RECURSIVE {_CURRENT_TIMETABLE},
reached (stop_id, rides) USING KEY (stop_id) AS (
    SELECT stop_id, 0 FROM hub
    UNION ALL
    SELECT DISTINCT destination, rides + 1 FROM reached JOIN legs ON origin = stop_id
    WHERE destination NOT IN (SELECT stop_id FROM recurring.reached)
)
SELECT stop_id, (FROM hub) AS hub_stop_id, rides FROM served LEFT JOIN reached USING (stop_id)
"""

EARLIEST_ARRIVAL_FROM_HUB = f"""
WITH RECURSIVE {_CURRENT_TIMETABLE},
reached (stop_id, arrival_s) AS (
    SELECT stop_id, 28800 FROM hub
    UNION
    SELECT destination, arrival FROM reached JOIN legs ON origin = stop_id
    WHERE departure >= arrival_s AND arrival >= departure
)
SELECT stop_id, min(arrival_s) AS arrival_s
FROM served LEFT JOIN reached USING (stop_id) GROUP BY ALL
"""

STOP_PAGERANK = f"""
WITH RECURSIVE {_CURRENT_TIMETABLE},
hops AS (
    SELECT stop_id AS source,
           lead(stop_id) OVER (PARTITION BY trip_id ORDER BY stop_sequence, stop_id) AS target
    FROM calls QUALIFY source <> target
),
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY source) AS share FROM hops),
scores (step, stop_id, score) AS (
    SELECT 0, stop_id, 1 / count(*) OVER () FROM served
    UNION ALL
    SELECT step + 1, stop_id, 0.85 * coalesce(received, 0) + (0.15 + 0.85 * (
        SELECT coalesce(sum(score), 0) FROM scores WHERE stop_id NOT IN (SELECT source FROM hops)
    )) / (SELECT count(*) FROM served)
    FROM scores LEFT JOIN (
        SELECT target AS stop_id, sum(score * share) AS received
        FROM scores JOIN shares ON source = stop_id GROUP BY target
    ) USING (stop_id)
    WHERE step < 20
)
SELECT stop_id, score FROM scores WHERE step = 20
"""
