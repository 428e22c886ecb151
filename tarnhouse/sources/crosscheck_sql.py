"""DuckDB reference queries for testing the ingestion results that can be expressed in SQL."""

_NUMBER = r"'\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'"

INGEST_INDICATORS = rf"""
WITH replies AS (SELECT *, if(json_valid(body), body, NULL) AS document FROM indicator_replies),
records AS (
    SELECT run_at, country_code, indicator, record ->> 'date' AS year, record ->> 'value' AS value
    FROM (SELECT *, unnest(json_extract(document, '$[1][*]')) AS record FROM replies)
    WHERE (record ->> 'value') IS NOT NULL
),
failed AS (
    SELECT run_at FROM replies
    WHERE status IS DISTINCT FROM 200 OR json_type(document) IS DISTINCT FROM 'ARRAY'
    UNION
    SELECT run_at FROM records
    WHERE NOT regexp_full_match(year, '[+-]?\d+') OR NOT regexp_full_match(value, {_NUMBER})
)
SELECT country_code, try_cast(year AS INT) AS year, indicator,
       CASE indicator
           WHEN 'NY.GDP.MKTP.CD' THEN 'gdp_usd' WHEN 'NY.GDP.MKTP.KD.ZG' THEN 'gdp_growth_pct'
           WHEN 'FP.CPI.TOTL.ZG' THEN 'inflation_pct' WHEN 'SL.UEM.TOTL.ZS' THEN 'unemployment_pct'
           WHEN 'SP.POP.TOTL' THEN 'population'
       END AS indicator_name,
       try_cast(value AS DOUBLE) AS value, run_at AS ingestion_dt, run_at::DATE AS ingest_date
FROM records ANTI JOIN failed USING (run_at)
QUALIFY run_at = max(run_at) OVER (PARTITION BY run_at::DATE)
"""

INDICATOR_RUN_REPORT = rf"""
WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL) AS document,
           [regexp_full_match(coalesce(record ->> 'date', ''), '[+-]?\d+')
                AND regexp_full_match(record ->> 'value', {_NUMBER})
            FOR record IN json_extract(document, '$[1][*]') IF (record ->> 'value') IS NOT NULL]
               AS readable
    FROM indicator_replies
),
judged AS (
    SELECT *, CASE
        WHEN status IS NULL THEN 'no answer'
        WHEN status <> 200 THEN 'status ' || status
        WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'the body is not a JSON array'
        WHEN json_type(document, '$[1]') NOT IN ('ARRAY', 'NULL') THEN 'no list of records'
        WHEN false IN readable THEN 'an unreadable year or value'
    END AS fault
    FROM parsed
)
SELECT run_at, count(*) AS replies, count(fault) AS failed_replies,
       sum(if(fault IS NULL, len(readable), 0))::BIGINT AS records, min(fault) AS problem,
       CASE WHEN failed_replies > 0 THEN 'failed' WHEN records = 0 THEN 'empty'
            WHEN run_at < max(run_at) FILTER (failed_replies = 0 AND records > 0)
                OVER (PARTITION BY run_at::DATE) THEN 'superseded'
            ELSE 'stored' END AS outcome
FROM judged GROUP BY run_at
"""

_VALIDATED_WEATHER_REPLIES = """
SELECT *, CASE
    WHEN status IS NULL THEN 'no answer'
    WHEN status <> 200 THEN 'status ' || status
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'the body is not a JSON object'
    WHEN json_type(document, '$.current') <> 'OBJECT' THEN 'no current conditions'
END AS problem
FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM weather_replies)
"""

SKIPPED_WEATHER_REQUESTS = f"""
SELECT reply_id, run_at, city, country, problem
FROM ({_VALIDATED_WEATHER_REPLIES}) WHERE problem IS NOT NULL
"""

_CURRENT_MEASURES = ", ".join(
    f"""if(json_type(document, '$.current.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
           try_cast(document ->> '$.current.{key}' AS DOUBLE), NULL) AS {column}"""
    for key, column in [
        ("temperature_2m", "temperature_c"),
        ("relative_humidity_2m", "humidity_pct"),
        ("precipitation", "precipitation_mm"),
        ("wind_speed_10m", "wind_speed_kmh"),
    ]
)

INGEST_WEATHER = f"""
SELECT city, country, lat, lon,
       try_cast(coalesce(document ->> '$.current.time', run_at::TEXT) AS TIMESTAMP) AS timestamp,
       {_CURRENT_MEASURES}, run_at AS _ingested_at, run_at::DATE AS ingest_date
FROM ({_VALIDATED_WEATHER_REPLIES}) WHERE problem IS NULL
QUALIFY run_at = max(run_at) OVER (PARTITION BY run_at::DATE)
"""

_USABLE_STATISTICS_CELLS = r"""
WITH tables AS (
    SELECT reply_id, run_at,
           CASE dataset_code
               WHEN 'prc_hicp_manr' THEN 'hicp_inflation' WHEN 'nama_10_gdp' THEN 'regional_gdp'
               WHEN 'demo_pjan' THEN 'population'
           END AS dataset,
           [string_split(line, chr(9))
            FOR line IN regexp_split_to_array(body, '\r?\n') IF line <> ''] AS lines
    FROM statistics_replies WHERE status = 200
),
data_lines AS (
    SELECT dataset, run_at, reply_id, lines[1] AS header, unnest(lines[2:]) AS line,
           unnest(range(1, len(lines))) AS line_no
    FROM tables
    WHERE dataset IS NOT NULL AND list_max([len(line) FOR line IN lines]) = len(lines[1])
)
SELECT dataset, run_at, reply_id, line_no::INT AS line_no,
       generate_subscripts(header, 1)::INT AS column_no, trim(unnest(header), ' ') AS column_name,
       nullif(trim(unnest(line), ' '), '') AS cell, trim(split_part(line[1], ',', -1), ' ') AS geo
FROM data_lines
"""

INGEST_STATISTICS = f"""
SELECT dataset, run_at::DATE AS ingest_date, reply_id, line_no, column_no, column_name, cell
FROM ({_USABLE_STATISTICS_CELLS})
QUALIFY run_at = max(run_at) OVER (PARTITION BY dataset, run_at::DATE)
"""

STATISTICS_UNPIVOT = f"""
SELECT dataset, geo, column_name AS time,
       if(regexp_full_match(figure, {_NUMBER}), try_cast(figure AS DOUBLE), NULL) AS value, run_at
FROM (SELECT *, split_part(cell, ' ', 1) AS figure FROM ({_USABLE_STATISTICS_CELLS}))
WHERE column_no > 1
"""

NEW_LANDING_FILES = """
SELECT file_name, count(*) AS deliveries, min(arrived_at) AS first_arrived_at,
       row_number() OVER (ORDER BY file_name) AS position
FROM landing_files
WHERE regexp_full_match(file_name, '[^/]*[.]csv')
    AND file_name NOT IN (SELECT _filename FROM csv_sales)
GROUP BY file_name
"""

INDICATOR_REQUEST_FANOUT = """
WITH countries AS (
    SELECT country_code, unnest((SELECT list(DISTINCT run_at) FROM indicator_replies)) AS run_at
    FROM (SELECT DISTINCT country_code FROM indicator_replies)
),
requests AS (
    SELECT *, unnest(['NY.GDP.MKTP.CD', 'NY.GDP.MKTP.KD.ZG', 'FP.CPI.TOTL.ZG', 'SL.UEM.TOTL.ZS',
                      'SP.POP.TOTL']) AS indicator
    FROM countries
)
SELECT run_at, country_code, indicator,
       'https://indicators.example/v2/country/' || country_code || '/indicator/' || indicator
           || '?format=json&per_page=1000' AS url,
       status, strlen(body) AS body_bytes,
       if(status IS NULL, 'no_answer', if(status = 200, 'ok', 'http_error')) AS outcome
FROM requests LEFT JOIN indicator_replies USING (run_at, country_code, indicator)
QUALIFY row_number() OVER (PARTITION BY run_at, country_code, indicator ORDER BY reply_id DESC) = 1
"""
