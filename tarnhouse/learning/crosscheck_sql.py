"""DuckDB reference queries for testing the model outputs that can be computed exactly."""

from tarnhouse.models.crosscheck_sql import SILVER_SALES

PRICE_ELASTICITY = f"""
SELECT product_category, count(*) AS line_count,
       if(sum(x * x) >= 1e-9, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM (
    SELECT product_category, ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM ({SILVER_SALES}) WHERE product_name IS NOT NULL AND currency IS NOT NULL
    WINDOW product AS (PARTITION BY product_category, product_name, currency)
)
GROUP BY ALL
"""
