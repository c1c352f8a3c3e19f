"""DuckDB reference queries for the exact house results, run against the ``house_sales`` view."""

TOP_PRICES = """
SELECT
    CAST(row_number() OVER (ORDER BY price DESC, house_id, sale_date NULLS LAST) AS INT) AS price_rank,
    house_id, sale_date, price
FROM house_sales
WHERE isfinite(price)
QUALIFY price_rank <= 20
"""

# Pad with an all-null row so an empty table still reports every column. Its house_id is null, so it is never counted.
MEAN_IMPUTATION = """
WITH padded AS (
    SELECT * FROM house_sales UNION ALL BY NAME SELECT NULL AS house_id
), cells AS (
    SELECT house_id, column_name, CASE WHEN isfinite(x) THEN x END AS x
    FROM padded UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (house_id, sale_date, price))))
), filled AS (
    SELECT *, CASE WHEN house_id IS NOT NULL THEN coalesce(x, avg(x) OVER (PARTITION BY column_name)) END AS filled
    FROM cells
)
SELECT
    column_name,
    count(house_id) - count(x) AS missing_before,
    count(house_id) - count(filled) AS missing_after,
    avg(x) AS fill_value,
    stddev_samp(x) AS stddev_before,
    stddev_samp(filled) AS stddev_after
FROM filled
GROUP BY column_name
"""
