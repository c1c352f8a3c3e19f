"""DuckDB reference queries for the exactly reproducible wine results, run against the ``wine_samples`` view."""

from fitloom.plans.common_sql import (
    unpivot_sql,
    expand_template,
    column_names_sql,
    all_finite_sql,
    split_name_sql,
)
from fitloom.plans.wine import CLASS_SPLIT, COLUMNS, MEASUREMENTS, STANDARDISED_SPLIT

CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT *
    FROM {column_names_sql(COLUMNS)}
    LEFT JOIN {unpivot_sql("wine_samples", COLUMNS, "x", keep=["sample_id"], sql_type="DOUBLE")} USING (column_name)
), pairs AS (
    SELECT
        a.column_name AS column_a,
        b.column_name AS column_b,
        CASE WHEN isfinite(a.x) AND isfinite(b.x) THEN a.x END AS x,
        CASE WHEN isfinite(a.x) AND isfinite(b.x) THEN b.x END AS y
    FROM cells a JOIN cells b ON a.sample_id IS NOT DISTINCT FROM b.sample_id
)
SELECT
    column_a,
    column_b,
    count(x) AS n_rows,
    covar_samp(x, y) AS covariance,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY column_a, column_b
"""

_MEAN = "avg(@) FILTER (split = 'train') OVER ()"
_STDDEV = "stddev_samp(@) FILTER (split = 'train') OVER ()"

STANDARDISED_FEATURES = f"""
SELECT sample_id, split, [{expand_template(f"coalesce((@ - {_MEAN}) / nullif({_STDDEV}, 0), 0)", MEASUREMENTS)}] AS features
FROM (SELECT *, {split_name_sql(STANDARDISED_SPLIT)} AS split FROM wine_samples WHERE {all_finite_sql(*MEASUREMENTS)})
"""

QUALITY_SPLIT_AUDIT = f"""
WITH counts AS (
    SELECT
        {split_name_sql(CLASS_SPLIT)} AS split,
        CASE WHEN NOT isnan(quality) THEN quality END AS label,
        count(*) AS n_rows,
        count(*) FILTER ({expand_template("coalesce(isnan(@), true)", COLUMNS, " OR ")}) AS n_incomplete
    FROM wine_samples
    GROUP BY ALL
)
SELECT
    *,
    CAST(sum(n_rows) OVER (PARTITION BY split) AS BIGINT) AS split_rows,
    CAST(sum(n_incomplete) OVER (PARTITION BY split) AS BIGINT) AS split_incomplete,
    n_rows / split_rows AS share
FROM counts
"""
