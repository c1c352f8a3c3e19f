"""DuckDB reference queries over the ``churn_accounts`` view for churn results with an exact definition."""

from fitloom.plans.churn import PLAN_COLUMNS, SPLIT, TREE_FEATURES
from fitloom.plans.common_sql import unpivot_sql, quantiles_sql, split_name_sql

_NUMERIC_COLUMNS = [name for name in TREE_FEATURES if name not in PLAN_COLUMNS]
_STRING_COLUMNS = ["district", *PLAN_COLUMNS, "churn"]

SPLIT_PROFILE = f"""
WITH accounts AS (
    SELECT *, {split_name_sql(SPLIT)} AS split FROM churn_accounts
), cells AS (
    SELECT split, column_name, CASE WHEN isfinite(x) THEN x END AS x
    FROM {unpivot_sql("accounts", _NUMERIC_COLUMNS, "x", keep=["split"], sql_type="DOUBLE")}
    UNION ALL BY NAME
    SELECT * FROM {unpivot_sql("accounts", _STRING_COLUMNS, "text", keep=["split"])}
)
SELECT
    split,
    column_name,
    count(x) + count(text) AS n_values,
    count(*) - n_values AS n_missing,
    count(DISTINCT x) + count(DISTINCT text) AS n_distinct,
    avg(x) AS mean, stddev_samp(x) AS stddev, var_samp(x) AS variance,
    min(x) AS min_value, {quantiles_sql("x", [25, 50, 75])}, max(x) AS max_value,
    min(text) AS min_text, max(text) AS max_text
FROM cells
GROUP BY split, column_name
"""
