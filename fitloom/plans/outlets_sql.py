"""DuckDB reference queries for the exactly reproducible outlet results, run against the ``outlet_sales`` view."""

from fitloom.plans.common_sql import (
    unpivot_sql,
    expand_template,
    column_names_sql,
    all_finite_sql,
    frequency_joins_sql,
    all_not_null_sql,
    split_name_sql,
)
from fitloom.plans.outlets import (
    CATEGORICAL_COLUMNS,
    COUNTED_COLUMNS,
    NUMERIC_COLUMNS,
    SIZE_BY_TYPE,
    SPLIT,
)

_SIZE_RULES = " ".join(
    f"WHEN '{outlet_type}' THEN '{size}'" for outlet_type, size in SIZE_BY_TYPE.items()
)

IMPUTED_SALES = f"""
SELECT
    row_id,
    CASE WHEN isfinite(sales.item_weight) THEN sales.item_weight
        ELSE (SELECT avg(item_weight) FROM outlet_sales WHERE isfinite(item_weight)) END AS item_weight,
    NOT {all_finite_sql("sales.item_weight")} AS weight_filled,
    coalesce(sales.outlet_size, CASE outlet_type {_SIZE_RULES} END, '') AS outlet_size,
    sales.outlet_size IS NULL AS size_filled
FROM outlet_sales sales
"""

CATEGORY_FREQUENCIES = f"""
SELECT
    column_name,
    category,
    count(*) AS n_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*), category NULLS LAST) AS rarity_rank
FROM {unpivot_sql("outlet_sales", COUNTED_COLUMNS, "category")}
GROUP BY column_name, category
"""

UNSEEN_CATEGORIES = f"""
WITH sales AS (
    SELECT *, {split_name_sql(SPLIT)} AS split FROM outlet_sales
), marked AS (
    SELECT *, category IS NOT NULL AND NOT bool_or(split = 'train') OVER (PARTITION BY column_name, category) AS unseen
    FROM {unpivot_sql("sales", CATEGORICAL_COLUMNS, "category", keep=["split"])}
)
SELECT
    column_name,
    count(DISTINCT category) FILTER (split = 'train') AS train_categories,
    count(DISTINCT category) FILTER (split = 'test') AS test_categories,
    count(DISTINCT category) FILTER (unseen) AS unseen_categories,
    count(*) FILTER (unseen) AS unseen_rows,
    count(*) FILTER (split = 'test' AND category IS NULL) AS null_rows
FROM {column_names_sql(CATEGORICAL_COLUMNS)} LEFT JOIN marked USING (column_name)
GROUP BY column_name
"""

# Each column maps to a block of the feature vector, in which a row sets at most one index. Numeric columns have
# width 1. The least frequent category is dropped because its index falls outside its block.
ONE_HOT_FEATURES = f"""
WITH used AS (
    SELECT *, {split_name_sql(SPLIT)} AS split FROM outlet_sales WHERE {all_finite_sql(*NUMERIC_COLUMNS)} AND {all_not_null_sql(*CATEGORICAL_COLUMNS)}
), train AS (
    SELECT * FROM used WHERE split = 'train'
), blocks AS (
    SELECT
        row_id,
        split,
        [{expand_template("1", NUMERIC_COLUMNS)}, {expand_template("of_@.size - 1", CATEGORICAL_COLUMNS)}] AS widths,
        [{expand_template("0", NUMERIC_COLUMNS)}, {expand_template("of_@.position", CATEGORICAL_COLUMNS)}] AS places,
        [{expand_template("@", NUMERIC_COLUMNS)}, {expand_template("1", CATEGORICAL_COLUMNS)}] AS amounts
    FROM used {frequency_joins_sql("train", CATEGORICAL_COLUMNS)}
), sparse AS (
    SELECT *, list_filter(range(1, len(widths) + 1), lambda b: amounts[b] != 0 AND places[b] < widths[b]) AS filled
    FROM blocks
)
SELECT
    row_id,
    split,
    CAST(list_sum(widths) AS INT) AS vector_size,
    list_transform(filled, lambda b: CAST(list_sum(widths[1:b]) - widths[b] + places[b] AS INT)) AS indices,
    list_select(amounts, filled) AS entries
FROM sparse
"""

_STANDARDISED = (
    "coalesce(({0} - avg({0}) OVER ()) / nullif(stddev_samp({0}) OVER (), 0), 0)"
)
_SCALED_COLUMNS = ("item_identifier", "item_type", "outlet_identifier")

SCALED_CATEGORIES = f"""
WITH used AS (
    SELECT * FROM outlet_sales WHERE {all_not_null_sql(*_SCALED_COLUMNS)}
)
SELECT
    row_id,
    {_STANDARDISED.format("of_item_identifier.position")} AS item_scaled,
    {_STANDARDISED.format("of_item_type.position")} AS type_scaled,
    {_STANDARDISED.format("of_outlet_identifier.position")} AS outlet_scaled
FROM used {frequency_joins_sql("used", _SCALED_COLUMNS)}
"""
