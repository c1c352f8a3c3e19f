"""DuckDB reference queries for the exactly reproducible pen-stroke results, run against the ``pen_strokes`` view."""

from fitloom.plans.common_sql import (
    expand_template,
    number,
    all_not_null_sql,
    split_name_sql,
)
from fitloom.plans.pens import COLUMNS, POINTS, SPLIT

TYPED_STROKES = f"""
SELECT
    sample_id,
    {expand_template(number("c@") + " AS pixc@", range(16))},
    {number("c16")} AS label,
    {expand_template("CAST(@ IS NULL AS INT)", COLUMNS, " + ")} AS n_missing
FROM pen_strokes
"""

UNIT_VECTORS = f"""
SELECT
    sample_id,
    sqrt({expand_template("@ * @", POINTS, " + ")}) AS l2_norm,
    [{expand_template("coalesce(@ / nullif(l2_norm, 0), 0)", POINTS)}] AS features
FROM ({TYPED_STROKES})
WHERE {all_not_null_sql(*POINTS)}
"""

NEAREST_CENTERS = f"""
WITH used AS (
    SELECT *, {split_name_sql(SPLIT)} AS split FROM ({TYPED_STROKES}) WHERE n_missing = 0
), centers AS (
    SELECT label, {expand_template("avg(@) AS @", POINTS)} FROM used WHERE split = 'train' GROUP BY label
)
SELECT sample_id, label, center.label AS nearest_label, {expand_template("pow(@ - center.@, 2)", POINTS, " + ")} AS sq_distance
FROM (SELECT *, unnest((SELECT list(centers) FROM centers)) AS center FROM used WHERE split = 'test')
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY sq_distance, nearest_label) = 1
"""
