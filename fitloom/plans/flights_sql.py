"""DuckDB reference queries for the exact flight results, run against the ``flights`` view."""

from fitloom.plans.common_sql import (
    bucket,
    unpivot_sql,
    expand_template,
    column_names_sql,
    frequency_joins_sql,
    parse_integer_sql,
    all_not_null_sql,
    quantiles_sql,
    split_name_sql,
)
from fitloom.plans.flight_models import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from fitloom.plans.flight_profiles import DELAY_PERCENTS, PROFILED_COLUMNS
from fitloom.plans.flight_records import CODE_COLUMNS, SPLIT, UNUSED_COLUMNS
from fitloom.sources.schemas import FLIGHTS_SCHEMA

_TYPES = dict(field.split() for field in FLIGHTS_SCHEMA.split(","))
_STRING_COLUMNS = [name for name, dtype in _TYPES.items() if dtype == "STRING"]
_NUMERIC_STRING_COLUMNS = [
    name for name in _STRING_COLUMNS if name not in (*CODE_COLUMNS, *UNUSED_COLUMNS)
]

TYPED_SUBQUERY = f"(SELECT * REPLACE ({expand_template(parse_integer_sql('@') + ' AS @', _NUMERIC_STRING_COLUMNS)}) FROM flights)"

LATE_RULE_SUBQUERY = f"""(
    SELECT *, arr_delay > 15 AS label, dep_delay > 15 AS prediction
    FROM {TYPED_SUBQUERY}
    WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL
)"""

CONFUSION_AGGREGATES = """
    count(*) FILTER (label AND prediction) AS true_pos,
    count(*) FILTER (NOT label AND prediction) AS false_pos,
    count(*) FILTER (NOT label AND NOT prediction) AS true_neg,
    count(*) FILTER (label AND NOT prediction) AS false_neg
"""

TYPED_FLIGHTS = f"SELECT * EXCLUDE ({', '.join(UNUSED_COLUMNS)}) FROM {TYPED_SUBQUERY}"

TEXT_COLUMN_TYPES = rf"""
WITH trimmed AS (
    SELECT column_name, trim(text, ' ') AS text FROM {unpivot_sql("flights", _STRING_COLUMNS, "text")}
), kinds AS (
    SELECT column_name, CASE
        WHEN text IS NULL OR text IN ('', 'NA') THEN 'missing'
        WHEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INT) IS NOT NULL THEN 'int'
        WHEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL THEN 'bigint'
        WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'double'
        ELSE 'other' END AS kind
    FROM trimmed
)
SELECT
    column_name,
    CASE
        WHEN bool_or(kind = 'other') THEN 'string'
        WHEN bool_or(kind = 'double') THEN 'double'
        WHEN bool_or(kind = 'bigint') THEN 'bigint'
        WHEN bool_or(kind = 'int') THEN 'int'
        ELSE 'string' END AS inferred_type,
    {expand_template("count(*) FILTER (kind = '@') AS n_@", ["missing", "int", "bigint", "double", "other"])}
FROM {column_names_sql(_STRING_COLUMNS)} LEFT JOIN kinds USING (column_name)
GROUP BY column_name
"""

TRAIN_TEST_SPLIT = f"SELECT record_id, {bucket(SPLIT)} AS bucket, {split_name_sql(SPLIT)} AS split FROM flights"

LABEL_OVERLAP = f"""
SELECT
    arr_delay AS label,
    count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows,
    CASE WHEN count(DISTINCT split) = 2 THEN 'both' ELSE min(split) || '_only' END AS presence
FROM (SELECT arr_delay, {split_name_sql(SPLIT)} AS split FROM {TYPED_SUBQUERY} WHERE arr_delay IS NOT NULL)
GROUP BY arr_delay
"""

NUMERIC_PROFILE = f"""
WITH typed AS {TYPED_SUBQUERY}, summary AS (
    SELECT
        column_name,
        count(x) AS "count", count(record_id) - count(x) AS missing, count(DISTINCT x) AS "distinct",
        avg(x) AS mean, stddev_samp(x) AS stddev, var_samp(x) AS variance,
        min(x) AS "min", {quantiles_sql("x", [25, 50, 75])}, max(x) AS "max"
    FROM {column_names_sql(PROFILED_COLUMNS)}
    LEFT JOIN {unpivot_sql("typed", PROFILED_COLUMNS, "x", keep=["record_id"], sql_type="DOUBLE")} USING (column_name)
    GROUP BY column_name
)
SELECT * FROM summary UNPIVOT INCLUDE NULLS (stat_value FOR statistic IN (COLUMNS(* EXCLUDE column_name)))
"""

FREQUENT_ITEMS = f"""
SELECT column_name, item, count(*) AS n_rows, count(*) / (SELECT count(*) FROM flights) AS share
FROM {unpivot_sql("flights", _TYPES, "item")}
GROUP BY column_name, item
HAVING 10 * count(*) >= 3 * (SELECT count(*) FROM flights)
"""

ORIGIN_DELAY_QUANTILES = f"""
SELECT
    origin,
    count(*) AS n_values,
    min(arr_delay) AS min_delay,
    {quantiles_sql("arr_delay", DELAY_PERCENTS)},
    max(arr_delay) AS max_delay
FROM {TYPED_SUBQUERY}
WHERE arr_delay IS NOT NULL
GROUP BY origin
"""

ORIGIN_BY_WEEKDAY = f"""
SELECT
    origin,
    {expand_template("count(*) FILTER (day_of_week = @) AS day_@", range(1, 8))},
    count(*) FILTER (coalesce(day_of_week, 0) NOT BETWEEN 1 AND 7) AS day_other
FROM flights
GROUP BY origin
"""

WORST_DELAYS = f"""
SELECT
    origin,
    CAST(row_number() OVER (PARTITION BY origin ORDER BY arr_delay DESC, record_id) AS INT) AS delay_rank,
    record_id, dest, arr_delay
FROM (SELECT DISTINCT origin, record_id, dest, arr_delay FROM {TYPED_SUBQUERY} WHERE arr_delay IS NOT NULL)
QUALIFY delay_rank <= 4
"""

CATEGORY_INDEX = f"""
SELECT
    column_name,
    category,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS INT) AS category_index,
    count(*) AS n_rows
FROM {unpivot_sql("flights", CATEGORICAL_COLUMNS, "category")}
WHERE category IS NOT NULL
GROUP BY column_name, category
"""

FEATURE_VECTORS = f"""
WITH used AS (
    SELECT *, {split_name_sql(SPLIT)} AS split FROM {TYPED_SUBQUERY} WHERE {all_not_null_sql("arr_delay", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)}
), train AS (
    SELECT * FROM used WHERE split = 'train'
)
SELECT DISTINCT
    record_id,
    split,
    CAST([{expand_template("of_@.position", CATEGORICAL_COLUMNS)}, {", ".join(NUMERIC_COLUMNS)}] AS DOUBLE[]) AS features,
    CAST(arr_delay > 15 AS DOUBLE) AS label
FROM used {frequency_joins_sql("train", CATEGORICAL_COLUMNS)}
"""

LATE_RULE_CONFUSION = f"""
SELECT
    count(*) AS n_total,
    count(*) FILTER (label = prediction) AS n_correct,
    count(*) FILTER (label != prediction) AS n_wrong,
    {CONFUSION_AGGREGATES},
    avg(CAST(label = prediction AS INT)) AS ratio_correct,
    avg(CAST(label != prediction AS INT)) AS ratio_wrong
FROM {LATE_RULE_SUBQUERY}
"""

LATE_SCORE_CURVE = f"""
WITH counts AS (
    SELECT DISTINCT
        dep_delay AS threshold,
        count(*) FILTER (label) OVER above AS true_pos,
        count(*) FILTER (NOT label) OVER above AS false_pos
    FROM {LATE_RULE_SUBQUERY}
    WINDOW above AS (ORDER BY dep_delay DESC)
)
SELECT
    *,
    true_pos / (true_pos + false_pos) AS precision_rate,
    true_pos / nullif(max(true_pos) OVER (), 0) AS recall_rate,
    false_pos / nullif(max(false_pos) OVER (), 0) AS false_pos_rate
FROM counts
"""

LATE_SCORE_AUC = f"""
WITH points AS (
    SELECT DISTINCT
        origin, dep_delay, count(*) FILTER (label) OVER above AS tp, count(*) FILTER (NOT label) OVER above AS fp
    FROM {LATE_RULE_SUBQUERY}
    WINDOW above AS (PARTITION BY origin ORDER BY dep_delay DESC)
), steps AS (
    SELECT
        *,
        lag(tp, 1, 0) OVER falling AS tp_before,
        lag(fp, 1, 0) OVER falling AS fp_before,
        coalesce(lag(tp / (tp + fp)) OVER falling, tp / (tp + fp)) AS precision_before
    FROM points
    WINDOW falling AS (PARTITION BY origin ORDER BY dep_delay DESC)
)
SELECT
    origin,
    max(tp) AS n_pos,
    max(fp) AS n_neg,
    sum((fp - fp_before) * (tp + tp_before) / 2) / nullif(max(tp) * max(fp), 0) AS auc_roc,
    sum((tp - tp_before) * (tp / (tp + fp) + precision_before) / 2) / nullif(max(tp), 0) AS auc_pr
FROM steps
GROUP BY origin
"""

_BAND = "CASE WHEN {0} < 0 THEN 'early' WHEN {0} <= 15 THEN 'on_time' WHEN {0} <= 60 THEN 'late' ELSE 'very_late' END"

# `judged` explodes each flight into one row per delay band for one-vs-rest metrics.
_BANDS_CTE = f"""
WITH bands AS (
    SELECT unique_carrier, {_BAND.format("arr_delay")} AS label, {_BAND.format("dep_delay")} AS prediction
    FROM {LATE_RULE_SUBQUERY}
), classes AS (
    SELECT label AS band FROM bands UNION SELECT prediction FROM bands
), judged AS (
    SELECT *, unnest((SELECT list(band) FROM classes)) AS band FROM bands
)"""

_BAND_METRICS = """
    count(*) FILTER (label = band) AS n_label,
    count(*) FILTER (prediction = band) AS n_predicted,
    count(*) FILTER (label = band AND prediction = band) AS n_correct,
    coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision_rate,
    coalesce(n_correct / nullif(n_label, 0), 0) AS recall_rate,
    coalesce(2 * n_correct / nullif(n_label + n_predicted, 0), 0) AS f1,
    coalesce((n_predicted - n_correct) / nullif(count(*) - n_label, 0), 0) AS false_pos_rate
"""

BAND_CONFUSION_MATRIX = f"""{_BANDS_CTE}
SELECT
    label,
    prediction,
    count(bands.label) AS n_rows,
    CAST(row_number() OVER (ORDER BY count(bands.label) DESC, label, prediction) AS INT) AS count_rank
FROM (SELECT band AS label, unnest((SELECT list(band) FROM classes)) AS prediction FROM classes)
LEFT JOIN bands USING (label, prediction)
GROUP BY label, prediction
"""

BAND_CLASS_METRICS = (
    f"{_BANDS_CTE} SELECT band, {_BAND_METRICS} FROM judged GROUP BY band"
)

BAND_WEIGHTED_METRICS = f"""{_BANDS_CTE}
SELECT
    unique_carrier,
    CAST(sum(n_label) AS BIGINT) AS n_rows,
    sum(n_correct) / n_rows AS accuracy,
    sum(precision_rate * n_label) / n_rows AS weighted_precision,
    sum(recall_rate * n_label) / n_rows AS weighted_recall,
    sum(f1 * n_label) / n_rows AS weighted_f1,
    sum(false_pos_rate * n_label) / n_rows AS weighted_false_pos_rate
FROM (SELECT unique_carrier, {_BAND_METRICS} FROM judged GROUP BY unique_carrier, band)
GROUP BY unique_carrier
"""

SCHEDULE_ERRORS = f"""
WITH used AS (
    SELECT
        unique_carrier,
        CAST(actual_elapsed_time AS DOUBLE) - crs_elapsed_time AS error,
        actual_elapsed_time - avg(actual_elapsed_time) OVER (PARTITION BY unique_carrier) AS deviation
    FROM {TYPED_SUBQUERY}
    WHERE actual_elapsed_time IS NOT NULL AND crs_elapsed_time IS NOT NULL
)
SELECT
    unique_carrier,
    count(*) AS n_rows,
    sum(error * error) AS sse,
    sum(deviation * deviation) AS sst,
    avg(abs(error)) AS mae,
    sse / n_rows AS mse,
    sqrt(mse) AS rmse,
    1 - sse / nullif(sst, 0) AS r2
FROM used
GROUP BY unique_carrier
"""

YEARLY_DRIFT = f"""
WITH numbers AS (
    SELECT column_name, flight_year >= 2023 AS is_recent, CAST({parse_integer_sql("text")} AS DOUBLE) AS x
    FROM {unpivot_sql("flights", PROFILED_COLUMNS, "text", keep=["flight_year"])}
), gaps AS (
    SELECT *, abs(
        count_if(NOT is_recent) OVER up_to / nullif(count_if(NOT is_recent) OVER whole, 0)
        - count_if(is_recent) OVER up_to / nullif(count_if(is_recent) OVER whole, 0)
    ) AS gap
    FROM numbers
    WHERE x IS NOT NULL AND is_recent IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY x)
)
SELECT
    column_name,
    count(x) FILTER (NOT is_recent) AS n_earlier,
    count(x) FILTER (is_recent) AS n_recent,
    avg(x) FILTER (NOT is_recent) AS earlier_mean,
    avg(x) FILTER (is_recent) AS recent_mean,
    max(gap) AS ks_distance,
    first(x ORDER BY gap DESC, x) FILTER (gap IS NOT NULL) AS widest_at
FROM {column_names_sql(PROFILED_COLUMNS)} LEFT JOIN gaps USING (column_name)
GROUP BY column_name
"""
