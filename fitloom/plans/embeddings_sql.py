"""DuckDB reference queries over the ``embeddings`` view. DuckDB list indices are 1-based."""

from fitloom.plans.common_sql import expand_template, all_finite_sql
from fitloom.plans.embeddings import SLICED_DIMENSIONS

DIMENSION_STATISTICS = """
WITH elements AS (
    SELECT CAST(generate_subscripts(embedding, 1) - 1 AS INT) AS dimension, CAST(unnest(embedding) AS DOUBLE) AS x
    FROM embeddings
)
SELECT
    dimension, count(*) AS n_values, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, var_samp(x) AS variance
FROM elements
WHERE isfinite(x)
GROUP BY dimension
"""

_SLICED_ELEMENTS = [
    f"CAST(embedding[{dimension + 1}] AS DOUBLE)" for dimension in SLICED_DIMENSIONS
]

CENTERED_SLICE = f"""
SELECT vec_id, [{", ".join(_SLICED_ELEMENTS)}] AS sliced, [{expand_template("@ - avg(@) OVER ()", _SLICED_ELEMENTS)}] AS centered
FROM embeddings
WHERE {all_finite_sql(*_SLICED_ELEMENTS)}
"""
