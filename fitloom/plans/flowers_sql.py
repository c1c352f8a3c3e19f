"""DuckDB reference query for the exact flower results, run against the ``flower_lines`` view."""

from fitloom.functions.numbers import UNSIGNED_DECIMAL
from fitloom.plans.common_sql import number, all_not_null_sql
from fitloom.plans.flowers import MEASUREMENTS

TYPED_LINES = f"""
SELECT line_id,
    {", ".join(f"{number(f'fields[{idx}]', UNSIGNED_DECIMAL)} AS {name}" for idx, name in enumerate(MEASUREMENTS, 1))},
    nullif(trim(fields[5], ' '), '') AS species,
    CASE WHEN {all_not_null_sql(*MEASUREMENTS)} THEN [{", ".join(MEASUREMENTS)}] END AS features,
    {all_not_null_sql("features", "species")} AS is_valid
FROM (SELECT line_id, string_split(line, ',') AS fields FROM flower_lines)
"""
