"""DuckDB reference queries for the life expectancy results, run against the ``life_lines`` view."""

from fitloom.plans.common_sql import number
from fitloom.plans.life_expectancy import PERCENTS

_OBSERVATIONS = f"""(
    SELECT {number("fields[3]")} AS years, nullif(fields[5], '') AS region
    FROM (SELECT string_split(line, ' ') AS fields FROM life_lines)
    WHERE years IS NOT NULL
)"""

QUANTILES = f"""
WITH everything AS (
    SELECT list_sort(list(years)) AS sorted, count(*) AS n FROM {_OBSERVATIONS}
)
SELECT
    percent,
    sorted[greatest(1, (n * percent + 99) // 100)] AS by_rank,
    sorted[least(n, n * percent // 100 + 1)] AS by_position,
    n AS n_values
FROM (SELECT *, unnest({list(PERCENTS)}) AS percent FROM everything)
"""

BY_REGION = f"""
SELECT region, count(*) AS n_values, avg(years) AS mean_years, min(years) AS min_years, max(years) AS max_years
FROM {_OBSERVATIONS}
GROUP BY region
"""
