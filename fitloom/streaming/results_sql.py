"""DuckDB reference queries for the expected output of each stream once it has processed the full input."""

from fitloom.plans.flights_sql import (
    LATE_RULE_SUBQUERY,
    CONFUSION_AGGREGATES,
    TYPED_SUBQUERY,
)
from fitloom.plans.posts import MIN_POSTS_PER_TERM
from fitloom.plans.posts_sql import OCCURRENCES

CARRIER_PROFILE = f"""
SELECT
    unique_carrier,
    count(arr_delay) AS n_values,
    count(*) - count(arr_delay) AS n_missing,
    avg(arr_delay) AS mean,
    var_samp(arr_delay) AS variance,
    min(arr_delay) AS min_delay,
    max(arr_delay) AS max_delay
FROM {TYPED_SUBQUERY}
GROUP BY unique_carrier
"""

DAILY_CONFUSION = f"""
SELECT
    CASE WHEN flight_year BETWEEN 1900 AND 9999
        THEN try_cast(flight_year || '-' || flight_month || '-' || day_of_month AS DATE) END AS flight_date,
    {CONFUSION_AGGREGATES},
    avg(CAST(label = prediction AS INT)) AS accuracy
FROM (SELECT DISTINCT * FROM {LATE_RULE_SUBQUERY})
GROUP BY flight_date
"""

TERM_COUNTS = f"""
SELECT term, count(*) AS tf, count(DISTINCT post_id) AS df, df >= {MIN_POSTS_PER_TERM} AS is_eligible
FROM {OCCURRENCES}
GROUP BY term
"""
