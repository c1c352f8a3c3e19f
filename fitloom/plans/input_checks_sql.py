"""DuckDB reference query for the data quality check, run against a view of each table."""

from fitloom.plans.input_checks import COLUMN_SHAPED_TABLES

_IS_MISSING = "COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) IN ('DOUBLE', 'FLOAT') AND isnan(try_cast(COLUMNS(*) AS DOUBLE)))"

TABLE_QUALITY = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, (SELECT CAST(count(*) AS INT) FROM (DESCRIBE {table})) AS n_columns,
    count(*) FILTER (has_gap) AS n_incomplete, count(*) FILTER (NOT has_gap) AS n_complete
FROM (SELECT greatest(*COLUMNS(*)) AS has_gap FROM (SELECT {_IS_MISSING} FROM {table}))
""" for table in COLUMN_SHAPED_TABLES)
