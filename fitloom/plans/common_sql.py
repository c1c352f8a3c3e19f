"""Shared SQL fragments for the DuckDB reference queries."""

from collections.abc import Iterable

from fitloom.functions.numbers import DECIMAL, INTEGER, NumberFormat
from fitloom.operators.splitting import HashSplit

STOP_LIST = "(SELECT lower(trim(word, ' ')) FROM stop_words)"


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Render ``template`` once per name, substituting it for every ``@``, and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def number(expr: str, number_format: NumberFormat = DECIMAL) -> str:
    """Build SQL that parses a string expression as a number, or yields null if it does not match ``number_format``."""
    trimmed = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{number_format.pattern}') THEN try_cast({trimmed} AS {number_format.sql_type}) END"


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses a string expression as an integer, or yields null if it is invalid."""
    return number(expr, INTEGER)


def all_finite_sql(*columns: str) -> str:
    """Build a predicate that is true when all columns are finite."""
    return expand_template("coalesce(isfinite(@), false)", columns, " AND ")


def all_not_null_sql(*columns: str) -> str:
    """Build a predicate that is true when all columns are non-null."""
    return expand_template("@ IS NOT NULL", columns, " AND ")


def digest(split: HashSplit) -> str:
    """Build SQL for the seeded MD5 digest of the split key."""
    return f"md5('{split.seed}:' || {split.key})"


def bucket(split: HashSplit) -> str:
    """Build SQL for the row's hash bucket (0-99)."""
    return f"CAST(CAST('0x' || substr({digest(split)}, 1, 8) AS BIGINT) % 100 AS INT)"


def split_name_sql(split: HashSplit) -> str:
    """Build SQL that assigns each row to ``train`` or ``test``."""
    return f"CASE WHEN {bucket(split)} < {split.train_percent} THEN 'train' ELSE 'test' END"


def unpivot_sql(
    table: str,
    columns: Iterable[str],
    value_col: str,
    keep: Iterable[str] = (),
    sql_type: str = "VARCHAR",
) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``value_col``, retaining the ``keep`` columns."""
    select_list = ", ".join(
        [*keep, "'@' AS column_name", f"CAST(@ AS {sql_type}) AS {value_col}"]
    )
    return (
        "("
        + expand_template(f"SELECT {select_list} FROM {table}", columns, " UNION ALL ")
        + ")"
    )


def column_names_sql(columns: Iterable[str]) -> str:
    """Build a subquery with one row per ``column_name``, so results list every column even for an empty table."""
    return f"(SELECT unnest({list(columns)}) AS column_name)"


def frequency_joins_sql(table: str, columns: Iterable[str]) -> str:
    """Build joins to ``of_<column>`` lookups with the category ``position`` (most frequent first) and cardinality ``size``."""
    position_sql = "row_number() OVER (ORDER BY count(*) DESC, CAST(@ AS VARCHAR)) - 1"
    lookup_sql = f"SELECT @, {position_sql} AS position, count(*) OVER () AS size FROM {table} GROUP BY @"
    return expand_template(f"JOIN ({lookup_sql}) of_@ USING (@)", columns, " ")


def quantiles_sql(column: str, percentiles: Iterable[int]) -> str:
    """Build nearest-rank aggregates named ``p<percentile>``, using rank ``ceil(n * percentile / 100)``."""
    sorted_values = f"list_sort(list({column}) FILTER ({column} IS NOT NULL))"
    return expand_template(
        f"{sorted_values}[(count({column}) * @ + 99) // 100] AS p@", percentiles
    )
