"""Casting string columns, parsing delimited lines, and dropping incomplete rows."""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from fitloom.functions.numbers import NumberFormat
from fitloom.functions.sql import is_finite, quoted
from fitloom.operators.reshaping import aggregate_per_column, with_column_no_pushdown


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN and infinity."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast columns with Spark's ``try_cast``, so invalid values become null instead of raising an error."""
    return df.withColumns(
        {
            name: F.col(quoted(name)).try_cast(target_type)
            for name, target_type in types.items()
        }
    )


def parse_numbers(
    df: DataFrame, columns: Sequence[str], number_format: NumberFormat
) -> DataFrame:
    """Parse the string columns in ``columns`` as numbers. Unparseable values become null."""
    text_cols = set(text_columns(df))
    return df.withColumns(
        {name: number_format.parse(name) for name in columns if name in text_cols}
    )


def filter_and_parse_numbers(
    df: DataFrame, columns: Sequence[str], number_format: NumberFormat
) -> DataFrame:
    """Keep rows with a valid number in all of ``columns``, and parse the string columns among them.

    Equivalent to ``parse_numbers`` followed by ``drop_incomplete``, but checks each value's format only once.
    """
    complete_df = drop_incomplete(df, columns)
    text_cols = [name for name in text_columns(df) if name in columns]
    if not text_cols:
        return complete_df
    flagged_df = with_column_no_pushdown(
        complete_df,
        "_readable",
        reduce(operator.and_, map(number_format.matches, text_cols)),
    )
    return (
        flagged_df.filter("_readable")
        .drop("_readable")
        .withColumns({name: number_format.convert(name) for name in text_cols})
    )


def count_conversion_failures(
    df: DataFrame, columns: Sequence[str], number_format: NumberFormat
) -> DataFrame:
    """Count the null, parseable and unparseable values in each string column, by the rules of ``parse_numbers``."""
    matches_df = df.select(
        *(number_format.matches(name).alias(name) for name in columns)
    )
    return aggregate_per_column(
        matches_df,
        columns,
        {
            "n_null": "count_if({0} IS NULL)",
            "n_converted": "count_if({0})",
            "n_unreadable": "count_if(NOT {0})",
        },
    )


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true for rows with no null, NaN or infinity in any of ``columns``."""
    float_cols = set(floating_columns(df))
    conditions = [
        is_finite(name) if name in float_cols else f"{quoted(name)} IS NOT NULL"
        for name in columns
    ]
    return F.expr(" AND ".join(conditions) or "true")


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null, NaN or infinity in any of ``columns`` (all columns by default)."""
    return df.filter(is_complete(df, df.columns if columns is None else columns))


def split_fields(
    df: DataFrame, column: str, separator: str, names: Sequence[str]
) -> DataFrame:
    """Replace a column of unquoted delimited text with its leading fields. Missing and empty fields become null."""
    split_df = with_column_no_pushdown(
        df, "_fields", F.split(column, re.escape(separator), len(names) + 1)
    ).drop(column)
    fields = {
        name: F.expr(f"nullif(get(_fields, {position}), '')")
        for position, name in enumerate(names)
    }
    return split_df.withColumns(fields).drop("_fields")


def parse_delimited_fields(
    df: DataFrame,
    column: str,
    separator: str,
    schema: str,
    number_format: NumberFormat,
    *,
    required: Sequence[str] = (),
) -> DataFrame:
    """Replace a column of unquoted delimited text with the fields of a DDL ``schema``.

    A numeric field that does not match ``number_format`` becomes null without affecting other fields.
    If that field is ``required``, the row is dropped.
    """
    struct_type = StructType.fromDDL(schema)
    numeric_cols = [
        field.name for field in struct_type if isinstance(field.dataType, NumericType)
    ]
    valid_df = filter_and_parse_numbers(
        split_fields(df, column, separator, struct_type.names), required, number_format
    )
    return cast_columns(
        parse_numbers(valid_df, numeric_cols, number_format),
        {field.name: field.dataType for field in struct_type},
    )
