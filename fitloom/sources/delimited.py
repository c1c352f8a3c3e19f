"""Read and write delimited text files with lossless round trips."""

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fitloom.functions.sql import quoted
from fitloom.operators.ordering import with_running_totals
from fitloom.runtime import materialize

# Quotes are doubled as in RFC 4180 and whitespace is preserved; by default Spark escapes with a backslash and trims.
_QUOTE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Rows sampled to rule out non-numeric columns before a full inference scan. This never affects the inferred types.
_INFERENCE_SAMPLE_ROWS = 100


def write_delimited(
    df: DataFrame,
    path: str,
    *,
    separator: str = ",",
    header: bool = False,
    missing: str = "",
) -> None:
    """Write a new directory with one file per task. Nulls are written as ``missing``, and empty strings are quoted."""
    df.write.options(**_QUOTE_OPTIONS).csv(
        path, sep=separator, header=header, lineSep="\n", nullValue=missing
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | str | None = None,
    names: Sequence[str] = (),
    separator: str = ",",
    header: bool = False,
    infer_types: bool = False,
    text_columns: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited files. A field that cannot be parsed as its declared type becomes null.

    Without a ``schema``, column names come from ``names`` or the header, or default to ``_c0``, ``_c1``
    and so on. Columns are then strings unless ``infer_types`` is set, which costs a scan; ``text_columns``
    stay strings even if they look numeric. ``multi_line`` allows line breaks in quoted fields, but makes
    files unsplittable, so such input should be spread over many files.
    """
    reader = spark.read.options(
        **_QUOTE_OPTIONS,
        sep=separator,
        header=header,
        multiLine=multi_line,
        # Spark also reads a quoted empty field as null, unless nullValue is a sentinel that never occurs.
        nullValue=uuid.uuid4().hex,
        # This defaults to the NUL character, which would be dropped from quoted fields.
        charToEscapeQuoteEscaping='"',
    )
    if schema is None:
        inferred = reader.csv(path, inferSchema=infer_types).schema
        types = dict(
            zip(names or inferred.names, (field.dataType for field in inferred))
        )
        types |= dict.fromkeys(text_columns, StringType())
        schema = StructType(
            [
                StructField(name, types.get(name, StringType()))
                for name in names or inferred.names
            ]
        )
    return reader.csv(path, schema=schema)


def read_with_inferred_types(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    names: Sequence[str] = (),
    *,
    is_quoted: bool = True,
) -> DataFrame:
    """Read delimited files, expecting a header unless ``names`` is given. Empty and ``NA`` fields become null.

    A column whose non-null values are all numeric is inferred as BIGINT or DOUBLE. Inference costs a scan, unless the
    first records have a non-numeric value in every column. If ``is_quoted`` is false, every line is a record, even a
    blank one, and its last field extends to the end of the line.

    Quoted files that need the scan are parsed only once: the result reads from a checkpoint in the shared directory.
    """
    if is_quoted:
        df = read_delimited(
            spark,
            path,
            names=names,
            separator=separator,
            header=not names,
            multi_line=True,
        )
    elif names:
        fields = F.split("value", re.escape(separator), len(names))
        df = spark.read.text(path).select(
            *(F.get(fields, i).alias(name) for i, name in enumerate(names))
        )
    else:
        raise ValueError("files without quoting need the names of their columns")
    columns = {
        name: F.expr(f"nullif(nullif({quoted(name)}, ''), 'NA')") for name in df.columns
    }
    types = dict.fromkeys(columns, "string")
    if candidates := _find_numeric_candidates(df, columns):
        # Checkpointing is cheaper than reparsing quoted records, but slower than splitting unquoted lines again.
        if is_quoted:
            df = materialize(df)
        types |= _infer_narrowest_types(df, candidates)
    return df.select(
        *(col.cast(types[name]).alias(name) for name, col in columns.items())
    )


def _find_numeric_candidates(
    df: DataFrame, columns: Mapping[str, Column]
) -> dict[str, Column]:
    """Return the ``columns`` that may be numeric. One non-numeric value in the first rows rules a column out."""
    sample = df.select(
        *(~col.rlike(_DECIMAL_PATTERN) for col in columns.values())
    ).take(_INFERENCE_SAMPLE_ROWS)
    return {
        name: columns[name]
        for i, name in enumerate(columns)
        if not any(is_text[i] for is_text in sample)
    }


def _infer_narrowest_types(
    df: DataFrame, columns: Mapping[str, Column]
) -> dict[str, str]:
    """Return the narrowest of bigint, double and string that holds all values of each column."""
    type_checks = (
        F.array(
            *(
                F.bool_and(col.rlike(pattern))
                for pattern in (_INTEGER_PATTERN, _DECIMAL_PATTERN)
            )
        )
        for col in columns.values()
    )
    types = (
        "bigint" if is_integer else "double" if is_decimal else "string"
        for is_integer, is_decimal in df.agg(*type_checks).first()
    )
    return dict(zip(columns, types))


def with_record_number(df: DataFrame, name: str) -> DataFrame:
    """Prepend a column ``name`` that numbers the records of a file scan from 1, in file and line order.

    Records are numbered within each file split and offset by the record count of the preceding splits,
    so the numbers do not depend on how Spark split the files.
    """
    split_keys = ["_file", "_start"]
    indexed_df = materialize(
        df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_position"),
        )
    )
    splits_df = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("_records"), F.max("_position").alias("_last")
    )
    offsets_df = with_running_totals(splits_df, ["_records"], split_keys).selectExpr(
        *split_keys, "_records_so_far - _last AS _shift"
    )
    return indexed_df.join(offsets_df, split_keys).select(
        F.expr("_position + _shift").alias(name), *df.columns
    )
