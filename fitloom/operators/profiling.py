"""Data profiling: table shape, missing values, type inference and column distributions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, NumericType, StructField

from fitloom.functions.numbers import all_finite
from fitloom.functions.sql import array_literal, finite_value, quoted
from fitloom.operators.cleaning import floating_columns, numeric_columns, text_columns
from fitloom.operators.ordering import running_totals_near_percentiles
from fitloom.operators.quantiles import quantile_by_rank
from fitloom.operators.reshaping import (
    aggregate_per_column,
    unpivot_as_strings,
    pad_with_null_rows,
)

QUARTILES = (25, 50, 75)

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8%.
SKETCH_PRECISION = 14
# Sketches are first merged into this many buckets, so that no single task receives one from every scan task.
SKETCH_MERGE_BUCKETS = 512

# Maps each statistic's name in the reshaped summaries to its column in `column_summary`.
STATISTICS = {
    "count": "n_values",
    "mean": "mean",
    "stddev": "stddev",
    "min": "min_value",
    "p25": "p25",
    "p50": "p50",
    "p75": "p75",
    "max": "max_value",
    "distinct": "n_distinct",
    "variance": "variance",
    "missing": "n_missing",
}


def has_missing_values(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate matching rows that contain a null or NaN, i.e. those ``dropna`` would drop."""
    float_cols = set(floating_columns(df))
    conditions = (
        f"{quoted(name)} IS NULL"
        + (f" OR isnan({quoted(name)})" if name in float_cols else "")
        for name in columns or df.columns
    )
    return F.expr(" OR ".join(conditions))


def fitness(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row and column counts and the number of complete and incomplete rows per group."""
    columns = [name for name in df.columns if name not in by]
    return (
        df.groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.lit(len(columns)).alias("n_columns"),
            F.count_if(has_missing_values(df, columns)).alias("n_incomplete"),
        )
        .withColumn("n_complete", F.col("n_rows") - F.col("n_incomplete"))
    )


def column_summary(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact summary statistics, with one row per group and ``column_name``.

    Every column gets ``n_values``, ``n_missing`` (null, NaN or infinite) and ``n_distinct``.
    Numeric columns also get the mean, sample variance and standard deviation, min, max and quartiles;
    other columns get their min and max as strings. All statistics derive from value counts, so each
    column is read once and even a heavily skewed value is shuffled as one row per task. Only the
    ranges that contain a quartile are sorted.
    """
    columns, numeric_cols = columns or [
        name for name in df.columns if name not in by
    ], set(numeric_columns(df))
    summarizers = {
        _numeric_summary: [name for name in columns if name in numeric_cols],
        _text_summary: [name for name in columns if name not in numeric_cols],
    }
    return reduce(
        DataFrame.unionByName,
        (summarize(df, cols, by) for summarize, cols in summarizers.items() if cols),
    )


def update_summary(
    summary: DataFrame, df: DataFrame, changed_cols: Sequence[str]
) -> DataFrame:
    """Update a ``column_summary`` by recomputing ``changed_cols`` from ``df``. Other columns must be unchanged."""
    return summary.filter(~F.col("column_name").isin(list(changed_cols))).unionByName(
        column_summary(df, changed_cols)
    )


def _text_summary(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    numeric_stats = (
        "mean",
        "stddev",
        "variance",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )
    return (
        _histogram(df, columns, by)
        .groupBy(*by, "column_name")
        .agg(
            F.expr("sum(nvl2(text, n_cells, 0)) AS n_values"),
            F.expr("coalesce(sum(nvl2(text, 0, n_cells)), 0) AS n_missing"),
            F.expr("count(text) AS n_distinct"),
            *(F.lit(None).cast("double").alias(name) for name in numeric_stats),
            F.expr("min(text) AS min_text"),
            F.expr("max(text) AS max_text"),
        )
    )


def _numeric_summary(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    weighted = _histogram(df, columns, by).selectExpr(
        "*",
        "IF(number IS NULL AND text IS NULL, 0, n_cells) AS n_values",
        "number * n_cells AS amount",
    )
    keys = [*by, "column_name"]
    cumulative = running_totals_near_percentiles(
        weighted, ["n_values", "amount"], ["number", "text"], keys, QUARTILES
    )
    summary = cumulative.groupBy(*keys).agg(
        F.expr("sum(n_values) AS n_values"),
        F.expr("coalesce(sum(n_cells - n_values), 0) AS n_missing"),
        F.expr("count_if(n_values > 0) AS n_distinct"),
        F.expr("try_divide(sum(amount), sum(n_values)) AS mean"),
        F.expr(
            "sum(n_values * pow(number - try_divide(amount_total, n_values_total), 2)) AS squares"
        ),
        F.expr("min(number) AS min_value"),
        *(
            quantile_by_rank("number", percent).alias(f"p{percent}")
            for percent in QUARTILES
        ),
        F.expr("max(number) AS max_value"),
    )
    variance = "try_divide(IF(min_value = max_value, 0, squares), n_values - 1)"
    return summary.selectExpr(
        *map(quoted, by),
        *("column_name", "n_values", "n_missing", "n_distinct", "mean"),
        f"sqrt({variance}) AS stddev",
        f"{variance} AS variance",
        *(
            "min_value",
            "p25",
            "p50",
            "p75",
            "max_value",
            "string(NULL) AS min_text",
            "string(NULL) AS max_text",
        ),
    )


def _histogram(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return ``n_cells`` per group, ``column_name`` and value. Aggregates by column index rather than name."""
    stack_args = ", ".join(
        f"{index}, {_stack_value_sql(df.schema[name])}"
        for index, name in enumerate(columns)
    )
    counts = (
        df.selectExpr(
            *map(quoted, by),
            f"stack({len(columns)}, {stack_args}) AS (_position, number, text)",
        )
        .groupBy(*by, "_position", "number", "text")
        .agg(F.count("*").alias("n_cells"))
        .withColumn("column_name", F.expr(f"{array_literal(columns)}[_position]"))
        .drop("_position")
    )
    return counts if by else pad_with_null_rows(counts, columns)


def _stack_value_sql(field: StructField) -> str:
    """Build the SQL arguments to ``stack`` for a column's value as a double and as a string."""
    is_numeric = isinstance(field.dataType, NumericType)
    # Longs and decimals also keep their string form, since distinct values can collide when cast to double.
    needs_text = not is_numeric or isinstance(field.dataType, (LongType, DecimalType))
    number_sql = finite_value(field.name) if is_numeric else "CAST(NULL AS DOUBLE)"
    return (
        f"{number_sql}, CAST({quoted(field.name) if needs_text else 'NULL'} AS STRING)"
    )


def summary_by_statistic(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the numeric statistics of a ``column_summary`` to one row per column and ``statistic``."""
    values = [
        F.col(source).cast("double").alias(statistic)
        for statistic, source in STATISTICS.items()
    ]
    return summary.unpivot([*by, "column_name"], values, "statistic", "stat_value")


def summary_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pivot ``column_summary`` for display: one row per ``statistic`` and one string column per input column."""
    columns = list(columns or df.columns)
    stat_exprs = {
        statistic: F.col(source).cast("string")
        for statistic, source in STATISTICS.items()
    }
    stat_exprs |= {
        statistic: F.coalesce(stat_exprs[statistic], f"{statistic}_text")
        for statistic in ("min", "max")
    }
    return (
        column_summary(df, columns)
        .unpivot(
            "column_name",
            [expr.alias(statistic) for statistic, expr in stat_exprs.items()],
            "statistic",
            "text",
        )
        .groupBy("statistic")
        .pivot("column_name", columns)
        .agg(F.max("text"))
        .orderBy(F.array_position(F.lit(list(STATISTICS)), F.col("statistic")))
    )


def approximate_distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return exact null and non-null counts and an approximate distinct count per column.

    Each task emits one small HyperLogLog sketch per column, regardless of cardinality. Values are
    hashed first so that any data type, as well as empty strings, can be added to a sketch.
    """
    columns = columns or df.columns
    names = [quoted(name) for name in columns]
    hashed_df = df.selectExpr(
        f"spark_partition_id() % {SKETCH_MERGE_BUCKETS} AS _merger",
        *(f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}" for name in names),
    )
    sketch_exprs = (
        f"struct(count({name}) AS n, hll_sketch_agg({name}, {SKETCH_PRECISION}) AS sketch) AS {name}"
        for name in names
    )
    partial_sketches = hashed_df.groupBy("_merger").agg(
        F.count("*").alias("_rows"), *map(F.expr, sketch_exprs)
    )
    statistics = {
        "n_nulls": "coalesce(sum(_rows - {0}.n), 0)",
        "n_values": "coalesce(sum({0}.n), 0)",
        "n_distinct": "hll_sketch_estimate(hll_union_agg({0}.sketch))",
    }
    return aggregate_per_column(partial_sketches, columns, statistics)


def infer_text_types(
    df: DataFrame, null_values: Sequence[str] = ("", "NA")
) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, with the value count per type."""
    columns, text = text_columns(df), F.col("text")
    is_integer = text.rlike(r"\A[+-]?[0-9]+\z")
    # Order matters: each value is assigned the first matching type.
    type_checks = {
        "missing": text.isNull() | text.isin(list(null_values)),
        "int": is_integer & text.try_cast("int").isNotNull(),
        "bigint": is_integer & text.try_cast("bigint").isNotNull(),
        "double": text.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"),
        "other": F.lit(True),
    }
    type_index = F.coalesce(
        *(
            F.when(condition, index)
            for index, condition in enumerate(type_checks.values())
        )
    )
    unpivoted_df = unpivot_as_strings(df, columns, "text").withColumn(
        "text", F.trim(text)
    )
    type_counts = unpivoted_df.groupBy("column_name", type_index.alias("kind")).count()
    inferred_type_sql = """CASE WHEN n_other > 0 THEN 'string' WHEN n_double > 0 THEN 'double'
        WHEN n_bigint > 0 THEN 'bigint' WHEN n_int > 0 THEN 'int' ELSE 'string' END AS inferred_type"""
    return (
        pad_with_null_rows(type_counts, columns)
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"sum(IF(kind = {index}, count, 0)) AS n_{name}")
                for index, name in enumerate(type_checks)
            )
        )
        .selectExpr(
            "column_name", inferred_type_sql, *(f"n_{name}" for name in type_checks)
        )
    )


def _numeric_aggregate_exprs(value_sql: str) -> dict[str, str]:
    return {
        "n_values": f"count({value_sql})",
        "min_value": f"min({value_sql})",
        "max_value": f"max({value_sql})",
        "mean": f"avg({value_sql})",
        "variance": f"var_samp({value_sql})",
    }


def numeric_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, min, max, mean and sample variance of the finite values in each numeric column."""
    finite_df = df.selectExpr(
        *(f"{finite_value(name)} AS {quoted(name)}" for name in columns)
    )
    return aggregate_per_column(finite_df, columns, _numeric_aggregate_exprs("{0}"))


def dimension_statistics(df: DataFrame, vector_col: str) -> DataFrame:
    """Compute the same statistics as ``numeric_statistics`` for each ``dimension`` of an array column."""
    elements = df.select(F.posexplode(vector_col).alias("dimension", "element")).filter(
        all_finite("element")
    )
    statistics = _numeric_aggregate_exprs("CAST(element AS DOUBLE)")
    return elements.groupBy("dimension").agg(
        *(F.expr(sql).alias(name) for name, sql in statistics.items())
    )
