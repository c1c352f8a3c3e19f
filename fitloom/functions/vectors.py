"""Feature vectors represented with native Spark SQL types.

A dense vector is an ``ARRAY<DOUBLE>``. A sparse vector is a struct of ``size``, ascending
``indices`` and their ``values``. Both can be stored in Parquet and read by any tool.
"""

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fitloom.functions.sql import double_literal, quoted


def dense_vector(columns: Iterable[str]) -> Column:
    """Assemble the numeric columns, in order, into a dense vector."""
    return F.expr(
        f"array({', '.join(f'CAST({quoted(name)} AS DOUBLE)' for name in columns)})"
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector of the given size."""
    return F.struct(
        F.lit(size).alias("size"), indices.alias("indices"), values.alias("values")
    )


def from_ml_sparse(vector_col: str) -> Column:
    """Convert a sparse MLlib vector column, such as the output of ``HashingTF``, to a sparse vector struct."""
    return F.struct(
        *(
            F.unwrap_udt(vector_col)[field].alias(field)
            for field in ("size", "indices", "values")
        )
    )


def to_ml_vector(df: DataFrame, vector_col: str) -> Column:
    """Convert a dense or sparse vector column to an MLlib vector. Only Spark's JSON parser can build a sparse one."""
    if isinstance(df.schema[vector_col].dataType, ArrayType):
        return array_to_vector(F.col(vector_col))
    udt_struct = F.struct(F.lit(0).alias("type"), f"{vector_col}.*").alias("vector")
    return F.from_json(
        F.to_json(F.struct(udt_struct)), StructType().add("vector", VectorUDT())
    )["vector"]


def l2_norm(columns: Iterable[str]) -> Column:
    """Return the row-wise Euclidean norm of the numeric columns."""
    values = [f"CAST({quoted(name)} AS DOUBLE)" for name in columns]
    return F.expr(f"sqrt({' + '.join(f'{value} * {value}' for value in values)})")


def linear_combination(
    columns: Sequence[str], weights: Sequence[float], offsets: Sequence[float]
) -> Column:
    """Subtract ``offsets`` from the columns and return the dot product with ``weights``."""
    terms = (
        f"({quoted(name)} - {double_literal(offset)}) * {double_literal(weight)}"
        for name, weight, offset in zip(columns, weights, offsets, strict=True)
    )
    return F.expr(" + ".join(terms))
