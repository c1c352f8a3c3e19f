"""Scoring a DataFrame with multiple models."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql import quoted


def score_side_by_side(
    rows: DataFrame,
    models: Mapping[str, Transformer],
    keep: Sequence[str],
    outputs: Sequence[Column | str] = ("prediction",),
    *,
    name: str = "model",
) -> DataFrame:
    """Return one row per model and input row, with the model key as ``name``, the ``keep`` columns and ``outputs``.

    A union of each model's scores would read and preprocess the input once per model. Instead, the models are chained
    in a single scan, so each must only add columns, and a row dropped by one model is dropped for all of them.
    """
    for model_name, model in models.items():
        rows = model.transform(rows).select(
            *map(quoted, rows.columns), F.struct(*outputs).alias(f"_{model_name}")
        )
    output_structs = [
        F.col(quoted(f"_{model_name}")).alias(model_name) for model_name in models
    ]
    return rows.unpivot(list(keep), output_structs, name, "_verdict").select(
        name, *keep, "_verdict.*"
    )
