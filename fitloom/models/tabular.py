"""An end-to-end classification pipeline for tabular data with numeric and categorical columns."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql import quoted
from fitloom.models.encoding import fit_one_hot_encoder
from fitloom.models.filling import CompleteCaseFilter
from fitloom.models.one_vs_rest import fit_one_vs_rest
from fitloom.operators.cleaning import drop_incomplete, is_complete


def fit_tabular_classifier(
    train_df: DataFrame,
    label: str,
    *,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    penalty: float = 0.01,
    solver: str = "newton",
) -> PipelineModel:
    """Fit one logistic model per class on numeric and one-hot encoded categorical features. See ``fit_one_vs_rest``.

    Rows with a missing label or feature are excluded from training. When scoring, the model drops rows with a missing
    feature or an unseen category.
    """
    feature_cols = [*numeric, *categorical]
    if label in feature_cols or not feature_cols:
        raise ValueError(
            f"there must be features, and the label {label!r} must not be one"
        )
    complete_df = drop_incomplete(train_df, [*feature_cols, label])
    encoder = fit_one_hot_encoder(complete_df, numeric, categorical)
    classifier = fit_one_vs_rest(
        encoder.transform(complete_df), label, penalty=penalty, solver=solver
    )
    return PipelineModel(
        [CompleteCaseFilter(feature_cols), *encoder.stages, classifier]
    )


def score_with_status(
    model: PipelineModel, df: DataFrame, key: str, *outputs: Column | str
) -> DataFrame:
    """Add a tabular classifier's ``outputs`` and a ``status`` explaining null outputs. ``key`` must be unique per row.

    The status is ``missing`` if a feature is missing, else ``unseen`` if a category is new to the model, else ``ok``.
    """
    scored_df = model.transform(df).select(
        quoted(key), F.lit("ok").alias("status"), *outputs
    )
    skip_reason = F.when(is_complete(df, model.stages[0].columns), "unseen").otherwise(
        "missing"
    )
    joined_df = (
        df.withColumn("_excuse", skip_reason)
        .drop(*scored_df.columns[1:])
        .join(scored_df, key, "left")
    )
    return joined_df.withColumn("status", F.coalesce("status", "_excuse")).drop(
        "_excuse"
    )
