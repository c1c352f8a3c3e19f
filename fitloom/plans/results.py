"""The job result container and standard evaluation reports for model predictions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.models.scoring import score_side_by_side
from fitloom.operators.classification_metrics import (
    binary_confusion,
    class_metrics,
    confusion_matrix,
    prediction_counts,
    weighted_metrics,
)
from fitloom.operators.curves import curve_areas
from fitloom.operators.regression_metrics import regression_errors, with_residual
from fitloom.sources.tables import write_table, write_version

Report = Callable[[], DataFrame]
Evaluation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class JobResult:
    """A job's main ``table``, its side outputs and its fitted ``models``.

    Side outputs are computed lazily. ``reports`` take no arguments, while ``evaluations`` take the
    main table, so they can read the saved copy instead of recomputing predictions.
    ``is_stored`` indicates that the job has already written the main table.
    """

    table: DataFrame
    reports: Mapping[str, Report] = field(default_factory=dict)
    evaluations: Mapping[str, Evaluation] = field(default_factory=dict)
    models: Mapping[str, Transformer] = field(default_factory=dict)
    is_stored: bool = False

    def report(self, name: str) -> DataFrame:
        """Compute the report or evaluation called ``name``."""
        return (
            self.reports[name]()
            if name in self.reports
            else self.evaluations[name](self.table)
        )

    def publish(self, output_dir: str) -> dict[str, DataFrame]:
        """Write each output under ``output_dir`` as its current version and return the saved tables.

        Models are saved first so that a failed report does not force retraining. Load a saved model version
        with ``PipelineModel.load``.
        """
        for name, model in self.models.items():
            pipeline = (
                model if isinstance(model, PipelineModel) else PipelineModel([model])
            )
            write_version(
                self.table.sparkSession, f"{output_dir}/models/{name}", pipeline.save
            )
        result = (
            self.table
            if self.is_stored
            else write_table(self.table, output_dir, "result")
        )
        reports = {
            **self.reports,
            **{
                name: partial(evaluate, result)
                for name, evaluate in self.evaluations.items()
            },
        }
        stored = {
            name: write_table(compute(), f"{output_dir}/reports", name)
            for name, compute in reports.items()
        }
        return {"result": result, **stored}


def multiclass_evaluations(
    label: str = "label", by: Sequence[str] = (), padded: bool = True
) -> dict[str, Evaluation]:
    """Return evaluations for prediction counts, accuracy, weighted and per-class metrics, and the confusion matrix."""
    evaluators = {
        evaluate.__name__: evaluate
        for evaluate in (prediction_counts, weighted_metrics, class_metrics)
    }
    evaluators["confusion_matrix"] = partial(confusion_matrix, padded=padded)
    return {
        name: partial(evaluate, label=label, by=by)
        for name, evaluate in evaluators.items()
    }


def binary_evaluations(score: str, by: Sequence[str] = ()) -> dict[str, Evaluation]:
    """Return the multiclass evaluations plus binary confusion counts, ROC AUC and precision-recall AUC."""
    return {
        **multiclass_evaluations(by=by),
        "binary_confusion": partial(binary_confusion, by=by),
        "curve_areas": partial(curve_areas, score=score, by=by),
    }


def evaluate_regression_variants(
    models: Mapping[str, PipelineModel],
    train: DataFrame,
    test: DataFrame,
    keep: Sequence[str],
    label: str,
) -> JobResult:
    """Return test predictions and standard reports for each ``variant`` of a linear regression."""
    spark = train.sparkSession
    regressors = {name: model.stages[-1] for name, model in models.items()}
    predict = partial(
        score_side_by_side, models=models, keep=[*keep, label], name="variant"
    )
    compute_errors = partial(regression_errors, label=label, by=["variant"])

    def union_variant_reports(build_report: Callable[..., DataFrame]) -> DataFrame:
        return union_with_key(
            "variant",
            {name: build_report(regressor) for name, regressor in regressors.items()},
        )

    return JobResult(
        predict(test),
        reports={
            "coefficients": lambda: union_variant_reports(
                lambda regressor: regressor.coefficients(spark)
            ),
            "objective_history": lambda: union_variant_reports(
                lambda regressor: regressor.history(spark)
            ),
            "training_residuals": lambda: with_residual(predict(train), label),
            "training_errors": lambda: compute_errors(predict(train)),
        },
        evaluations={"test_errors": compute_errors},
        models=models,
    )


def union_with_key(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same columns, prepending a column called ``name`` that holds each table's key."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(key).alias(name), "*") for key, df in tables.items()),
    )
