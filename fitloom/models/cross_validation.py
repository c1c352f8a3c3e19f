"""Grid search over pipeline stages using cross-validation with deterministic folds."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.param import Param
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.models.forests import fit_forests
from fitloom.models.scoring import score_side_by_side
from fitloom.runtime import (
    CONCURRENT_FITS,
    run_concurrently,
    fit_parallelism,
    materialize,
    training_rows,
)

Metric = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Trial:
    """Cross-validation results for one parameter combination.

    ``setting`` holds the names of the parameter values. ``folds`` maps each non-empty fold to its
    number of scored rows and its score, which may be ``None``.
    """

    setting: tuple
    folds: dict[int, tuple[int, float | None]]

    @property
    def mean_score(self) -> float | None:
        """The mean score across folds, ignoring folds without a score."""
        scores = [score for _, score in self.folds.values() if score is not None]
        return sum(scores) / len(scores) if scores else None


@dataclass(frozen=True)
class CrossValidationResult:
    """All trials, the best trial, and its ``model`` refitted on the full dataset (``None`` for empty input)."""

    trials: list[Trial]
    best: Trial
    model: PipelineModel | None


def cross_validate(
    stages: Sequence[Estimator | Transformer],
    grid: Mapping[Param, Mapping],
    df: DataFrame,
    *,
    key: str,
    fold: Column,
    outputs: Sequence[Column | str],
    metric: Metric,
    n_partitions: int = 0,
) -> CrossValidationResult:
    """Cross-validate each parameter combination, refitting every stage for each held-out fold.

    ``fold`` assigns rows to folds, for example with a ``hash_bucket`` of the unique ``key``. ``grid`` maps parameters
    of any stage to named candidate values. ``metric(scored, by)`` aggregates the models' ``outputs`` into ``n_rows``
    and a ``score`` per group. The trial with the highest mean score is selected, with ties broken by grid order.

    Stages before the first tuned stage are fitted once per fold, and combinations that differ only in the last stage
    share all preceding stages. ``n_partitions`` is passed to ``training_rows``.
    """
    settings = list(product(*grid.values()))
    param_maps = [
        {param: choices[name] for (param, choices), name in zip(grid.items(), names)}
        for names in settings
    ]
    first_tuned = min(
        [stage.uid for stage in stages].index(param.parent) for param in grid
    )
    trials_by_feature_params = {}
    for i, names in enumerate(settings):
        feature_params = tuple(
            name for param, name in zip(grid, names) if param.parent != stages[-1].uid
        )
        trials_by_feature_params.setdefault(feature_params, []).append(i)

    def fit(
        pipeline_stages: Sequence, train_df: DataFrame, params: Mapping
    ) -> PipelineModel:
        return Pipeline(
            stages=[stage.copy(dict(params)) for stage in pipeline_stages]
        ).fit(train_df)

    def fit_last_stage(
        train_df: DataFrame, candidate_params: Sequence[Mapping]
    ) -> list[Transformer]:
        if type(stages[-1]) is RandomForestClassifier:
            return fit_forests(
                [stages[-1].copy(dict(params)) for params in candidate_params], train_df
            )
        return [fit(stages[-1:], train_df, params) for params in candidate_params]

    def score_fold(folds_df: DataFrame, fold_id: int) -> DataFrame:
        train_df = folds_df.filter(F.col("_fold") != fold_id)
        val_df = folds_df.filter(F.col("_fold") == fold_id)
        shared = fit(stages[:first_tuned], train_df, {})
        prepared_df = shared.transform(train_df)
        models = {}
        for trial_ids in trials_by_feature_params.values():
            feature_model = fit(
                stages[first_tuned:-1], prepared_df, param_maps[trial_ids[0]]
            )
            fitted_models = fit_last_stage(
                feature_model.transform(prepared_df), [param_maps[i] for i in trial_ids]
            )
            models |= {
                str(i): PipelineModel([feature_model, model])
                for i, model in zip(trial_ids, fitted_models)
            }
        return materialize(
            score_side_by_side(
                shared.transform(val_df), models, ["_fold"], outputs, name="_setting"
            )
        )

    partition_options = {
        "order_by": key,
        "n_fits": CONCURRENT_FITS,
        "n_partitions": n_partitions,
    }
    with training_rows(
        df.withColumn("_fold", fold.cast("int")), **partition_options
    ) as (folds_df, n_rows):
        folds, scores = (
            sorted(
                fold_id for (fold_id,) in folds_df.select("_fold").distinct().collect()
            ),
            {},
        )
        if len(folds) > 1:
            fold_tasks = {
                fold_id: partial(score_fold, folds_df, fold_id) for fold_id in folds
            }
            scored_dfs = run_concurrently(
                df.sparkSession, fold_tasks, fit_parallelism(folds_df)
            )
            metric_rows = metric(
                reduce(DataFrame.unionByName, scored_dfs.values()),
                ["_setting", "_fold"],
            ).collect()
            scores = {
                (int(row["_setting"]), row["_fold"]): (row.n_rows, row.score)
                for row in metric_rows
            }
        trials = [
            Trial(names, {f: scores.get((i, f), (0, None)) for f in folds})
            for i, names in enumerate(settings)
        ]
        best = max(
            trials,
            key=lambda trial: (trial.mean_score is not None, trial.mean_score or 0.0),
        )
        return CrossValidationResult(
            trials,
            best,
            fit(stages, folds_df, param_maps[trials.index(best)]) if n_rows else None,
        )
