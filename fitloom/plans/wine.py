"""Wine quality jobs: predict the tasters' rating from eleven measurements."""

from dataclasses import replace
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.hashing import hash_bucket
from fitloom.functions.vectors import dense_vector
from fitloom.models.classifiers import multiclass_prediction_columns, training_set
from fitloom.models.linear import (
    LinearModel,
    cross_validate_ridge,
    fit_elastic_net,
    fit_linear,
    fit_raw_and_unit_elastic_nets,
)
from fitloom.models.scaling import fit_standardizer
from fitloom.models.scoring import score_side_by_side
from fitloom.operators.cleaning import drop_incomplete, is_complete
from fitloom.operators.correlation import correlation_matrix
from fitloom.operators.moments import compute_moments, compute_moments_by_group
from fitloom.operators.profiling import column_summary, fitness, numeric_statistics
from fitloom.operators.regression_metrics import with_residual
from fitloom.operators.splitting import HashSplit, split_audit
from fitloom.plans.results import (
    JobResult,
    multiclass_evaluations,
    evaluate_regression_variants,
)
from fitloom.runtime import new_work_dir, create_small_df
from fitloom.sources.delimited import read_delimited
from fitloom.sources.schemas import WINE_MEASUREMENTS as MEASUREMENTS
from fitloom.sources.schemas import WINE_SAMPLES_SCHEMA
from fitloom.sources.tables import read_table, write_table, write_version

COLUMNS = (*MEASUREMENTS, "quality")
STANDARDISED_SPLIT = HashSplit("sample_id", seed=99_999_999, train_percent=80)
ELASTIC_NET_SPLIT = HashSplit("sample_id", seed=99_999_999, train_percent=70)
CLASS_SPLIT = HashSplit("sample_id", seed=9_999, train_percent=70)

RIDGE_PENALTIES = (1.0, 0.1, 0.03, 0.01)
FOLD_SEED = 12_345


def _read(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_samples")


def read_sample_files(spark: SparkSession, path: str) -> DataFrame:
    """Read samples from headerless semicolon-delimited files (ID first), preserving precision, nulls and NaNs."""
    return read_delimited(spark, path, schema=WINE_SAMPLES_SCHEMA, separator=";")


def wine_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise covariance and correlation of the feature and quality columns."""
    return correlation_matrix(_read(spark, data_dir), COLUMNS)


def wine_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split and features of samples with no missing measurements, standardised by training statistics."""
    samples = drop_incomplete(_read(spark, data_dir), MEASUREMENTS)
    train, _ = STANDARDISED_SPLIT.sides(samples)
    scaled = fit_standardizer(train, MEASUREMENTS).transform(
        STANDARDISED_SPLIT.assign(samples)
    )
    return scaled.select(
        "sample_id", "split", dense_vector(MEASUREMENTS).alias("features")
    )


def quality_split_audit_job(wine_samples: DataFrame) -> JobResult:
    """Report row counts per split to check that each quality class has enough complete rows for classification."""
    split_df = CLASS_SPLIT.assign(wine_samples)
    return JobResult(
        split_audit(
            split_df.withColumn("label", F.expr("nanvl(quality, NULL)")),
            "label",
            COLUMNS,
        ),
        reports={
            "summary": lambda: column_summary(wine_samples, COLUMNS),
            "side_fitness": lambda: fitness(split_df, by=["split"]),
        },
    )


def wine_quality_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and incomplete row counts by split and quality class."""
    return quality_split_audit_job(_read(spark, data_dir)).table


def linear_lasso_ridge_job(
    wine_samples: DataFrame, *, penalty: float = 0.001
) -> JobResult:
    """Compare OLS, lasso and ridge regression on standardised features, fitting and testing all three in one scan."""
    samples = drop_incomplete(wine_samples, COLUMNS)
    test_stats, train_stats = compute_moments_by_group(
        samples, COLUMNS, STANDARDISED_SPLIT.is_train(), 2
    )
    fit = partial(fit_linear, train_stats, MEASUREMENTS, "quality", sample_stddev=True)
    models = {"linear": fit(), "lasso": fit(l1=penalty), "ridge": fit(l2=penalty)}
    # The total sum of squares uses the mean quality of all samples as its baseline, not the test set mean.
    sst = (
        test_stats.scatter[-1, -1]
        + test_stats.n
        * (test_stats.mean[-1] - (train_stats + test_stats).mean[-1]) ** 2
    )

    def build_comparison_row(name: str, model: LinearModel) -> tuple:
        sse = model.squared_error(test_stats, "quality")
        mse = sse / test_stats.n if test_stats.n else None
        r2 = 1 - sse / sst if sst else None
        return (
            name,
            model.scaled_weights.tolist(),
            model.mean_label,
            test_stats.n,
            sse,
            mse,
            sst,
            r2,
        )

    schema = """model STRING, weights ARRAY<DOUBLE>, intercept DOUBLE,
        n_test BIGINT, sse DOUBLE, mse DOUBLE, sst DOUBLE, r2 DOUBLE"""
    _, test = STANDARDISED_SPLIT.sides(samples)
    return JobResult(
        create_small_df(
            wine_samples.sparkSession,
            (build_comparison_row(*entry) for entry in models.items()),
            schema,
        ),
        reports={
            "measurement_statistics": lambda: numeric_statistics(samples, MEASUREMENTS),
            "test_scores": lambda: score_side_by_side(
                test, models, ["sample_id", "quality"]
            ),
        },
        models=models,
    )


def wine_linear_lasso_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and test metrics of the OLS, lasso and ridge models."""
    return linear_lasso_ridge_job(_read(spark, data_dir)).table


def elastic_net_job(
    wine_samples: DataFrame, *, penalty: float = 0.3, l1_share: float = 0.8
) -> JobResult:
    """Fit one elastic net on the raw features and another on feature vectors scaled to unit norm."""
    train, test = ELASTIC_NET_SPLIT.sides(drop_incomplete(wine_samples, COLUMNS))
    models = fit_raw_and_unit_elastic_nets(
        train, MEASUREMENTS, "quality", penalty, l1_share
    )
    result = evaluate_regression_variants(
        models, train, test, keep=["sample_id"], label="quality"
    )
    return replace(
        result,
        reports={
            "summary": lambda: column_summary(wine_samples, COLUMNS),
            **result.reports,
        },
    )


def wine_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each elastic net variant's prediction for each test sample."""
    return elastic_net_job(_read(spark, data_dir)).table


def elastic_net_summary_job(
    wine_samples: DataFrame, *, penalty: float = 0.3, l1_share: float = 0.8
) -> JobResult:
    """Fit an elastic net on all complete samples to inspect its feature selection and training metrics."""
    spark = wine_samples.sparkSession
    samples = drop_incomplete(wine_samples, COLUMNS)
    train_stats = compute_moments(samples, COLUMNS)
    model = fit_elastic_net(train_stats, MEASUREMENTS, "quality", penalty, l1_share)
    sse = model.squared_error(train_stats, "quality")
    sst = float(train_stats.scatter[-1, -1])
    train_metrics = {
        "n_rows": F.lit(train_stats.n).cast("long"),
        "rmse": F.sqrt(F.try_divide(F.lit(sse), F.lit(train_stats.n))),
        "r2": 1 - F.try_divide(F.lit(sse), F.lit(sst)),
    }
    scored = model.transform(samples).select("sample_id", "quality", "prediction")
    return JobResult(
        model.coefficients(spark).withColumns(train_metrics),
        reports={
            "objective_history": lambda: model.history(spark),
            "training_residuals": lambda: with_residual(scored, "quality"),
        },
        models={"elastic_net": model},
    )


def wine_elastic_net_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's coefficient (0 if not selected), with the intercept and training metrics."""
    return elastic_net_summary_job(_read(spark, data_dir)).table


def ridge_cross_validation_job(
    wine_samples: DataFrame, *, n_folds: int = 10
) -> JobResult:
    """Select a ridge penalty by cross-validation and refit the model on all complete samples."""
    fold = hash_bucket("sample_id", FOLD_SEED, n_folds)
    samples = drop_incomplete(wine_samples, COLUMNS)
    scores, best_model = cross_validate_ridge(
        samples, MEASUREMENTS, "quality", fold, n_folds, RIDGE_PENALTIES
    )
    return JobResult(
        scores,
        reports={
            "coefficients": lambda: best_model.coefficients(wine_samples.sparkSession)
        },
        models={"best_ridge": best_model},
    )


def wine_ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error for each penalty and fold."""
    return ridge_cross_validation_job(_read(spark, data_dir)).table


def saved_model_scoring_job(
    wine_samples: DataFrame, output_dir: str, *, penalty: float = 0.001
) -> JobResult:
    """Fit a ridge model, save it with its scaling parameters, then reload it and score every sample."""
    train_stats = compute_moments(drop_incomplete(wine_samples, COLUMNS), COLUMNS)
    model = fit_linear(
        train_stats, MEASUREMENTS, "quality", l2=penalty, sample_stddev=True
    )
    model_path = write_version(
        wine_samples.sparkSession, f"{output_dir}/models/wine_quality", model.save
    )

    in_training = F.coalesce(is_complete(wine_samples, COLUMNS), F.lit(False)).alias(
        "in_training"
    )
    scored = (
        LinearModel.load(model_path)
        .transform(wine_samples)
        .select("sample_id", in_training, "prediction")
    )
    return JobResult(write_table(scored, output_dir, "scored_wines"), is_stored=True)


def wine_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved prediction for every sample, including unlabelled ones, or null if a feature is missing."""
    return saved_model_scoring_job(
        _read(spark, data_dir), new_work_dir(spark, "wine-scores")
    ).table


def quality_classifier_job(
    wine_samples: DataFrame, *, max_iterations: int = 100
) -> JobResult:
    """Classify wine quality with multinomial logistic regression."""
    train, test = CLASS_SPLIT.sides(
        drop_incomplete(wine_samples, COLUMNS).withColumnRenamed("quality", "label")
    )
    with training_set(train, MEASUREMENTS, "label") as data:
        model = data.fit(
            LogisticRegression(family="multinomial", maxIter=max_iterations)
        )
    return JobResult(
        model.transform(test).select(
            "sample_id", "label", *multiclass_prediction_columns()
        ),
        evaluations=multiclass_evaluations(),
        models={"wine_grade": model},
    )


def wine_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted quality class and its probability for each test sample."""
    return quality_classifier_job(_read(spark, data_dir)).table
