"""Account profiling and churn prediction for telecom customers."""

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.hashing import hash_bucket
from fitloom.functions.numbers import binary_label
from fitloom.models.classifiers import (
    BINARY_CLASSES,
    binary_prediction_columns,
    training_set,
)
from fitloom.models.cross_validation import cross_validate
from fitloom.models.filling import CompleteCaseFilter
from fitloom.models.scoring import score_side_by_side
from fitloom.models.standard_classifiers import fit_standard_classifiers
from fitloom.operators.classification_metrics import binary_confusion
from fitloom.operators.cleaning import drop_incomplete, numeric_columns, text_columns
from fitloom.operators.curves import curve_areas
from fitloom.operators.monitoring import calibration_table
from fitloom.operators.profiling import column_summary, fitness
from fitloom.operators.splitting import HashSplit
from fitloom.plans.results import JobResult, binary_evaluations
from fitloom.runtime import materialize, create_small_df
from fitloom.sources.tables import read_table

SPLIT = HashSplit("row_id", seed=99_999_999_999_999_999, train_percent=70)
PLAN_COLUMNS = ("international_plan", "voice_mail_plan")
USAGE_COLUMNS = tuple(
    f"{period}_{unit}"
    for period in ("day", "eve", "night", "intl")
    for unit in ("minutes", "calls")
)
LOGISTIC_FEATURES = (
    "account_length",
    "vmail_messages",
    "service_calls",
    *USAGE_COLUMNS,
    *PLAN_COLUMNS,
)
TREE_FEATURES = (*LOGISTIC_FEATURES, "monthly_charge")
COMPARED_CLASSIFIERS = (
    "naive_bayes",
    "decision_tree",
    "random_forest",
    "boosted_trees",
    "logistic",
    "one_vs_rest",
)
TUNED_DEPTHS = (2, 5, 8)
FOLD_SEED = 12_345


def labelled_accounts(churn_accounts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop accounts missing churn or any of ``features``, encode plan columns as 0/1, and add churn as ``label``."""
    complete_df = drop_incomplete(churn_accounts, [*features, "churn"])
    plan_flags = {plan: binary_label(plan, "Yes") for plan in PLAN_COLUMNS}
    return complete_df.withColumns(
        {**plan_flags, "label": F.col("churn").cast("double")}
    )


def split_profile_job(churn_accounts: DataFrame) -> JobResult:
    """Summarise every column by split to check that the training and test distributions are similar."""
    train_df, _ = SPLIT.sides(churn_accounts)
    return JobResult(
        column_summary(SPLIT.assign(churn_accounts).drop("row_id"), by=["split"]),
        reports={"training_shape": lambda: fitness(train_df)},
    )


def churn_split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extended summary statistics for each column and split."""
    return split_profile_job(read_table(spark, data_dir, "churn_accounts")).table


def logistic_model_job(
    churn_accounts: DataFrame, *, max_iterations: int = 200
) -> JobResult:
    """Estimate churn probability with maximum-likelihood logistic regression."""
    train_df, test_df = SPLIT.sides(
        labelled_accounts(churn_accounts, LOGISTIC_FEATURES)
    )
    with training_set(
        train_df, LOGISTIC_FEATURES, "label", classes=BINARY_CLASSES
    ) as train_data:
        model = train_data.fit(LogisticRegression(maxIter=max_iterations))
    return JobResult(
        model.transform(test_df).select(
            "row_id", "label", *binary_prediction_columns()
        ),
        evaluations=binary_evaluations("probability"),
        models={"logistic": model},
    )


def churn_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted churn probability for each test account."""
    return logistic_model_job(read_table(spark, data_dir, "churn_accounts")).table


def churn_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed test churn rate in each of ten bins of the logistic model's predicted probability."""
    return calibration_table(churn_logistic_model(spark, data_dir))


def tree_models_job(
    churn_accounts: DataFrame,
    *,
    max_depth: int = 5,
    n_trees: int = 20,
    seed: int = 1,
    n_partitions: int = 0,
) -> JobResult:
    """Compare a decision tree and a random forest on the same accounts."""
    train_df, test_df = SPLIT.sides(labelled_accounts(churn_accounts, TREE_FEATURES))
    classifiers = {
        "decision_tree": DecisionTreeClassifier(maxDepth=max_depth, seed=seed),
        "random_forest": RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=seed
        ),
    }
    partition_options = {
        "order_by": "row_id",
        "n_fits": len(classifiers),
        "n_partitions": n_partitions,
    }
    with training_set(
        train_df, TREE_FEATURES, "label", classes=BINARY_CLASSES, **partition_options
    ) as train_data:
        models = train_data.fit_all(classifiers)
    return JobResult(
        score_side_by_side(
            test_df, models, ["row_id", "label"], binary_prediction_columns()
        ),
        evaluations=binary_evaluations("probability", by=["model"]),
        models=models,
    )


def churn_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree model's predicted churn probability for each test account."""
    return tree_models_job(read_table(spark, data_dir, "churn_accounts")).table


def classifier_comparison_job(
    churn_accounts: DataFrame, *, n_partitions: int = 0
) -> JobResult:
    """Evaluate six classifier types on the same accounts to identify candidates for tuning."""
    train_df, test_df = SPLIT.sides(labelled_accounts(churn_accounts, TREE_FEATURES))
    models = fit_standard_classifiers(
        train_df,
        TREE_FEATURES,
        "label",
        COMPARED_CLASSIFIERS,
        key="row_id",
        classes=BINARY_CLASSES,
        n_partitions=n_partitions,
    )
    scored_df = materialize(
        score_side_by_side(
            test_df, models, ["row_id", "label"], binary_prediction_columns()
        )
    )
    auc_df = curve_areas(scored_df, "probability", by=["model"]).select(
        "model", "auc_roc", "auc_pr"
    )
    return JobResult(
        binary_confusion(scored_df, by=["model"]).join(auc_df, "model"),
        reports={"test_scores": lambda: scored_df},
        models=models,
    )


def churn_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's confusion counts, ROC AUC and precision-recall AUC."""
    return classifier_comparison_job(
        read_table(spark, data_dir, "churn_accounts")
    ).table


def forest_tuning_job(
    churn_accounts: DataFrame,
    *,
    n_folds: int = 10,
    n_trees: int = 20,
    seed: int = 1,
    n_partitions: int = 0,
) -> JobResult:
    """Grid search random forest depth and categorical encoding with cross-validation, then refit and test the best model."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    spark = churn_accounts.sparkSession
    categorical_cols = text_columns(churn_accounts)
    numeric_cols = [
        name for name in numeric_columns(churn_accounts) if name != "row_id"
    ]
    train_df, test_df = SPLIT.sides(
        drop_incomplete(churn_accounts).withColumn(
            "label", F.col("churn").cast("double")
        )
    )

    index_cols, ordinal_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "rank", "one_hot")
    )
    # Trees treat indexed columns as categorical. Adding 0 drops that metadata so they are treated as numeric.
    ordinal_sql = ", ".join(
        f"{index_col} + 0 AS {ordinal_col}"
        for index_col, ordinal_col in zip(index_cols, ordinal_cols)
    )
    assembler = VectorAssembler(outputCol="features")
    forest = RandomForestClassifier(numTrees=n_trees, seed=seed)
    stages = [
        CompleteCaseFilter([*numeric_cols, *categorical_cols]),
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="skip"
        ),
        SQLTransformer(statement=f"SELECT *, {ordinal_sql} FROM __THIS__"),
        OneHotEncoder(
            inputCols=ordinal_cols, outputCols=one_hot_cols, handleInvalid="keep"
        ),
        assembler,
        forest,
    ]
    param_grid = {
        forest.maxDepth: {depth: depth for depth in TUNED_DEPTHS},
        assembler.inputCols: {
            "index": numeric_cols + ordinal_cols,
            "one_hot": numeric_cols + one_hot_cols,
        },
    }
    probability = F.coalesce(
        F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)
    ).alias("probability")
    output_cols = ["label", probability, "prediction"]
    fold = hash_bucket("row_id", FOLD_SEED, n_folds)
    cv_result = cross_validate(
        stages,
        param_grid,
        train_df,
        key="row_id",
        fold=fold,
        outputs=output_cols,
        metric=_roc_auc,
        n_partitions=n_partitions,
    )

    scored_df = create_small_df(
        spark, [], "row_id BIGINT, label DOUBLE, probability DOUBLE, prediction DOUBLE"
    )
    if cv_result.model:
        scored_df = materialize(
            cv_result.model.transform(test_df).select("row_id", *output_cols)
        )
    test_auc = _roc_auc(scored_df).first().score
    rows = []
    for trial in cv_result.trials:
        (depth, encoding), is_best = trial.setting, trial is cv_result.best
        trial_summary = (trial.mean_score, is_best, test_auc if is_best else None)
        rows += [
            (encoding, depth, fold_id, *fold_metrics, *trial_summary)
            for fold_id, fold_metrics in trial.folds.items()
        ]
    schema = """encoding STRING, max_depth INT, fold INT, n_rows BIGINT, auc DOUBLE, mean_auc DOUBLE,
        is_best BOOLEAN, test_auc DOUBLE"""
    return JobResult(
        create_small_df(spark, rows, schema),
        reports={
            "test_scores": lambda: scored_df,
            "binary_confusion": lambda: binary_confusion(scored_df),
            "curve_areas": lambda: curve_areas(scored_df, "probability"),
        },
        models={"best_forest": cv_result.model} if cv_result.model else {},
    )


def _roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return curve_areas(scored_df, "probability", by).selectExpr(
        *by, "n_pos + n_neg AS n_rows", "auc_roc AS score"
    )


def churn_forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold ROC AUC for each encoding and depth, and the test AUC of the best model."""
    return forest_tuning_job(read_table(spark, data_dir, "churn_accounts")).table
