"""Spam classifiers, each trained on 80% of the labelled messages and evaluated on the rest."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.hashing import hash_bucket
from fitloom.models.classifiers import (
    binary_prediction_columns,
    fit_classifier,
    margin_prediction_columns,
)
from fitloom.models.lemmas import fit_lemmatizer
from fitloom.models.naive_bayes import fit_term_naive_bayes
from fitloom.models.pca import fit_sparse_pca
from fitloom.models.scoring import score_side_by_side
from fitloom.models.text_features import (
    MlFeatureConverter,
    SparseFeatureConverter,
    StopWordFilter,
    Tokenizer,
    tfidf_training_set,
)
from fitloom.models.tuning import GridSearchResult, search_tfidf_logistic
from fitloom.operators.curves import curve_areas
from fitloom.operators.profiling import column_summary
from fitloom.operators.splitting import get_train_test, stratified_split
from fitloom.plans.messages import (
    HASHED_SLOTS,
    SPLIT,
    class_sizes,
    labelled_messages,
    parse_lines,
)
from fitloom.plans.results import JobResult, binary_evaluations
from fitloom.runtime import cached, run_concurrently, materialize, create_small_df
from fitloom.sources.tables import read_table

PREDICTIONS_VIEW = "spam_predictions"

GRID_NUM_FEATURES = (1_000, 5_000, 10_000)
GRID_PENALTIES = (1.0, 0.1, 0.03, 0.01)
FOLD_SEED = 54_321


def _read(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_lines")


def naive_bayes_job(sms_lines: DataFrame) -> JobResult:
    """Classify spam with multinomial naive Bayes on counts of whitespace-delimited tokens."""
    train, test = SPLIT.sides(labelled_messages(sms_lines))
    tokenizer = Tokenizer("content", "whitespace")
    classifier = fit_term_naive_bayes(tokenizer.transform(train))
    model = PipelineModel([tokenizer, classifier])
    term_stats = classifier.evidence.withColumnsRenamed(
        {"n_neg": "n_ham", "n_pos": "n_spam"}
    )
    return JobResult(
        model.transform(test).select("line_id", "label", "log_odds", "prediction"),
        reports={"term_evidence": lambda: term_stats},
        evaluations=binary_evaluations("log_odds"),
        models={"naive_bayes": model},
    )


def sms_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-odds of spam for each test message."""
    return naive_bayes_job(_read(spark, data_dir)).table


def sms_term_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training token's ham and spam counts and its contribution to the naive Bayes log-odds."""
    return naive_bayes_job(_read(spark, data_dir)).report("term_evidence")


def _compare_linear_models(
    split_df: DataFrame,
    text_stages: Sequence[Transformer],
    penalty: float,
    max_iterations: int,
) -> JobResult:
    """Fit logistic regression and a linear SVM on hashed TF-IDF features. The input needs a ``split`` column."""
    train, test = (df.drop("split") for df in get_train_test(split_df))
    params = {"regParam": penalty, "maxIter": max_iterations, "standardization": False}
    classifiers = {"logistic": LogisticRegression(**params), "svm": LinearSVC(**params)}
    with tfidf_training_set(
        train, text_stages, HASHED_SLOTS, n_fits=len(classifiers)
    ) as data:
        models = run_concurrently(
            train.sparkSession,
            {name: partial(data.fit, clf) for name, clf in classifiers.items()},
        )
    test_features = PipelineModel(data.stages).transform(test)
    fitted_classifiers = {name: model.stages[-1] for name, model in models.items()}
    return JobResult(
        score_side_by_side(
            test_features,
            fitted_classifiers,
            ["line_id", "label"],
            margin_prediction_columns(),
        ),
        reports={"class_sizes": lambda: class_sizes(split_df)},
        evaluations=binary_evaluations("score", by=["model"]),
        models=models,
    )


def linear_models_job(
    sms_lines: DataFrame,
    stop_words: DataFrame,
    *,
    penalty: float = 0.001,
    max_iterations: int = 100,
) -> JobResult:
    """Compare logistic regression and a linear SVM on word tokens, with stop words removed."""
    text_stages = [Tokenizer("content", "words"), StopWordFilter("line_id", stop_words)]
    return _compare_linear_models(
        SPLIT.assign(labelled_messages(sms_lines)), text_stages, penalty, max_iterations
    )


def spam_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linear classifier's margin for each test message."""
    return linear_models_job(
        _read(spark, data_dir), read_table(spark, data_dir, "stop_words")
    ).table


def lemma_models_job(
    sms_lines: DataFrame,
    stop_words: DataFrame,
    *,
    penalty: float = 0.001,
    max_iterations: int = 100,
) -> JobResult:
    """Compare logistic regression and a linear SVM on lemmas, using an exact 80/20 stratified split."""
    split_df = stratified_split(
        labelled_messages(sms_lines),
        "label",
        SPLIT.key,
        SPLIT.seed,
        SPLIT.train_percent,
    )
    train, _ = get_train_test(split_df)
    return _compare_linear_models(
        split_df,
        [fit_lemmatizer(train, "content", stop_words)],
        penalty,
        max_iterations,
    )


def spam_lemma_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lemma-based classifier's margin for each test message."""
    return lemma_models_job(
        _read(spark, data_dir), read_table(spark, data_dir, "stop_words")
    ).table


def fit_spam_filter(
    train: DataFrame, *, width: int, penalty: float, max_iterations: int
) -> PipelineModel:
    """Fit a pipeline that classifies raw ``content``: tokenizer, hashed term counts, IDF and logistic regression."""
    classifier = LogisticRegression(
        regParam=penalty, maxIter=max_iterations, standardization=False
    )
    with tfidf_training_set(train, [Tokenizer("content", "whitespace")], width) as data:
        return data.fit(classifier)


def tfidf_classifier_job(
    sms_lines: DataFrame,
    *,
    slots: int = 2**18,
    penalty: float = 0.0,
    max_iterations: int = 10,
) -> JobResult:
    """Fit a reusable logistic regression pipeline on hashed TF-IDF and register the ``spam_predictions`` temp view."""
    parsed_lines = parse_lines(sms_lines).selectExpr(
        "tag", "content", "label", "length(content) AS length"
    )
    train, test = SPLIT.sides(labelled_messages(sms_lines))
    model = fit_spam_filter(
        train, width=slots, penalty=penalty, max_iterations=max_iterations
    )
    scored = model.transform(test).select(
        "line_id", "label", *binary_prediction_columns()
    )
    scored.createOrReplaceTempView(PREDICTIONS_VIEW)
    return JobResult(
        scored,
        reports={"input_summary": lambda: column_summary(parsed_lines)},
        evaluations=binary_evaluations("probability"),
        models={"spam_filter": model},
    )


def spam_tfidf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spam probability for each test message."""
    return tfidf_classifier_job(_read(spark, data_dir)).table


def grid_search_job(
    sms_lines: DataFrame, *, n_folds: int = 10, max_iterations: int = 10
) -> JobResult:
    """Cross-validate three feature dimensions and four penalties on the training set, then refit and test the best."""
    train, test = SPLIT.sides(labelled_messages(sms_lines))
    tokenizer = Tokenizer("content", "whitespace")
    search = search_tfidf_logistic(
        tokenizer.transform(train),
        hash_bucket("line_id", FOLD_SEED, n_folds),
        n_folds,
        widths=GRID_NUM_FEATURES,
        penalties=GRID_PENALTIES,
        max_iterations=max_iterations,
    )
    model = PipelineModel([tokenizer, *search.model.stages])
    scored = materialize(
        model.transform(test).select("line_id", "label", "score", "prediction")
    )
    test_reports = {
        name: partial(evaluate, scored)
        for name, evaluate in binary_evaluations("score").items()
    }
    return JobResult(
        _grid_table(
            sms_lines.sparkSession,
            search,
            test_auc=curve_areas(scored, "score").first().auc_roc,
        ),
        reports={"test_scores": lambda: scored, **test_reports},
        models={"best_spam_filter": model},
    )


def _grid_table(
    spark: SparkSession, search: GridSearchResult, test_auc: float | None
) -> DataFrame:
    schema = """num_features INT, reg_param DOUBLE, fold_aucs ARRAY<DOUBLE>, mean_auc DOUBLE,
        is_best BOOLEAN, test_auc DOUBLE"""
    rows = []
    for trial in search.settings:
        is_best = trial is search.best
        rows.append(
            (
                trial.width,
                trial.penalty,
                trial.fold_aucs,
                trial.mean_auc,
                is_best,
                test_auc if is_best else None,
            )
        )
    return create_small_df(spark, rows, schema)


def spam_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold and mean ROC AUC of all twelve parameter combinations, and the test AUC of the best."""
    return grid_search_job(_read(spark, data_dir)).table


def pca_classifier_job(
    sms_lines: DataFrame,
    *,
    n_components: int = 100,
    penalty: float = 0.001,
    max_iterations: int = 10,
) -> JobResult:
    """Fit logistic regression on the top principal components of 5,000 hashed TF-IDF word features."""
    spark = sms_lines.sparkSession
    messages = labelled_messages(sms_lines)
    train, test = SPLIT.sides(messages)
    classifier = LogisticRegression(
        regParam=penalty, maxIter=max_iterations, standardization=False
    )
    with tfidf_training_set(
        train, [Tokenizer("content", "words")], HASHED_SLOTS
    ) as data:
        pca = fit_sparse_pca(
            SparseFeatureConverter().transform(data.rows), HASHED_SLOTS, n_components
        )
        pca_stages = [SparseFeatureConverter(), pca, MlFeatureConverter("components")]
        with cached(
            PipelineModel(pca_stages).transform(data.rows).select("label", "features")
        ) as reduced:
            model = PipelineModel(
                [
                    *data.stages,
                    *pca_stages,
                    fit_classifier(classifier, reduced, data.class_sizes),
                ]
            )
    matrix_sizes = [
        ("training_features", pca.n_rows, HASHED_SLOTS),
        ("principal_axes", HASHED_SLOTS, n_components),
        ("training_components", pca.n_rows, n_components),
    ]
    return JobResult(
        model.transform(test).select(
            "line_id", "label", "components", *margin_prediction_columns()
        ),
        reports={
            "class_sizes": lambda: class_sizes(SPLIT.assign(messages)),
            "matrix_sizes": lambda: create_small_df(
                spark, matrix_sizes, "matrix STRING, n_rows BIGINT, n_columns INT"
            ),
        },
        evaluations=binary_evaluations("score"),
        models={"pca_spam_filter": model},
    )


def spam_pca_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal component scores and classifier margin for each test message."""
    return pca_classifier_job(_read(spark, data_dir)).table
