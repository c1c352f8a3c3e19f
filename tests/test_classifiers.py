import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from fitloom.functions.numbers import binary_label
from fitloom.models import classes, logistic
from fitloom.models.classifiers import (
    binary_prediction_columns,
    fit_classifier,
    multiclass_prediction_columns,
    training_set,
)
from fitloom.models.one_vs_rest import fit_one_vs_rest
from fitloom.plans import churn, flight_models, posts
from fitloom.sources.tables import read_table
from tests.brute_force import logistic_probabilities
from tests.support import (
    accuracy,
    area_under_roc,
    data_dir,
    to_pandas,
    get_executed_plan,
    rows,
    create_sparse_features_df,
)


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(0)
    labels = rng.choice(3, 300, p=[0.6, 0.39, 0.01])
    points = np.column_stack(
        [rng.normal(labels, 1), rng.normal(-50 * labels, 80), np.full(300, 0.1)]
    )
    records = [
        (key, "abc"[label], point)
        for key, (label, point) in enumerate(zip(labels, points.tolist()))
    ]
    return points, spark.createDataFrame(
        records, "key INT, name STRING, features ARRAY<DOUBLE>"
    )


def one_vs_rest_probabilities(x, labels, x_test) -> pd.DataFrame:
    return pd.DataFrame(
        {
            name: logistic_probabilities(x, labels == name, 0.01, x_test)
            for name in np.unique(labels)
        }
    )


def get_predicted_class_probabilities(
    probabilities: pd.DataFrame, predictions
) -> np.ndarray:
    return probabilities.to_numpy()[
        np.arange(len(probabilities)), probabilities.columns.get_indexer(predictions)
    ]


def test_one_vs_rest_matches_mllib_for_each_class(blobs):
    model = fit_one_vs_rest(blobs[1], "name", penalty=0.01)
    for i, name in enumerate(model.classes):
        binary_df = blobs[1].withColumns(
            {
                "label": binary_label("name", name),
                "features": array_to_vector("features"),
            }
        )
        expected = LogisticRegression(regParam=0.01, tol=1e-12).fit(
            binary_df.coalesce(1)
        )
        assert model.weights[i] == pytest.approx(
            expected.coefficients.toArray(), rel=1e-3, abs=1e-6
        )
        assert model.intercepts[i] == pytest.approx(expected.intercept, rel=1e-3)


def test_probabilities_match_reference_and_are_pruned_when_unused(blobs):
    points, df = blobs
    scored_df = fit_one_vs_rest(df, "name", penalty=0.01).transform(df)
    actual = to_pandas(
        scored_df.withColumn("probability", vector_to_array("probability"))
    ).sort_values("key")
    expected = one_vs_rest_probabilities(
        points[:, :2], actual.name.to_numpy(), points[:, :2]
    )
    assert np.stack(actual.probability) == pytest.approx(expected.to_numpy(), rel=1e-3)
    assert "class_chances" in get_executed_plan(
        scored_df
    ) and "class_chances" not in get_executed_plan(scored_df.select("prediction"))


def test_lbfgs_on_sparse_features_matches_dense_fit(spark, blobs):
    points, dense_df = blobs
    expected = fit_one_vs_rest(dense_df, "name", penalty=0.01)
    sparse_df = create_sparse_features_df(spark, points).join(
        dense_df.select("key", "name"), "key"
    )
    actual = fit_one_vs_rest(sparse_df, "name", penalty=0.01, solver="lbfgs")
    assert actual.weights == pytest.approx(expected.weights, rel=1e-2, abs=1e-5)


def test_predictions_are_invariant_to_large_feature_offset(spark, blobs):
    points, dense_df = blobs
    shifted_dense_df = dense_df.withColumn(
        "features", F.transform("features", lambda value: value + 9e8)
    )
    shifted_sparse_df = create_sparse_features_df(spark, points + 9e8).join(
        dense_df.select("key", "name"), "key"
    )
    scored_dfs = (
        fit_one_vs_rest(df, "name", penalty=0.01).transform(df)
        for df in (dense_df, shifted_dense_df, shifted_sparse_df)
    )
    expected, *shifted = (rows(df, "key", "prediction") for df in scored_dfs)
    assert (
        shifted == [expected, expected]
        and len({prediction for _, prediction in expected}) > 1
    )


def test_warns_when_fit_does_not_converge(blobs, caplog):
    fit_one_vs_rest(blobs[1], "name", penalty=0.01)
    assert "did not converge" not in caplog.text
    fit_one_vs_rest(blobs[1], "name", penalty=0.01, max_iterations=1)
    assert "did not converge" in caplog.text


def test_fitting_classes_in_batches_gives_same_weights(blobs, monkeypatch):
    expected = fit_one_vs_rest(blobs[1], "name", penalty=0.01)
    monkeypatch.setattr(logistic, "MAX_CELLS_PER_SCAN", 40)
    assert fit_one_vs_rest(blobs[1], "name", penalty=0.01).weights == pytest.approx(
        expected.weights, rel=1e-6
    )


def test_single_class_model_always_predicts_that_class(blobs):
    model = fit_one_vs_rest(blobs[1].where("name = 'b'"), "name", penalty=0.01)
    assert rows(model.transform(blobs[1]).select("prediction").distinct()) == [("b",)]


def test_empty_training_set_warns_and_predicts_null(blobs, caplog):
    model = fit_one_vs_rest(blobs[1].limit(0), "name", penalty=0.01)
    assert "no training rows" in caplog.text
    assert rows(model.transform(blobs[1]), "prediction") == [(None,)] * 300
    input_df = blobs[1].drop("features")
    with training_set(input_df.limit(0), ["key"], "name") as data:
        scored_df = data.fit(LogisticRegression()).transform(input_df)
    assert (
        rows(scored_df.select(*multiclass_prediction_columns())) == [(None, None)] * 300
    )


@pytest.mark.parametrize(
    ("label_type", "labels"),
    [
        ("STRING", ["it's", "a\\b"]),
        ("DOUBLE", [-0.0, 0.1]),
        ("BIGINT", [-1, 2**62 + 1]),
        ("BOOLEAN", [False, True]),
    ],
)
def test_predictions_preserve_label_values_across_types(spark, label_type, labels):
    records = [(label, [float(i)]) for i, label in enumerate(labels)] * 2 + [
        (None, [0.0])
    ]
    df = spark.createDataFrame(records, f"name {label_type}, features ARRAY<DOUBLE>")
    scored_df = fit_one_vs_rest(df, "name", penalty=1.0).transform(df.dropna())
    assert rows(scored_df, "prediction") == rows(scored_df, "name")


def test_rejects_invalid_label_columns(blobs, monkeypatch):
    with pytest.raises(ValueError, match="must not be a feature"), training_set(
        blobs[1], ["key"], "key"
    ):
        pass
    monkeypatch.setattr(classes, "MAX_CLASSES", 100)
    with pytest.raises(ValueError, match="more than 100 classes"):
        fit_one_vs_rest(blobs[1], "key", penalty=0.01)


def test_aggregation_depth_increases_for_large_training_sets(blobs):
    train_df = blobs[1].withColumns(
        {"label": binary_label("name", "a"), "features": array_to_vector("features")}
    )
    models = [
        fit_classifier(LogisticRegression(maxIter=1), train_df, [size, size])
        for size in (150, 10**12)
    ]
    assert [model.getAggregationDepth() for model in models] == [2, 4]


def test_random_forest_is_invariant_to_partitioning_and_row_order(spark):
    accounts = churn.labelled_accounts(
        read_table(spark, data_dir("sf0.001"), "churn_accounts"), churn.USAGE_COLUMNS
    )

    def fit_predict(train_df):
        with training_set(
            train_df, churn.USAGE_COLUMNS, "label", order_by="row_id"
        ) as data:
            model = data.fit(RandomForestClassifier(numTrees=3, maxDepth=3, seed=1))
        return rows(
            model.transform(accounts).select("row_id", *binary_prediction_columns())
        )

    assert fit_predict(accounts) == fit_predict(
        accounts.repartition(3).sortWithinPartitions(F.desc("row_id"))
    )


def test_classifier_comparison_scores_accounts_with_negative_charges(spark):
    accounts = read_table(spark, data_dir("sf0.001"), "churn_accounts")
    negative_charge_df = accounts.withColumn("monthly_charge", -F.col("monthly_charge"))
    _, test_df = churn.SPLIT.sides(
        churn.labelled_accounts(accounts, churn.TREE_FEATURES)
    )
    assert (
        rows(churn.classifier_comparison_job(negative_charge_df).table, "n_total")
        == [(test_df.count(),)] * 6
    )


def test_late_arrival_boosted_trees(spark):
    actual = to_pandas(flight_models.flight_late_boosted_trees(spark, data_dir()))
    assert (
        actual.record_id.is_unique
        and (actual.prediction == (actual.probability > 0.5)).all()
    )
    assert (
        accuracy(actual) >= 0.89
        and area_under_roc(actual.label, actual.probability) >= 0.89
    )


def test_post_tag_classifier_meets_accuracy_threshold_at_larger_scale(spark):
    assert (
        accuracy(to_pandas(posts.post_tag_classifier(spark, data_dir("sf0.1"))), "tags")
        >= 0.65
    )
