"""Check that training jobs still run and write all their reports with little or no training data."""

import pytest

from fitloom.plans import messages, spam
from fitloom.sources.tables import read_table
from tests.support import data_dir, rows


def test_empty_training_set_gives_equal_class_probabilities(spark):
    _, test_df = messages.SPLIT.sides(
        read_table(spark, data_dir("sf0.001"), "sms_lines")
    )
    predictions = rows(
        spam.tfidf_classifier_job(test_df).table, "probability", "prediction"
    )
    assert predictions == [(0.5, 0.0)] * messages.labelled_messages(test_df).count()


def test_classifiers_trained_only_on_ham_predict_ham(spark):
    lines, stop_words = (
        read_table(spark, data_dir("sf0.001"), name)
        for name in ("sms_lines", "stop_words")
    )
    predictions = spam.linear_models_job(
        lines.filter("line LIKE 'ham%'"), stop_words
    ).table
    assert rows(predictions.select("model", "prediction").distinct()) == [
        ("logistic", 0.0),
        ("svm", 0.0),
    ]
