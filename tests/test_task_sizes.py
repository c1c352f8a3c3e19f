"""A learner's tasks stay small as its table grows. All rows here are made up for the tests."""

import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from fitloom.plans import churn, flight_models, flowers, spam

# About 250 MB per partition, assuming roughly 1 kB per cached row.
MAX_ROWS_PER_PARTITION = 250_000


class FitIntercepted(Exception):
    """Raised to abort a job at its first MLlib fit. `args` holds the row count of each input partition."""


@pytest.fixture
def task_sizes(monkeypatch):
    def intercept_fit(_, df):
        raise FitIntercepted(
            *(
                n_rows
                for _, n_rows in df.groupBy(F.spark_partition_id()).count().collect()
            )
        )

    def get_partition_sizes(job, df) -> tuple[int, ...]:
        with pytest.raises(FitIntercepted) as exc_info:
            job(df)
        return exc_info.value.args

    monkeypatch.setattr(Estimator, "fit", intercept_fit)
    return get_partition_sizes


def test_grid_search_limits_partition_size(spark, task_sizes):
    lines = spark.range(400_000).selectExpr(
        "id AS line_id", "IF(id % 5 = 0, 'spam\twin now', 'ham\tsee you') AS line"
    )
    sizes = task_sizes(spam.grid_search_job, lines)
    assert max(sizes) <= MAX_ROWS_PER_PARTITION and sum(sizes) == pytest.approx(
        400_000 * 0.8 * 0.9, rel=0.01
    )


@pytest.fixture
def many_flowers(spark):
    return spark.range(300_000).selectExpr(
        "id AS line_id", "concat_ws(',', id % 7, id % 5, id % 3, 1, 'a') AS line"
    )


def test_kmeans_limits_partition_size(many_flowers, task_sizes):
    sizes = task_sizes(flowers.kmeans_clusters_job, many_flowers)
    assert max(sizes) <= MAX_ROWS_PER_PARTITION and sum(sizes) == 300_000


def test_pca_elbow_limits_partition_size(many_flowers, task_sizes):
    sizes = task_sizes(flowers.pca_elbow_job, many_flowers)
    assert max(sizes) <= MAX_ROWS_PER_PARTITION and sum(sizes) == 300_000


def test_classifier_comparison_limits_partition_size(spark, task_sizes):
    features = (
        f"'No' AS {name}" if name in churn.PLAN_COLUMNS else f"id % 9 AS {name}"
        for name in churn.TREE_FEATURES
    )
    accounts = spark.range(400_000).selectExpr(
        "id AS row_id", "id % 5 = 0 AS churn", *features
    )
    sizes = task_sizes(churn.classifier_comparison_job, accounts)
    assert max(sizes) <= MAX_ROWS_PER_PARTITION and sum(sizes) == pytest.approx(
        400_000 * 0.7, rel=0.01
    )


def test_boosting_uses_more_partitions_than_cores_on_large_input(spark, task_sizes):
    features = (
        f"string(id % 30) AS {name}"
        for name in (*flight_models.KNOWN_AT_DEPARTURE, "arr_delay")
    )
    flights = spark.range(1_500_000).selectExpr("id AS record_id", *features)
    sizes = task_sizes(flight_models.late_boosted_trees_job, flights)
    assert max(sizes) <= MAX_ROWS_PER_PARTITION and sum(sizes) == pytest.approx(
        1_500_000 * 0.7, rel=0.01
    )
