"""Tests for shared checkpoint storage, partition sizing, task retries and query plan efficiency."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from fitloom.plans import churn, flight_baselines, flowers, messages, posts, wine
from fitloom.runtime import (
    MAX_ROWS_PER_TASK,
    partition_for_fits,
    materialize,
    partition_count,
    shared_dir,
    repartition_small_scan,
    task_count,
)
from fitloom.sources.tables import read_table
from tests.support import assert_table_equal, data_dir, get_executed_plan

SMALL_SCALE_FACTOR = "sf0.001"


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_dir(spark)


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        shared_dir(cluster_session)


def test_task_count_scales_with_row_count_and_caps_rows_per_task():
    row_counts = [10**power for power in range(13)]
    task_counts = [task_count(n_rows, 500) for n_rows in row_counts]
    assert task_count(0, 500) == task_counts[0] == 1 and task_counts == sorted(
        task_counts
    )
    assert all(
        n_rows / n_tasks <= MAX_ROWS_PER_TASK
        for n_rows, n_tasks in zip(row_counts, task_counts)
    )
    assert task_count(3_000_000, 500) == 500


def test_medium_sized_fit_uses_all_cores_unless_partition_count_is_set(spark):
    df = materialize(spark.range(24_000, numPartitions=1))
    options = [
        {},
        {"order_by": "id"},
        {"n_fits": 2},
        {"order_by": "id", "n_partitions": 7},
    ]
    assert [
        partition_count(partition_for_fits(df, 24_000, **kwargs)) for kwargs in options
    ] == [4, 4, 2, 7]


def test_table_with_enough_partitions_is_not_shuffled(spark):
    df = materialize(spark.range(100, numPartitions=9))
    assert "Exchange" not in get_executed_plan(
        repartition_small_scan(df)
    ) + get_executed_plan(partition_for_fits(df, 6_000))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (messages.stratified_split_job, "sms_lines"),
        (churn.split_profile_job, "churn_accounts"),
        (wine.ridge_cross_validation_job, "wine_samples"),
    ],
)
def test_task_retries_do_not_change_results(spark, job, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    source_df = read_table(spark, data_dir(SMALL_SCALE_FACTOR), table)
    flaky_df = source_df.mapInArrow(fail_on_first_attempt, source_df.schema)
    assert_table_equal(job(flaky_df).table.toArrow(), job(source_df).table.toArrow())


@pytest.mark.parametrize("query", [churn.churn_tree_models, wine.wine_elastic_net])
def test_multiple_models_score_in_one_scan(spark, query):
    assert (
        get_executed_plan(query(spark, data_dir(SMALL_SCALE_FACTOR))).count("FileScan")
        == 1
    )


def test_text_is_split_and_tokenised_once_per_row(spark):
    lines = read_table(spark, data_dir(SMALL_SCALE_FACTOR), "flower_lines")
    assert get_executed_plan(flowers.parse_valid_flowers(lines)).count("split(") == 1
    assert (
        get_executed_plan(
            posts.post_bag_of_words(spark, data_dir(SMALL_SCALE_FACTOR))
        ).count("regexp_extract_all(")
        == 1
    )


def test_scan_prunes_columns_and_pushes_down_not_null_filters(spark):
    plan = get_executed_plan(
        flight_baselines.late_rule_confusion(spark, data_dir(SMALL_SCALE_FACTOR))
    )
    assert "ReadSchema: struct<arr_delay:string,dep_delay:string>" in plan
    assert "PushedFilters: [IsNotNull(arr_delay), IsNotNull(dep_delay)]" in plan
