import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fitloom.operators import joins
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import (
    top_n_distinct_per_group,
    top_n,
    top_n_per_group,
    with_row_number,
    with_running_totals,
)
from tests.support import get_executed_plan, rows


@pytest.fixture(scope="module")
def amounts(spark):
    rng = random.Random(1)
    names = ["hot", "hot", "a", "b", None]
    records = [
        (rng.choice(names), position, rng.randint(0, 9)) for position in range(400)
    ]
    rng.shuffle(records)
    return records, spark.createDataFrame(
        records, "name STRING, position INT, amount INT"
    )


@pytest.mark.parametrize("many_ranges", [False, True])
def test_running_totals_match_sequential_sum(amounts, request, many_ranges):
    if many_ranges:
        request.getfixturevalue("large_table_paths")
    records, df = amounts
    expected = {}
    for name in {record[0] for record in records}:
        group_records = sorted(
            (record for record in records if record[0] == name),
            key=lambda record: -record[1],
        )
        running_totals = list(accumulate(record[2] for record in group_records))
        expected |= {
            record[1]: (total, running_totals[-1])
            for record, total in zip(group_records, running_totals)
        }
    totals_df = with_running_totals(df, ["amount"], [F.desc("position")], ["name"])
    assert {
        row.position: (row.amount_so_far, row.amount_total)
        for row in totals_df.collect()
    } == expected


@pytest.mark.usefixtures("large_table_paths")
def test_global_row_numbering_uses_multiple_partitions(amounts):
    numbered_df = with_row_number(
        amounts[1], "number", ["position"], start=0
    ).withColumn("task", F.spark_partition_id())
    actual = numbered_df.collect()
    assert all(row.number == row.position for row in actual)
    assert len({row.task for row in actual}) > 1


def test_row_numbering_handles_empty_input(amounts):
    assert (
        with_row_number(amounts[1].limit(0), "number", ["position"], ["name"]).count()
        == 0
    )


def test_top_n_returns_ranked_rows(amounts):
    assert rows(
        top_n(amounts[1], "rank", [F.desc("position")], 2), "rank", "position"
    ) == [(1, 399), (2, 398)]


def test_top_n_per_group_applies_limit_before_shuffle(amounts):
    top_df = top_n_per_group(amounts[1], "rank", ["position"], ["name"], 2)
    assert top_df.count() == 8
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_top_n_distinct_per_group_deduplicates_across_partitions(spark):
    duplicates_df = spark.range(600, numPartitions=6).selectExpr(
        "id % 2 AS parity", "id % 10 AS digit"
    )
    top_df = top_n_distinct_per_group(
        duplicates_df, "rank", [F.desc("digit")], ["parity"], 2
    )
    assert rows(top_df) == [(0, 6, 2), (0, 8, 1), (1, 7, 2), (1, 9, 1)]
    assert ", 2, Partial" in get_executed_plan(top_df).rpartition("Exchange")[2]


def test_limit_too_large_for_pushdown_keeps_all_rows(amounts):
    assert (
        top_n_per_group(amounts[1], "rank", ["position"], ["name"], 5_000).count()
        == 400
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("salted", [False, True])
def test_lookup_join_matches_standard_join(spark, amounts, request, how, salted):
    if salted:
        request.getfixturevalue("large_table_paths")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("absent", 3)], "name STRING, code INT"
    )
    joined_df = lookup_join(amounts[1], lookup_df, "name", how)
    assert rows(joined_df) == rows(amounts[1].join(lookup_df, "name", how))
    plan = get_executed_plan(joined_df)
    assert ("BroadcastHashJoin [name" in plan, "SortMergeJoin [name" in plan) == (
        not salted,
        salted,
    )


@pytest.mark.usefixtures("large_table_paths")
def test_lookup_join_handles_hot_keys_over_salting_limit_with_mixed_key_types(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 2)
    skewed_df = spark.range(1_000, numPartitions=5).selectExpr("id % 4 AS key")
    lookup_df = spark.createDataFrame(
        [(key, -key) for key in range(4)], "key INT, code INT"
    )
    assert rows(lookup_join(skewed_df, lookup_df, "key")) == rows(
        skewed_df.join(lookup_df, "key")
    )


@pytest.mark.usefixtures("large_table_paths")
def test_lookup_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(1_000, numPartitions=5).select(F.lit("hot").alias("name"))
    joined_df = lookup_join(
        skewed_df, spark.createDataFrame([("hot", 1)], "name STRING, code INT"), "name"
    )
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 1
