import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm.mixing import mix_sources, estimate_token_count
from tests.support import to_pandas, get_executed_plan, rows

MAX_DOCUMENT_LENGTH = 10


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 4000 THEN 'crawl' WHEN id < 4800 THEN 'books' WHEN id < 4950 THEN 'law' END AS source"
    text_expr = f"repeat('word ', int(id % {MAX_DOCUMENT_LENGTH})) AS text"
    return spark.range(5_000).selectExpr("id AS doc_id", source_expr, text_expr)


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, target_entropy=1.6, max_epochs=50, block_tokens=64)


def entropy(weights) -> float:
    return float(-(weights * np.log2(weights)).sum())


def test_weights_are_temperature_scaled_to_target_entropy(mixture):
    weights = to_pandas(mixture.weights)
    scaled_counts = weights.n_tokens**mixture.exponent
    assert np.allclose(weights.weight, scaled_counts / scaled_counts.sum())
    assert entropy(weights.weight) == pytest.approx(1.6, abs=1e-5)


def test_each_source_fills_its_quota_to_within_one_document(mixture):
    sampled_tokens = dict(
        rows(mixture.documents.groupBy("source").agg(F.sum(estimate_token_count())))
    )
    for source, quota in rows(mixture.weights, "source", "quota"):
        assert quota - MAX_DOCUMENT_LENGTH < sampled_tokens[source] <= quota


def test_documents_repeat_only_after_full_epoch_of_their_source(mixture):
    epochs_by_doc = (
        to_pandas(mixture.documents)
        .fillna("none")
        .groupby(["source", "doc_id"])
        .epoch.agg(sorted)
    )
    assert all(epochs == list(range(len(epochs))) for epochs in epochs_by_doc)
    counts = epochs_by_doc.map(len).groupby("source").agg(["min", "max"])
    assert (
        (counts["max"] - counts["min"] <= 1).all()
        and counts["max"]["crawl"] == 1
        and counts["min"]["none"] > 1
    )


def test_position_range_approximates_overall_source_proportions(mixture):
    first_quarter_tokens = dict(
        rows(
            mixture.documents.where("position < 0.25")
            .groupBy("source")
            .agg(F.sum(estimate_token_count()))
        )
    )
    for source, quota in rows(mixture.weights, "source", "quota"):
        assert first_quarter_tokens[source] == pytest.approx(quota / 4, rel=0.2)


def test_max_epochs_limits_upsampling(docs):
    weights = to_pandas(mix_sources(docs, target_entropy=2.0, max_epochs=3).weights)
    assert (weights.quota / weights.n_tokens).max() == pytest.approx(3, abs=0.005)
    assert entropy(weights.weight) < 1.6


def test_sampling_is_independent_of_partitioning(docs, mixture, large_table_paths):
    repartitioned_mixture = mix_sources(
        docs.repartition(7), target_entropy=1.6, max_epochs=50, block_tokens=64
    )
    assert rows(repartitioned_mixture.documents) == rows(mixture.documents)


def test_documents_plan_has_no_shuffle_or_python_udfs(mixture):
    assert not re.search(
        "Python|Arrow|Pandas|ShuffleQueryStage", get_executed_plan(mixture.documents)
    )


def test_rejects_infeasible_token_budget(docs):
    with pytest.raises(ValueError, match="cannot be drawn"):
        mix_sources(docs, budget=10**9)
