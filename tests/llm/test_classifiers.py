"""The junk and the abuse in this module are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fitloom.llm import toxicity
from fitloom.llm.documents import labelled_sample
from fitloom.llm.quality import fit_quality_model, fourier_features, text_statistics
from fitloom.llm.queries import (
    is_held_out,
    quality_model,
    quality_scores,
    toxicity_scores,
)
from fitloom.llm.toxicity import fit_toxicity_chain, add_seed_labels
from fitloom.sources.tables import read_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    documents,
    generate_prose,
)
from tests.support import area_under_roc, data_dir, to_pandas, rows, sql_to_pandas


@pytest.fixture(scope="module")
def graded() -> list[tuple[str, int]]:
    """Prose, of which every tenth is wrongly marked bad, and shouting."""
    rng = random.Random(16)
    good = [
        (generate_prose(rng, rng.randint(3, 30)), int(n % 10 > 0)) for n in range(600)
    ]
    return good + [
        (generate_prose(rng, rng.randint(3, 30)).upper().replace(" ", "!! "), 0)
        for _ in range(150)
    ]


@pytest.fixture(scope="module")
def model(spark, graded):
    return fit_quality_model(
        spark.createDataFrame(
            [*graded, (None, 1), ("text", None)], "text STRING, quality INT"
        )
    )


def held_out(scores):
    labels = sql_to_pandas("SELECT * FROM labels", data_dir())
    return to_pandas(scores.where("held_out")).merge(
        labels, on="doc_id", suffixes=("_found", "")
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(17)
    points = rng.normal(size=(20, 3))
    features = fourier_features(
        points, rng.normal(size=(3, 20_000)), rng.uniform(0, 2 * np.pi, 20_000)
    )[:, :-1]
    assert np.allclose(
        features @ features.T,
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2),
        atol=0.03,
    )


def test_summed_normal_equations_give_the_ridge_fit_of_all_rows(model, graded):
    statistics = np.array([text_statistics(text.encode()) for text, _ in graded])
    features = fourier_features(statistics, model.frequencies, model.phases)
    exact = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(257),
        features.T @ [label for _, label in graded],
    )
    assert np.allclose(model.weights, exact)


def test_scores_of_new_texts_are_calibrated(spark, model, tmp_path):
    rng = random.Random(18)
    texts = [generate_prose(rng, rng.randint(3, 30)) for _ in range(200)]
    texts += [texts[0].upper().replace(" ", "!! "), None, " "]
    PipelineModel([model]).save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    scores = collect_by_doc_id(loaded.transform(documents(spark, texts)), "score")
    assert np.mean(scores[:200]) == pytest.approx(0.9, abs=0.03) and scores[200:] == [
        0,
        0,
        0,
    ]
    assert (np.diff(model.probabilities) >= 0).all()


def test_without_examples_every_text_with_words_is_kept(spark):
    untrained = fit_quality_model(spark.createDataFrame([], "text STRING, quality INT"))
    assert rows(untrained.accepted(documents(spark, ["any words", ""]))) == [
        (0, "any words")
    ]


def test_quality_is_predicted_on_held_out_documents_whose_labels_play_no_part(spark):
    scores = quality_scores(spark, data_dir())
    unseen = held_out(scores)
    assert (unseen.predicted == unseen.quality).mean() > 0.98

    docs, labels = (
        read_table(spark, data_dir(), name) for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "quality",
        F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    assert np.allclose(
        collect_by_doc_id(quality_model(docs, flipped).transform(docs), "score"),
        collect_by_doc_id(scores, "score"),
    )


def test_the_sample_is_bounded_and_skips_unusable_labels(spark):
    docs = spark.createDataFrame(
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")],
        DOCUMENTS_SCHEMA,
    )
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (9, 1)],
        "doc_id INT, y INT",
    )
    assert rows(labelled_sample(docs, labels, "y", 10)) == [("", 0.0), ("a", 1.0)]
    many = spark.range(1_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS y"
    )
    assert 70 <= labelled_sample(many, many, "y", 100).count() <= 100


def test_seed_words_sort_only_toxic_texts(spark):
    examples = [
        ("You IDIOT, you scum", 1.0),
        ("take out the trash", 0.0),
        ("zorg off", 1.0),
    ]
    seeded = add_seed_labels(
        spark.createDataFrame(examples, "text STRING, toxic DOUBLE")
    )
    assert rows(seeded, "insult", "contempt", "threat", "other_abuse") == [
        (0, 0, 0, 0),
        (0, 0, 0, 1),
        (1, 1, 0, 0),
    ]


def test_a_chain_learns_what_no_single_linear_model_can(spark):
    rng = random.Random(19)
    kinds = [(0, 0), (0, 1), (1, 0), (1, 1)]
    examples = [
        (generate_prose(rng, 1) + " grrx" * a + " pfuix" * b, a & b, a ^ b)
        for a, b in kinds * 60
    ]
    table = spark.createDataFrame(examples, "text STRING, both INT, one INT")
    chain = fit_toxicity_chain(table, ["both", "one"], n_folds=2)
    scored = chain.transform(
        documents(spark, ["calm", "Pfuix!", "grrxing", "grrx pfuix", None])
    )
    assert [round(score) for score in collect_by_doc_id(scored, "one_score")] == [
        0,
        1,
        1,
        0,
        0,
    ]


def test_later_links_learn_from_models_that_did_not_see_the_row(spark, monkeypatch):
    seen = []

    def fits_that_name_their_missing_fold(training, visible, place, penalty):
        if place:
            seen.extend(rows(training, "fold", "p0", "count"))
        return {
            out: [0.0] * (len(terms) + place) + [float(out)]
            for out, terms in visible.items()
        }

    monkeypatch.setattr(toxicity, "_fit_links", fits_that_name_their_missing_fold)
    fit_toxicity_chain(
        spark.range(30).selectExpr("string(id) AS text", "id % 2 AS a", "id % 2 AS b"),
        ["a", "b"],
    )
    assert sum(n for *_, n in seen) == 30 and all(
        np.isclose(np.log(p / (1 - p)), fold) for fold, p, _ in seen
    )


@pytest.mark.parametrize("noise", [0.0, 0.2])
def test_a_link_is_the_exact_minimum_on_the_other_folds(spark, noise):
    rng = np.random.default_rng(21)
    holds = rng.random((400, 30)) < 0.03
    earlier = rng.random(400)
    counts = rng.integers(1, 500, 400)
    holds[:, 10:] = holds[:, :1]
    y = (holds[:, :3].any(axis=1) ^ (rng.random(400) < noise)).astype(float)
    fold = np.arange(400) % 3
    columns = zip(
        (row.nonzero()[0].tolist() for row in holds),
        *(part.tolist() for part in (earlier, y, counts, fold)),
    )
    table = spark.createDataFrame(
        columns, "terms ARRAY<INT>, p0 DOUBLE, y1 DOUBLE, count BIGINT, fold INT"
    )
    design = np.column_stack([holds, earlier, np.ones(400)])
    visible = {out: np.arange(30) != out for out in range(-1, 3)}
    for out, link in toxicity._fit_links(table, visible, 1, 0.05).items():
        errors = (1 / (1 + np.exp(-design @ link)) - y) * counts * (fold != out)
        gradient = errors @ design + 0.05 * np.append(link[:-1], 0)
        is_free = np.arange(32) != out
        assert (
            gradient[is_free] == pytest.approx(0, abs=1e-6)
            and not np.array(link)[~is_free].any()
        )


def test_a_fold_plays_no_part_in_choosing_the_terms_of_the_models_that_score_it(spark):
    texts = spark.range(300).selectExpr(
        "IF(id % 15 = 0, 'grrx', 'calm') AS text",
        "double(id % 15 = 0) AS y0",
        "id % 3 AS fold",
    )
    chosen = toxicity._select_predictive_terms(
        texts, ["y0"], 100, [toxicity.NO_FOLD, 0, 1, 2]
    )
    assert chosen[0] == [] and chosen[toxicity.NO_FOLD] == chosen[1] == chosen[2] != []


def test_without_examples_nothing_is_toxic(spark):
    chain = fit_toxicity_chain(
        spark.createDataFrame([(None, 1)], "text STRING, toxic INT"), ["toxic"]
    )
    assert collect_by_doc_id(
        chain.transform(documents(spark, ["idiot", None])), "toxic_score"
    ) == pytest.approx([0.25, 0.25])


def test_toxicity_is_predicted_on_held_out_documents(spark):
    unseen = held_out(toxicity_scores(spark, data_dir()))
    assert area_under_roc(unseen.toxic, unseen.toxic_score) > 0.85
    assert (unseen.toxic_found == unseen.toxic).mean() > 0.94
