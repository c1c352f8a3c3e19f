"""Test every row-annotating operator on nulls, long texts, duplicates, column name collisions and empty input."""

from collections import Counter
from functools import partial

import pytest

from fitloom.llm.decontamination import remove_contaminated_spans
from fitloom.llm.fingerprints import add_fingerprints
from fitloom.llm.jaccard_join import JaccardJoin
from fitloom.llm.line_dedup import drop_repeated_lines
from fitloom.llm.mixing import mix_sources
from fitloom.llm.personal_data import redact_personal_data
from fitloom.llm.quality import fit_quality_model
from fitloom.llm.secret_scan import redact_secrets
from fitloom.llm.toxicity import fit_toxicity_chain
from tests.llm.support import edge_case_documents
from tests.support import rows


def with_labels(docs):
    return docs.selectExpr("*", "pmod(doc_id, 2) AS y")


def as_benchmark(docs):
    return docs.selectExpr("doc_id AS item_id", "left(text, 500) AS text")


OPERATORS = {
    "secrets": redact_secrets,
    "personal data": redact_personal_data,
    "fingerprints": add_fingerprints,
    "lines": partial(drop_repeated_lines, n_batches=2),
    "decontamination": lambda docs: remove_contaminated_spans(docs, as_benchmark(docs)),
    "quality": lambda docs: fit_quality_model(with_labels(docs), "y").transform(docs),
    "toxicity": lambda docs: fit_toxicity_chain(with_labels(docs), ["y"]).transform(
        docs
    ),
    "mixing": lambda docs: mix_sources(docs, target_entropy=0).documents,
}
REPLACED_COLUMNS = {"quality": ["Score"], "mixing": ["epoch"]}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_input_columns(spark, name):
    docs = edge_case_documents(spark)
    expected_df = docs.drop(*REPLACED_COLUMNS.get(name, []))
    result = OPERATORS[name](docs)
    assert result.columns[: len(expected_df.columns)] == expected_df.columns
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert Counter(
        row[: len(expected_df.columns)] for row in result.collect()
    ) == Counter(map(tuple, expected_df.collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_produces_empty_output(spark, name):
    assert OPERATORS[name](edge_case_documents(spark).limit(0)).collect() == []


def test_assigns_components_to_edge_case_rows(spark):
    components = rows(
        JaccardJoin(edge_case_documents(spark)).components(), "doc_id", "component_id"
    )
    assert components == [(None, None)] * 2 + [(-7, -7)] + [(1, 1)] * 3 + [
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
        (2**62, 1),
    ]
