"""The junk, copies and leaked questions in this module are made up for the tests."""

import random

import pytest
from pyspark import TaskContext

import corpus_pipeline
from fitloom.llm.token_files import read_tokens
from fitloom.sources.tables import read_table, write_table
from tests.llm.support import FULL_DOCUMENTS_SCHEMA, edge_case_documents, generate_prose
from tests.support import rows

CLEAN = range(150)
JUNK = range(150, 190)
COPIES = range(190, 200)
LEAKS = range(200, 205)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(20)
    input_dir = str(tmp_path_factory.mktemp("corpus"))
    questions = [generate_prose(rng, 3) for _ in LEAKS]
    texts = [generate_prose(rng, rng.randint(6, 40)) for _ in CLEAN]
    texts += [
        generate_prose(rng, rng.randint(6, 40)).replace(" ", "### ") for _ in JUNK
    ]
    texts += [texts[n] + " The end." * (n % 2) for n in range(len(COPIES))]
    texts += [
        f"{generate_prose(rng, 9)} {question} {generate_prose(rng, 9)}"
        for question in questions
    ]
    docs = [
        (n, text, "en", "crawl" if n % 5 else "books", len(text))
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n not in JUNK)) for n in range(0, len(texts), 2)]
    write_table(
        spark.createDataFrame(docs, FULL_DOCUMENTS_SCHEMA), input_dir, "documents"
    )
    write_table(
        spark.createDataFrame(labels, "doc_id BIGINT, quality INT"), input_dir, "labels"
    )
    write_table(
        spark.createDataFrame(
            list(enumerate(questions)), "item_id BIGINT, text STRING"
        ),
        input_dir,
        "benchmark",
    )
    return input_dir


def test_each_stage_removes_only_expected_documents(spark, corpus_dir, tmp_path):
    result = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    tables = {
        name: read_table(spark, str(tmp_path), name)
        for name, _ in corpus_pipeline.STAGES
    }
    ids = {
        name: [doc_id for (doc_id,) in rows(df, "doc_id")]
        for name, df in tables.items()
    }
    assert ids["quality"] == [*CLEAN, *COPIES, *LEAKS]
    assert ids["near_duplicates"] == [*CLEAN, *LEAKS]
    assert ids["decontamination"] == [*CLEAN]
    assert (
        set(ids["mixing"]) < set(CLEAN)
        and sum(n % 5 == 0 for n in ids["mixing"]) > 1.5 * len(CLEAN) / 5
    )
    assert [row.doc_id for row in result.orderBy("start").collect()] == ids["mixing"]
    assert read_tokens(spark, f"{tmp_path}/token_files").count() == len(ids["mixing"])


def test_failed_run_resumes_without_repeating_completed_work(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("failure made up for the test")

    _, _, decontamination_stage, _, tokens_stage = corpus_pipeline.STAGES
    with monkeypatch.context() as first_run_patch, pytest.raises(
        OSError, match="made up"
    ):
        first_run_patch.setattr(
            corpus_pipeline, "STAGES", [decontamination_stage, tokens_stage]
        )
        first_run_patch.setattr(corpus_pipeline, "read_tokens", fail)
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    with pytest.raises(FileExistsError, match="earlier run"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    with pytest.raises(ValueError, match="lacks the table"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path), resume=True)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("decontamination", fail), tokens_stage]
    )
    monkeypatch.setattr(corpus_pipeline, "write_tokens", fail)
    result = corpus_pipeline.run(spark, corpus_dir, str(tmp_path), resume=True)
    assert [doc_id for (doc_id,) in rows(result, "doc_id")] == [*CLEAN, *JUNK, *COPIES]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    docs = edge_case_documents(spark)
    result = stage(spark, docs, corpus_dir)
    if name == "tokens":
        assert rows(result, "doc_id") == rows(docs, "doc_id")
    else:
        assert result.dtypes == docs.dtypes and set() < set(rows(result)) <= set(
            rows(docs)
        )
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []


@pytest.mark.parametrize("name", ["near_duplicates", "mixing", "tokens"])
def test_task_retries_do_not_change_results(spark, corpus_dir, name):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    stage = dict(corpus_pipeline.STAGES)[name]
    stable_df = read_table(spark, corpus_dir, "documents")
    flaky_df = stable_df.mapInArrow(fail_on_first_attempt, stable_df.schema)
    assert rows(stage(spark, flaky_df, corpus_dir)) == rows(
        stage(spark, stable_df, corpus_dir)
    )
