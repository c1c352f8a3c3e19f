"""Check that streaming results match batch results regardless of micro-batch boundaries, restarts and failures."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitloom.models.classifiers import ConstantClassifier
from fitloom.plans.messages import SPLIT
from fitloom.sources.schemas import STREAM_SCHEMAS
from fitloom.sources.tables import read_table, stream_table
from fitloom.streaming import flights, posts, results_sql, spam
from fitloom.streaming.sinks import ChangeLog
from tests.support import (
    assert_table_equal,
    data_dir,
    to_pandas,
    rows,
    run_sql,
    compute_train_mask,
)


class StreamingSourceDirectory:
    """A streaming file source that receives a table as three Parquet files, each with a third of the rows."""

    def __init__(self, spark, source: str, name: str, folder: Path):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.rows = pq.read_table(f"{source}/{name}.parquet")
        (folder / f"{name}.parquet").mkdir(parents=True)

    def deliver(self, *part_indices: int):
        for part_index in part_indices:
            part = self.rows.take(list(range(part_index, self.rows.num_rows, 3)))
            pq.write_table(
                part,
                self.folder / f"{self.name}.parquet" / f"part-{part_index}.parquet",
            )
        return stream_table(
            self.spark,
            str(self.folder),
            self.name,
            STREAM_SCHEMAS[self.name],
            files_per_batch=1,
        )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (flights.carrier_profile_job, "flights", results_sql.CARRIER_PROFILE),
        (flights.daily_confusion_job, "flights", results_sql.DAILY_CONFUSION),
        (posts.term_counts_job, "forum_posts", results_sql.TERM_COUNTS),
    ],
    ids=["carriers", "days", "terms"],
)
def test_streaming_aggregates_match_sql_after_restarts(
    spark, odd_dir, tmp_path, job, table, sql
):
    source = StreamingSourceDirectory(spark, odd_dir, table, tmp_path / "in")
    static_dfs = (
        [read_table(spark, odd_dir, "stop_words")] if table == "forum_posts" else []
    )
    assert job(source.deliver(2), *static_dfs, str(tmp_path / "out")).table.count() > 0
    for part_indices in ((0, 1), ()):
        result = job(
            source.deliver(*part_indices), *static_dfs, str(tmp_path / "out")
        ).table
        assert_table_equal(result.toArrow(), run_sql(sql, odd_dir))


def test_batch_that_fails_after_write_is_not_double_counted(
    spark, odd_dir, tmp_path, monkeypatch
):
    source = StreamingSourceDirectory(spark, odd_dir, "flights", tmp_path / "in")
    original_append = ChangeLog.append

    def append_then_fail(log, changes, batch_id):
        original_append(log, changes, batch_id)
        if batch_id == 1:
            raise OSError("failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ChangeLog, "append", append_then_fail)
        flights.carrier_profile_job(source.deliver(0, 1, 2), str(tmp_path / "out"))
    result = flights.carrier_profile_job(source.deliver(), str(tmp_path / "out")).table
    assert_table_equal(result.toArrow(), run_sql(results_sql.CARRIER_PROFILE, odd_dir))


def test_partial_snapshot_is_ignored_and_rewritten_on_retry(spark, tmp_path):
    log = ChangeLog(str(tmp_path), "counts", "key", batches_per_snapshot=1)
    schema = "key INT, n INT"
    log.append(spark.createDataFrame([(1, 1), (2, 1), (4, 1)], schema), 0)
    (tmp_path / "counts/00000001-failed").mkdir()
    (tmp_path / "counts/00000001-failed/part-0.parquet").write_text(
        "a cut-off file, made up for the test"
    )
    before_retry_df = log.read(spark, schema)
    log.append(spark.createDataFrame([(2, 5)], schema), 1)
    assert rows(before_retry_df) == [(1, 1), (2, 1), (4, 1)]
    assert rows(log.read(spark, schema)) == [(1, 1), (2, 5), (4, 1)]


def test_change_log_writes_only_deltas_between_snapshots(spark, tmp_path):
    log = ChangeLog(str(tmp_path), "counts", "key", batches_per_snapshot=3)
    schema = "key INT, n INT"
    expected, rows_written = {}, []
    for batch_id, changes in enumerate(
        [{1: 1, 2: 1, None: 1}, {2: 5}, {}, {3: 1}, {None: 2}]
    ):
        for _ in range(2):
            log.append(spark.createDataFrame(list(changes.items()), schema), batch_id)
        expected |= changes
        assert dict(actual := rows(log.read(spark, schema))) == expected and len(
            actual
        ) == len(expected)
        rows_written.append(
            len(pd.read_parquet(next(tmp_path.glob(f"counts/{batch_id:08}-*"))))
        )
    assert rows_written == [3, 1, 0, 4, 1]
    for marker in tmp_path.glob("counts/00000004-*/_SUCCESS"):
        marker.unlink()
    assert dict(rows(log.read(spark, schema)))[None] == 1


def test_each_message_is_scored_exactly_once_by_first_saved_model(spark, tmp_path):
    source = StreamingSourceDirectory(spark, data_dir(), "sms_lines", tmp_path / "in")
    history = read_table(spark, data_dir(), "sms_lines")
    spam.spam_scoring_job(history, source.deliver(0), str(tmp_path / "out"))
    predictions = to_pandas(
        spam.spam_scoring_job(
            history.limit(0), source.deliver(1, 2), str(tmp_path / "out")
        ).table
    )

    lines = pd.read_parquet(f"{data_dir()}/sms_lines.parquet")
    assert sorted(predictions.line_id) == sorted(
        lines.line_id[lines.line.str.contains("\t")]
    )
    predictions = predictions.merge(lines)
    label, _, content = (
        column for _, column in predictions.line.str.partition("\t").items()
    )
    is_labelled = label.str.strip(" ").isin(["ham", "spam"])
    assert (
        predictions.in_training
        == (is_labelled & compute_train_mask(predictions, SPLIT))
    ).all()
    assert predictions.groupby(content).probability.nunique().max() == 1
    assert (predictions.prediction == (label.str.strip(" ") == "spam"))[
        is_labelled & ~predictions.in_training
    ].mean() >= 0.91


def test_fallback_classifier_is_replaced_once_training_data_is_available(
    spark, tmp_path
):
    history = read_table(spark, data_dir("sf0.001"), "sms_lines")
    path = str(tmp_path / "filter")
    assert isinstance(
        spam.load_or_fit_spam_filter(history.limit(0), path).stages[-1],
        ConstantClassifier,
    )
    assert spam.load_or_fit_spam_filter(history, path).stages[-1].numFeatures == 10_000
