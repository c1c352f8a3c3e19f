"""Score a stream of text messages with a spam filter that is fitted once and saved."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.models.classifiers import ConstantClassifier, binary_prediction_columns
from fitloom.plans.messages import SPLIT, all_messages, labelled_messages
from fitloom.plans.results import JobResult
from fitloom.plans.spam import fit_spam_filter
from fitloom.runtime import new_work_dir
from fitloom.sources.schemas import LINES_SCHEMA
from fitloom.sources.tables import (
    current_version,
    read_table,
    stream_table,
    write_version,
)
from fitloom.streaming.sinks import append_to_table


def load_or_fit_spam_filter(sms_lines: DataFrame, path: str) -> PipelineModel:
    """Load the spam filter from ``path``, fitting and saving it first if no complete version exists.

    This keeps predictions consistent across stream restarts. A saved model is refitted only if its
    training data did not contain both ham and spam.
    """
    spark = sms_lines.sparkSession
    if version_path := current_version(spark, path):
        saved_model = PipelineModel.load(version_path)
        if not isinstance(saved_model.stages[-1], ConstantClassifier):
            return saved_model
    train_df, _ = SPLIT.sides(labelled_messages(sms_lines))
    model = fit_spam_filter(train_df, width=10_000, penalty=0.01, max_iterations=100)
    return PipelineModel.load(write_version(spark, path, model.save))


def spam_scoring_job(
    sms_lines: DataFrame, sms_lines_stream: DataFrame, output_dir: str
) -> JobResult:
    """Append a prediction for every incoming message, regardless of its label, to the table ``spam_verdicts``."""
    model = load_or_fit_spam_filter(sms_lines, f"{output_dir}/models/spam_filter")
    in_training = (F.col("label").isNotNull() & SPLIT.is_train()).alias("in_training")
    predictions_df = model.transform(all_messages(sms_lines_stream)).select(
        "line_id", in_training, *binary_prediction_columns()
    )
    return JobResult(
        append_to_table(predictions_df, output_dir, "spam_verdicts"), is_stored=True
    )


def stream_spam_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available messages and return the stored predictions."""
    static_df = read_table(spark, data_dir, "sms_lines")
    stream_df = stream_table(spark, data_dir, "sms_lines", LINES_SCHEMA)
    return spam_scoring_job(
        static_df, stream_df, new_work_dir(spark, "spam-verdicts")
    ).table
