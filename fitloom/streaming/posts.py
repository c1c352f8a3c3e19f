"""Incrementally update term counts from a stream of forum posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.terms import normalize_stop_words, term_statistics
from fitloom.plans.posts import MIN_POSTS_PER_TERM, complete_posts, with_terms
from fitloom.plans.results import JobResult
from fitloom.runtime import new_work_dir
from fitloom.sources.schemas import FORUM_POSTS_SCHEMA
from fitloom.sources.tables import read_table, stream_table
from fitloom.streaming.sinks import ChangeLog, state_on_disk


def term_counts_job(
    forum_posts_stream: DataFrame, stop_words: DataFrame, output_dir: str
) -> JobResult:
    """Maintain a table of term counts, so that a vocabulary can be refreshed without rereading the posts.

    Rare terms are retained, because later posts may make them eligible.
    """
    counts_df = term_statistics(with_terms(complete_posts(forum_posts_stream)), "terms")
    is_eligible = F.col("df") >= MIN_POSTS_PER_TERM
    filtered_df = counts_df.join(
        normalize_stop_words(stop_words), "term", "anti"
    ).withColumn("is_eligible", is_eligible)
    sink = ChangeLog(output_dir, "term_counts", "term")
    with state_on_disk(forum_posts_stream.sparkSession):
        return JobResult(sink.keep_current(filtered_df), is_stored=True)


def stream_post_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available posts and return the stored counts per term."""
    posts_stream = stream_table(spark, data_dir, "forum_posts", FORUM_POSTS_SCHEMA)
    return term_counts_job(
        posts_stream,
        read_table(spark, data_dir, "stop_words"),
        new_work_dir(spark, "term-counts"),
    ).table
