"""Forum post jobs: CSV ingestion, text cleaning and topic classification."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.text import clean_text
from fitloom.models.one_vs_rest import fit_one_vs_rest
from fitloom.models.text_features import Tokenizer, fit_bag_of_words
from fitloom.operators.cleaning import drop_incomplete
from fitloom.operators.frequencies import category_frequencies
from fitloom.operators.profiling import fitness
from fitloom.operators.splitting import HashSplit
from fitloom.operators.terms import vocabulary
from fitloom.plans.results import JobResult, multiclass_evaluations
from fitloom.runtime import materialize, repartition_small_scan
from fitloom.sources.delimited import read_delimited
from fitloom.sources.tables import read_table

SPLIT = HashSplit("post_id", seed=9_999, train_percent=70)
MIN_POSTS_PER_TERM = 5
VOCABULARY_SIZE = 10_000


def complete_posts(forum_posts: DataFrame) -> DataFrame:
    """Return the posts with non-null text and tags."""
    return drop_incomplete(repartition_small_scan(forum_posts), ["post", "tags"])


def with_terms(posts: DataFrame) -> DataFrame:
    """Replace each post's text with a ``terms`` column of cleaned, lowercase tokens."""
    return Tokenizer("post", "content").transform(posts)


def read_post_files(spark: SparkSession, path: str) -> DataFrame:
    """Read posts from CSV files with a header, preserving the text verbatim and inferring other column types."""
    posts = read_delimited(
        spark,
        path,
        header=True,
        infer_types=True,
        text_columns=["post", "tags"],
        multi_line=True,
    )
    return posts.withColumn("post_id", F.col("post_id").cast("long"))


def post_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete post with URLs, punctuation, numbers and short words removed."""
    posts = complete_posts(read_table(spark, data_dir, "forum_posts"))
    return posts.select("post_id", "tags", clean_text("post").alias("post_cleaned"))


def post_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most frequent terms that appear in at least five posts."""
    posts = with_terms(complete_posts(read_table(spark, data_dir, "forum_posts")))
    stop_words = read_table(spark, data_dir, "stop_words")
    return vocabulary(
        posts, "terms", stop_words, min_df=MIN_POSTS_PER_TERM, size=VOCABULARY_SIZE
    )


def post_bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's split and sparse term counts, using a vocabulary built from the training set."""
    posts = with_terms(complete_posts(read_table(spark, data_dir, "forum_posts")))
    train, _ = SPLIT.sides(posts)
    stop_words = read_table(spark, data_dir, "stop_words")
    bag_of_words = fit_bag_of_words(
        train, stop_words, min_df=MIN_POSTS_PER_TERM, size=VOCABULARY_SIZE
    )
    return bag_of_words.transform(SPLIT.assign(posts)).selectExpr(
        "post_id",
        "split",
        "features.size AS vector_size",
        "features.indices AS indices",
        "CAST(features.values AS ARRAY<INT>) AS counts",
    )


def tag_classifier_job(
    forum_posts: DataFrame,
    stop_words: DataFrame,
    *,
    vocabulary_size: int = VOCABULARY_SIZE,
    penalty: float = 0.0,
    max_iterations: int = 10,
) -> JobResult:
    """Predict each post's topic from bag-of-words features with one-vs-rest logistic regression."""
    posts = complete_posts(forum_posts)
    train, test = SPLIT.sides(posts)
    tokenizer = Tokenizer("post", "content")
    tokenized = materialize(tokenizer.transform(train).select("tags", "terms"))
    bag_of_words = fit_bag_of_words(
        tokenized, stop_words, min_df=MIN_POSTS_PER_TERM, size=vocabulary_size
    )
    term_counts = bag_of_words.transform(tokenized)
    classifier = fit_one_vs_rest(
        term_counts,
        "tags",
        penalty=penalty,
        max_iterations=max_iterations,
        solver="lbfgs",
    )
    model = PipelineModel([tokenizer, bag_of_words, classifier])
    return JobResult(
        model.transform(test).select("post_id", "tags", "prediction"),
        reports={
            "class_frequencies": lambda: category_frequencies(posts, ["tags"]),
            "side_fitness": lambda: fitness(SPLIT.assign(forum_posts), by=["split"]),
        },
        evaluations=multiclass_evaluations("tags"),
        models={"post_topic": model},
    )


def post_tag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted topic of each test post."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return tag_classifier_job(
        read_table(spark, data_dir, "forum_posts"), stop_words
    ).table
