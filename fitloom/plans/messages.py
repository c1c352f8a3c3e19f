"""Load, split and tokenise SMS messages. Each input line has a tag and a message, separated by a tab."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import term_counts
from fitloom.functions.english import is_term, sentences, treebank_tokens
from fitloom.functions.numbers import binary_label
from fitloom.functions.text import whitespace_tokens, words
from fitloom.models.lemmas import fit_lemmatizer
from fitloom.models.text_features import (
    SparseFeatureConverter,
    fit_idf,
    build_hashing_tf,
)
from fitloom.operators.frequencies import value_counts
from fitloom.operators.splitting import HashSplit, stratified_split
from fitloom.operators.terms import remove_stop_words, tfidf_weights
from fitloom.plans.results import JobResult
from fitloom.runtime import new_work_dir, repartition_small_scan
from fitloom.sources.tables import read_table, write_table

SPLIT = HashSplit("line_id", seed=12_345, train_percent=80)
HASHED_SLOTS = 5_000

TAGS = ("ham", "spam")
LABELLED_LINE_PATTERN = rf"\A *(?:{'|'.join(TAGS)}) *\t"


def parse_lines(sms_lines: DataFrame) -> DataFrame:
    """Add ``tag``, ``content``, ``status`` and ``label`` (1 for spam, 0 for ham, otherwise null) columns."""
    has_tab = F.col("line").contains("\t")
    return (
        sms_lines.withColumn("tag", F.trim(F.substring_index("line", "\t", 1)))
        .withColumn(
            "content",
            F.when(
                has_tab,
                F.expr(r"replace(substring(line, instr(line, '\t') + 1), '\t', ' ')"),
            ),
        )
        .withColumn(
            "status",
            F.when(~has_tab, "no_tab")
            .when(F.col("tag").isin(*TAGS), "ok")
            .otherwise("bad_tag"),
        )
        .withColumn(
            "label", F.when(F.col("status") == "ok", binary_label("tag", "spam"))
        )
    )


def _parse_messages(sms_lines: DataFrame, *, labelled: bool = False) -> DataFrame:
    """Parse messages, filtering on the raw text first so that each line is parsed only once."""
    predicate = (
        F.col("line").rlike(LABELLED_LINE_PATTERN)
        if labelled
        else F.col("line").contains("\t")
    )
    return parse_lines(sms_lines.filter(predicate)).select(
        "line_id", "label", "content"
    )


def all_messages(sms_lines: DataFrame) -> DataFrame:
    """Return ``line_id``, ``label`` and ``content`` for every line that has a message, regardless of its tag."""
    return _parse_messages(repartition_small_scan(sms_lines))


def labelled_messages(sms_lines: DataFrame) -> DataFrame:
    """Return the messages tagged ham or spam."""
    return _parse_messages(repartition_small_scan(sms_lines), labelled=True)


def class_sizes(split_df: DataFrame) -> DataFrame:
    """Count messages by split and class label."""
    return value_counts(split_df, "split", "label")


def load_job(sms_lines: DataFrame, output_dir: str) -> JobResult:
    """Write labelled messages to ``messages`` and all other lines, unchanged, to ``quarantine``."""
    parsed_df = parse_lines(sms_lines)
    columns = ["line_id", "tag", "content", "status", "label"]
    valid_df = write_table(
        parsed_df.filter("status = 'ok'").select(*columns), output_dir, "messages"
    )
    quarantine_df = write_table(
        parsed_df.filter("status != 'ok'").select("line_id", "line", "status"),
        output_dir,
        "quarantine",
    )
    return JobResult(
        valid_df.unionByName(
            parse_lines(quarantine_df.drop("status")).select(*columns)
        ),
        evaluations={"status_counts": lambda df: value_counts(df, "status")},
        is_stored=True,
    )


def sms_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all lines, valid or quarantined, and return their tag, content, status and label."""
    return load_job(
        read_table(spark, data_dir, "sms_lines"), new_work_dir(spark, "messages")
    ).table


def stratified_split_job(sms_lines: DataFrame) -> JobResult:
    """Create an exact 80/20 train/test split, stratified by ham/spam label."""
    labels = _parse_messages(sms_lines, labelled=True).select("line_id", "label")
    return JobResult(
        stratified_split(labels, "label", SPLIT.key, SPLIT.seed, SPLIT.train_percent),
        evaluations={"class_sizes": class_sizes},
    )


def sms_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split assignment of each labelled message."""
    return stratified_split_job(read_table(spark, data_dir, "sms_lines")).table


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_messages(read_table(spark, data_dir, "sms_lines"))


def _tokenize_messages(sms_lines: DataFrame) -> DataFrame:
    return all_messages(sms_lines).select(
        "line_id", whitespace_tokens("content").alias("terms")
    )


def sms_whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's lowercase tokens with total and distinct token counts."""
    return _tokenize_messages(read_table(spark, data_dir, "sms_lines")).selectExpr(
        "line_id",
        "terms AS tokens",
        "size(terms) AS n_tokens",
        "size(array_distinct(terms)) AS n_distinct",
    )


def sms_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's words after stop word removal, with the number of words removed."""
    words_df = _read_messages(spark, data_dir).select(
        "line_id", words("content").alias("words")
    )
    counts_df = words_df.withColumn("n_found", F.size("words"))
    filtered_df = remove_stop_words(
        counts_df, "line_id", "words", read_table(spark, data_dir, "stop_words")
    )
    return filtered_df.selectExpr(
        "line_id", "words", "n_found - size(words) AS n_removed"
    )


def sms_sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sentence with its zero-based index, Treebank ``tokens`` and filtered ``terms``."""
    sentences_df = _read_messages(spark, data_dir).select(
        "line_id",
        F.posexplode(sentences("content")).alias("sentence_index", "sentence"),
    )
    tokens_df = sentences_df.withColumn("tokens", treebank_tokens("sentence"))
    return tokens_df.withColumn("terms", F.filter("tokens", is_term))


def sms_lemma_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's label (null if unlabelled) and its distinct ``lemmas`` with their ``counts``."""
    return _lemma_counts(
        _read_messages(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


def sms_prose_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lemma counts for the ``sms_prose`` messages, which are written in full English sentences."""
    messages = all_messages(read_table(spark, data_dir, "sms_prose"))
    return _lemma_counts(messages, read_table(spark, data_dir, "stop_words"))


def _lemma_counts(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    lemmatizer = fit_lemmatizer(messages, "content", stop_words)
    counts_df = lemmatizer.transform(messages).withColumn(
        "counted", term_counts("terms")
    )
    return counts_df.selectExpr(
        "line_id", "label", "counted.term AS lemmas", "counted.tf AS counts"
    )


def sms_hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash tokens into 5,000 features and return each message's active indices, term counts and TF-IDF weights."""
    sms_lines = read_table(spark, data_dir, "sms_lines")
    tf_df = build_hashing_tf(HASHED_SLOTS).transform(_tokenize_messages(sms_lines))
    idf_model = fit_idf(tf_df, is_empty=_parse_messages(sms_lines).isEmpty())
    tfidf_df = SparseFeatureConverter().transform(idf_model.transform(tf_df))
    return tfidf_df.select(
        "line_id",
        F.col("features.indices").alias("slots"),
        F.unwrap_udt("counts")["values"].cast("array<int>").alias("counts"),
        F.col("features.values").alias("weights"),
    )


def sms_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weight of each term in each message, with no hash collisions."""
    return tfidf_weights(
        _tokenize_messages(read_table(spark, data_dir, "sms_lines")), "line_id", "terms"
    )
