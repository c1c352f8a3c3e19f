"""Reports that apply each corpus operator to the full ``documents`` table in a data directory.

Text and array results are reported as digests, so that runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.decontamination import find_contamination
from fitloom.llm.documents import labelled_sample
from fitloom.llm.jaccard_join import JaccardJoin
from fitloom.llm.line_dedup import drop_repeated_lines
from fitloom.llm.mixing import mix_sources, estimate_token_count
from fitloom.llm.personal_data import HIGH_CONFIDENCE_RECOGNISERS, find_personal_data
from fitloom.llm.quality import QualityModel, fit_quality_model
from fitloom.llm.secret_scan import GENERIC_RULES, find_secrets
from fitloom.llm.token_files import read_tokens, write_tokens
from fitloom.llm.toxicity import fit_toxicity_chain, add_seed_labels
from fitloom.runtime import new_work_dir, repartition_small_scan
from fitloom.sources.tables import read_table

# Maximum number of labelled documents used to train each classifier. All documents are scored.
QUALITY_EXAMPLES = 50_000
TOXICITY_EXAMPLES = 20_000


def is_held_out() -> Column:
    """Check whether a document is in the holdout set, the third of the corpus reserved for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = QUALITY_EXAMPLES
) -> QualityModel:
    """Train the quality classifier on ``labels``, excluding the holdout set."""
    return fit_quality_model(
        labelled_sample(docs, labels.filter(~is_held_out()), "quality", max_examples)
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the token ids of documents read from token files with an ``ids_crc32`` checksum."""
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and offsets of credentials in each document."""
    return _span_report(
        find_secrets(_read_documents(spark, data_dir)),
        "secrets",
        [rule.kind for rule in GENERIC_RULES],
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the quality labels and predict each document's probability of being high quality."""
    docs = _read_documents(spark, data_dir)
    scored = quality_model(docs, read_table(spark, data_dir, "labels")).transform(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the sources with a token budget equal to the corpus size. Return one row per document and epoch."""
    docs = _read_documents(spark, data_dir).withColumn(
        "n_tokens", estimate_token_count().cast("long")
    )
    mixed = mix_sources(docs, n_tokens=F.col("n_tokens")).documents
    return mixed.select("doc_id", "source", "n_tokens", "epoch", "position")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    annotated = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("ARRAY<STRING>")), ",")
    item_summary_cols = [
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
    ]
    return annotated.select(
        "doc_id", "n_words", "n_hit", *item_summary_cols, "contaminated"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 90% Jaccard similarity on three-word shingles."""
    return JaccardJoin(
        _read_documents(spark, data_dir), shingle_words=3, min_percent=90
    ).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the toxicity labels and return each document's predicted label and per-category probabilities."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    examples = labelled_sample(
        docs, labels.filter(~is_held_out()), "toxic", TOXICITY_EXAMPLES
    )
    model = fit_toxicity_chain(add_seed_labels(examples))
    return model.transform(docs).select(
        "doc_id",
        (F.col("toxic_score") >= 0.5).alias("toxic"),
        *(f"{category}_score" for category in reversed(model.categories)),
        is_held_out().alias("held_out"),
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and report line counts and a digest of each document's remaining text."""
    deduplicated = drop_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read back each document's offset, length and token id checksum."""
    output_dir = new_work_dir(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), output_dir)
    return token_checksums(read_tokens(spark, output_dir))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts and offsets per document, such as email and IP addresses and card, phone and account numbers."""
    annotated = find_personal_data(_read_documents(spark, data_dir))
    return _span_report(
        annotated,
        "personal_data",
        [recogniser.kind for recogniser in HIGH_CONFIDENCE_RECOGNISERS],
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _span_report(
    docs: DataFrame, spans_col: str, counted_kinds: Sequence[str]
) -> DataFrame:
    """Return a span count for each of ``counted_kinds``, a digest of those spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in counted_kinds
        ),
        F.sha2(format_spans(filter_spans(*counted_kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    )
