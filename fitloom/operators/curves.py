"""ROC and precision-recall curves and their AUC, for a score against a binary (0/1) ``label``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql import quoted
from fitloom.operators.ordering import with_running_totals
from fitloom.runtime import create_small_df

# Log-scale bins have a relative width of about 0.1%, or an absolute width of 1e-9 near zero. Typical
# scores produce a few thousand bins, and the worst case is under 1.5 million.
BINS_PER_LOG_UNIT = 1_000
MIN_SCALE = 1e-6

# Aggregate expressions over the output of `_cumulative_counts_by_threshold`.
_N_PAIRS = "double(sum(pos)) * sum(neg)"
_ROC_COLUMNS = (
    "coalesce(sum(pos), 0) AS n_pos",
    "coalesce(sum(neg), 0) AS n_neg",
    f"try_divide(sum(neg * (pos_so_far - pos / 2)), {_N_PAIRS}) AS auc_roc",
)


def _cumulative_counts_by_threshold(
    df: DataFrame, threshold: Column, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count positives and negatives per distinct threshold, with running totals in descending threshold order."""
    counts = df.groupBy(*by, threshold.alias("threshold")).agg(
        F.expr("count_if(label = 1) AS pos"),
        F.expr("count_if(label = 0) AS neg"),
        *extra_aggs,
    )
    return with_running_totals(counts, ["pos", "neg"], [F.desc("threshold")], by)


def score_curve(df: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Return counts and rates for each distinct score, predicting positive at or above that ``threshold``."""
    return _cumulative_counts_by_threshold(df, F.col(score), by).selectExpr(
        *map(quoted, by),
        "threshold",
        "pos_so_far AS true_pos",
        "neg_so_far AS false_pos",
        "try_divide(pos_so_far, pos_so_far + neg_so_far) AS precision_rate",
        "try_divide(pos_so_far, pos_total) AS recall_rate",
        "try_divide(neg_so_far, neg_total) AS false_pos_rate",
    )


def curve_areas(df: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``auc_roc`` and ``auc_pr`` per group using the trapezoidal rule, without binning.

    The precision-recall curve starts at recall 0 with the precision of the highest score. A metric
    is null if a class it requires is absent.
    """
    precision = "try_divide(pos_so_far, pos_so_far + neg_so_far)"
    previous_precision = f"coalesce(try_divide(pos_so_far - pos, pos_so_far + neg_so_far - pos - neg), {precision})"
    auc_pr = f"try_divide(sum(pos * ({precision} + {previous_precision}) / 2), sum(pos)) AS auc_pr"
    return (
        _cumulative_counts_by_threshold(df, F.col(score), by)
        .groupBy(*by)
        .agg(*map(F.expr, (*_ROC_COLUMNS, auc_pr)))
    )


def approximate_auc(df: DataFrame, score: str, max_error: float = 0.001) -> DataFrame:
    """Return ``n_pos``, ``n_neg`` and the ROC AUC, accurate to within ``max_error``.

    Only a histogram of the scores is shuffled. Pairs can only be misranked within a bin of unequal
    scores, which bounds the error. Falls back to the exact AUC if that bound exceeds ``max_error``.
    """
    score_col = F.col(score)
    score_bin = F.signum(score_col) * F.rint(
        BINS_PER_LOG_UNIT * F.log1p(F.abs(score_col) / MIN_SCALE)
    )
    bins = _cumulative_counts_by_threshold(
        df, score_bin, (), (F.min(score_col) < F.max(score_col)).alias("is_mixed")
    )
    error_bound_sql = (
        f"coalesce(try_divide(sum(IF(is_mixed, pos / 2 * neg, 0)), {_N_PAIRS}), 0)"
    )
    *estimate, error_bound = bins.selectExpr(*_ROC_COLUMNS, error_bound_sql).first()
    if error_bound > max_error:
        return curve_areas(df, score).drop("auc_pr")
    return create_small_df(
        df.sparkSession, [estimate], "n_pos BIGINT, n_neg BIGINT, auc_roc DOUBLE"
    )
