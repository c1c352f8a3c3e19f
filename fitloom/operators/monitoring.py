"""Model monitoring metrics that indicate when to retrain: feature drift and probability calibration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import all_finite
from fitloom.functions.sql import quoted
from fitloom.operators.ordering import with_running_totals
from fitloom.operators.reshaping import pad_with_null_rows


def distribution_drift(
    df: DataFrame, columns: Sequence[str], is_recent: Column
) -> DataFrame:
    """Return the counts, means and ``ks_distance`` of the earlier and recent samples per numeric ``column_name``.

    ``ks_distance`` is the exact Kolmogorov-Smirnov statistic, the maximum difference between the two empirical CDFs;
    ``widest_at`` is the smallest value where it occurs. Both are null if either sample is empty. Null, NaN and infinite
    values are ignored, as are rows where ``is_recent`` is null. All columns are processed in one scan, and only
    distinct values are shuffled.
    """
    double_cols = (F.col(quoted(name)).cast("double").alias(name) for name in columns)
    flagged_df = df.select(is_recent.alias("_is_recent"), *double_cols).filter(
        "_is_recent IS NOT NULL"
    )
    counts = (
        flagged_df.unpivot("_is_recent", None, "column_name", "value")
        .filter(all_finite("value"))
        .groupBy("column_name", "value")
        .agg(
            F.expr("count_if(NOT _is_recent) AS earlier"),
            F.expr("count_if(_is_recent) AS recent"),
        )
    )
    cdf_diff = F.expr(
        "abs(try_divide(earlier_so_far, earlier_total) - try_divide(recent_so_far, recent_total))"
    )
    diffs = with_running_totals(
        counts, ["earlier", "recent"], ["value"], by=["column_name"]
    ).withColumn("gap", cdf_diff)
    statistics = (
        "coalesce(sum(earlier), 0) AS n_earlier",
        "coalesce(sum(recent), 0) AS n_recent",
        "try_divide(sum(earlier * value), sum(earlier)) AS earlier_mean",
        "try_divide(sum(recent * value), sum(recent)) AS recent_mean",
        "max(gap) AS ks_distance",
        "min_by(value, IF(gap IS NULL, NULL, struct(-gap, value))) AS widest_at",
    )
    return (
        pad_with_null_rows(diffs, columns)
        .groupBy("column_name")
        .agg(*map(F.expr, statistics))
    )


def calibration_table(
    df: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Return the mean ``probability``, positive ``label`` rate and Brier score per equal-width probability bin.

    Bins are numbered from 0, a probability of 1 falls in the last bin, and empty bins are omitted. Rows with a
    probability outside [0, 1] or a label other than 0 or 1 are ignored.
    """
    probability = F.col("probability")
    label = F.col("label").cast("double")
    bin_index = F.least(F.floor(probability * n_bins), F.lit(n_bins - 1)).cast("int")
    return (
        df.filter(probability.between(0, 1) & label.isin(0, 1))
        .groupBy(*by, bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(probability).alias("mean_probability"),
            F.avg(label).alias("observed_rate"),
            F.avg((probability - label) ** 2).alias("brier_score"),
        )
    )
