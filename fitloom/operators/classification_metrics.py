"""Classification metrics for evaluating predictions against true labels.

Scored rows are aggregated to one count per (label, prediction) pair in a single scan. All metrics
are derived from those counts, whose number depends on the number of classes rather than rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.numbers import ratio_or_zero
from fitloom.functions.sql import quoted
from fitloom.operators.frequencies import value_counts
from fitloom.operators.ordering import with_row_number
from fitloom.runtime import materialize

# Aggregate expressions for a binary confusion matrix over the 0/1 columns `label` and `prediction`.
CONFUSION_MATRIX_EXPRS = {
    "true_pos": "count_if(label = 1 AND prediction = 1)",
    "false_pos": "count_if(label = 0 AND prediction = 1)",
    "true_neg": "count_if(label = 0 AND prediction = 0)",
    "false_neg": "count_if(label = 1 AND prediction = 0)",
}


def prediction_counts(
    df: DataFrame, label: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows for each observed (``label``, ``prediction``) pair as ``n_rows``."""
    return value_counts(
        df.select(*by, F.col(label).alias("label"), "prediction"),
        *by,
        "label",
        "prediction",
    )


def binary_confusion_matrix(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the four confusion matrix counts from the 0/1 columns ``label`` and ``prediction``."""
    return df.groupBy(*by).agg(
        *(F.expr(expr).alias(name) for name, expr in CONFUSION_MATRIX_EXPRS.items())
    )


def binary_confusion(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``binary_confusion_matrix`` with the counts and ratios of correct and incorrect predictions."""
    totals_df = binary_confusion_matrix(df, by).selectExpr(
        *map(quoted, by),
        f"{' + '.join(CONFUSION_MATRIX_EXPRS)} AS n_total",
        "true_pos + true_neg AS n_correct",
        "false_pos + false_neg AS n_wrong",
        *CONFUSION_MATRIX_EXPRS,
    )
    return totals_df.selectExpr(
        "*",
        "try_divide(n_correct, n_total) AS ratio_correct",
        "try_divide(n_wrong, n_total) AS ratio_wrong",
    )


def confusion_matrix(
    df: DataFrame, label: str = "label", by: Sequence[str] = (), padded: bool = True
) -> DataFrame:
    """Return ``prediction_counts`` with a ``count_rank`` by descending count.

    If ``padded``, unobserved pairs get a zero count, so the output has the number of classes squared rows, with no cap.
    """
    counts_df = materialize(prediction_counts(df, label, by))
    if padded:
        classes_df = counts_df.select(
            *by, F.explode(F.array("label", "prediction")).alias("class")
        ).distinct()
        zeros_df = (
            classes_df.groupBy(*by)
            .agg(F.collect_list("class").alias("classes"))
            .withColumn("label", F.explode("classes"))
            .repartition(*by, "label")
            .select(
                *by,
                "label",
                F.explode("classes").alias("prediction"),
                F.lit(0).alias("n_rows"),
            )
        )
        counts_df = (
            counts_df.unionByName(zeros_df)
            .groupBy(*by, "label", "prediction")
            .agg(F.sum("n_rows").alias("n_rows"))
        )
    ranked_df = with_row_number(
        counts_df, "count_rank", [F.desc("n_rows"), "label", "prediction"], by
    )
    return ranked_df.withColumn("count_rank", F.col("count_rank").cast("int"))


def class_metrics(
    df: DataFrame, label: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision, recall, F1 and false-positive rate per ``class``. Zero denominators yield 0."""
    class_counts_expr = """inline(array(
        struct(label AS class, n_rows AS n_label, 0L AS n_predicted, IF(label = prediction, n_rows, 0) AS n_correct),
        struct(prediction AS class, 0L AS n_label, n_rows AS n_predicted, 0L AS n_correct)))"""
    counts_df = (
        prediction_counts(df, label, by)
        .selectExpr(*map(quoted, by), class_counts_expr)
        .groupBy(*by, "class")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_label", "n_predicted", "n_correct")
            )
        )
    )
    n_label = F.col("n_label")
    n_predicted = F.col("n_predicted")
    n_correct = F.col("n_correct")
    n_total = F.sum(n_label).over(Window.partitionBy(*by))
    return counts_df.withColumns(
        {
            "precision_rate": ratio_or_zero(n_correct, n_predicted),
            "recall_rate": ratio_or_zero(n_correct, n_label),
            "f1": ratio_or_zero(2 * n_correct, n_label + n_predicted),
            "false_pos_rate": ratio_or_zero(n_predicted - n_correct, n_total - n_label),
        }
    )


def weighted_metrics(
    df: DataFrame, label: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and the averages of ``class_metrics``, weighted by class support (true label count)."""
    metrics = {
        "precision": "precision_rate",
        "recall": "recall_rate",
        "f1": "f1",
        "false_pos_rate": "false_pos_rate",
    }
    return (
        class_metrics(df, label, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(n_label) AS n_rows"),
            F.expr("sum(n_correct) / sum(n_label) AS accuracy"),
            *(
                F.expr(f"sum({column} * n_label) / sum(n_label) AS weighted_{name}")
                for name, column in metrics.items()
            ),
        )
    )
