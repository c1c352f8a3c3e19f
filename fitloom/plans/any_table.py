"""Schema-agnostic profiling and classification jobs for arbitrary tables and files."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.sql import quoted
from fitloom.functions.text import clean_text
from fitloom.models.filling import fit_mean_imputer
from fitloom.models.tabular import fit_tabular_classifier, score_with_status
from fitloom.operators.classification_metrics import binary_confusion, prediction_counts
from fitloom.operators.cleaning import drop_incomplete, numeric_columns, text_columns
from fitloom.operators.curves import curve_areas
from fitloom.operators.frequencies import category_frequencies
from fitloom.operators.profiling import column_summary, fitness
from fitloom.operators.splitting import HashSplit
from fitloom.plans.results import JobResult, multiclass_evaluations, union_with_key
from fitloom.runtime import run_concurrently, new_work_dir
from fitloom.sources.delimited import read_with_inferred_types
from fitloom.sources.tables import read_table, write_table, write_version


def profile_job(table: DataFrame, categorical_cols: Sequence[str] = ()) -> JobResult:
    """Summarise every column, and report table shape, incomplete rows and frequencies for ``categorical_cols``."""
    summary_df = column_summary(table)
    reports = {"fitness": partial(fitness, table)}
    if categorical_cols:
        reports["category_frequencies"] = partial(
            category_frequencies, table, categorical_cols
        )
    is_numeric = F.col("column_name").isin(numeric_columns(table)).alias("is_numeric")
    return JobResult(
        summary_df.select("column_name", is_numeric, *summary_df.columns[1:]), reports
    )


def file_profile_job(
    spark: SparkSession, sales_path: str, posts_path: str, messages_path: str
) -> JobResult:
    """Profile and clean the raw sales, posts and messages files, inferring their schemas.

    Sales and posts are CSV files with a header. Each message line contains a tab-separated tag and content.
    """
    read = partial(read_with_inferred_types, spark)
    readers = {
        "sales": partial(read, sales_path),
        "posts": partial(read, posts_path),
        "messages": partial(
            read, messages_path, "\t", ["tag", "content"], is_quoted=False
        ),
    }
    sales_df, posts_df, messages_df = run_concurrently(spark, readers).values()
    profiles = {
        "outlet_sales": profile_job(
            sales_df, ["item_fat_content", "item_type", "outlet_size", "outlet_type"]
        ),
        "forum_posts": profile_job(posts_df, ["tags"]),
        "sms_lines": profile_job(messages_df, ["tag"]),
    }
    cleaning_reports = {
        "filled_outlet_sales": lambda: fit_mean_imputer(
            sales_df, ["item_weight"]
        ).transform(sales_df),
        "cleaned_posts": lambda: drop_incomplete(posts_df).withColumn(
            "post", clean_text("post")
        ),
    }
    combined = _combine_job_results("source", profiles)
    return JobResult(combined.table, {**combined.reports, **cleaning_reports})


def classify_job(
    table: DataFrame,
    key: str,
    label: str,
    output_dir: str,
    *,
    split_seed: int = 9_999,
    **features,
) -> JobResult:
    """Fit a tabular classifier on 70% of the rows, save it, and score all held-out rows with the reloaded model.

    ``features`` is forwarded to ``fit_tabular_classifier``. For binary labels, the second class is the positive class.
    """
    train_df, test_df = HashSplit(key, split_seed, train_percent=70).sides(table)
    fitted_model = fit_tabular_classifier(train_df, label, **features)
    model = PipelineModel.load(
        write_version(
            table.sparkSession, f"{output_dir}/models/classifier", fitted_model.save
        )
    )
    classes = model.stages[-1].classes
    probability_cols = (
        {"probability": vector_to_array("probability")[1]} if len(classes) == 2 else {}
    )
    output_cols = [
        "prediction",
        *(column.alias(name) for name, column in probability_cols.items()),
    ]
    predictions_df = score_with_status(
        model, test_df.withColumn("_label", F.col(quoted(label))), key, *output_cols
    )
    output_df = predictions_df.select(
        quoted(key),
        F.col("_label").alias("label"),
        "status",
        "prediction",
        *probability_cols,
    )
    scored_df = write_table(output_df, output_dir, "scored_rows")

    eval_df = scored_df.dropna(subset=["label", "prediction"])
    if not probability_cols:
        reports = {
            name: partial(evaluate, eval_df)
            for name, evaluate in multiclass_evaluations().items()
        }
        return JobResult(scored_df, reports, is_stored=True)
    positive_class = F.lit(classes[1])
    binary_df = eval_df.withColumns(
        {
            name: (F.col(name) == positive_class).cast("int")
            for name in ("label", "prediction")
        }
    )
    reports = {
        "prediction_counts": partial(prediction_counts, eval_df),
        "binary_confusion": partial(binary_confusion, binary_df),
        "curve_areas": partial(curve_areas, binary_df, "probability"),
    }
    return JobResult(scored_df, reports, is_stored=True)


def classifier_scoring_job(
    churn_accounts: DataFrame, outlet_sales: DataFrame, output_dir: str
) -> JobResult:
    """Run ``classify_job`` for account churn and outlet size, scoring the unfiltered held-out rows."""
    numeric_cols = [
        name for name in numeric_columns(churn_accounts) if name != "row_id"
    ]
    outlet_cols = ["outlet_type", "outlet_location_type", "outlet_establishment_year"]
    tasks = {
        "churn_accounts": (
            churn_accounts,
            "churn",
            {"numeric": numeric_cols, "categorical": text_columns(churn_accounts)},
        ),
        "outlet_sales": (outlet_sales, "outlet_size", {"categorical": outlet_cols}),
    }

    def classify(name: str) -> JobResult:
        table, label, features = tasks[name]
        result = classify_job(
            table, "row_id", label, f"{output_dir}/{name}", **features
        )
        select_exprs = (
            "row_id",
            "string(label) AS label",
            "status",
            "string(prediction) AS prediction",
        )
        return JobResult(result.table.selectExpr(*select_exprs), result.reports)

    results = run_concurrently(
        outlet_sales.sparkSession, {name: partial(classify, name) for name in tasks}
    )
    return _combine_job_results("table_name", results)


def tabular_classifier_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's label and prediction, with a status explaining any missing prediction."""
    tables = (
        read_table(spark, data_dir, name) for name in ("churn_accounts", "outlet_sales")
    )
    return classifier_scoring_job(
        *tables, new_work_dir(spark, "tabular-classifiers")
    ).table


def _combine_job_results(source_col: str, results: dict[str, JobResult]) -> JobResult:
    """Union the result tables with the job name in ``source_col``, and prefix each report name with its job name."""
    reports = {
        f"{job_name}_{report_name}": report
        for job_name, result in results.items()
        for report_name, report in result.reports.items()
    }
    return JobResult(
        union_with_key(
            source_col, {job_name: result.table for job_name, result in results.items()}
        ),
        reports,
    )
