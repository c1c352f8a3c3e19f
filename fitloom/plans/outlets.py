"""Outlet sales jobs: imputation, categorical encoding, clustering and classification."""

from functools import cache

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import all_finite
from fitloom.models.encoding import (
    fit_category_indexer,
    fit_one_hot_encoder,
    index_name,
)
from fitloom.models.filling import (
    CompleteCaseFilter,
    RuleImputer,
    fit_mean_imputer,
    imputation_report,
)
from fitloom.models.kmeans import fit_kmeans, total_cost
from fitloom.models.tabular import fit_tabular_classifier
from fitloom.operators.cleaning import drop_incomplete
from fitloom.operators.frequencies import category_frequencies
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import top_n_per_group
from fitloom.operators.profiling import column_summary, summary_table, update_summary
from fitloom.operators.splitting import HashSplit, unseen_categories
from fitloom.plans.results import JobResult, multiclass_evaluations
from fitloom.runtime import materialize
from fitloom.sources.tables import read_table

NUMERIC_COLUMNS = (
    "item_weight",
    "item_visibility",
    "item_mrp",
    "outlet_establishment_year",
    "item_outlet_sales",
)
CATEGORICAL_COLUMNS = (
    "item_identifier",
    "item_fat_content",
    "item_type",
    "outlet_identifier",
    "outlet_size",
    "outlet_location_type",
    "outlet_type",
)
COUNTED_COLUMNS = (*CATEGORICAL_COLUMNS[1:], "outlet_establishment_year")
SPLIT = HashSplit("row_id", seed=99_999_999, train_percent=70)

# Fill values for a missing outlet size, by outlet type. Downstream consumers depend on these exact spellings.
SIZE_BY_TYPE = {
    "Supermarket Type1": "High",
    "Supermarket Type2": "small",
    "Supermarket Type3": "small",
    "Grocery Store": "Mediaum",
}


def _read(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outlet_sales")


def fit_outlet_imputer(outlet_sales: DataFrame) -> PipelineModel:
    """Fit a pipeline that imputes missing item weights with the mean and missing outlet sizes by outlet type."""
    size_imputer = RuleImputer(
        "outlet_size", source="outlet_type", rules=SIZE_BY_TYPE, default=""
    )
    return PipelineModel(
        [fit_mean_imputer(outlet_sales, ["item_weight"]), size_imputer]
    )


def cleaning_job(outlet_sales: DataFrame) -> JobResult:
    """Impute missing item weights and outlet sizes, and flag the imputed values."""
    flags = {
        "weight_filled": ~all_finite("item_weight"),
        "size_filled": F.col("outlet_size").isNull(),
    }
    sales = fit_outlet_imputer(outlet_sales).transform(outlet_sales.withColumns(flags))
    return JobResult(
        sales.select(
            "row_id", "item_weight", "weight_filled", "outlet_size", "size_filled"
        ),
        reports={
            "repaired_sales": lambda: sales.drop(*flags),
            "imputation": lambda: imputation_report(outlet_sales, ["item_weight"]),
        },
    )


def outlet_sales_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's item weight and outlet size after imputation, with flags for the imputed values."""
    return cleaning_job(_read(spark, data_dir)).table


def outlet_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eleven summary statistics for each numeric and categorical column, one row per statistic."""
    return summary_table(_read(spark, data_dir).drop("row_id"))


def outlet_category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category counts, ranked from least to most frequent, to reveal unexpected values and misspellings."""
    return category_frequencies(_read(spark, data_dir), COUNTED_COLUMNS)


def outlet_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each categorical column, count the test rows that an encoder fitted on the training set would drop."""
    return unseen_categories(SPLIT.assign(_read(spark, data_dir)), CATEGORICAL_COLUMNS)


def outlet_one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each complete row as a sparse vector of numeric and one-hot features, fitting on the training set."""
    sales = drop_incomplete(_read(spark, data_dir))
    train, _ = SPLIT.sides(sales)
    encoded = fit_one_hot_encoder(
        train, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS
    ).transform(SPLIT.assign(sales))
    return encoded.selectExpr(
        "row_id",
        "split",
        "features.size AS vector_size",
        "features.indices AS indices",
        "features.values AS entries",
    )


def outlet_scaled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode item, item type and outlet as standardised frequency indices, avoiding thousands of one-hot features."""
    aliases = {
        "item_identifier": "item_scaled",
        "item_type": "type_scaled",
        "outlet_identifier": "outlet_scaled",
    }
    sales = drop_incomplete(_read(spark, data_dir), list(aliases))
    indexer = fit_category_indexer(sales, list(aliases))
    scaled = indexer.index_standardizer().transform(indexer.transform(sales))
    return scaled.select(
        "row_id",
        *(F.col(index_name(column)).alias(name) for column, name in aliases.items()),
    )


def segments_job(
    outlet_sales: DataFrame,
    *,
    n_segments: int = 10,
    max_iterations: int = 20,
    seed: int = 1,
) -> JobResult:
    """Impute and one-hot encode the sales, then cluster them with a k-means model fitted on the training set."""
    imputer = fit_outlet_imputer(outlet_sales)
    preprocessing_stages = [
        *imputer.stages,
        CompleteCaseFilter([*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]),
    ]
    train, _ = SPLIT.sides(PipelineModel(preprocessing_stages).transform(outlet_sales))
    encoder = fit_one_hot_encoder(train, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)
    (kmeans,) = fit_kmeans(
        encoder.transform(train),
        "row_id",
        [n_segments],
        max_iterations=max_iterations,
        seed=seed,
    )
    model = PipelineModel([*preprocessing_stages, *encoder.stages, kmeans.model])

    get_summary = cache(
        lambda: materialize(column_summary(outlet_sales.drop("row_id")))
    )
    imputed = imputer.transform(outlet_sales)

    def get_examples(clustered: DataFrame) -> DataFrame:
        nearest_to_centroid = top_n_per_group(
            clustered, "example", ["sq_distance", "row_id"], ["cluster"], 4
        )
        return lookup_join(imputed, materialize(nearest_to_centroid), "row_id")

    return JobResult(
        model.transform(SPLIT.assign(outlet_sales)).select(
            "row_id", "split", "cluster", "sq_distance"
        ),
        reports={
            "summary_before_repair": get_summary,
            "summary_after_repair": lambda: update_summary(
                get_summary(), imputed, ["item_weight", "outlet_size"]
            ),
            "category_frequencies": lambda: category_frequencies(
                outlet_sales, COUNTED_COLUMNS
            ),
            "imputation": lambda: imputation_report(outlet_sales, ["item_weight"]),
        },
        evaluations={
            "examples": get_examples,
            "segments": lambda df: total_cost(df, ["split", "cluster"]),
        },
        models={"sales_segments": model},
    )


def outlet_sales_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's split, cluster and squared distance to the cluster centroid."""
    return segments_job(_read(spark, data_dir)).table


def type_classifier_job(outlet_sales: DataFrame, *, penalty: float = 0.01) -> JobResult:
    """Predict the outlet type from numeric and one-hot encoded features with one-vs-rest logistic regression."""
    numeric = ["item_visibility", "item_mrp", "item_outlet_sales"]
    categorical = ["item_type", "outlet_location_type"]
    train, test = SPLIT.sides(
        drop_incomplete(outlet_sales, [*numeric, *categorical, "outlet_type"])
    )
    model = fit_tabular_classifier(
        train, "outlet_type", numeric=numeric, categorical=categorical, penalty=penalty
    )
    return JobResult(
        model.transform(test).select("row_id", "outlet_type", "prediction"),
        evaluations=multiclass_evaluations("outlet_type"),
        models={"outlet_type": model},
    )


def outlet_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted outlet type of each test row, excluding rows with unseen categories."""
    return type_classifier_job(_read(spark, data_dir)).table
