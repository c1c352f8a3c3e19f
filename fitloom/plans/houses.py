"""Missing value imputation and price regression for house sales. Resales and duplicate rows are retained."""

from functools import cache

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.models.filling import fit_mean_imputer, imputation_report
from fitloom.models.linear import fit_elastic_net, fit_raw_and_unit_elastic_nets
from fitloom.operators.cleaning import drop_incomplete
from fitloom.operators.moments import compute_moments
from fitloom.operators.ordering import top_n
from fitloom.operators.profiling import column_summary, update_summary
from fitloom.operators.regression_metrics import regression_errors, with_residual
from fitloom.operators.splitting import HashSplit
from fitloom.plans.results import JobResult, evaluate_regression_variants
from fitloom.runtime import materialize
from fitloom.sources.tables import read_table

SALE_COLUMNS = ("house_id", "sale_date", "price")
FEATURES = (
    "sqft_living",
    "sqft_lot",
    "floors",
    "sqft_above",
    "sqft_basement",
    "yr_built",
    "yr_renovated",
    "zipcode",
    "latitude",
    "longitude",
    "sqft_living15",
    "sqft_lot15",
)
# Split on house_id so that all sales of a house go to the same split.
SPLIT = HashSplit("house_id", seed=99_999_999, train_percent=70)


def house_top_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sales by price."""
    sales = drop_incomplete(
        read_table(spark, data_dir, "house_sales").select(*SALE_COLUMNS), ["price"]
    )
    sort_order = [F.desc("price"), "house_id", F.asc_nulls_last("sale_date")]
    return top_n(sales, "price_rank", sort_order, 20).select(
        "price_rank", *SALE_COLUMNS
    )


def mean_imputation_job(house_sales: DataFrame) -> JobResult:
    """Impute missing values in each house attribute column with the column mean."""
    attribute_cols = [name for name in house_sales.columns if name not in SALE_COLUMNS]
    return JobResult(
        imputation_report(house_sales, attribute_cols),
        reports={
            "filled_sales": lambda: fit_mean_imputer(
                house_sales, attribute_cols
            ).transform(house_sales)
        },
    )


def house_mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attribute's fill value, with its missing count and standard deviation before and after imputation."""
    return mean_imputation_job(read_table(spark, data_dir, "house_sales")).table


def price_regression_job(
    house_sales: DataFrame, *, penalty: float = 0.3, l1_share: float = 0.8
) -> JobResult:
    """Impute missing ``sqft_basement`` values and fit an elastic net regression to predict price."""
    spark = house_sales.sparkSession
    imputer = fit_mean_imputer(house_sales, ["sqft_basement"])
    imputed_df = imputer.transform(house_sales)
    sales = drop_incomplete(imputed_df, [*FEATURES, "price"])
    train, test = SPLIT.sides(sales)
    model = fit_elastic_net(
        compute_moments(train, [*FEATURES, "price"]),
        FEATURES,
        "price",
        penalty,
        l1_share,
    )
    get_summary = cache(lambda: materialize(column_summary(house_sales)))

    def score(df: DataFrame) -> DataFrame:
        return with_residual(
            model.transform(df).select(*SALE_COLUMNS, "prediction"), "price"
        )

    return JobResult(
        regression_errors(SPLIT.assign(score(sales)), "price", by=["split"]).drop(
            "sse", "sst"
        ),
        reports={
            "summary_before_filling": get_summary,
            "summary_after_filling": lambda: update_summary(
                get_summary(), imputed_df, ["sqft_basement"]
            ),
            "imputation": lambda: imputation_report(house_sales, ["sqft_basement"]),
            "coefficients": lambda: model.coefficients(spark),
            "objective_history": lambda: model.history(spark),
            "training_residuals": lambda: score(train),
            "test_scores": lambda: score(test),
        },
        models={"house_price": PipelineModel([imputer, model])},
    )


def house_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model's error metrics on the train and test sets."""
    return price_regression_job(read_table(spark, data_dir, "house_sales")).table


def price_variants_job(
    house_sales: DataFrame, *, penalty: float = 0.3, l1_share: float = 0.8
) -> JobResult:
    """Compare elastic net price models fit on raw features and on feature vectors scaled to unit norm."""
    imputer = fit_mean_imputer(house_sales, ["sqft_basement"])
    train, test = SPLIT.sides(
        drop_incomplete(imputer.transform(house_sales), [*FEATURES, "price"])
    )
    variants = fit_raw_and_unit_elastic_nets(
        train, FEATURES, "price", penalty, l1_share
    )
    models = {
        name: PipelineModel([imputer, *variant.stages])
        for name, variant in variants.items()
    }
    return evaluate_regression_variants(
        models, train, test, keep=["house_id", "sale_date"], label="price"
    )


def house_price_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model variant's predicted price for each sale in the test set."""
    return price_variants_job(read_table(spark, data_dir, "house_sales")).table
