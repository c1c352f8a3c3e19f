"""Flower classification and clustering. Each comma-delimited input line has four measurements and a species."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import UNSIGNED_DECIMAL, all_finite
from fitloom.functions.vectors import dense_vector
from fitloom.models.encoding import DenseAssembler
from fitloom.models.kmeans import cluster_table, cost_curve, fit_kmeans, total_cost
from fitloom.models.pca import fit_pca
from fitloom.models.scaling import fit_standardizer
from fitloom.models.scoring import score_side_by_side
from fitloom.models.standard_classifiers import fit_standard_classifiers
from fitloom.operators.cleaning import parse_delimited_fields
from fitloom.operators.profiling import column_summary, fitness, numeric_statistics
from fitloom.operators.splitting import HashSplit, bernoulli_sample
from fitloom.plans.results import JobResult, multiclass_evaluations
from fitloom.runtime import create_small_df, repartition_small_scan
from fitloom.sources.schemas import FLOWER_FIELDS_SCHEMA
from fitloom.sources.schemas import FLOWER_MEASUREMENTS as MEASUREMENTS
from fitloom.sources.tables import read_table

SPLIT = HashSplit("line_id", seed=9_999, train_percent=70)
COMPARED_CLASSIFIERS = (
    "naive_bayes",
    "decision_tree",
    "random_forest",
    "logistic",
    "perceptron",
    "one_vs_rest",
)
N_COMPONENTS = 3
COST_SAMPLE_FRACTION = 0.2


def _read(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flower_lines")


def _parse_flower_lines(
    flower_lines: DataFrame, required: Sequence[str] = ()
) -> DataFrame:
    parsed_df = parse_delimited_fields(
        repartition_small_scan(flower_lines),
        "line",
        ",",
        FLOWER_FIELDS_SCHEMA,
        UNSIGNED_DECIMAL,
        required=required,
    )
    return parsed_df.withColumn("species", F.expr("nullif(trim(species), '')"))


def parse_valid_flowers(flower_lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns, keeping rows with four valid measurements. ``species`` may be null."""
    return _parse_flower_lines(flower_lines, required=MEASUREMENTS)


def load_job(flower_lines: DataFrame) -> JobResult:
    """Apply the five-column schema to every line. A malformed field becomes null without affecting other fields."""
    parsed_df = _parse_flower_lines(flower_lines)
    features_df = parsed_df.withColumn(
        "features", F.when(all_finite(*MEASUREMENTS), dense_vector(MEASUREMENTS))
    )
    return JobResult(
        features_df.withColumn(
            "is_valid", F.expr("features IS NOT NULL AND species IS NOT NULL")
        ),
        evaluations={"malformed_lines": _count_malformed_lines},
    )


def _count_malformed_lines(df: DataFrame) -> DataFrame:
    return df.selectExpr("count(*) AS n_lines", "count_if(NOT is_valid) AS n_malformed")


def flower_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line with its parsed fields, feature vector and ``is_valid`` flag."""
    return load_job(_read(spark, data_dir)).table


def flower_singular_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three singular values of the centred measurements, to help choose the number of components."""
    return (
        fit_pca(parse_valid_flowers(_read(spark, data_dir)), MEASUREMENTS, N_COMPONENTS)
        .spectrum(spark)
        .drop("axis")
    )


def classifier_comparison_job(
    flower_lines: DataFrame, *, n_partitions: int = 0
) -> JobResult:
    """Fit six classifiers on a shared, cached training set and score them on the same test set."""
    flowers = parse_valid_flowers(flower_lines).dropna(subset=["species"])
    train, test = SPLIT.sides(flowers)
    models = fit_standard_classifiers(
        train,
        MEASUREMENTS,
        "species",
        COMPARED_CLASSIFIERS,
        key="line_id",
        n_partitions=n_partitions,
    )
    return JobResult(
        score_side_by_side(test, models, ["line_id", "species"]),
        reports={
            "shape": lambda: fitness(flowers),
            "summary": lambda: column_summary(flowers.drop("line_id")),
        },
        evaluations=multiclass_evaluations("species", by=["model"]),
        models=models,
    )


def flower_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's predicted species for each test row."""
    return classifier_comparison_job(_read(spark, data_dir)).table


def kmeans_clusters_job(
    flower_lines: DataFrame,
    *,
    n_clusters: int = 3,
    max_clusters: int = 7,
    max_iterations: int = 5,
    seed: int = 1,
) -> JobResult:
    """Cluster the standardised measurements with k-means and report the cost curve over a range of k."""
    spark = flower_lines.sparkSession
    flowers = parse_valid_flowers(flower_lines)
    feature_stages = [
        fit_standardizer(flowers, MEASUREMENTS),
        DenseAssembler(list(MEASUREMENTS)),
    ]
    scaled_df = PipelineModel(feature_stages).transform(flowers)
    k_values = sorted({n_clusters, *range(1, max_clusters + 1)})
    fit_results = fit_kmeans(
        scaled_df, "line_id", k_values, max_iterations=max_iterations, seed=seed
    )
    model = fit_results[k_values.index(n_clusters)].model
    center = F.lit(model.centers.tolist()).cast("array<array<double>>")[
        F.col("cluster")
    ]

    def compute_sample_cost(clustered_df: DataFrame) -> DataFrame:
        return total_cost(
            bernoulli_sample(
                clustered_df, "line_id", COST_SAMPLE_FRACTION, seed=seed + 1
            )
        )

    return JobResult(
        model.transform(scaled_df).select(
            "line_id", "features", "cluster", center.alias("center"), "sq_distance"
        ),
        reports={
            "statistics_before_scaling": lambda: numeric_statistics(
                flowers, MEASUREMENTS
            ),
            "statistics_after_scaling": lambda: numeric_statistics(
                scaled_df, MEASUREMENTS
            ),
            "cost_curve": lambda: cost_curve(cluster_table(spark, fit_results)),
            "centers": lambda: model.center_table(spark),
        },
        evaluations={"sample_cost": compute_sample_cost},
        models={"flower_clusters": PipelineModel([*feature_stages, model])},
    )


def flower_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flower's standardised feature vector, assigned cluster and centroid."""
    return kmeans_clusters_job(_read(spark, data_dir)).table


def pca_elbow_job(
    flower_lines: DataFrame,
    *,
    max_clusters: int = 7,
    max_iterations: int = 5,
    seed: int = 1,
) -> JobResult:
    """Run k-means on the top three principal components for each k up to ``max_clusters`` (elbow method)."""
    spark = flower_lines.sparkSession
    flowers = parse_valid_flowers(flower_lines)
    pca_model = fit_pca(flowers, MEASUREMENTS, N_COMPONENTS)
    pca_df = DenseAssembler(pca_model.component_names).transform(
        pca_model.transform(flowers)
    )
    fit_results = fit_kmeans(
        pca_df,
        "line_id",
        range(1, max_clusters + 1),
        max_iterations=max_iterations,
        seed=seed,
    )
    return JobResult(
        cluster_table(spark, fit_results),
        reports={
            "row_count": lambda: create_small_df(
                spark, [(pca_model.n_rows,)], "n_rows BIGINT"
            ),
            "spectrum": lambda: pca_model.spectrum(spark),
        },
        evaluations={"cost_curve": cost_curve},
        models={"flower_axes": pca_model},
    )


def flower_pca_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid, size and cost of every cluster for each value of k."""
    return pca_elbow_job(_read(spark, data_dir)).table
