"""Summary statistics and preprocessing for embedding vectors."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.vectors import dense_vector
from fitloom.models.scaling import fit_standardizer
from fitloom.operators.cleaning import drop_incomplete
from fitloom.operators.profiling import dimension_statistics
from fitloom.operators.reshaping import with_vector_elements
from fitloom.sources.tables import read_table

SLICED_DIMENSIONS = range(0, 64, 4)


def embedding_dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, mean and variance of the finite values in each dimension."""
    return dimension_statistics(read_table(spark, data_dir, "embeddings"), "embedding")


def embedding_slice_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fourth dimension as raw and mean-centered vectors, dropping rows missing any selected dimension."""
    dimensions = {f"dimension_{index}": index for index in SLICED_DIMENSIONS}
    elements_df = with_vector_elements(
        read_table(spark, data_dir, "embeddings"), "embedding", dimensions
    )
    sliced_df = drop_incomplete(elements_df, list(dimensions)).withColumn(
        "sliced", dense_vector(dimensions)
    )
    centered_df = fit_standardizer(sliced_df, list(dimensions), scale=False).transform(
        sliced_df
    )
    return centered_df.select(
        "vec_id", "sliced", dense_vector(dimensions).alias("centered")
    )
