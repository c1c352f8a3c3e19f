"""Base class that lets this library's fitted models be used and persisted as ``PipelineModel`` stages."""

import math
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

# Arrays with up to this many elements are saved in the metadata. Larger ones go to Parquet in chunks up to this size.
ARRAY_CHUNK_SIZE = 2**16


class PersistableModel(Model, MLReadable, MLWritable):
    """Base class for dataclass models whose fields hold all the state needed by ``transform``.

    ``save`` writes DataFrame fields and large arrays to Parquet, and all other fields to MLlib's JSON metadata.
    """

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: PersistableModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        inline_fields, shapes = {}, {}
        for field in fields(self.model):
            value = getattr(self.model, field.name)
            if field.type is DataFrame:
                value.write.parquet(f"{path}/{field.name}")
            elif field.type is np.ndarray and value.size > ARRAY_CHUNK_SIZE:
                _write_array(self.sparkSession, value, f"{path}/{field.name}")
                shapes[field.name] = value.shape
            else:
                inline_fields[field.name] = (
                    value.tolist() if field.type is np.ndarray else value
                )
        metadata = {"fields": inline_fields, "shapes": shapes}
        DefaultParamsWriter.saveMetadata(
            self.model, path, self.sparkSession, extraMetadata=metadata
        )


class _ModelReader(MLReader):
    def __init__(self, model_class: type) -> None:
        super().__init__()
        self.model_class = model_class

    def load(self, path: str) -> PersistableModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        field_values = metadata["fields"]
        shapes = metadata.get("shapes", {})
        for field in fields(self.model_class):
            if field.type is DataFrame:
                field_values[field.name] = self.sparkSession.read.parquet(
                    f"{path}/{field.name}"
                )
            elif field.name in shapes:
                flat_array = _read_array(self.sparkSession, f"{path}/{field.name}")
                field_values[field.name] = flat_array.reshape(shapes[field.name])
            elif field.type is np.ndarray:
                field_values[field.name] = np.array(field_values[field.name])
        return self.model_class(**field_values)


def _write_array(spark: SparkSession, array: np.ndarray, path: str) -> None:
    chunks = np.array_split(array.ravel(), math.ceil(array.size / ARRAY_CHUNK_SIZE))
    spark.createDataFrame(
        pa.table({"place": range(len(chunks)), "numbers": chunks})
    ).write.parquet(path)


def _read_array(spark: SparkSession, path: str) -> np.ndarray:
    return (
        spark.read.parquet(path)
        .toArrow()
        .sort_by("place")["numbers"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
