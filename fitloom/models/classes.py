"""Encode a label column of any type as class indices, and decode the indices back to labels."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fitloom.functions.sql import array_literal
from fitloom.models.stored import PersistableModel
from fitloom.runtime import cached, partition_for_fits, materialize, create_small_df

# Models store parameters per class. A column with higher cardinality is assumed to be an identifier, not a label.
MAX_CLASSES = 10_000


@dataclass(eq=False)
class LabelDecoder(PersistableModel):
    """Maps the class index in ``prediction`` back to the original label, or to null if there are no classes."""

    classes: list
    class_type: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        labels = array_literal(self.classes, self.class_type)
        return dataset.withColumn(
            "prediction", F.expr(f"get({labels}, int(prediction))")
        )


@dataclass(frozen=True)
class LabelIndexedRows:
    """Cached training rows whose ``label`` is a class index, along with the row count of each class."""

    rows: DataFrame
    class_sizes: list[int]
    decoder: LabelDecoder


def collect_per_class(summary: DataFrame, label: str) -> list[Row]:
    """Collect a DataFrame with one row per class, in ascending order of ``label``."""
    rows = summary.orderBy(label).limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"column {label!r} has more than {MAX_CLASSES} classes")
    return rows


@contextmanager
def numbered_rows(
    train_df: DataFrame,
    label: str,
    *,
    classes: Sequence | None = None,
    **partition_options,
) -> Iterator[LabelIndexedRows]:
    """Index the labels and, like ``training_rows``, cache the rows for an iterative fit until the context exits.

    ``classes`` defaults to the distinct labels in the data. Rows whose label is null or not in ``classes`` are dropped.
    """
    labelled_df = materialize(train_df.dropna(subset=[label]))
    class_counts = dict(collect_per_class(labelled_df.groupBy(label).count(), label))
    decoder = LabelDecoder(
        list(classes or class_counts), train_df.schema[label].dataType.simpleString()
    )
    lookup_df = create_small_df(
        train_df.sparkSession,
        enumerate(decoder.classes),
        f"_number INT, _class {decoder.class_type}",
    )
    indexed_df = labelled_df.join(
        F.broadcast(lookup_df), F.col(label) == F.col("_class")
    ).drop(label, "_class")
    with cached(
        partition_for_fits(
            indexed_df.withColumnRenamed("_number", "label"),
            sum(class_counts.values()),
            **partition_options,
        )
    ) as rows:
        yield LabelIndexedRows(
            rows, [class_counts.get(value, 0) for value in decoder.classes], decoder
        )
