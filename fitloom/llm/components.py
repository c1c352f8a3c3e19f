"""Connected components of a graph stored as an edge DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.batches import register_pickle_by_value
from fitloom.operators.joins import lookup_join
from fitloom.runtime import materialize

# Maximum number of edges in the final union-find task, which takes about 100 MB of memory.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the BIGINT edges (``a``, ``b``) with its ``component``, a representative node id.

    Each round merges every node into the neighbour, or itself, with the lowest random rank. This shrinks any graph by a
    constant fraction, including long chains and large stars, and needs only aggregations and skew-tolerant lookup
    joins. Once at most ``edges_per_task`` edges remain, a single task finishes with union-find.
    """
    remaining = materialize(edges.select("a", "b"))
    rounds = []
    while remaining.count() > edges_per_task:
        ranked = (
            F.struct(
                F.xxhash64(F.lit(len(rounds)), col).alias("rank"),
                F.col(col).alias("id"),
            )
            for col in "ab"
        )
        endpoints = remaining.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("choice")
        )
        rounds.append(
            materialize(
                endpoints.groupBy("node").agg(F.min("choice").id.alias("component"))
            )
        )
        contracted = relabel(
            relabel(remaining, "a", rounds[-1]), "b", rounds[-1]
        ).filter("a <> b")
        remaining = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    labels = materialize(
        remaining.coalesce(1).mapInArrow(
            _local_union_find, "node BIGINT, component BIGINT"
        )
    )
    for round_labels in reversed(rounds):
        labels = materialize(relabel(round_labels, "component", labels))
    return labels


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Isolated nodes keep their own id."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("_component")
    )
    joined = lookup_join(df, mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_component", column)).select(
        *df.columns
    )


def _local_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorised union-find with path compression on one partition, merging larger roots into smaller ones."""
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    nodes, edges = np.unique(
        np.concatenate([np.empty((0, 2), np.int64), *edge_arrays]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})


register_pickle_by_value(__name__)
