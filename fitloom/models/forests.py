"""Fit random forests of several depths by training the deepest and truncating it.

Forests are trained level by level, and neither sampling nor splits depend on the maximum depth. Truncating a deep
forest therefore gives the same model as training a shallower one with the same data and seed. The exception is when
a retained level exceeds ``maxMemoryInMB``: its features are then sampled in a different order, which gives a
different but statistically equivalent forest.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import cached, new_work_dir, create_small_df

# Sentinel values that mark a leaf node in a saved tree.
LEAF_NODE_FIELDS = {
    "gain": -1.0,
    "leftChild": -1,
    "rightChild": -1,
    "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1},
}


def fit_forests(
    forests: Sequence[RandomForestClassifier], df: DataFrame
) -> list[RandomForestClassificationModel]:
    """Fit each of the ``forests`` on ``df``. Forests that differ only in ``maxDepth`` share one training run."""
    forests_by_params, models = {}, {}
    for forest in forests:
        params = {
            param.name: repr(value) for param, value in forest.extractParamMap().items()
        }
        del params["maxDepth"]
        forests_by_params.setdefault(frozenset(params.items()), []).append(forest)
    for group in forests_by_params.values():
        *shallower, deepest = sorted(group, key=RandomForestClassifier.getMaxDepth)
        models[deepest] = _fit_on_cached_columns(deepest, df)
        if shallower:
            depths = [forest.getMaxDepth() for forest in shallower]
            models.update(
                zip(
                    shallower,
                    _truncate_forest(df.sparkSession, models[deepest], depths),
                )
            )
    return [models[forest] for forest in forests]


def _fit_on_cached_columns(
    forest: RandomForestClassifier, df: DataFrame
) -> RandomForestClassificationModel:
    """Fit ``forest`` with its input columns cached.

    MLlib scans its input four times before the first split and would otherwise recompute the features each time.
    """
    input_params = (forest.featuresCol, forest.labelCol, forest.weightCol)
    input_cols = [
        forest.getOrDefault(param) for param in input_params if forest.isDefined(param)
    ]
    with cached(df.select(*filter(None, input_cols))) as cached_df:
        return forest.fit(cached_df)


def _truncate_forest(
    spark: SparkSession, model: RandomForestClassificationModel, depths: Sequence[int]
) -> Iterator[RandomForestClassificationModel]:
    """Yield a copy of ``model`` truncated to each of the ``depths``.

    The model is saved first because only its serialized form exposes the class counts of internal nodes.
    """
    work_dir = new_work_dir(spark, "forest")
    model.save(f"{work_dir}/whole")
    nodes_df = spark.read.parquet(f"{work_dir}/whole/data")
    trees = {}
    for tree_id, node in nodes_df.collect():
        trees.setdefault(tree_id, {})[node.id] = node.asDict(recursive=True)
    meta_df = spark.read.text(f"{work_dir}/whole/metadata")
    trees_meta_df = spark.read.parquet(f"{work_dir}/whole/treesMetadata")
    for i, depth in enumerate(depths):
        node_rows = (
            (tree_id, node)
            for tree_id, nodes in trees.items()
            for node in _prune_subtree(nodes, 0, depth, 0)
        )
        create_small_df(spark, node_rows, nodes_df.schema.toDDL()).coalesce(
            1
        ).write.parquet(f"{work_dir}/{i}/data")
        meta_df.write.text(f"{work_dir}/{i}/metadata")
        trees_meta_df.write.parquet(f"{work_dir}/{i}/treesMetadata")
        truncated_model = RandomForestClassificationModel.load(f"{work_dir}/{i}")
        truncated_model.set(truncated_model.maxDepth, depth)
        yield truncated_model


def _prune_subtree(
    nodes: Mapping[int, dict], root_id: int, depth: int, first_id: int
) -> list[dict]:
    """Return the subtree at ``root_id`` pruned to ``depth``, renumbered in preorder from ``first_id``.

    Sibling leaves with the same prediction are merged, as they are during training.
    """
    node = nodes[root_id] | {"id": first_id}
    if depth == 0 or node["leftChild"] < 0:
        return [node | LEAF_NODE_FIELDS]
    left = _prune_subtree(nodes, node["leftChild"], depth - 1, first_id + 1)
    right = _prune_subtree(
        nodes, node["rightChild"], depth - 1, first_id + 1 + len(left)
    )
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [node | LEAF_NODE_FIELDS]
    return [
        node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
        *left,
        *right,
    ]
