"""Build MLlib boosted ensembles from individual trees, using constructors that only the JVM classes expose."""

import json
import re
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from staycast.models.binned_trees import Split, Tree, append_unseen_bin
from staycast.models.features import VECTOR_COLUMN, Encoding

Ensemble = GBTRegressionModel | GBTClassificationModel
"""Regression trees whose weighted sum is the margin. A classifier's probability is ``1 / (1 + exp(-2 margin))``."""


def build_ensemble(
    model_cls: type[Ensemble],
    ensembles: Sequence[Ensemble],
    max_trees: int | None = None,
    first_weight: float | None = None,
) -> Ensemble:
    """Concatenate the ensembles' trees, optionally truncating to ``max_trees`` or overriding the first tree's weight."""
    sc = SparkSession.active().sparkContext
    java_models = [ensemble._java_obj for ensemble in ensembles]
    trees = _concat_java_arrays(
        [java_model.trees() for java_model in java_models], max_trees
    )
    weights = _concat_java_arrays(
        [java_model.treeWeights() for java_model in java_models], max_trees
    )
    if first_weight is not None:
        weights[0] = float(first_weight)
    constructor = getattr(
        sc._jvm,
        f"{model_cls.__module__.replace('pyspark', 'org.apache.spark')}.{model_cls.__name__}",
    )
    merged_model = constructor(
        ensembles[0].uid, trees, weights, ensembles[0].numFeatures
    ).setFeaturesCol(VECTOR_COLUMN)
    return model_cls(merged_model).setFeaturesCol(VECTOR_COLUMN)


def from_binned_trees(
    trees: Sequence[Tree], encoding: Encoding, thresholds: Mapping[str, np.ndarray]
) -> GBTRegressionModel:
    """Convert binned trees to an MLlib model that splits on feature values instead of bins. Node variances are NaN."""
    sc = SparkSession.active().sparkContext
    uid = f"gbtr_{uuid.uuid4().hex[:12]}"
    nan = float("nan")
    jvm, spark_pkg = sc._jvm, sc._jvm.org.apache.spark
    tree_pkg = spark_pkg.ml.tree
    regression_pkg = spark_pkg.ml.regression
    leaf_cls = tree_pkg.LeafNode
    internal_cls = tree_pkg.InternalNode
    tree_cls = regression_pkg.DecisionTreeRegressionModel
    continuous_split_cls = tree_pkg.ContinuousSplit
    categorical_split_cls = tree_pkg.CategoricalSplit
    stats_cls = spark_pkg.mllib.tree.impurity.VarianceCalculator
    parse_vector = spark_pkg.mllib.linalg.Vectors.parse

    def to_java_doubles(values: Sequence[float]):
        return parse_vector(json.dumps(values, separators=(",", ":"))).toArray()

    def to_java_split(split: Split):
        name = encoding.names[split.feature]
        left_bins = np.flatnonzero(~split.goes_right)
        if name in thresholds:
            return continuous_split_cls(
                split.feature, float(thresholds[name][left_bins[-1]])
            )
        return categorical_split_cls(
            split.feature, to_java_doubles(left_bins.tolist()), len(split.goes_right)
        )

    def build_subtree(tree: Tree, node_id: int):
        (count, total), split = tree.totals[node_id], tree.splits.get(node_id)
        mean = total / max(count, 1)
        impurity_stats = stats_cls(to_java_doubles([count, total, nan]), int(count))
        if split is None:
            return leaf_cls(mean, nan, impurity_stats)
        children = build_subtree(tree, split.left), build_subtree(tree, split.left + 1)
        return internal_cls(
            mean, nan, split.gain, *children, to_java_split(split), impurity_stats
        )

    n_features = len(encoding.names)
    weights = to_java_doubles([tree.weight for tree in trees])
    java_trees = sc._gateway.new_array(tree_cls, len(trees))
    java_trees[:] = [
        tree_cls(uid, build_subtree(tree, 0), n_features) for tree in trees
    ]
    java_model = regression_pkg.GBTRegressionModel(
        uid, java_trees, weights, n_features
    ).setFeaturesCol(VECTOR_COLUMN)
    return GBTRegressionModel(java_model).setFeaturesCol(VECTOR_COLUMN)


def to_binned_trees(
    ensemble: Ensemble, encoding: Encoding, thresholds: Mapping[str, np.ndarray]
) -> list[Tree]:
    """Invert ``from_binned_trees``. As in MLlib, unseen categories follow the branch with more known categories."""
    array_to_string = SparkSession.active().sparkContext._jvm.java.util.Arrays.toString

    def build_right_mask(name: str, split) -> np.ndarray:
        if name in thresholds:
            return np.append(thresholds[name] > split.threshold(), True)
        return append_unseen_bin(
            ~np.isin(
                np.arange(split.numCategories()),
                json.loads(array_to_string(split.leftCategories())),
            )
        )

    trees = []
    for weight, java_tree in zip(
        ensemble.treeWeights, ensemble._java_obj.trees(), strict=True
    ):
        tree = Tree(weight, [])
        nodes = [java_tree.rootNode()]
        for node_id, node in enumerate(nodes):
            tree.totals.append((1.0, node.prediction()))
            if node.numDescendants():
                split = node.split()
                feature = split.featureIndex()
                tree.splits[node_id] = Split(
                    feature,
                    build_right_mask(encoding.names[feature], split),
                    node.gain(),
                    len(nodes),
                )
                nodes += [node.leftChild(), node.rightChild()]
        trees.append(tree)
    return trees


def get_leaf_values(ensemble: Ensemble) -> list[list[float]]:
    """Return each tree's weighted leaf values (its margin contributions), ordered by MLlib leaf index."""
    tree_dumps = re.split(r"\n +Tree \d+ ", ensemble.toDebugString)[1:]
    return [
        [weight * float(value) for value in re.findall(r"Predict: (\S+)", tree_dump)]
        for weight, tree_dump in zip(ensemble.treeWeights, tree_dumps, strict=True)
    ]


def _concat_java_arrays(java_arrays: list, limit: int | None):
    java_lang = SparkSession.active().sparkContext._jvm.java.lang
    total = sum(map(len, java_arrays))
    size = total if limit is None else min(limit, total)
    offset = 0
    result = java_lang.reflect.Array.newInstance(
        java_arrays[0].getClass().getComponentType(), size
    )
    for java_array in java_arrays:
        length = min(len(java_array), size - offset)
        java_lang.System.arraycopy(java_array, 0, result, offset, length)
        offset += length
    return result
