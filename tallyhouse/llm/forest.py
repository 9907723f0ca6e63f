"""A random forest trained with MLlib and scored with NumPy, so tasks can generate and score rows in one pass."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession

from tallyhouse.storage.scratch import create_scratch_dir

NUM_TREES = 40
MAX_DEPTH = 12


@dataclass(frozen=True)
class Forest:
    """All tree nodes as parallel arrays. Rows go `left` when feature <= threshold; leaves point to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_share: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability: its leaf's fraction of positive labels, averaged over trees."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = features[rows, self.feature[nodes]] <= self.threshold[nodes]
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.positive_share[nodes].mean(axis=1)


def train_forest(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> Forest:
    """Train a random forest on a bounded sample with boolean labels. Training is deterministic for a given sample."""
    examples = pa.table(
        {"features": list(features), "label": labels.astype(np.float64)}
    )
    # Use one partition: bootstrap samples are drawn per partition, so the model would otherwise depend on cluster size.
    train_df = (
        spark.createDataFrame(examples)
        .coalesce(1)
        .withColumn("features", array_to_vector("features"))
    )
    estimator = RandomForestClassifier(
        numTrees=NUM_TREES, maxDepth=MAX_DEPTH, featureSubsetStrategy="onethird", seed=0
    )
    model_dir = f"{create_scratch_dir(spark, 'forest')}/model"
    estimator.fit(train_df).save(model_dir)
    return load_forest(spark, model_dir)


def load_forest(spark: SparkSession, model_dir: str) -> Forest:
    """Load a saved MLlib random forest. It must be a binary classifier with continuous features."""
    node_df = spark.read.parquet(f"{model_dir}/data").selectExpr("treeID", "nodeData.*")
    nodes = node_df.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0)",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
        "IF(leftChild < 0, id, leftChild)",
        "IF(rightChild < 0, id, rightChild)",
        "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5)",
    ).toArrow()
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_ids, _, feature, threshold, left, right, positive_share = (
        column.to_numpy() for column in nodes.columns
    )
    root_offsets = np.searchsorted(tree_ids, tree_ids)
    return Forest(
        np.unique(root_offsets),
        feature,
        threshold,
        root_offsets + left,
        root_offsets + right,
        positive_share,
    )
