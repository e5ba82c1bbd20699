"""Learning curves: evaluation metrics per boosting iteration, computed in a single pass over the data."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.models.binned_trees import Batch, Tree
from staycast.models.ensembles import (
    Ensemble,
    build_ensemble,
    get_leaf_values,
    to_binned_trees,
)
from staycast.models.training_sets import TrainingSet

# Limits the number of cumulative margins a task holds in memory at once.
_MAX_CELLS = 1 << 20

# MLlib's loss functions over labels and margins. Its log loss is twice the standard value.
_LOSS_FUNCTIONS = {
    "squared": lambda labels, margins: np.square(labels - margins),
    "absolute": lambda labels, margins: np.abs(labels - margins),
    "logistic": lambda labels, margins: 2 * np.logaddexp(0, (2 - 4 * labels) * margins),
}


def compute_classifier_curve(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Compute ``accuracy`` and mean ``log_loss`` per ``iter``, using the first ``iter + 1`` trees on encoded, labelled data.

    Each tree evaluates each row once. Tasks look up the leaf values, take their cumulative sum across trees, and emit
    one partial aggregate per tree. If ``df`` has a ``margin`` column from earlier trees, it is used as the base margin.
    """
    leaf_values = get_leaf_values(ensemble)
    n_trees = len(leaf_values)
    leaf_offsets = np.cumsum([0, *map(len, leaf_values[:-1])])
    leaf_values_bc = df.sparkSession.sparkContext.broadcast(np.concatenate(leaf_values))

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        n_correct = np.zeros(n_trees, np.int64)
        losses = np.zeros(n_trees)
        chunk_size = _MAX_CELLS // n_trees + 1
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            leaves = (
                chunk["leaves"]
                .flatten()
                .to_numpy()
                .reshape(-1, n_trees)
                .astype(np.int64)
            )
            margins = chunk["margin"].to_numpy()[:, None] + leaf_values_bc.value[
                leaves + leaf_offsets
            ].cumsum(axis=1)
            is_positive = chunk["label"].to_numpy()[:, None] == 1
            n_rows += len(chunk)
            n_correct += ((margins > 0) == is_positive).sum(axis=0)
            losses += np.logaddexp(0, np.where(is_positive, -2, 2) * margins).sum(
                axis=0
            )
        if n_rows:
            iterations = np.arange(n_trees, dtype=np.int32)
            yield pa.record_batch(
                {
                    "iter": iterations,
                    "n_rows": np.full(n_trees, n_rows),
                    "hits": n_correct,
                    "loss": losses,
                }
            )

    leaves_df = (
        build_ensemble(GBTRegressionModel, [ensemble])
        .setPredictionCol("")
        .setLeafCol("leaves")
        .transform(df)
    )
    margin = F.col("margin") if "margin" in df.columns else F.lit(0.0).alias("margin")
    return (
        leaves_df.select(
            "label", margin, vector_to_array(F.col("leaves")).alias("leaves")
        )
        .mapInArrow(
            aggregate_partition, "iter int, n_rows long, hits long, loss double"
        )
        .groupBy("iter")
        .agg(
            (F.sum("hits") / F.sum("n_rows")).alias("accuracy"),
            (F.sum("loss") / F.sum("n_rows")).alias("log_loss"),
        )
    )


def compute_binned_losses(
    batches: RDD[Batch], n_rows: int, target: str, trees: Sequence[Tree], loss: str
) -> list[float]:
    """Compute the mean ``squared``, ``absolute`` or ``logistic`` loss on binned data after each tree, matching MLlib."""
    if loss not in _LOSS_FUNCTIONS:
        raise ValueError(f"unknown loss {loss!r}")
    loss_fn = _LOSS_FUNCTIONS[loss]

    def aggregate_batch(batch: Batch) -> np.ndarray:
        totals = np.zeros(len(trees))
        for iteration, tree in enumerate(trees):
            batch = batch.after([tree], target)
            totals[iteration] = loss_fn(batch.labels[target], batch.margins).sum()
        return totals

    return (batches.map(aggregate_batch).reduce(np.add) / n_rows).tolist()


def compute_binned_errors(
    rdds: Sequence[RDD[Batch]],
    target: str,
    trees: Sequence[Tree],
    tree_counts: Sequence[int],
) -> list[tuple[float | None, float | None]]:
    """For each tree count, compute the RMSE and mean prediction/label ratio (non-zero labels only) across all RDDs."""
    sorted_counts = sorted(set(tree_counts))

    def aggregate_batch(batch: Batch) -> np.ndarray:
        totals = np.zeros((len(sorted_counts), 4))
        labels = batch.labels[target]
        non_zero = np.flatnonzero(labels != 0)
        for totals_row, start, end in zip(totals, [0, *sorted_counts], sorted_counts):
            batch = batch.after(trees[start:end], target)
            ratios = batch.margins[non_zero] / labels[non_zero]
            totals_row[:] = (
                np.square(batch.margins - labels).sum(),
                len(labels),
                ratios.sum(),
                len(ratios),
            )
        return totals

    totals = sum(
        (rdd.map(aggregate_batch).reduce(np.add) for rdd in rdds),
        np.zeros((len(sorted_counts), 4)),
    )
    errors = {
        n_trees: (
            math.sqrt(squared_error_sum / n_rows) if n_rows else None,
            ratio_sum / n_ratios if n_ratios else None,
        )
        for n_trees, (squared_error_sum, n_rows, ratio_sum, n_ratios) in zip(
            sorted_counts, totals.tolist()
        )
    }
    return [errors[n_trees] for n_trees in tree_counts]


def compute_binned_curves(
    train_set: TrainingSet,
    test_set: TrainingSet,
    target: str,
    ensemble: Ensemble,
    bins: int,
    seed: int,
) -> list[list[list[float]]]:
    """Compute the mean loss and accuracy after each tree on the binned training and test sets.

    Classifiers use log loss. Regressors use squared loss and report an accuracy of 0.
    """
    binning, train_batches = train_set.binned(bins, seed)
    trees = to_binned_trees(ensemble, binning.encoding, binning.thresholds)
    is_classifier = isinstance(ensemble, GBTClassificationModel)

    def aggregate_batch(batch: Batch) -> np.ndarray:
        totals = np.zeros((2, len(trees)))
        labels = batch.labels[target]
        for iteration, tree in enumerate(trees):
            batch = batch.after([tree], target)
            if is_classifier:
                n_correct = np.count_nonzero((batch.margins > 0) == (labels == 1))
                totals[:, iteration] = (
                    np.logaddexp(0, (2 - 4 * labels) * batch.margins).sum(),
                    n_correct,
                )
            else:
                totals[0, iteration] = np.square(labels - batch.margins).sum()
        return totals

    test_batches = train_set.held_out(
        test_set.identity, test_set.rows, test_set.n_rows, bins, seed
    )
    splits = (train_batches, train_set.n_rows), (test_batches, test_set.n_rows)
    return [
        (batches.map(aggregate_batch).reduce(np.add) / n_rows).tolist()
        for batches, n_rows in splits
    ]
