"""Distributed training of gradient-boosted trees with MLlib.

MLlib supports neither patience-based early stopping nor warm starts, so a long fit is split into blocks: MLlib fits on
the persisted residuals of earlier blocks. Training can stop or checkpoint after any block, and no tree is trained twice.

Large training sets use ``histogram_boosting`` instead, which needs a fraction of MLlib's memory.
"""

import time
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, fields, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.models.bins import BATCH_STORAGE_LEVEL, ROW_SEED, Binning
from staycast.models.blocks import Block, FitProgress, MarginStore, Milestone
from staycast.models.curves import compute_binned_losses, compute_classifier_curve
from staycast.models.ensembles import Ensemble, build_ensemble, from_binned_trees
from staycast.models.features import VECTOR_COLUMN, Encoding, build_feature_vector
from staycast.models.histogram_boosting import HistogramBooster
from staycast.models.training_sets import TrainingSet


@dataclass(frozen=True)
class BoostParams:
    """Boosting hyperparameters. MLlib gives the first tree full weight and has no leaf penalty or leaf limit."""

    trees: int = 1000
    depth: int = 10
    rate: float = 0.03
    """Learning rate: the fraction of the residual corrected by each tree after the first."""
    min_leaf_rows: int = 20
    row_share: float = 1.0
    """Row subsampling rate per tree. A tree with an empty sample contributes nothing to the prediction."""
    feature_share: float = 1.0
    """Fraction of features considered for splitting at each node."""
    bins: int = 64
    patience: int | None = None
    """Stop after this many trees without an improvement in validation loss; None disables early stopping."""
    validation_loss: str = "squared"
    """``squared`` or ``absolute``. Classifiers are always validated with log loss."""
    seed: int = 2019
    block_trees: int = 500
    """Maximum trees per MLlib fit, which also bounds the work lost if training is interrupted."""

    @property
    def label(self) -> str:
        """A canonical string of all settings. Two labels match if and only if the parameters are equal."""
        values = {field.name: getattr(self, field.name) for field in fields(self)}
        values |= {
            field.name: float(values[field.name])
            for field in fields(self)
            if field.type is float
        }
        return "+".join(f"{name}-{value}" for name, value in values.items())

    def blocks(self, has_validation: bool) -> list[range]:
        """Return each block's tree indices. With early stopping, the total starts at twice the patience and doubles."""
        if min(self.trees, self.block_trees) < 1:
            raise ValueError("a fit and its blocks need at least one tree")
        min_size = (
            max(2 * self.patience, 1)
            if has_validation and self.patience is not None
            else self.block_trees
        )
        blocks, start = [], 0
        while start < self.trees:
            blocks.append(
                range(
                    start,
                    min(
                        start + min(max(min_size, start), self.block_trees), self.trees
                    ),
                )
            )
            start = blocks[-1].stop
        return blocks


@dataclass(frozen=True)
class BoostedModel:
    """A fitted ensemble with the metadata needed to score new data."""

    ensemble: Ensemble
    encoding: Encoding
    target: str
    params: BoostParams
    validation_losses: Sequence[float] = ()
    """Validation loss after each trained tree, including trees later truncated from the ensemble."""
    fingerprint: str = ""
    """Fingerprint of the training and validation data."""

    @property
    def is_classifier(self) -> bool:
        return isinstance(self.ensemble, GBTClassificationModel)

    def predict(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column to a DataFrame already vectorized with this model's encoding."""
        if not self.is_classifier:
            return self.ensemble.setPredictionCol(output_col).transform(encoded_df)
        classifier = (
            self.ensemble.setProbabilityCol(output_col)
            .setRawPredictionCol("")
            .setPredictionCol("")
        )
        return classifier.transform(encoded_df).withColumn(
            output_col, vector_to_array(F.col(output_col))[1]
        )

    def losses(self, rows: TrainingSet, loss: str = "squared") -> list[float]:
        """Compute the mean loss after each tree in a single pass over ``rows``."""
        loss_args = () if self.is_classifier else (loss,)
        return list(
            self.ensemble.evaluateEachIteration(
                rows.labelled(self.target, self.encoding), *loss_args
            )
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, or all zeros if the model has no splits."""
        importances = self.ensemble.featureImportances.toArray().tolist()
        return dict(zip(self.encoding.names, importances, strict=True))

    def best_within(self, trees: int) -> "BoostedModel":
        """Return the model truncated to its best iteration, as if training had been limited to ``trees`` trees."""
        n_trees = trees
        if self.validation_losses:
            n_trees = (
                find_best_iteration(
                    self.validation_losses[:trees], self.params.patience
                )[0]
                + 1
            )
        truncated = build_ensemble(type(self.ensemble), [self.ensemble], n_trees)
        return replace(
            self, ensemble=truncated, params=replace(self.params, trees=trees)
        )


def fit_regressor(
    training: TrainingSet,
    target: str,
    params: BoostParams,
    progress: FitProgress | None = None,
) -> BoostedModel:
    """Fit a regressor with squared loss and truncate it at the lowest validation loss.

    If ``progress`` is given, a multi-block fit checkpoints each block and resumes from existing checkpoints.
    """
    return _fit(GBTRegressionModel, training, target, params, progress)


def fit_classifier(
    training: TrainingSet,
    label: str,
    params: BoostParams,
    progress: FitProgress | None = None,
) -> BoostedModel:
    """Like ``fit_regressor``, but fit a 0/1 label with log loss. The model predicts the probability of class 1."""
    return _fit(GBTClassificationModel, training, label, params, progress)


def find_best_iteration(
    losses: Sequence[float], patience: int | None
) -> tuple[int, bool]:
    """Return the index of the lowest loss before early stopping, and whether early stopping was triggered."""
    best_iteration = 0
    for iteration, loss in enumerate(losses):
        if loss < losses[best_iteration]:
            best_iteration = iteration
        elif patience is not None and iteration - best_iteration >= patience:
            return best_iteration, True
    return best_iteration, False


def score(rows: DataFrame, model: BoostedModel | None, output_col: str) -> DataFrame:
    """Add a column with the model's predictions, or nulls if ``model`` is None."""
    return score_with_models(rows, {output_col: model})


def score_with_models(
    rows: DataFrame, models: Mapping[str, BoostedModel | None]
) -> DataFrame:
    """Add a prediction column per model. Consecutive models with the same encoding reuse the feature vector."""
    encoding = None
    for output_col, model in models.items():
        if model is None:
            rows = rows.withColumn(output_col, F.lit(None).cast("double"))
            continue
        if model.encoding != encoding:
            encoding = model.encoding
            rows = encoding.apply(rows)
        rows = model.predict(rows, output_col)
    return rows.drop(VECTOR_COLUMN)


def score_by_key(
    rows: DataFrame, models: Mapping[object, BoostedModel], key: Column, output_col: str
) -> DataFrame:
    """Score each row with the model matching its ``key``. Unmatched rows get a null prediction.

    Each prediction is referenced by only one CASE branch, so the optimizer inlines it there. The input is
    scanned once, without a shuffle, and each row is evaluated only by its own model.
    """
    prediction = F.lit(None).cast("double")
    if not models:
        return rows.withColumn(output_col, prediction)
    encodings = {group: model.encoding for group, model in models.items()}
    scored_df = rows.withColumn(VECTOR_COLUMN, build_feature_vector(encodings, key))
    for index, (group, model) in enumerate(models.items()):
        scored_df = model.predict(scored_df, f"_prediction{index}")
        prediction = F.when(key == group, F.col(f"_prediction{index}")).otherwise(
            prediction
        )
    return scored_df.select(*rows.columns, prediction.alias(output_col))


def _fit(
    kind: type[Ensemble],
    training: TrainingSet,
    target: str,
    params: BoostParams,
    progress: FitProgress | None,
) -> BoostedModel:
    train_set, val_set = training.fitted_and_validation
    block_ranges = params.blocks(val_set.n_rows > 0)
    fingerprint = training.fingerprint(target)
    progress = (
        progress if progress and len(block_ranges) >= progress.min_blocks else None
    )
    blocks, losses = [], []
    with closing(MarginStore(training, target)) as margin_store:
        for numbers in block_ranges:
            block_key = f"{fingerprint}/{kind.__name__}/{replace(params, trees=numbers.stop).label}"
            checkpoint, start_time = (
                progress and progress.load(block_key),
                time.monotonic(),
            )
            if checkpoint:
                blocks.append(checkpoint)
            elif blocks:
                blocks.append(
                    _fit_next_block(
                        kind, training, params, numbers, *margin_store.after(blocks)
                    )
                )
            else:
                blocks.append(_fit_first_block(kind, training, target, params, numbers))
            losses += blocks[-1].validation_losses
            if progress and not checkpoint:
                metrics = _build_block_metrics(
                    training,
                    target,
                    params,
                    numbers,
                    losses,
                    time.monotonic() - start_time,
                )
                progress.save(block_key, blocks[-1], metrics)
            if find_best_iteration(losses, params.patience)[1]:
                break
    ensemble = build_ensemble(kind, [block.trees for block in blocks])
    return BoostedModel(
        ensemble, train_set.encoding, target, params, losses, fingerprint
    ).best_within(params.trees)


def _build_block_metrics(
    rows: TrainingSet,
    target: str,
    params: BoostParams,
    numbers: range,
    losses: Sequence[float],
    seconds: float,
) -> Milestone:
    best_iteration, stopped_early = find_best_iteration(losses, params.patience)
    return Milestone(
        group=rows.group,
        left_out_fold=rows.left_out_fold,
        target=target,
        settings=params.label.removeprefix(f"trees-{params.trees}+"),
        fingerprint=rows.fingerprint(target),
        planned_trees=params.trees,
        first_tree=numbers.start,
        grown_trees=numbers.stop,
        best_trees=best_iteration + 1 if losses else numbers.stop,
        best_loss=losses[best_iteration] if losses else None,
        out_of_patience=stopped_early,
        seconds=seconds,
    )


def _fit_first_block(
    kind: type[Ensemble],
    rows: TrainingSet,
    target: str,
    params: BoostParams,
    numbers: range,
) -> Block:
    train_set, val_set = rows.fitted_and_validation
    is_classifier = kind is GBTClassificationModel
    if train_set.is_binned:
        return _fit_first_block_binned(rows, target, params, numbers, is_classifier)
    learner = GBTClassifier if is_classifier else GBTRegressor
    ensemble = _estimator(learner, train_set.encoding, params, numbers).fit(
        train_set.labelled(target, train_set.encoding)
    )
    model = BoostedModel(ensemble, train_set.encoding, target, params)
    losses = model.losses(val_set, params.validation_loss) if val_set.n_rows else []
    return Block(build_ensemble(GBTRegressionModel, [ensemble]), losses)


def _fit_first_block_binned(
    rows: TrainingSet,
    target: str,
    params: BoostParams,
    numbers: range,
    is_classifier: bool,
) -> Block:
    train_set, val_set = rows.fitted_and_validation
    binning, batches = train_set.binned(params.bins, params.seed)
    trees = _build_booster(binning, params, numbers, is_classifier).fit(
        rows.rows.sparkSession, batches, target
    )
    losses = []
    if val_set.n_rows:
        val_batches = train_set.held_out(
            val_set.identity, val_set.rows, val_set.n_rows, params.bins, params.seed
        )
        loss = "logistic" if is_classifier else params.validation_loss
        losses = compute_binned_losses(
            val_batches,
            val_set.n_rows,
            target,
            [tree.for_new_rows() for tree in trees],
            loss,
        )
    return Block(from_binned_trees(trees, binning.encoding, binning.thresholds), losses)


def _fit_next_block(
    kind: type[Ensemble],
    rows: TrainingSet,
    params: BoostParams,
    numbers: range,
    train_df: DataFrame,
    val_df: DataFrame,
) -> Block:
    """Fit a block of trees on the residuals of the current margins.

    A classifier's residual is ``2 (label - probability)``. Up to a constant, its squared loss is an upper bound on the
    log loss with the same gradient, so a block starts with the step that log loss would take and never overshoots.

    MLlib would give a block's first tree full weight, causing a spike in validation loss. That tree is scaled by the
    learning rate like the others, leaving the rest of its correction in the residuals.
    """
    n_val_rows = rows.fitted_and_validation[1].n_rows
    label = F.col("label")
    margin = F.col("margin")
    is_classifier = kind is GBTClassificationModel
    residual = 2 * label - 1 - F.tanh(margin) if is_classifier else label - margin
    ensemble = _fit_residuals(
        rows.fitted_and_validation[0],
        train_df.withColumn("label", residual),
        params,
        numbers,
    )
    trees = build_ensemble(GBTRegressionModel, [ensemble], first_weight=params.rate)
    if not n_val_rows:
        return Block(trees, [])
    if is_classifier:
        # Match the first block, which is validated with MLlib's log loss (twice the standard value).
        return Block(
            trees,
            [
                2 * point.log_loss
                for point in sorted(compute_classifier_curve(val_df, trees).collect())
            ],
        )
    return Block(
        trees,
        list(
            trees.evaluateEachIteration(
                val_df.withColumn("label", residual), params.validation_loss
            )
        ),
    )


def _fit_residuals(
    rows: TrainingSet, residuals_df: DataFrame, params: BoostParams, numbers: range
) -> GBTRegressionModel:
    if not rows.is_binned:
        return _estimator(GBTRegressor, rows.encoding, params, numbers).fit(
            residuals_df
        )
    binning, _ = rows.binned(params.bins, params.seed)
    features = [
        F.col(VECTOR_COLUMN)[index].alias(name)
        for index, name in enumerate(rows.encoding.names)
    ]
    flat_df = residuals_df.withColumn(
        VECTOR_COLUMN, vector_to_array(F.col(VECTOR_COLUMN))
    ).select(*features, "label", ROW_SEED)
    batches = binning.batches(flat_df, rows.n_rows, ["label"]).persist(
        BATCH_STORAGE_LEVEL
    )
    try:
        trees = _build_booster(binning, params, numbers, False).fit(
            residuals_df.sparkSession, batches, "label"
        )
        return from_binned_trees(trees, binning.encoding, binning.thresholds)
    finally:
        batches.unpersist()


def _build_booster(
    binning: Binning, params: BoostParams, numbers: range, is_classifier: bool
) -> HistogramBooster:
    return HistogramBooster(
        binning,
        numbers,
        is_classifier,
        depth=params.depth,
        step=params.rate / 2,
        min_leaf_rows=params.min_leaf_rows,
        row_share=params.row_share,
        feature_share=params.feature_share,
        seed=params.seed,
    )


def _estimator(
    learner: type, encoding: Encoding, params: BoostParams, numbers: range
) -> GBTRegressor | GBTClassifier:
    return learner(
        featuresCol=VECTOR_COLUMN,
        maxIter=len(numbers),
        maxDepth=params.depth,
        # Halve the rate because MLlib's squared loss gradient is twice the residual.
        stepSize=params.rate / 2,
        minInstancesPerNode=params.min_leaf_rows,
        subsamplingRate=params.row_share,
        featureSubsetStrategy=(
            "all" if params.feature_share == 1 else str(params.feature_share)
        ),
        maxBins=max([params.bins, *map(len, encoding.categories.values())]),
        seed=params.seed + numbers.start,
    )
