"""Checkpointing for resumable boosting: persisted tree blocks and the margins used to compute residuals."""

import time
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.models.features import VECTOR_COLUMN
from staycast.models.training_sets import TrainingSet
from staycast.models.versions import VersionedEnsemble, read_card_details
from staycast.sources.scratch import materialize, temp_scratch_dir
from staycast.sources.store import Store

_FIT_KEY = ("group", "left_out_fold", "target", "settings", "fingerprint")
_MILESTONE_COLUMNS = (
    "group string, left_out_fold int, target string, settings string, fingerprint string, planned_trees int, "
    "first_tree int, grown_trees int, best_trees int, best_loss double, out_of_patience boolean, seconds double, "
    "stored_at double"
)


@dataclass(frozen=True)
class Block:
    """Consecutive trees that contribute part of a model's margin, with the validation loss after each tree."""

    trees: GBTRegressionModel
    validation_losses: Sequence[float]


@dataclass(frozen=True)
class Milestone:
    """Training metrics recorded after a block that started at ``first_tree`` and ran for ``seconds``."""

    group: str
    left_out_fold: int | None
    target: str
    settings: str
    """All hyperparameters except the tree count, which a later run may increase."""
    fingerprint: str
    planned_trees: int
    first_tree: int
    grown_trees: int
    best_trees: int
    best_loss: float | None
    out_of_patience: bool
    seconds: float


@dataclass(frozen=True)
class FitProgress:
    """A checkpoint directory for completed blocks, shared by any number of fits.

    A block's key includes the training data fingerprint and every setting that affects the block, so a fit only
    loads blocks it would otherwise recompute. If ``resume`` is false, checkpoints are written but never loaded.
    Fits with fewer than ``min_blocks`` blocks are not checkpointed.
    """

    spark: SparkSession
    root: str
    resume: bool = True
    min_blocks: int = 2

    @classmethod
    def within(
        cls, store: Store, resume: bool = True, min_blocks: int = 2
    ) -> "FitProgress":
        return cls(store.spark, store.path("fit_progress"), resume, min_blocks)

    def load(self, block_key: str) -> Block | None:
        checkpoint = VersionedEnsemble(self.spark, f"{self.root}/{block_key}")
        card = checkpoint.card() if self.resume else None
        return card and Block(checkpoint.load(card), card.details["validation_losses"])

    def save(self, block_key: str, block: Block, metrics: Milestone) -> None:
        details = {
            "validation_losses": list(block.validation_losses),
            "stored_at": time.time(),
            **asdict(metrics),
        }
        VersionedEnsemble(self.spark, f"{self.root}/{block_key}").save(
            block.trees, details
        )

    def fits(self) -> DataFrame:
        """Return each fit's status as of its latest checkpoint. Safe to call from another application during training.

        ``state`` is ``out_of_patience``, ``finished`` or ``unfinished``. ``seconds_left`` is estimated from the mean time
        per tree so far. ``regrown_trees`` counts trees saved more than once, e.g. by a run without ``resume``.
        """
        blocks_df = read_card_details(self.spark, self.root, _MILESTONE_COLUMNS).where(
            F.col("stored_at").isNotNull()
        )
        stored_trees = F.sum(F.col("grown_trees") - F.col("first_tree"))
        fits_df = blocks_df.groupBy(*_FIT_KEY).agg(
            F.max_by(F.struct(*blocks_df.drop(*_FIT_KEY).columns), "stored_at").alias(
                "latest"
            ),
            F.count("*").alias("n_blocks"),
            (stored_trees - F.max("grown_trees")).alias("regrown_trees"),
            (F.sum("seconds") / stored_trees).alias("pace"),
        )
        remaining_trees = F.when(F.col("out_of_patience"), 0).otherwise(
            F.col("planned_trees") - F.col("grown_trees")
        )
        state = F.when(F.col("out_of_patience"), "out_of_patience").when(
            remaining_trees == 0, "finished"
        )
        return fits_df.select("*", "latest.*").select(
            *_FIT_KEY,
            state.otherwise("unfinished").alias("state"),
            *(
                "planned_trees",
                "grown_trees",
                "n_blocks",
                "regrown_trees",
                "best_trees",
                "best_loss",
            ),
            (remaining_trees * F.col("pace")).alias("seconds_left"),
            F.timestamp_seconds("stored_at").alias("stored_at"),
        )


class MarginStore:
    """Materializes a fit's encoded rows and their cumulative ``margin`` in shared scratch storage.

    Each block scores each row once, and recovering from a lost executor only requires rereading the latest
    snapshot. Only that snapshot is retained, and ``close`` deletes it.
    """

    def __init__(self, training: TrainingSet, target: str):
        self._fitted, self._validation = training.fitted_and_validation
        self._target = target
        self._rows: DataFrame | None = None
        self._n_blocks = 0
        self._folders = ExitStack()

    def after(self, blocks: Sequence[Block]) -> tuple[DataFrame, DataFrame]:
        """Return the training and validation DataFrames with updated margins, given all blocks so far.

        MLlib samples rows by position within a partition. Positions are the same for every block, whether earlier
        blocks were just trained or loaded from a checkpoint, so a resumed fit matches an uninterrupted one.
        """
        df = self._rows or self._unscored()
        for block in blocks[self._n_blocks :]:
            scored_df = block.trees.setPredictionCol("step").transform(df)
            df = scored_df.withColumn("margin", F.col("margin") + F.col("step")).drop(
                "step"
            )
        with self._folders.pop_all():
            self._rows = materialize(
                df, self._folders.enter_context(temp_scratch_dir(df.sparkSession))
            )
        self._n_blocks = len(blocks)
        df = self._rows.withMetadata(VECTOR_COLUMN, self._fitted.encoding.attributes())
        train_df = df.where("NOT validation").repartition(
            self._fitted.partitions, "position"
        )
        return train_df.sortWithinPartitions("position"), df.where("validation")

    def close(self) -> None:
        self._folders.close()

    def _unscored(self) -> DataFrame:
        train_df, val_df = (
            dataset.labelled(self._target, self._fitted.encoding).withColumns(
                {
                    "position": F.monotonically_increasing_id(),
                    "validation": F.lit(is_validation),
                    "margin": F.lit(0.0),
                }
            )
            for dataset, is_validation in (
                (self._fitted, False),
                (self._validation, True),
            )
        )
        return train_df.unionByName(val_df)
