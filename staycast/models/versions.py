"""Versioned ensemble storage with atomic updates, so readers never see a missing or partially written model."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from staycast.models.ensembles import Ensemble
from staycast.sources.figures import create_dataframe
from staycast.sources.files import HadoopFileSystem

_CARDS_DIR = "cards"
_TREES_DIR = "trees"
_VERSION_GLOB = "[0-9]*-*"


@dataclass(frozen=True)
class ModelCard:
    """Metadata for a model version. ``trees`` names the artifact directory that holds the saved ensemble."""

    trees: str
    n_bytes: int
    classifier: bool
    details: Mapping[str, Any]


class VersionedEnsemble:
    """Append-only store for all versions of an ensemble under one path.

    Each save writes the trees to a new artifact directory, then publishes a model card with the next version number.
    The highest-numbered card is current. Nothing is overwritten or deleted, so readers never see a partial write,
    and a failed writer leaves the previous version current. If concurrent writers pick the same number, both
    versions are kept and one becomes current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = HadoopFileSystem(spark)

    def versions(self) -> list[str]:
        """List the version IDs, oldest first."""
        return [
            name
            for name in self._files.names_in(f"{self.path}/{_CARDS_DIR}")
            if not name.startswith(".")
        ]

    def card(self, version: str | None = None) -> ModelCard | None:
        """Return the model card for the given or current version, or None if the card or any model file is missing."""
        matching = [name for name in self.versions() if version in (None, name)]
        if not matching:
            return None
        card = self._read(matching[-1])
        artifact_dir = self._folder(card.trees)
        return (
            card
            if self._files.exists(artifact_dir)
            and self._files.size_of(artifact_dir) == card.n_bytes
            else None
        )

    def predecessor(self, version: str) -> str | None:
        """Return the latest complete version before ``version`` that has a different artifact, or None."""
        artifact_id = self._read(version).trees
        earlier = (name for name in reversed(self.versions()) if name < version)
        return next(
            (
                name
                for name in earlier
                if (card := self.card(name)) and card.trees != artifact_id
            ),
            None,
        )

    def load(self, card: ModelCard) -> Ensemble:
        return (GBTClassificationModel if card.classifier else GBTRegressionModel).load(
            self._folder(card.trees)
        )

    def save(self, ensemble: Ensemble, details: Mapping[str, Any]) -> str:
        """Save the ensemble as the new current version and return the version ID."""
        artifact_id = uuid.uuid4().hex
        ensemble.write().save(self._folder(artifact_id))
        n_bytes = self._files.size_of(self._folder(artifact_id))
        return self.publish(
            ModelCard(
                artifact_id,
                n_bytes,
                isinstance(ensemble, GBTClassificationModel),
                details,
            )
        )

    def publish(self, card: ModelCard) -> str:
        """Publish a model card as the new current version and return the version ID."""
        next_number = (
            max((int(name.partition("-")[0]) for name in self.versions()), default=0)
            + 1
        )
        version = f"{next_number:06d}-{uuid.uuid4().hex[:8]}"
        self._files.publish_line(
            f"{self.path}/{_CARDS_DIR}/{version}", json.dumps(asdict(card))
        )
        return version

    def superseded_folders(self) -> list[str]:
        """List superseded artifact directories for a retention policy to expire. In-progress writes are excluded."""
        artifact_ids = [self._read(version).trees for version in self.versions()]
        return [
            self._folder(name)
            for name in dict.fromkeys(artifact_ids)
            if name != artifact_ids[-1]
        ]

    def _read(self, version: str) -> ModelCard:
        return ModelCard(
            **json.loads(self._files.first_line(f"{self.path}/{_CARDS_DIR}/{version}"))
        )

    def _folder(self, artifact_id: str) -> str:
        return f"{self.path}/{_TREES_DIR}/{artifact_id}"


def read_card_details(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read the ``details`` of all published model cards under ``root`` using a DDL ``schema``.

    Missing fields are null. The result is empty if ``root`` does not exist.
    """
    if not HadoopFileSystem(spark).exists(root):
        return create_dataframe(spark, [], schema)
    cards = spark.read.json(
        root,
        f"details struct<{schema}>",
        recursiveFileLookup=True,
        pathGlobFilter=_VERSION_GLOB,
    )
    return cards.select("details.*")
