"""Model registry keyed by country, target and the full set of hyperparameters."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from staycast.concurrency import map_jobs
from staycast.models.boosting import BoostedModel, BoostParams
from staycast.models.features import Encoding
from staycast.models.versions import ModelCard, VersionedEnsemble
from staycast.sources.files import HadoopFileSystem

# Marker file that training writes to the root and to the directory of each country with training data.
_TRAINED = "_trained"


class ModelNotFound(LookupError):
    """No model is stored under the given country, target and parameters."""


class ModelRegistry:
    """Versioned models under one root. Each version's model card holds its encoding, parameters and fingerprint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark)

    def path(self, country: str, target: str, params: BoostParams) -> str:
        return f"{self._folder(country)}/{target}/{params.label}"

    def declare(self, countries: Iterable[str]) -> None:
        """Register the expected countries before training, so missing models can be detected."""
        for directory in [*map(self._folder, countries), self.root]:
            self._files.write_line(f"{directory}/{_TRAINED}")

    def trained_countries(self) -> list[str]:
        """List countries that are registered or have a model. Raises ``ModelNotFound`` if training never ran."""
        names = self._files.names_in(self.root)
        if not names:
            raise ModelNotFound(f"no training has stored models in {self.root}")
        return [
            unquote(name.removeprefix("country="))
            for name in names
            if name.startswith("country=")
        ]

    def history(
        self, country: str, target: str, params: BoostParams
    ) -> VersionedEnsemble:
        """Return the version history for the given country, target and parameters."""
        return VersionedEnsemble(self.spark, self.path(country, target, params))

    def current_version(self, country: str, target: str, params: BoostParams) -> str:
        """Return the current version's stable ID. Raises ``ModelNotFound`` if the version is missing or incomplete."""
        version = max(self.history(country, target, params).versions(), default=None)
        self._card(country, target, params, version)
        return version

    def has(
        self,
        country: str,
        target: str,
        params: BoostParams,
        fingerprint: str | None = None,
    ) -> bool:
        """Return whether the current version is complete and matches the training data ``fingerprint``, if given."""
        card = self.history(country, target, params).card()
        return card is not None and fingerprint in (None, card.details["fingerprint"])

    def save(self, country: str, model: BoostedModel) -> str:
        """Save a new model version and return its ID. Readers get the previous version until the save completes."""
        details = {
            "encoding": asdict(model.encoding),
            "params": asdict(model.params),
            "validation_losses": list(model.validation_losses),
            "fingerprint": model.fingerprint,
        }
        return self.history(country, model.target, model.params).save(
            model.ensemble, details
        )

    def restore(
        self, country: str, target: str, params: BoostParams, version: str
    ) -> str:
        """Roll back to an earlier version by republishing it under a new ID. No model files are copied."""
        return self.history(country, target, params).publish(
            self._card(country, target, params, version)
        )

    def save_countries(self, models: Mapping[str, BoostedModel]) -> None:
        """Register the countries and save each country's model."""
        self.declare(models)
        map_jobs(
            self.spark, lambda country: self.save(country, models[country]), models
        )

    def load(
        self, country: str, target: str, params: BoostParams, version: str | None = None
    ) -> BoostedModel:
        """Load the given or current version. Raises ``ModelNotFound`` unless it is complete and matches ``params``."""
        card = self._card(country, target, params, version)
        ensemble = self.history(country, target, params).load(card)
        details = card.details
        encoding = Encoding(**details["encoding"])
        return BoostedModel(
            ensemble,
            encoding,
            target,
            params,
            details["validation_losses"],
            details["fingerprint"],
        )

    def load_countries(
        self, target: str, params: BoostParams, countries: Sequence[str] | None = None
    ) -> dict[str, BoostedModel]:
        """Load the models for ``countries`` (default: all trained countries). Every country must have a model."""
        countries = self.trained_countries() if countries is None else countries
        return dict(
            zip(
                countries,
                map_jobs(
                    self.spark,
                    lambda country: self.load(country, target, params),
                    countries,
                ),
            )
        )

    def _card(
        self, country: str, target: str, params: BoostParams, version: str | None
    ) -> ModelCard:
        history = self.history(country, target, params)
        card = history.card(version)
        if card is None:
            raise ModelNotFound(
                f"no model is stored at {history.path}"
                + (f" as version {version}" if version else "")
            )
        if BoostParams(**card.details["params"]) != params:
            raise ModelNotFound(
                f"the model at {history.path} was trained with {card.details['params']}"
            )
        return card

    def _folder(self, country: str) -> str:
        return f"{self.root}/country={quote(country, safe='')}"
