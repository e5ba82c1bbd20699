"""Compare each stored weekly model with its previous version and roll back models that perform worse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.concurrency import map_jobs
from staycast.models.boosting import BoostParams, score_by_key
from staycast.operators.comparison import UNCLEAR, WORSE, compare_paired_errors
from staycast.plans import panel
from staycast.plans.sweeps import model_registry
from staycast.plans.training import scoring_reports
from staycast.sources.figures import create_dataframe
from staycast.sources.store import Store

VERSION_DRIFT = "version_drift"
ONLY_VERSION = "only_version"


def compare_versions(
    store: Store,
    target: str,
    params: BoostParams,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Compare each country's current and previous model on the stored test set, then write and return the result.

    Uses ``compare_paired_errors`` and scans the test set once. The split is based on a hash of the property, so neither
    version was trained on these rows. The verdict is ``only_version`` for countries with no complete previous version
    and ``unclear`` for countries with no test rows.
    Raises ``ModelNotFound`` if any of ``countries`` (default: all trained countries) has no matching model.
    """
    spark = store.spark
    registry = model_registry(store)
    countries = registry.trained_countries() if countries is None else countries
    current = {
        country: registry.current_version(country, target, params)
        for country in countries
    }
    previous = {
        country: registry.history(country, target, params).predecessor(current[country])
        for country in current
    }
    comparable_countries = [country for country in current if previous[country]]

    def with_predictions(
        df: DataFrame, versions: Mapping[str, str], output_col: str
    ) -> DataFrame:
        models = map_jobs(
            spark,
            lambda country: registry.load(country, target, params, versions[country]),
            comparable_countries,
        )
        return score_by_key(
            df, dict(zip(comparable_countries, models)), F.col("country"), output_col
        )

    test_df = store.read_countries(panel.TEST, comparable_countries)
    scored_df = with_predictions(
        with_predictions(test_df, previous, "previous"), current, "current"
    )
    version_pairs = [
        (country, previous[country], current[country]) for country in current
    ]
    fallback_verdict = F.when(
        F.col("previous_version").isNull(), ONLY_VERSION
    ).otherwise(UNCLEAR)
    drift_df = (
        create_dataframe(
            spark,
            version_pairs,
            "country string, previous_version string, current_version string",
        )
        .join(
            compare_paired_errors(
                scored_df, target, "previous", "current", ["country"]
            ),
            "country",
            "left",
        )
        .fillna(0, ["n_properties", "n_rows"])
        .withColumn("verdict", F.coalesce("verdict", fallback_verdict))
    )
    return scoring_reports(store, target).write_countries(
        VERSION_DRIFT, drift_df, countries
    )


def roll_back(
    store: Store, target: str, params: BoostParams, drift_df: DataFrame
) -> list[str]:
    """Roll back models that ``compare_versions`` rated worse than their predecessor and return the affected countries.

    Models replaced since the comparison are skipped, so the operation is idempotent. A resumed sweep treats a restored
    model as stale and retrains it if it was fitted on different training data.
    """
    registry = model_registry(store)
    restored_countries = []
    for row in drift_df.where(F.col("verdict") == WORSE).collect():
        if registry.history(row.country, target, params).versions()[-1:] == [
            row.current_version
        ]:
            registry.restore(row.country, target, params, row.previous_version)
            restored_countries.append(row.country)
    return sorted(restored_countries)
