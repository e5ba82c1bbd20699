"""Reports on past training runs, and the append-only log of their outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.operators import training_logs
from staycast.operators.rows import filter_by_keys
from staycast.sources.delimited import read_delimited
from staycast.sources.inputs import Inputs, init_job
from staycast.sources.schemas import SCHEMAS
from staycast.sources.scratch import materialize
from staycast.sources.store import Store

RUN_OUTCOMES = "run_outcomes"


def read_loss_logs(
    spark: SparkSession, training_path: str, validation_path: str
) -> DataFrame:
    """Read two TSV logs with ``run_id``, ``fold``, ``iter`` and ``RMSE`` columns into one training_logs table."""
    table_schema = SCHEMAS["training_logs"]
    file_schema = StructType(
        [field for field in table_schema if field.name != "log_name"]
    )
    training_df, validation_df = (
        read_delimited(spark, path, file_schema, sep="\t").withColumn(
            "log_name", F.lit(name)
        )
        for name, path in (
            (training_logs.TRAINING_LOG, training_path),
            (training_logs.VALIDATION_LOG, validation_path),
        )
    )
    return training_df.unionByName(validation_df).select(*table_schema.names)


def append_new_runs(inputs: Inputs, store: Store) -> DataFrame:
    """Append runs not yet logged under the next ``batch_no`` and return the result of ``read_logged_runs``."""
    runs, batch_no = inputs["training_runs"], 1
    if store.has(RUN_OUTCOMES):
        log_df = store.read(RUN_OUTCOMES)
        runs = materialize(filter_by_keys(runs, log_df, ["run_id"], keep=False))
        if runs.isEmpty():
            return read_logged_runs(store)
        # An initial load with no runs leaves an empty log but still counts as batch 1.
        batch_no = (log_df.agg(F.max("batch_no")).first()[0] or 1) + 1
    outcomes = training_logs.run_outcomes(runs, inputs["training_logs"])
    store.append(
        RUN_OUTCOMES,
        outcomes.select(
            "run_id", F.lit(batch_no).alias("batch_no"), *outcomes.columns[1:]
        ),
    )
    return read_logged_runs(store)


def read_logged_runs(store: Store) -> DataFrame:
    """Return the earliest log entry for each run, since concurrent jobs may have appended duplicates."""
    log_df = store.read(RUN_OUTCOMES)
    return (
        log_df.groupBy("run_id")
        .agg(F.min(F.struct(*log_df.columns)).alias("entry"))
        .select("entry.*")
    )


def learning_curves(
    spark: SparkSession, data_dir: str, log_files: tuple[str, str] | None = None
) -> DataFrame:
    """Return training and validation loss per iteration for every logged run.

    ``log_files`` is an optional pair of training and validation log paths to read instead of the input table.
    """
    inputs = init_job(spark, data_dir)
    logs = read_loss_logs(spark, *log_files) if log_files else inputs["training_logs"]
    return training_logs.learning_curves(logs, inputs["training_runs"])


def cv_best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's best iteration by mean validation loss across folds."""
    return training_logs.best_logged_iterations(
        init_job(spark, data_dir)["training_logs"]
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all logged runs per country and target, for selecting the hyperparameters used in scoring."""
    inputs = init_job(spark, data_dir)
    return training_logs.leaderboard(inputs["training_runs"], inputs["training_logs"])


def early_stopping_points(
    spark: SparkSession, data_dir: str, patiences: Sequence[int] = (500, 20)
) -> DataFrame:
    """Simulate early stopping for each logged fit and return the stopping iteration and iterations saved."""
    return training_logs.early_stopping_points(
        init_job(spark, data_dir)["training_logs"], patiences
    )
