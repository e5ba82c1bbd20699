"""Scratch storage for intermediate results in the cluster's shared directory, where they survive executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from staycast.sources.files import HadoopFileSystem

SHARED_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {SHARED_DIR_KEY} to a folder that all executors can reach")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is valid for the lifetime of the Spark application."""
    return f"{_create_session_dir(spark, get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def temp_scratch_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a scratch directory that is deleted when the ``with`` block exits. Nothing may read from it afterwards."""
    return HadoopFileSystem(spark).temporary_folder(
        _create_session_dir(spark, get_shared_dir(spark))
    )


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back.

    This truncates the lineage and lets multiple consumers reuse the result. It also gives Spark accurate size
    statistics: a later join broadcasts the data if it is below the broadcast threshold, and otherwise
    shuffles it as a plain scan, which allows AQE's skew join optimization to split hot keys.
    The files last as long as the application, or as long as ``scratch_dir`` (see ``temp_scratch_dir``) if given.
    """
    spark = df.sparkSession
    path = (
        f"{scratch_dir}/rows-{uuid.uuid4().hex[:12]}"
        if scratch_dir
        else new_scratch_path(spark, "rows")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if there is none. MLlib needs one to truncate the lineage of a long fit."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))


@lru_cache(maxsize=16)
def _create_session_dir(spark: SparkSession, parent: str) -> str:
    return HadoopFileSystem(spark).make_temporary_folder(
        parent, f"staycast-{uuid.uuid4().hex}"
    )
