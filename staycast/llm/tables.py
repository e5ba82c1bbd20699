"""Corpus table reader and default Spark configuration for corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from staycast import session

# Small Arrow batches bound Python worker memory regardless of text length. None of these settings affect results.
TUNING = {**session.TUNING_CONF, "spark.sql.execution.arrow.maxBytesPerBatch": "8MB"}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the ``TUNING`` defaults without overriding values already set on the session."""
    return session.apply_default_conf(spark, TUNING)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Tune the session and read ``<table>.parquet`` at the start of a job."""
    return tune_session(spark).read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
