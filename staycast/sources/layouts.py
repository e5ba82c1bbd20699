"""Partitioning and bucketing of stored tables, so downstream jobs can avoid full scans and shuffles."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: either partitioned by column values or hash-bucketed. Defaults to neither.

    ``folders`` lists the partition columns; filters and joins on them prune partitions. A join on ``bucket_keys``
    avoids shuffling the table and runs one task per bucket. Each bucket is a single file sorted by those keys.
    """

    folders: Sequence[str] = ()
    bucket_keys: Sequence[str] = ()
    buckets: int = 0

    def __post_init__(self) -> None:
        if bool(self.bucket_keys) != (self.buckets > 0) or (
            self.folders and self.bucket_keys
        ):
            raise ValueError(
                "a table has either folders, or bucket keys and a positive number of buckets"
            )


def write_bucketed(
    df: DataFrame, path: str, layout: TableLayout, shuffle: bool = True
) -> None:
    """Write bucketed Parquet to a fully qualified path, repartitioning first to get one file per bucket.

    Pass ``shuffle=False`` if the rows are already clustered by bucket. Each bucket then gets one file per task
    that holds some of its rows, and is read correctly regardless of the file count.
    """
    first_key, *other_keys = layout.bucket_keys
    clustered_df = (
        df.repartition(layout.buckets, *layout.bucket_keys) if shuffle else df
    )
    writer = clustered_df.write.option("path", path)
    with _temp_catalog_table(df.sparkSession) as table_name:
        bucketed_writer = writer.bucketBy(
            layout.buckets, first_key, *other_keys
        ).sortBy(first_key, *other_keys)
        bucketed_writer.saveAsTable(table_name, "parquet", "overwrite")


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, layout: TableLayout
) -> DataFrame:
    """Read the output of ``write_bucketed`` in any session, with its bucketing and sort order known to Spark."""
    keys = ", ".join(f"`{key}`" for key in layout.bucket_keys)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout.buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it keeps the data files.
    """
    table_name = f"staycast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
