"""Streaming file sources for incoming exports, and sinks for the query results.

Every query keeps its checkpoint in its store and resumes after a restart without losing or
duplicating input. No query uses a watermark, so late data is never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staycast.session import WRITE_TUNING_CONF, apply_default_conf
from staycast.sources.inputs import replace_nan_with_null
from staycast.sources.merged import MergedTable
from staycast.sources.schemas import SCHEMAS
from staycast.sources.store import (
    Store,
    unescape_country_partition,
    escape_country_partition,
)


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads one export's directory of Parquet files."""

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    """Trigger interval, such as ``5 minutes``. If None, the query processes all available files and stops."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the stream with the table's declared schema, replacing NaN with null."""
        reader = spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return replace_nan_with_null(reader.parquet(self.folder))

    def append_to(self, store: Store, table: str, df: DataFrame) -> StreamingQuery:
        """Append a streaming DataFrame to a table, partitioned by ``country`` if that column is present.

        This applies ``session.WRITE_TUNING_CONF`` to the stream's session.
        """
        apply_default_conf(df.sparkSession, WRITE_TUNING_CONF)
        store.record_schema(table, df.schema)
        has_country = "country" in df.columns
        writer = (
            escape_country_partition(df).writeStream.partitionBy("country")
            if has_country
            else df.writeStream
        )
        return self._start(
            writer.format("parquet").option("path", store.path(table)), store, table
        )

    def merge_into(
        self, store: Store, name: str, table: MergedTable, updates: DataFrame
    ) -> StreamingQuery:
        """Merge each micro-batch into the table under its batch ID, so that replays are idempotent."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.merge(f"batch-{batch_id}", batch_df):
                # The state store only advances if the batch is consumed, even when it was already merged.
                batch_df.write.format("noop").mode("append").save()

        return self.for_each_batch(store, name, updates, merge_batch)

    def for_each_batch(
        self,
        store: Store,
        name: str,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch. The last batch may be replayed after a restart."""
        return self._start(df.writeStream.foreachBatch(process_batch), store, name)

    def _start(
        self, writer: DataStreamWriter, store: Store, name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", store.path(f"progress/{name}"))
            .trigger(**trigger)
            .start()
        )


def read_committed_rows(store: Store, table: str) -> DataFrame:
    """Read the rows that a stream has committed to a table through ``append_to``."""
    df = store.read(table)
    return unescape_country_partition(df) if "country" in df.columns else df


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
