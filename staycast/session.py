"""Spark session setup and default configuration for the jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"

WRITE_TUNING_CONF = {
    # Keep one writer open per country partition. Otherwise each task would sort its rows by country and spill.
    MAX_OPEN_FILES_KEY: "32",
}

# Performance tuning only; none of these settings affects results.
TUNING_CONF = {
    **WRITE_TUNING_CONF,
    # One holiday park can account for a large share of all rows. Split its skewed join partitions even if a
    # downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A park's rows compress so well that many millions of them stay below the default skew threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Avoid sorting the availability rows: use a shuffled hash join when every build-side partition is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Reuse the sort order of single-file buckets.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Let AQE coalesce the partitions of a small cached batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# The streaming queries never drop late data, so their state must be able to grow beyond the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job compiles more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_previous_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_setting_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session and apply the tuning defaults."""
    builder = SparkSession.builder.appName("staycast").config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    return apply_default_conf(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_default_conf(
    spark: SparkSession, conf: Mapping[str, str] = TUNING_CONF
) -> SparkSession:
    """Apply each setting in ``conf`` unless it is already set on the session."""
    for key, value in conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files when a query ends instead of waiting for garbage collection.

    With concurrent threads, the last to exit restores the value that was set before the first entered.
    """
    with _setting_lock:
        _previous_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _setting_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _previous_settings[spark].pop())
