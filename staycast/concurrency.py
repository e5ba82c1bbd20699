"""Helpers for submitting independent Spark jobs concurrently, so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLELISM_SETTING = "spark.staycast.concurrentJobs"
DEFAULT_PARALLELISM = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_jobs(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``job`` on each item in a thread pool and return the results in input order.

    The calls inherit the caller's job group and scheduler pool. The first failure is re-raised, and
    calls that have not started by then are cancelled.
    """
    pool = ThreadPoolExecutor(
        int(spark.conf.get(PARALLELISM_SETTING, str(DEFAULT_PARALLELISM)))
    )
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_jobs(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in input order."""
    return map_jobs(spark, lambda job: job(), jobs)
