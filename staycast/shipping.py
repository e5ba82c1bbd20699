"""Distribute this package to the executors for tasks that run its Python code."""

import io
import threading
import zipfile
from functools import lru_cache
from importlib import resources

from pyspark import SparkContext
from pyspark.sql import SparkSession

from staycast.sources.files import HadoopFileSystem
from staycast.sources.scratch import new_scratch_path

_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    with _lock:
        _ship_package(spark.sparkContext)


@lru_cache(maxsize=1)
def _ship_package(context: SparkContext) -> None:
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [(package, resources.files(package))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    spark = SparkSession.active()
    path = f"{new_scratch_path(spark, package)}.zip"
    HadoopFileSystem(spark).write_bytes(path, zip_buffer.getvalue())
    context.addPyFile(path)
