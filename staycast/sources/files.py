"""Directory listings and small sidecar files on any file system that Spark can read.

Table data is handled by Spark's readers and writers, never by this module.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._jvm.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and host, so it resolves the same way on every node."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def any_name_in(self, directory: str) -> str | None:
        """Return one entry name from an existing directory without a full listing, or None if it is empty."""
        fs, hadoop_path = self._resolve(directory)
        entries = fs.listStatusIterator(hadoop_path)
        return entries.next().getPath().getName() if entries.hasNext() else None

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def write_line(self, path: str, line: str = "") -> None:
        self.write_bytes(path, line.encode())

    def publish_line(self, path: str, line: str) -> None:
        """Create a file atomically by writing a dot-prefixed temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        self.write_line(temp_path, line)
        fs, hadoop_path = self._resolve(path)
        if not fs.rename(self._path_class(temp_path), hadoop_path):
            raise OSError(f"cannot create {path}")

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def first_line(self, path: str) -> str | None:
        """Return the first line of an optionally compressed UTF-8 file, or None if the file is empty."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
                self._conf
            ).getCodec(hadoop_path)
            if codec is not None:
                stream = codec.createInputStream(stream)
            java_io = self._jvm.java.io
            return java_io.BufferedReader(
                java_io.InputStreamReader(stream, "UTF-8")
            ).readLine()
        finally:
            stream.close()

    def make_temporary_folder(self, parent: str, name: str) -> str:
        """Create a directory that is deleted on application exit. It must not already exist."""
        path = f"{parent.rstrip('/')}/{name}"
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
            raise FileExistsError(f"cannot create a fresh folder at {path}")
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory and delete it when the block exits."""
        path = self.make_temporary_folder(parent, f"temporary-{uuid.uuid4().hex}")
        try:
            yield path
        finally:
            fs, hadoop_path = self._resolve(path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path
