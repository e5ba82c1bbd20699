"""Storage for job output tables, as plain Parquet or CSV directories under one root."""

import json
import time
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.concurrency import map_jobs
from staycast.sources.delimited import CSV_WRITE_OPTIONS, read_stored_csv
from staycast.sources.figures import create_dataframe
from staycast.sources.files import HadoopFileSystem
from staycast.sources.layouts import TableLayout, read_bucketed, write_bucketed
from staycast.sources.scratch import new_scratch_path

_SCHEMA_FILE = "_schema.json"
_LAYOUT_FILE = "_layout.json"

# Each append gets a subdirectory of _APPENDS_DIR and is committed by an empty file of the same name in _APPEND_COMMITS_DIR.
_APPENDS_DIR = "_appends"
_APPEND_COMMITS_DIR = "_appended"

# Holds an empty ownership marker for each table that the store has created.
_TABLES_DIR = "_tables"

# Written to a country partition once its rows are committed. A partition without it is incomplete.
_FINISHED_MARKER = "_FINISHED"
# Also written if the latest write had no rows for the country, since dynamic overwrite leaves the stale files in place.
_OUTDATED_MARKER = "_OUTDATED"

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_PART = "part"

_PARQUET_WRITE_OPTIONS = {"compression": "zstd"}


class Store:
    """Named tables under ``root`` that can be fully overwritten, appended to, or partitioned by country.

    Writes only overwrite tables that the store created, never a pre-existing directory.
    In a CSV store, empty strings are read back as null.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        if file_format not in ("parquet", "csv"):
            raise ValueError(f"a store holds parquet or csv, not {file_format!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_format = file_format
        self._files = HadoopFileSystem(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store that lasts as long as the Spark application."""
        return cls(spark, new_scratch_path(spark, "store"))

    def child(self, name: str) -> "Store":
        """Return a separate store rooted in a subdirectory."""
        return Store(self.spark, self.path(name), self.file_format)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def has(self, table: str) -> bool:
        """Return whether the table is readable. A full overwrite only counts once it has completed."""
        return self._has_schema(table) or bool(self._appends(table))

    def read(self, table: str) -> DataFrame:
        """Read a table created by ``write`` or ``append``, using the schema of the latest write."""
        appends = self._appends(table)
        layout = self.layout(table)
        parts = [table, *appends] if self._has_schema(table) or not appends else appends
        schema = self._schema(parts[-1])
        if layout.buckets:
            return read_bucketed(
                self.spark, self._files.qualified(self.path(table)), schema, layout
            )
        return self._load(schema, list(map(self.path, parts))).select(*schema.names)

    def layout(self, table: str) -> TableLayout:
        """Return the partitioning and bucketing of a table created by ``write``."""
        path = f"{self.path(table)}/{_LAYOUT_FILE}"
        return (
            TableLayout(**json.loads(self._files.first_line(path)))
            if self._files.exists(path)
            else TableLayout()
        )

    def open(self, table: str) -> DataFrame:
        """Read a table, whether it was written in full or by country partition."""
        return self.read_countries(table) if self._folders(table) else self.read(table)

    def write(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Overwrite a table and read it back. A non-default ``layout`` requires a Parquet store."""
        if layout != TableLayout() and self.file_format != "parquet":
            raise ValueError("only a Parquet table can have folders or buckets")
        self._claim(table)
        if layout.buckets:
            write_bucketed(df, self._files.qualified(self.path(table)), layout)
        else:
            self._writer(df).save(
                self.path(table),
                mode="overwrite",
                partitionBy=list(layout.folders) or None,
            )
        if layout != TableLayout():
            self._files.write_line(
                f"{self.path(table)}/{_LAYOUT_FILE}", json.dumps(asdict(layout))
            )
        self.record_schema(table, df.schema)
        return self.read(table)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        map_jobs(self.spark, lambda table: self.write(table, tables[table]), tables)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows atomically, creating the table if needed.

        Spark jobs that write to the same directory share a staging area, which the first job to finish deletes. Each
        append therefore gets its own directory, so threads and applications can append concurrently without locking.
        """
        self._require_plain(table)
        append_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        self._writer(df).save(self.path(f"{table}/{_APPENDS_DIR}/{append_id}"))
        self.record_schema(f"{table}/{_APPENDS_DIR}/{append_id}", df.schema)
        self._files.write_line(self.path(f"{table}/{_APPEND_COMMITS_DIR}/{append_id}"))

    def write_countries(
        self, table: str, df: DataFrame, countries: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the given country partitions (all by default) and read them back.

        Other partitions are left untouched. The data is not repartitioned by country first, so a
        large country is written in parallel by every task that holds its rows.
        """
        return self.write_countries_together({table: df}, countries)[0]

    def write_countries_together(
        self, tables: Mapping[str, DataFrame], countries: Collection[str] | None = None
    ) -> list[DataFrame]:
        """Like ``write_countries``, for several tables concurrently. None is marked finished until all are written."""
        write_results = map_jobs(
            self.spark,
            lambda table: self._replace_countries(table, tables[table], countries),
            tables,
        )
        for partition_statuses in write_results:
            map_jobs(self.spark, self._mark_finished, partition_statuses)
        return [self.read_countries(table, countries) for table in tables]

    def write_countries_divided(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: Sequence[str],
        countries: Collection[str] | None = None,
    ) -> list[DataFrame]:
        """Like ``write_countries``, but split ``df`` into the tables ``get_subtable_name(name, value)`` in one pass.

        Rows are routed to subtables by ``column``, which must only contain the given ``values``.
        """
        map_jobs(
            self.spark,
            self._mark_finished,
            self._replace_countries(name, df, countries, column, values),
        )
        return [
            self.read_countries(get_subtable_name(name, value), countries)
            for value in values
        ]

    def read_countries(
        self, table: str, countries: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given country partitions (all by default), skipping incomplete or outdated ones."""
        schema = self._schema(table)
        partition_dirs = [
            path
            for path in self._folders(table, countries).values()
            if self._is_marked(path, _FINISHED_MARKER)
            and not self._is_marked(path, _OUTDATED_MARKER)
        ]
        if not partition_dirs:
            return create_dataframe(self.spark, [], schema)
        return unescape_country_partition(
            self._load(schema, partition_dirs, self.path(table))
        ).select(*schema.names)

    def finished_countries(self, table: str) -> set[str | None]:
        """Return the countries whose latest write completed."""
        return {
            country
            for country, path in self._folders(table).items()
            if self._is_marked(path, _FINISHED_MARKER)
        }

    def record_schema(self, table: str, schema: StructType) -> None:
        """Save a table's schema so that it can be read without schema inference, even when it is empty."""
        path = f"{self.path(table)}/{_SCHEMA_FILE}"
        if not self._has_schema(table) or self._files.first_line(path) != schema.json():
            self._files.write_line(path, schema.json())

    def _has_schema(self, table: str) -> bool:
        return self._files.exists(f"{self.path(table)}/{_SCHEMA_FILE}")

    def _appends(self, table: str) -> list[str]:
        return [
            f"{table}/{_APPENDS_DIR}/{name}"
            for name in self._files.names_in(
                self.path(f"{table}/{_APPEND_COMMITS_DIR}")
            )
        ]

    def _require_plain(self, table: str) -> None:
        if self.layout(table) != TableLayout():
            raise ValueError(
                f"{table} is stored in folders or buckets, and can only be replaced as a whole"
            )

    def _claim(self, table: str) -> None:
        ownership_marker = f"{self.root}/{_TABLES_DIR}/{quote(table, safe='')}"
        if self._files.exists(ownership_marker):
            return
        if self._files.exists(self.path(table)):
            raise FileExistsError(
                f"{self.path(table)} exists and was not created by this store"
            )
        self._files.write_line(ownership_marker)

    def _folders(
        self, table: str, countries: Collection[str] | None = None
    ) -> dict[str | None, str]:
        partition_dirs = {}
        for name in self._files.names_in(self.path(table)):
            if name.startswith("country="):
                value = unquote(name.removeprefix("country="))
                country = (
                    None if value == _NULL_PARTITION_VALUE else value.removeprefix("_")
                )
                if countries is None or country in countries:
                    partition_dirs[country] = f"{self.path(table)}/{name}"
        return partition_dirs

    def _replace_countries(
        self,
        target: str,
        df: DataFrame,
        countries: Collection[str] | None,
        column: str | None = None,
        values: Sequence[str] = (),
    ) -> list[tuple[str, bool]]:
        """Overwrite country partitions of a table or its subtables, and return ``(path, is_outdated)`` for each.

        A partition is outdated if the write left its old files in place.
        """
        tables = (
            [get_subtable_name(target, value) for value in values]
            if column
            else [target]
        )
        for table in tables:
            self._claim(table)
            self._require_plain(table)
            other_countries = countries is not None and self.finished_countries(
                table
            ) - set(countries)
            if (
                other_countries
                and self._schema(table).simpleString() != df.schema.simpleString()
            ):
                raise ValueError(
                    f"{table} is stored with other columns; rewrite all its countries to change them"
                )
        if countries is not None:
            df = df.where(F.col("country").isin(list(countries)))

        def list_partition_dirs() -> list[str]:
            return [
                path
                for table in tables
                for path in self._folders(table, countries).values()
            ]

        old_file_by_dir = {
            path: self._files.any_name_in(path) for path in list_partition_dirs()
        }
        subtable_columns = {_PART: F.col(column)} if column else {}
        (
            self._writer(escape_country_partition(df).withColumns(subtable_columns))
            .partitionBy(*subtable_columns, "country")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .save(self.path(target))
        )
        for table in tables:
            self.record_schema(table, df.schema)
        return [
            (
                path,
                bool(old_file_by_dir.get(path))
                and self._files.exists(f"{path}/{old_file_by_dir[path]}"),
            )
            for path in list_partition_dirs()
        ]

    def _mark_finished(self, partition_status: tuple[str, bool]) -> None:
        partition_dir, is_outdated = partition_status
        if is_outdated:
            self._files.write_line(f"{partition_dir}/{_OUTDATED_MARKER}")
        self._files.write_line(f"{partition_dir}/{_FINISHED_MARKER}")

    def _is_marked(self, partition_dir: str, marker: str) -> bool:
        return self._files.exists(f"{partition_dir}/{marker}")

    def _schema(self, table: str) -> StructType:
        if not self._has_schema(table):
            raise FileNotFoundError(f"no table {table!r} is stored in {self.root}")
        return StructType.fromJson(
            json.loads(self._files.first_line(f"{self.path(table)}/{_SCHEMA_FILE}"))
        )

    def _load(
        self, schema: StructType, paths: list[str], base_path: str | None = None
    ) -> DataFrame:
        if self.file_format == "csv":
            return read_stored_csv(self.spark, paths, schema, base_path)
        reader = self.spark.read.schema(schema)
        return (reader.option("basePath", base_path) if base_path else reader).parquet(
            *paths
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = (
            CSV_WRITE_OPTIONS if self.file_format == "csv" else _PARQUET_WRITE_OPTIONS
        )
        return df.write.format(self.file_format).options(**options)


def get_subtable_name(name: str, value: str) -> str:
    """Return the name of the subtable that ``Store.write_countries_divided`` writes for ``value``."""
    return f"{name}/{_PART}={value}"


def escape_country_partition(df: DataFrame) -> DataFrame:
    """Escape an empty country with an underscore, since Spark would otherwise write it to the null partition."""
    country = F.col("country")
    needs_escape = (country == "") | country.startswith("_")
    return df.withColumn(
        "country",
        F.when(needs_escape, F.concat(F.lit("_"), country)).otherwise(country),
    )


def unescape_country_partition(df: DataFrame) -> DataFrame:
    """Reverse ``escape_country_partition`` after reading."""
    country = F.col("country")
    return df.withColumn(
        "country",
        F.when(country.startswith("_"), F.substr(country, F.lit(2))).otherwise(country),
    )
