"""Access to the directory of business exports that jobs use as input."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.numbers import nan_to_null
from staycast.session import apply_default_conf
from staycast.sources.delimited import read_delimited
from staycast.sources.files import HadoopFileSystem
from staycast.sources.layouts import TableLayout
from staycast.sources.schemas import SCHEMAS
from staycast.sources.store import Store

_SEPARATORS = {"csv": ",", "tsv": "\t"}


@dataclass(frozen=True)
class Inputs:
    """The ``SCHEMAS`` tables in a directory, stored as ``<table>.parquet``, ``.csv``, ``.tsv`` or ingested tables.

    ``inputs["bookings"]`` reads a table with its declared schema and replaces NaN with null.
    """

    spark: SparkSession
    folder: str
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    layouts: Mapping[str, TableLayout] = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.overrides:
            return replace_nan_with_null(self.overrides[table])
        stem = f"{self.folder.rstrip('/')}/{table}"
        fs = HadoopFileSystem(self.spark)
        for extension in ("parquet", *_SEPARATORS):
            if fs.exists(f"{stem}.{extension}"):
                return read_export(self.spark, f"{stem}.{extension}", table)
        if (store := Store(self.spark, self.folder)).has(table):
            return _read_with_declared_schema(store, table)
        raise FileNotFoundError(
            f"{self.folder} holds no {table}.parquet, {table}.csv or {table}.tsv"
        )

    def using(self, **tables: DataFrame) -> "Inputs":
        """Return a copy with the given tables overridden, for example by DataFrames from a catalog."""
        layouts = {
            table: layout
            for table, layout in self.layouts.items()
            if table not in tables
        }
        return replace(self, overrides={**self.overrides, **tables}, layouts=layouts)

    def ingested_into(self, store: Store) -> "Inputs":
        """Return a copy that reads from ``store`` for every table already ingested there."""
        ingested_tables = [table for table in SCHEMAS if store.has(table)]
        inputs = self.using(
            **{
                table: _read_with_declared_schema(store, table)
                for table in ingested_tables
            }
        )
        return replace(
            inputs,
            layouts={
                **inputs.layouts,
                **{table: store.layout(table) for table in ingested_tables},
            },
        )

    def is_bucketed(self, table: str, keys: Sequence[str]) -> bool:
        """Return whether the table is read from a store where it is bucketed by ``keys``."""
        return list(self.layouts.get(table, TableLayout()).bucket_keys) == list(keys)


def init_job(spark: SparkSession, data_dir: str) -> Inputs:
    """Return the inputs for a standalone report. Also applies ``session.TUNING_CONF`` to the caller's session."""
    return Inputs(apply_default_conf(spark), data_dir)


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table with its declared schema, as CSV or TSV if the extension matches and as Parquet otherwise."""
    if separator := _SEPARATORS.get(path.rpartition(".")[2]):
        return read_delimited(spark, path, SCHEMAS[table], separator)
    return replace_nan_with_null(spark.read.schema(SCHEMAS[table]).parquet(path))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def _read_with_declared_schema(store: Store, table: str) -> DataFrame:
    """Read an ingested table with its export schema plus partition columns. Columns dropped as unused are null."""
    df = store.open(table)
    columns = {name: F.lit(None) for name in SCHEMAS[table].names} | {
        name: df[name] for name in df.columns
    }
    declared_cols = [
        columns[column.name].cast(column.dataType).alias(column.name)
        for column in SCHEMAS[table]
    ]
    return df.select(*declared_cols, *store.layout(table).folders)
