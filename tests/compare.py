"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staycast.sources.schemas import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            if Path(f"{data_dir}/{table}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
                )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each part file under a directory."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def rank_correlation(left: pd.Series, right: pd.Series) -> float:
    return left.rank().corr(right.rank())


def rmse(actual: pd.Series, predicted: pd.Series | float) -> float:
    return float(np.sqrt(((predicted - actual) ** 2).mean()))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a tolerance for floating-point values."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.fill_null(0).to_numpy(),
                right.fill_null(0).to_numpy(),
                rtol=1e-9,
                atol=1e-9,
            )
        else:
            matches = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~matches | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {field.name}, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_cols = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    rounded_cols = {
        name: table[name].cast(pa.float32())
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table({**exact_cols, **rounded_cols})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
