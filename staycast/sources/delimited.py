"""Read CSV and TSV exports into a declared schema, matching columns by name."""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from staycast.concurrency import map_jobs
from staycast.functions.dates import parse_iso_date
from staycast.functions.numbers import nan_to_null
from staycast.sources.files import HadoopFileSystem
from staycast.sources.records import (
    ExportError,
    RecordScan,
    build_field_pattern,
    read_records,
)
from staycast.sources.schemas import HEADER_ALIASES

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_READ_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_WRITE_OPTIONS = {
    **CSV_READ_OPTIONS,
    "quoteAll": True,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
BAD_VALUE = "bad_value"


def validate_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    line_breaks: bool | None = None,
) -> DataFrame:
    """Parse and validate every record, returning ``file``, ``record``, ``reason`` and a typed ``row`` struct.

    ``path`` is a file, directory or glob of files with headers. Spark maps CSV columns by position, but
    column order and spelling vary between exports, so files are grouped by header and each group is scanned
    separately. Extra columns are ignored; a file missing a schema column raises ``ExportError``.
    Blank lines and repeated headers, as in concatenated files, are skipped.

    ``reason`` is ``too_few_fields``, ``too_many_fields``, ``bad_value`` for an unparseable number, or null otherwise.
    In ``row``, empty strings, NaN and values that cannot be cast become null.

    Large files are split across tasks even if values contain line breaks (see ``records``). This requires an
    extra pass over the files, unless ``line_breaks=False`` declares that there are no multiline values.
    """
    dfs = []
    for header, paths in _group_files_by_header(spark, path).items():
        column_names = _parse_header(header, sep, schema, paths[0])
        records_df = read_records(spark, paths, sep, line_breaks)
        is_data = (F.trim("record") != "") & (F.col("record") != header)
        dfs.append(
            _parse_and_validate(records_df.where(is_data), column_names, schema, sep)
        )
    if not dfs:
        raise ExportError(f"{path} holds no file with a header")
    return reduce(DataFrame.unionByName, dfs)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    line_breaks: bool | None = None,
) -> DataFrame:
    """Return the typed rows from ``validate_records``. A record with the wrong field count fails the Spark job."""
    error_message = F.format_string(
        "%s in %s, in the record that begins %.80s", "reason", "file", "record"
    )
    field_count_check = F.when(
        F.col("reason").isin(TOO_FEW_FIELDS, TOO_MANY_FIELDS),
        F.raise_error(error_message),
    ).otherwise(True)
    return (
        validate_records(spark, path, schema, sep, line_breaks)
        .where(field_count_check)
        .select("row.*")
    )


def read_stored_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType, base_path: str | None
) -> DataFrame:
    """Read CSV written with ``CSV_WRITE_OPTIONS``, partitioned by ``country`` if ``base_path`` is given."""
    partition_cols = ["country"] if base_path else []
    scan = RecordScan(spark, paths, base_path=base_path, folder_columns=partition_cols)
    if not scan.has_line_breaks:
        reader = spark.read.options(
            **CSV_READ_OPTIONS, **({"basePath": base_path} if base_path else {})
        )
        return reader.csv(list(paths), schema, lineSep="\n")
    data_schema = StructType(
        [field for field in schema if field.name not in partition_cols]
    )
    return (
        scan.records()
        .where("NOT is_first")
        .select(*partition_cols, _parse_fields(data_schema.toNullable().toDDL()))
    )


def normalize_column_name(header: str) -> str:
    """Return the canonical column name for a header such as ``ACCOMMODATION_CODE`` or ``weeks in 2019``."""
    name = re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")
    return HEADER_ALIASES.get(name, name)


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    text_df = spark.read.option("recursiveFileLookup", True).text(path)
    paths = sorted(unquote(uri) for uri in text_df.inputFiles())
    files_by_header = defaultdict(list)
    for file, header in zip(
        paths, map_jobs(spark, HadoopFileSystem(spark).first_line, paths)
    ):
        if header is not None:
            files_by_header[header.removeprefix("\N{BYTE ORDER MARK}")].append(file)
    return files_by_header


def _parse_header(
    header_line: str, sep: str, schema: StructType, file: str
) -> list[str]:
    column_names = [
        normalize_column_name(header)
        for header in next(csv.reader([header_line], delimiter=sep))
    ]
    if missing := [name for name in schema.names if name not in column_names]:
        raise ExportError(f"{file} lacks the columns {', '.join(missing)}")
    if duplicates := [name for name in schema.names if column_names.count(name) > 1]:
        raise ExportError(f"{file} has several columns for {', '.join(duplicates)}")
    return column_names


def _parse_and_validate(
    records_df: DataFrame, column_names: list[str], schema: StructType, sep: str
) -> DataFrame:
    """Parse fields as strings before casting, so Spark marks a record as corrupt only for a wrong field count."""
    string_schema = ", ".join(
        [
            *(f"field_{position} string" for position in range(len(column_names))),
            "corrupt string",
        ]
    )
    parsed_df = records_df.select(
        "file",
        "record",
        _parse_fields(string_schema, sep=sep, columnNameOfCorruptRecord="corrupt"),
    )
    raw_fields = [
        (field, F.col(f"field_{column_names.index(field.name)}")) for field in schema
    ]
    n_fields = F.regexp_count(
        F.concat("record", F.lit(sep)), F.lit(rf"\G{build_field_pattern(sep)}")
    )
    field_count_reason = F.when(
        n_fields > len(column_names), TOO_MANY_FIELDS
    ).otherwise(TOO_FEW_FIELDS)
    reason = F.when(F.col("corrupt").isNotNull(), field_count_reason)
    for field, raw_col in raw_fields:
        if isinstance(field.dataType, NumericType):
            reason = reason.when(
                (raw_col != "") & _cast_numeric(raw_col, field.dataType).isNull(),
                BAD_VALUE,
            )
    row = F.struct(
        *[
            _cast_field(raw_col, field.dataType).alias(field.name)
            for field, raw_col in raw_fields
        ]
    )
    return parsed_df.select("file", "record", reason.alias("reason"), row.alias("row"))


def _parse_fields(schema: str, **options: str) -> Column:
    """Parse ``record`` into columns, using a generator expression so downstream filters don't parse it again."""
    options = {
        name: str(value)
        for name, value in {**CSV_READ_OPTIONS, "header": False, **options}.items()
    }
    return F.inline(F.array(F.from_csv("record", schema, options)))


def _cast_field(raw_col: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return F.when(raw_col != "", raw_col)
    if isinstance(data_type, DoubleType):
        return nan_to_null(raw_col.try_cast(data_type))
    if isinstance(data_type, DateType):
        return parse_iso_date(raw_col)
    return (
        _cast_numeric(raw_col, data_type)
        if isinstance(data_type, NumericType)
        else raw_col.try_cast(data_type)
    )


def _cast_numeric(raw_col: Column, data_type: NumericType) -> Column:
    if isinstance(data_type, IntegralType):
        # DataFrame libraries write integers as "2.0" in columns with nulls. Strip the suffix, because casting
        # through double would lose precision on large IDs.
        raw_col = F.when(
            raw_col.contains("."), F.regexp_replace(raw_col, r"\.0*\z", "")
        ).otherwise(raw_col)
    return raw_col.try_cast(data_type)
