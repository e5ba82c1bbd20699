"""Tests for splitting multiline CSV files and handling malformed records. All files and their defects are synthetic."""

import csv
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from staycast.sources.delimited import validate_records, read_delimited
from staycast.sources.figures import create_dataframe
from staycast.sources.records import ExportError, RecordScan
from staycast.sources.store import Store
from tests.compare import assert_same_rows, to_sorted_tuples

SCHEMA = StructType().add("id", "integer").add("note", "string").add("more", "string")
HEADER = "line_id,accommodation_code,year,week,availability\n"


def create_session_with_split_size(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


def make_edge_case_rows(n_rows: int) -> list[tuple]:
    rng = random.Random(n_rows)
    tokens = [
        '"',
        '""',
        ",",
        "\t",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "é海",
        '",\n"',
        "x",
    ]
    notes = (
        "".join(rng.choices(tokens, k=rng.randrange(7))) or None
        for _ in range(2 * n_rows)
    )
    return list(zip(range(n_rows), notes, notes))


@pytest.mark.parametrize(
    ("sep", "ending", "quoting"),
    [(",", "\n", csv.QUOTE_MINIMAL), ("\t", "\r\n", csv.QUOTE_ALL)],
)
def test_splitting_file_across_tasks_preserves_rows(
    spark, tmp_path, sep, ending, quoting
):
    rows = make_edge_case_rows(600)
    rows[200:200] = [
        (600, "many lines\n" * 400, "id,note,more\n1,2,3"),
        (601, f"a\n{'one long line ' * 300}\n", None),
    ]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(
            file, delimiter=sep, lineterminator=ending, quoting=quoting
        ).writerows([SCHEMA.names, *rows])
    df = read_delimited(
        create_session_with_split_size(spark, 1500), str(tmp_path), SCHEMA, sep
    )
    actual = to_sorted_tuples(df.withColumn("task", F.spark_partition_id()))
    assert [row[:3] for row in actual] == sorted(rows)
    assert len({row[3] for row in actual}) >= 8
    assert to_sorted_tuples(
        read_delimited(spark, str(tmp_path), SCHEMA, sep)
    ) == sorted(rows), "as a small file, in one task"


def test_unescaped_quotes_do_not_corrupt_other_records_across_splits(spark, tmp_path):
    text = (
        "id,note,more\n"
        + '1,5" nail,x\n2,"a\nb",x\n3,2" by 4","c\n"\n' * 9
        + '4,x,"never closed\n5,x,y'
    )
    (tmp_path / "notes.csv").write_text("\N{BYTE ORDER MARK}" + text)
    expected = sorted(
        (int(row_id), *fields)
        for row_id, *fields in list(csv.reader(io.StringIO(text)))[1:]
    )
    for session in (create_session_with_split_size(spark, 47), spark):
        assert (
            to_sorted_tuples(read_delimited(session, str(tmp_path), SCHEMA)) == expected
        )


def test_scan_raises_on_unterminated_quote_or_changed_splits(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note,more\n1,"open\n' + "2,x,y\n" * 500)
    session = create_session_with_split_size(spark, 1000)
    with pytest.raises(ExportError, match="notes.csv has a quote that is still open"):
        RecordScan(session, [str(tmp_path)], max_record_bytes=1500).records()
    records_df = RecordScan(session, [str(tmp_path)]).records()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    with pytest.raises(PySparkException, match="changed while they were read"):
        records_df.collect()


def test_stored_csv_table_is_splittable(spark, tmp_path):
    session = create_session_with_split_size(spark, 6000)
    df = create_dataframe(
        session, make_edge_case_rows(400) + [(None, None, None)], SCHEMA
    ).coalesce(1)
    typed_columns = {
        "at": F.timestamp_micros("id"),
        "day": F.date_from_unix_date("id"),
        "share": F.col("id") / 7,
    }
    df = df.withColumns(
        {"country": F.when(F.col("id") % 9 > 0, "007"), **typed_columns}
    )
    stored_df = Store(session, str(tmp_path), "csv").write_countries("notes", df)
    assert_same_rows(stored_df, df)
    assert stored_df.rdd.getNumPartitions() > 4


def test_read_validates_field_count_despite_column_pruning(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("id,note,more\n1,a,b\n2,a\n")
    with pytest.raises(
        PySparkException,
        match="too_few_fields in .*notes.csv, in the record that begins 2,a",
    ):
        read_delimited(spark, str(tmp_path), SCHEMA).select("id").collect()
    plan = (
        validate_records(spark, str(tmp_path), SCHEMA)
        .where("reason IS NULL")
        ._jdf.queryExecution()
        .sparkPlan()
    )
    assert plan.toString().count("from_csv(") == 1 and "Arrow" not in plan.toString()
