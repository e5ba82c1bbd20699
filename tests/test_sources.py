"""Tests for reading delimited exports and for table storage guarantees. File contents are synthetic."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.plans import runs, runs_sql
from staycast.session import STATE_STORE_CONF, TUNING_CONF
from staycast.sources import scratch
from staycast.sources.delimited import CSV_WRITE_OPTIONS, read_delimited
from staycast.sources.figures import create_dataframe
from staycast.sources.inputs import Inputs, init_job
from staycast.sources.merged import MergedTable
from staycast.sources.records import ExportError, RecordScan
from staycast.sources.schemas import SCHEMAS
from staycast.sources.store import Store
from tests.compare import assert_same_rows, get_file_mtimes, run_sql, to_sorted_tuples


@pytest.mark.parametrize("table", SCHEMAS)
def test_table_round_trips_through_csv(spark, odd_inputs, tmp_path, table):
    df = odd_inputs[table]
    df.select(*reversed(df.columns)).write.options(**CSV_WRITE_OPTIONS).csv(
        f"{tmp_path}/{table}.csv"
    )
    assert_same_rows(Inputs(spark, str(tmp_path))[table], df.replace("", None))


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        ("year,week", "lacks the columns week_start"),
        ("year,week,WK_START,week_start", "several columns for week_start"),
    ],
)
def test_invalid_header_is_rejected(spark, tmp_path, header, complaint):
    (tmp_path / "good.csv").write_text("year,week,WK_START\n2019,1,2019-01-01\n")
    (tmp_path / "bad.csv").write_text(f"{header}\n")
    with pytest.raises(ExportError, match=complaint):
        read_delimited(spark, str(tmp_path), SCHEMAS["week_calendar"])


def test_single_line_and_multiline_csv_split_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    schema = StructType.fromDDL("id int, note string")
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    csv_text = "id,note\n" + "".join(f'{row_id},"a, b"\n' for row_id in range(5000))
    (tmp_path / "plain.csv").write_text(csv_text)
    (tmp_path / "with break%.csv").write_text(csv_text + '-1,"a\nb"\n')

    df = read_delimited(session, str(tmp_path), schema)
    assert to_sorted_tuples(df.groupBy("note").count()) == [
        ("a\nb", 1),
        ("a, b", 10_000),
    ]
    for name in ("plain.csv", "with break%.csv", ""):
        scan_df = read_delimited(session, str(tmp_path / name), schema)
        assert "Exchange" not in scan_df._jdf.queryExecution().sparkPlan().toString()
        assert (
            max(
                count
                for _, count in scan_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 1200
        )


def test_disabling_line_breaks_skips_multiline_detection(spark, tmp_path, monkeypatch):
    (tmp_path / "weeks.csv.gz").write_bytes(
        gzip.compress(b"year,week,week_start\n2019,1,2019-01-01\n")
    )
    monkeypatch.delattr(RecordScan, "_splits")
    assert (
        read_delimited(
            spark, str(tmp_path), SCHEMAS["week_calendar"], line_breaks=False
        ).count()
        == 1
    )


def test_only_init_job_changes_session_conf(spark, tmp_path):
    session = spark.newSession()

    def get_configured_keys() -> set[str]:
        return {
            key
            for key in TUNING_CONF | STATE_STORE_CONF
            if session.conf.get(key, None) is not None
        }

    Inputs(session, str(tmp_path)).ingested_into(Store(session, str(tmp_path)))
    assert get_configured_keys() == set()
    init_job(session, str(tmp_path))
    assert get_configured_keys() == set(TUNING_CONF)


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bookings.parquet"):
        Inputs(spark, str(tmp_path))["bookings"]


def test_learning_curves_from_two_tab_separated_logs(
    spark, odd_dir, odd_inputs, tmp_path
):
    for name in ("learn", "test"):
        log_pdf = (
            odd_inputs["training_logs"]
            .where(F.col("log_name") == name)
            .drop("log_name")
            .toPandas()
        )
        log_pdf.rename(columns={"rmse": "RMSE"}).to_csv(
            tmp_path / f"{name}.tsv", sep="\t", index=False
        )
    curves_df = runs.learning_curves(
        spark, odd_dir, (f"{tmp_path}/learn.tsv", f"{tmp_path}/test.tsv")
    )
    assert_same_rows(curves_df, run_sql(odd_dir, runs_sql.LEARNING_CURVES))


def create_country_versions_df(spark, version: int, *countries: str | None):
    return create_dataframe(
        spark,
        [(country, version) for country in countries],
        "country string, version int",
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_edge_case_country_names_round_trip_as_partition_values(
    spark, tmp_path, file_format
):
    df = create_country_versions_df(
        spark,
        1,
        "DE",
        "de",
        " DE",
        "",
        None,
        "007",
        "a/b=c%20",
        "x*[?]{}",
        "..",
        "ÖS",
        "海",
        "__EMPTY__",
    )
    assert_same_rows(
        Store(spark, str(tmp_path), file_format).write_countries("table", df), df
    )


def test_partial_overwrite_leaves_other_partitions_untouched(spark, store):
    store.write_countries(
        "table", create_country_versions_df(spark, 1, "DE", "FR", "fr", "IT")
    )
    original_mtimes = get_file_mtimes(store.path("table/country=fr"))
    for _ in range(2):
        store.write_countries(
            "table", create_country_versions_df(spark, 2, "FR", "fr"), ["FR", "DE"]
        )
        assert to_sorted_tuples(store.read_countries("table")) == [
            ("FR", 2),
            ("IT", 1),
            ("fr", 1),
        ]
    assert get_file_mtimes(store.path("table/country=fr")) == original_mtimes
    store.write_countries("table", create_country_versions_df(spark, 3, "DE"))
    assert to_sorted_tuples(store.read_countries("table")) == [("DE", 3)]


def test_unmanaged_directory_is_never_overwritten(spark, store):
    notes_path = Path(store.path("table/notes.txt"))
    notes_path.parent.mkdir(parents=True)
    notes_path.touch()
    for write in (store.write, store.write_countries):
        with pytest.raises(FileExistsError):
            write("table", create_country_versions_df(spark, 1, "DE"))
    assert list(notes_path.parent.iterdir()) == [notes_path]


def test_partial_overwrite_rejects_schema_change(spark, store):
    store.write_countries("table", create_country_versions_df(spark, 1, "DE", "FR"))
    wider_df = create_country_versions_df(spark, 2, "DE", "FR").withColumn(
        "extra", F.lit(1)
    )
    with pytest.raises(ValueError, match="other columns"):
        store.write_countries("table", wider_df, ["DE"])
    assert_same_rows(store.write_countries("table", wider_df, ["DE", "FR"]), wider_df)


def test_failed_write_preserves_existing_partitions(spark, store):
    store.write_countries("table", create_country_versions_df(spark, 1, "DE"))
    failing_df = spark.range(1).select(
        F.lit("DE").alias("country"), F.raise_error("stop").cast("int").alias("version")
    )
    with pytest.raises(PySparkException):
        store.write_countries("table", failing_df)
    assert to_sorted_tuples(store.read_countries("table")) == [("DE", 1)]


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_key(df):
        checked_sum = F.when(F.sum("amount") < 0, F.raise_error("stop")).otherwise(
            F.sum("amount")
        )
        return df.groupBy("key").agg(checked_sum.alias("amount"))

    return MergedTable(spark, str(tmp_path / "totals"), sum_by_key, fan_in=4)


def create_amounts_df(spark, *rows):
    return create_dataframe(spark, rows, "key int, amount long")


def test_merge_is_idempotent_per_delivery(spark, totals):
    assert totals.merge(
        "first", create_amounts_df(spark, (1, 5), (1, 1), (2, 5), (15, 5), (-4, 5))
    )
    assert totals.merge("2020/01 late", create_amounts_df(spark, (1, 10), (3, 10)))
    assert not totals.merge("first", create_amounts_df(spark, (1, 99)))
    assert totals.merge("nothing", create_amounts_df(spark))
    assert to_sorted_tuples(totals.read()) == [
        (-4, 5),
        (1, 16),
        (2, 5),
        (3, 10),
        (15, 5),
    ]
    assert totals.deliveries() == ["first", "2020/01 late", "nothing"]
    assert totals.superseded_folders() == []

    pre_compaction_df = totals.read()
    totals.compact()
    assert_same_rows(totals.read(), pre_compaction_df)
    assert totals.deliveries() == ["first", "2020/01 late", "nothing"]
    superseded = totals.superseded_folders()
    assert len(superseded) == 3
    assert not any(
        folder in file for folder in superseded for file in totals.read().inputFiles()
    )


@pytest.mark.parametrize("keys", [5_000, 50_000])
def test_merge_write_volume_is_independent_of_table_size(spark, totals, keys):
    def count_incremental_rows() -> int:
        return (
            sum(
                pq.read_metadata(file).num_rows for file in get_file_mtimes(totals.path)
            )
            - keys
        )

    totals.merge(
        "start",
        spark.range(keys).select(
            F.col("id").cast("int").alias("key"), F.col("id").alias("amount")
        ),
    )
    totals.merge("late 0", create_amounts_df(spark, (7, 1)))
    assert count_incremental_rows() == 1

    for index in range(1, 10):
        totals.merge(f"late {index}", create_amounts_df(spark, (7, 1)))
    assert count_incremental_rows() <= 13
    assert len({Path(file).parent for file in totals.read().inputFiles()}) <= 5
    assert (
        totals.read().count(),
        to_sorted_tuples(totals.read().where("key = 7")),
    ) == (keys, [(7, 17)])


def test_failed_merge_leaves_table_unchanged(spark, totals):
    totals.merge("first", create_amounts_df(spark, (1, 5), (15, 5)))
    with pytest.raises(PySparkException):
        totals.merge("second", create_amounts_df(spark, (1, 1), (15, -9)))
    assert to_sorted_tuples(totals.read()) == [(1, 5), (15, 5)]
    assert totals.merge("second", create_amounts_df(spark, (1, 1)))
    assert to_sorted_tuples(totals.read()) == [(1, 6), (15, 5)]


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        scratch.get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
