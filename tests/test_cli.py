from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staycast import cli
from staycast.models.boosting import score
from staycast.plans import geography
from tests.compare import get_file_mtimes
from tests.odd_tables import make_edge_case_tables, write_table

TINY_MODEL_ARGS = ["--rate", "0.1", "--trees", "1", "--depth", "2"]


@pytest.fixture
def run(spark, store, odd_dir, capsys):
    def run_command(*args: str, data: bool = True) -> str:
        cli.main(
            [*args, "--store", store.root, *(["--data", odd_dir] if data else [])],
            spark,
        )
        return capsys.readouterr().out

    return run_command


def test_parse_countries_ignores_spaces_and_preserves_case():
    assert cli.parse_countries(" FR, D E,fr,,FR") == ["FR", "DE", "fr"]


def test_reports_lists_every_report_with_description(capsys):
    cli.main(["reports"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_reports())
    assert all(line.endswith(".") for line in lines)


def test_report_writes_csv(run, store):
    assert "total_gbv" in run("report", "house_totals", "--format", "csv")
    assert (
        next(Path(store.path("house_totals")).glob("*.csv"))
        .read_text()
        .startswith('"agency_house_id"')
    )


def test_enrich_resumes_from_persisted_stages(run, store):
    run("enrich")
    stage_paths = [
        store.path(table)
        for table in (geography.COAST_POINTS, geography.PROPERTIES_WITH_ELEVATION)
    ]
    mtimes_before = [get_file_mtimes(path) for path in stage_paths]
    assert "distance_from_coast" in run("enrich", "--resume")
    assert [get_file_mtimes(path) for path in stage_paths] == mtimes_before


def test_deliver_is_idempotent_per_delivery_name(run):
    assert [run("deliver", "march") for _ in range(2)] == [
        "merged\n",
        "merged before\n",
    ]
    run("deliver", "april")
    assert len(run("compact", "current_weeks", data=False).split()) == 2


def test_stream_stops_after_processing_available_data(run, store, tmp_path):
    (tmp_path / "feed").mkdir()
    write_table(
        tmp_path / "feed" / "first.parquet",
        "bookings",
        make_edge_case_tables()["bookings"],
    )
    run("stream", "weeks", str(tmp_path / "feed"))
    assert get_file_mtimes(store.path("weekly_performance"))


def test_tune_booked_weeks_cross_validates_each_iteration(run, store):
    run("tune", "booked-weeks", "--country", "DE", "--trees", "2", "--depth", "1")
    curves = store.read("tuning/booked-weeks/DE")
    assert (curves.count(), curves.where("is_best").count()) == (4, 2)


def test_study_requires_country(run):
    with pytest.raises(SystemExit, match="needs --country"):
        run("study", "open-weeks")
