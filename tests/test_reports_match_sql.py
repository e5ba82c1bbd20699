"""Every report expressible in SQL matches its reference query on typical, edge-case and empty tables."""

import pytest

from staycast import cli
from staycast.plans import (
    annual_sql,
    baseline_sql,
    blockings_sql,
    bookings_sql,
    forecasts_sql,
    geography_sql,
    market_sql,
    panel_sql,
    properties_sql,
    runs_sql,
)
from tests.compare import assert_same_rows, run_sql

_SQL_MODULES = (
    annual_sql,
    baseline_sql,
    blockings_sql,
    bookings_sql,
    forecasts_sql,
    geography_sql,
    market_sql,
    panel_sql,
    properties_sql,
    runs_sql,
)

SQL_BY_REPORT = {
    name: getattr(module, name.upper())
    for name in cli.discover_reports()
    for module in _SQL_MODULES
    if hasattr(module, name.upper())
}
SQL_BY_REPORT["weekly_panel_build"] = SQL_BY_REPORT["bucketed_weekly_panel"] = (
    panel_sql.WEEKLY_PANEL
)
SQL_BY_REPORT["tiled_elevation_lookup"] = geography_sql.GRID_ELEVATION_LOOKUP


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_BY_REPORT)
def test_report_matches_reference_sql(request, report_rows, name, tables):
    assert_same_rows(
        report_rows, run_sql(request.getfixturevalue(tables), SQL_BY_REPORT[name])
    )
    assert report_rows.num_rows > 0 or tables == "empty_dir"
