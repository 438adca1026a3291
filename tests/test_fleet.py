"""Fleet views against their DuckDB statements on the shared tables."""

from __future__ import annotations

import pytest

from drivefleet.plans import fleet
from tests.conftest import assert_same_rows, data_folder

NAMES = [
    "latest_reading_per_drive",
    "first_reading_per_drive",
    "duplicate_drive_days",
    "drives_reporting_after_failure",
    "hours_counter_regressions",
    "multi_failure_vault_days",
    "failed_drive_lifetimes",
    "model_annualized_failure_rate",
    "vault_model_failures",
    "daily_fleet_failures",
    "fleet_size_by_vault",
    "monthly_failures_by_model",
    "preview_clean_readings",
    "failure_rate_by_hours_band",
    "vault_failure_bursts",
    "survival_by_model",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, folder, name):
    root = data_folder(folder)
    job = getattr(fleet, f"{name}_job")
    sql = getattr(fleet, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, root), sql, root)
