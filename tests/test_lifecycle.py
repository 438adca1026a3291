"""Firmware, capacity and silence of drives: against DuckDB statements, and on a few made-up rows worked out by hand."""

from __future__ import annotations

import pytest

from drivefleet.plans import lifecycle
from tests.conftest import assert_same_rows, data_folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["firmware_failure_rate", "capacity_weighted_failure_rate", "drive_reporting_gaps"])
def test_matches_sql(spark, folder, name):
    root = data_folder(folder)
    assert_same_rows(getattr(lifecycle, f"{name}_job")(spark, root), getattr(lifecycle, f"{name.upper()}_SQL"), root)


def test_hand_worked_drive(spark):
    readings = spark.sql(
        """SELECT date(day) AS date, 'a' AS serial_number, 'M' AS model, failure, 7 AS vault_id FROM VALUES
        ('2024-10-01', 0), ('2024-10-02', 0), ('2024-10-02', 0), ('2024-10-03', 1) AS t(day, failure)"""
    )
    inventory = spark.sql(
        """SELECT 'a' AS serial_number, date(day) AS valid_from, firmware, capacity AS capacity_bytes FROM VALUES
        ('2024-10-02', 'F1', 2000000000000), ('2024-10-03', 'F2', null), ('2024-10-03', 'F3', null) AS t(day, firmware, capacity)"""
    )
    rates = lifecycle.firmware_failure_rate(readings, inventory).collect()
    assert {r.firmware: (r.drives, r.drive_days, r.failures) for r in rates} == {None: (1, 1, 0), "F1": (1, 1, 0), "F3": (1, 1, 1)}
    (vault,) = lifecycle.capacity_weighted_failure_rate(readings, inventory).collect()
    assert (vault.tb_days, vault.failed_tb, vault.unknown_days) == (6.0, 2.0, 0)
    assert vault.afr_pct == pytest.approx(100 * 2 / (6 / 365))
