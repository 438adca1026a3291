"""Failure risk: how well it ranks drives, and that nothing later than a day changes the day's risk."""

from __future__ import annotations

import datetime

import pytest

from drivefleet.plans import risk
from tests.conftest import data_folder

JUDGED_UNTIL = datetime.date(2024, 12, 15)


def ranked_right(scores, failures: dict) -> float:
    """Share of pairs of a day before a failure and a day before none in which the first has the higher risk."""
    soon, later = [], []
    for serial, date, value in scores:
        failed = failures.get(serial)
        if date <= JUDGED_UNTIL and (failed is None or date < failed):
            (soon if failed and (failed - date).days <= 14 else later).append(value)
    assert soon and later
    return sum((a > b) + 0.5 * (a == b) for a in soon for b in later) / len(soon) / len(later)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_drives_about_to_fail_rank_first(spark, folder):
    raw = spark.read.parquet(f"{data_folder(folder)}/smart_raw.parquet")
    scores = [tuple(r) for r in risk.predict_drive_failures(raw).collect()]
    days = risk.attribute_days(raw, ["s9_power_on_hours"])
    assert len({s[:2] for s in scores}) == len(scores) == days.where("date > '2024-11-30'").count()
    failures = {r[0]: r[1] for r in days.where("failed").groupBy("serial_number").agg({"date": "min"}).collect()}
    assert all(0 <= value <= 1 for *_, value in scores)
    share = ranked_right(scores, failures)
    assert share >= 0.95, share


def test_later_rows_change_no_risk(spark):
    raw = spark.read.parquet(f"{data_folder('sf0.01')}/smart_raw.parquet")
    whole = {r[:2]: r[2] for r in map(tuple, risk.predict_drive_failures(raw).where("date <= '2024-12-08'").collect())}
    early = {r[:2]: r[2] for r in map(tuple, risk.predict_drive_failures(raw.where("date < '2024-12-09'")).collect())}
    assert whole.keys() == early.keys()
    assert max(abs(whole[k] - early[k]) for k in whole) < 1e-6


def test_without_failures_every_risk_is_zero(spark):
    raw = spark.read.parquet(f"{data_folder('sf0.001')}/smart_raw.parquet")
    assert {r.risk for r in risk.predict_drive_failures(raw).select("risk").distinct().collect()} == {0.0}
    assert risk.predict_drive_failures(raw.limit(0)).count() == 0
