"""Fleet and drift results worked out by hand on a few made-up readings."""

from __future__ import annotations

from drivefleet.plans import fleet, quality
from drivefleet.schemas import RAW_FIELDS


def clean(spark, rows):
    df = spark.createDataFrame(rows, "day string, serial_number string, model string, failure int, vault_id int, s9_power_on_hours double")
    return df.selectExpr("date(day) AS date", "serial_number", "model", "failure", "vault_id", "s9_power_on_hours")


def test_survival_counts_drives_from_their_first_reading(spark):
    rows = [
        ("2024-10-01", "young", "M", 0, 1, 100.0), ("2024-10-05", "young", "M", 1, 1, 900.0),
        ("2024-10-01", "short", "M", 0, 1, 500.0),
        ("2024-10-01", "old", "M", 0, 1, 30_000.0), ("2024-10-05", "old", "M", 1, 1, 30_096.0),
        ("2024-10-01", "aged", "M", 0, 1, 29_900.0), ("2024-10-05", "aged", "M", 0, 1, 30_500.0),
    ]
    got = sorted((r.hours_band, r.at_risk, r.failures, r.censored, round(r.survival, 6)) for r in fleet.survival_by_model(clean(spark, rows)).collect())
    assert got == [(0, 2, 1, 1, 0.5), (30_000, 2, 1, 1, 0.25)]


def test_burst_is_judged_by_the_other_days(spark):
    rows = [(f"2024-10-0{day}", f"s{day}{k}", "M", 1, 1, 1.0) for day, n in ((1, 1), (2, 0), (3, 1), (4, 6)) for k in range(n)]
    rows.append(("2024-10-02", "s", "M", 0, 1, 1.0))
    (got,) = fleet.vault_failure_bursts(clean(spark, rows)).collect()
    assert (str(got.date), got.failures, round(got.mean_failures, 6), round(got.std_failures, 6)) == ("2024-10-04", 6, 0.666667, 0.57735)


def test_change_needs_two_days(spark):
    def row(day, serial, failure, value):
        known = {"date": day, "serial_number": serial, "model": "M", "failure": failure, "vault_id": "1", "s9_power_on_hours": "1.0"}
        return tuple({**known, quality.KEY_ATTRIBUTES[0]: value}.get(name) for name in RAW_FIELDS)

    rows = [row("2024-10-05", "one", "1", "7.0"), row("2024-10-03", "two", "0", "2.0"), row("2024-10-05", "two", "1", "7.0")]
    raw = spark.createDataFrame(rows, ", ".join(f"`{name}` string" for name in RAW_FIELDS))
    got = {r.serial_number: r[f"{quality.KEY_ATTRIBUTES[0]}_change"] for r in quality.attribute_drift_before_failure(raw).collect()}
    assert got == {"one": None, "two": 5.0}


def test_header_rows_are_never_late(spark):
    rows = [("2024-10-01", "vault_id", "a/smart_20241003.csv"), ("2024-10-01", "7", "a/smart_20241003.csv")]
    (got,) = quality.late_readings_by_file(spark.createDataFrame(rows, "date string, vault_id string, src_file string")).collect()
    assert (got.rows, got.late_rows, got.max_lag_days) == (2, 1, 2)
