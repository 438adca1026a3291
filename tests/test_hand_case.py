"""A hand-computed case: twelve raw lines (one a repeated header, one with a bad vault id,
one with no hours) whose expected answers are worked out by hand."""

from __future__ import annotations

import pytest

from drivefleet.operators.cleaning import clean_readings, quarantined_readings
from drivefleet.plans import reliability as rel
from drivefleet.schemas import KEPT_FIELDS

# Made-up drive readings for this test.
LINES = [
    ("2023-03-31", "A", "M1", "0", "1", "100"),
    ("2023-04-01", "A", "M1", "1", "1", "124"),
    ("2023-03-31", "B", "M2", "0", "1", "200"),
    ("2023-04-01", "B", "M2", "1", "1", "224"),
    ("2023-04-01", "C", "M1", "1", "1", "300"),
    ("2023-04-01", "D", "M2", "1", "2", "400"),
    ("2023-03-31", "E", "M3", "0", "3", "0"),
    ("2023-04-01T00:00:00.000000", "E", "M3", "0", "3", "24"),
    ("2023-04-01", "F-1", "M3", "0", "3", "0.5"),
    ("2023-04-01", "G", "M1", "1", "2", None),
    ("date", "serial_number", "model", "failure", "vault_id", "s9_power_on_hours"),
    ("2023-04-01", "H", "M1", "1", "x2", "50"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(
        [(*line, "f.csv") for line in LINES], ", ".join(f"{c} string" for c in [*KEPT_FIELDS, "src_file"])
    ).repartition(3)


@pytest.fixture(scope="module")
def clean(raw):
    return clean_readings(raw).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cleaning_keeps_nine(clean, raw):
    assert clean.count() == 9
    assert sorted(r.serial_number for r in clean.collect()) == ["A", "A", "B", "B", "C", "D", "E", "E", "F-1"]
    reasons = {r.serial_number: r.reason for r in quarantined_readings(raw).collect()}
    assert reasons == {"G": "bad_hours", "serial_number": "header", "H": "bad_vault_id"}


def test_daily_vault_failures(clean):
    assert rows(rel.daily_vault_failures(clean)) == [("01-04-2023", 1, 3)]


def test_top_failing_models_keeps_zero_failure_models(clean):
    assert rows(rel.top_failing_models(clean)) == [("M1", 2), ("M2", 2), ("M3", 0)]
    assert [r.model for r in rel.top_failing_models(clean).collect()] == ["M1", "M2", "M3"]


def test_top_failing_vaults(clean):
    got = [(r.vault_id, list(r.list_of_models), r.failures) for r in rel.top_failing_vaults(clean).collect()]
    assert got == [(1, ["M1", "M2"], 3), (2, ["M2"], 1)]


@pytest.mark.parametrize(
    "pick,cohort,healthy",
    [
        ("latest", "row", (0, 0.5, 0.5, 24.0, 100.0, 200.0, 4)),
        ("earliest", "row", (0, 0.0, 0.0, 0.5, 100.0, 200.0, 4)),
        ("latest", "drive", (0, 0.5, 0.5, 0.5, 24.0, 24.0, 2)),
    ],
)
def test_power_on_hours_summary_variants(clean, pick, cohort, healthy):
    got = rows(rel.power_on_hours_summary(clean, pick=pick, cohort=cohort))
    assert got == [healthy, (1, 124.0, 124.0, 224.0, 300.0, 400.0, 4)]


def test_empty_cohort_gives_no_row(clean):
    only_failures = clean.where("failure = 1")
    assert [r.failure for r in rel.power_on_hours_summary(only_failures).collect()] == [1]
    assert rel.power_on_hours_summary(clean.limit(0)).count() == 0


def test_top_k_tie_at_the_boundary_breaks_by_model(spark):
    # Made-up readings: twelve models, five of them tied at the tenth place.
    rows = [("2024-10-01", f"S{m}{i}", f"M{m:02d}", "1", "1", "10.0") for m in range(12) for i in range(1 if m >= 7 else 3)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in KEPT_FIELDS))
    ranked = rel.top_failing_models(clean_readings(raw)).collect()
    assert [r.model for r in ranked] == [f"M{m:02d}" for m in range(7)] + ["M07", "M08", "M09"]
    assert [r.failures for r in ranked] == [3] * 7 + [1] * 3


def test_two_readings_of_one_drive_day_take_the_larger_hours(spark):
    # Made-up readings: one drive reported twice on its last day with different hours.
    rows = [
        ("2024-10-01", "A", "M1", "0", "1", "100.0"),
        ("2024-10-02", "A", "M1", "0", "1", "124.0"),
        ("2024-10-02", "A", "M1", "0", "1", "125.0"),
        ("2024-10-02", "B", "M1", "0", "1", "7.0"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in KEPT_FIELDS))
    clean = clean_readings(raw)
    assert rows_of_summary(rel.power_on_hours_summary(clean)) == [(0, 7.0, 7.0, 7.0, 125.0, 125.0, 2)]
    assert rows_of_summary(rel.power_on_hours_summary(clean, pick="earliest")) == [(0, 7.0, 7.0, 7.0, 100.0, 100.0, 2)]


def rows_of_summary(df):
    return sorted(tuple(r) for r in df.collect())
