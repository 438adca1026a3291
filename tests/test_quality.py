"""Raw-feed profiles and cleaning against their DuckDB statements."""

from __future__ import annotations

import pytest

from drivefleet.plans import ingest, quality
from tests.conftest import assert_same_rows, data_folder, duck, rows_of

NAMES = [
    "profile_nulls",
    "profile_header_rows",
    "profile_size",
    "profile_low_hours",
    "profile_suspect_serials",
    "invalid_vault_ids",
    "fractional_hours_readings",
    "quality_report",
    "infer_column_types",
    "attribute_null_rates_by_model",
    "temperature_by_vault",
    "last_known_attributes",
    "late_readings_by_file",
    "repeated_readings",
    "attribute_drift_before_failure",
    "attribute_drift_vs_healthy",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, folder, name):
    root = data_folder(folder)
    job = getattr(quality, f"{name}_job")
    sql = getattr(quality, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["ingest_raw_to_clean", "quarantine_invalid_readings", "upsert_drive_days"])
def test_ingest_matches_sql(spark, folder, name):
    root = data_folder(folder)
    job = getattr(ingest, f"{name}_job")
    sql = getattr(ingest, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (quality.approx_drive_count_by_model_job, quality.APPROX_DRIVE_COUNT_BY_MODEL_EXACT_SQL),
        (quality.approx_daily_active_drives_job, quality.APPROX_DAILY_ACTIVE_DRIVES_EXACT_SQL),
    ],
)
def test_estimates_within_bound(spark, folder, job, sql):
    root = data_folder(folder)
    got = {r[0]: (r[1], r[2]) for r in rows_of(job(spark, root).toPandas())}
    want = {r[0]: (r[1], r[2]) for r in rows_of(duck(root).sql(sql).df())}
    assert got.keys() == want.keys()
    for key, (exact, readings) in want.items():
        estimate, got_readings = got[key]
        assert got_readings == readings
        if exact < 20:
            assert estimate == exact
        else:
            assert abs(estimate - exact) <= 0.05 * exact


def test_quarantine_and_clean_partition_the_raw_rows(spark):
    root = data_folder("odd")
    raw = spark.read.parquet(f"{root}/smart_raw.parquet")
    clean = ingest.ingest_raw_to_clean(raw).count()
    rejected = ingest.quarantine_invalid_readings(raw).count()
    assert clean + rejected == raw.count()


def test_cleaning_twice_changes_nothing(spark):
    root = data_folder("odd")
    raw = spark.read.parquet(f"{root}/smart_raw.parquet")
    once = ingest.ingest_raw_to_clean(raw)
    twice = ingest.ingest_raw_to_clean(once)
    assert rows_of(once.toPandas()) == rows_of(twice.toPandas())
