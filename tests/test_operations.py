"""The scheduled runs: what they store, and that a second run changes nothing but the run log."""

from __future__ import annotations

import pytest

from drivefleet.plans import operations
from drivefleet.plans.runner import read_run_log
from drivefleet.session import fresh_path
from drivefleet.sources.files import read_clean_csv
from tests.conftest import assert_same_rows, data_folder, rows_of


@pytest.mark.parametrize("name", ["reliability_batch_run", "dashboard_refresh"])
def test_matches_sql(spark, name):
    root = data_folder("odd")
    assert_same_rows(getattr(operations, f"{name}_job")(spark, root), getattr(operations, f"{name.upper()}_SQL"), root)


def test_second_batch_run_only_adds_to_the_log(spark):
    raw, store = spark.read.parquet(f"{data_folder('sf0.001')}/smart_raw.parquet"), fresh_path(spark, "batch")
    seen = []
    for run in (1, 2):
        answers = rows_of(operations.reliability_batch_run(spark, raw, store).toPandas())
        clean = rows_of(spark.read.parquet(f"{store}/clean/disk_data_filtered.parquet").toPandas())
        assert clean == rows_of(read_clean_csv(spark, f"{store}/clean/disk_data_filtered.csv").toPandas())
        for name in operations.COLLECTION_ITEMS:
            stored = [sorted(r.value for r in spark.read.text(f"{store}/results/{part}{name}").collect()) for part in ("", "csv/")]
            assert stored[0] == stored[1]
        seen.append((answers, clean))
        assert read_run_log(spark, f"{store}/results/performance").count() == 6 * run
    assert seen[0] == seen[1] and seen[0][0]


def test_panels_are_stored_and_stay_the_same(spark):
    readings, log = (spark.read.parquet(f"{data_folder('sf0.01')}/{name}.parquet") for name in ("smart_daily", "run_log"))
    store = fresh_path(spark, "dashboard")
    first = rows_of(operations.dashboard_refresh(spark, readings, log, store).toPandas())
    assert rows_of(operations.dashboard_refresh(spark, readings, log, store).toPandas()) == first
    levels = spark.read.parquet(f"{store}/panels/number_of_vault_id_for_failure")
    assert levels.columns == ["item", "2 Failure", "3 Failure", "4 Failure"] and levels.count() == 1
    assert {row[0] for row in first} == set(operations.PANEL_FIELDS)
    none = operations.dashboard_refresh(spark, readings.where("failure = 0"), log.limit(0), fresh_path(spark, "dashboard"))
    assert {r.panel for r in none.collect()} == {"Ranking Model Failure", "Quantiles", "Count"}
