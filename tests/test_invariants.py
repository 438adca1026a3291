"""Answers do not depend on row order or partitioning, and equivalent forms agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from drivefleet.plans import fleet, reliability
from tests.conftest import data_folder, rows_of

QUERIES = [
    reliability.daily_vault_failures,
    reliability.top_failing_models,
    reliability.top_failing_vaults,
    reliability.power_on_hours_summary,
    reliability.hours_quantiles_by_model,
    reliability.vault_failure_ranking,
    fleet.latest_reading_per_drive,
    fleet.hours_counter_regressions,
    fleet.failed_drive_lifetimes,
    fleet.survival_by_model,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_row_order_and_partitioning_do_not_matter(spark, query):
    readings = spark.read.parquet(f"{data_folder('odd')}/smart_daily.parquet")
    reshuffled = readings.orderBy(F.rand(7)).repartition(13)
    single = readings.coalesce(1)
    want = rows_of(query(readings).toPandas())
    assert rows_of(query(reshuffled).toPandas()) == want
    assert rows_of(query(single).toPandas()) == want


def test_vault_ranking_equals_its_join_form(spark):
    readings = spark.read.parquet(f"{data_folder('odd')}/smart_daily.parquet")
    sums = readings.groupBy("vault_id").agg(F.sum("failure").cast("bigint").alias("failures"))
    models = (
        readings.where(F.col("failure") == 1)
        .groupBy("vault_id")
        .agg(F.sort_array(F.collect_set("model")).alias("list_of_models"))
    )
    joined = (
        models.join(sums, "vault_id")
        .orderBy(F.col("failures").desc(), F.col("vault_id"))
        .limit(10)
        .select("vault_id", "list_of_models", "failures")
    )
    assert rows_of(joined.toPandas()) == rows_of(reliability.top_failing_vaults(readings).toPandas())


RAW_QUERIES = [
    "quality_report",
    "late_readings_by_file",
    "repeated_readings",
    "last_known_attributes",
    "attribute_drift_vs_healthy",
]


@pytest.mark.parametrize("name", RAW_QUERIES)
def test_raw_jobs_ignore_row_order_and_partitioning(spark, name):
    from drivefleet.plans import ingest, quality

    raw = spark.read.parquet(f"{data_folder('odd')}/smart_raw.parquet")
    query = getattr(quality, name)
    want = rows_of(query(raw).toPandas())
    assert rows_of(query(raw.orderBy(F.rand(3)).repartition(11)).toPandas()) == want
    upsert = rows_of(ingest.upsert_drive_days(None, ingest.clean_readings(raw, keep=("src_file", "received_at"))).toPandas())
    shuffled = raw.orderBy(F.rand(5)).repartition(7)
    assert rows_of(ingest.upsert_drive_days(None, ingest.clean_readings(shuffled, keep=("src_file", "received_at"))).toPandas()) == upsert
