"""Plan checks: pruned reads, pushed filters, partition pruning and shuffle counts."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from drivefleet.plans import ingest, reliability
from drivefleet.session import fresh_path
from tests.conftest import data_folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def clean_table(spark):
    return spark.read.parquet(f"{data_folder('sf0.001')}/smart_daily.parquet")


def test_vault_day_query_reads_three_columns_and_pushes_the_failure_filter(spark):
    plan = plan_text(reliability.daily_vault_failures(clean_table(spark)))
    assert "ReadSchema: struct<date:date,failure:int,vault_id:int>" in plan
    assert "Not(EqualTo(failure,0))" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_vault_ranking_reads_failure_rows_only(spark):
    plan = plan_text(reliability.top_failing_vaults(clean_table(spark)))
    assert "Not(EqualTo(failure,0))" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_model_ranking_is_one_shuffle_and_a_top_k(spark):
    plan = plan_text(reliability.top_failing_models(clean_table(spark)))
    assert "ReadSchema: struct<model:string,failure:int>" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_date_partitioned_store_prunes_days(spark):
    raw = spark.read.parquet(f"{data_folder('sf0.001')}/smart_raw.parquet")
    parquet_path, _ = ingest.store_clean(
        ingest.ingest_raw_to_clean(raw), fresh_path(spark, "partitioned"), partition_by=["date"]
    )
    day = datetime.date(2024, 10, 5)
    one_day = spark.read.parquet(parquet_path).where(F.col("date") == F.lit(day))
    plan = plan_text(one_day)
    assert "PartitionFilters: [isnotnull(date" in plan and "(date#" in plan
    assert one_day.count() == ingest.ingest_raw_to_clean(raw).where(F.col("date") == F.lit(day)).count()


def test_cleaning_is_one_stage_next_to_the_scan(spark):
    raw = spark.read.parquet(f"{data_folder('sf0.001')}/smart_raw.parquet")
    plan = plan_text(ingest.ingest_raw_to_clean(raw))
    assert "Exchange" not in plan
    assert "Not(EqualNullSafe(vault_id,vault_id))" in plan
    assert "IsNotNull(serial_number)" in plan
