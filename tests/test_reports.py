"""Panel tables, the run log, format parity and result export."""

from __future__ import annotations

import datetime

import pytest

from drivefleet.plans import reports, runner
from drivefleet.plans.reliability import TOP_FAILING_VAULTS_SQL, daily_vault_failures
from drivefleet.session import fresh_path
from drivefleet.sources.files import read_clean_csv, write_csv
from tests.conftest import assert_same_rows, data_folder, rows_of

NAMES = [
    "report_vault_failures",
    "report_model_ranking",
    "report_failure_levels",
    "report_failure_days_by_date",
    "report_quantiles",
    "report_cohort_counts",
    "report_runtime_matrix",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, folder, name):
    root = data_folder(folder)
    job = getattr(reports, f"{name}_job")
    sql = getattr(reports, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, root), sql, root)


def test_format_parity_agrees(spark):
    out = runner.format_parity_job(spark, data_folder("odd")).toPandas()
    assert sorted(out["query"]) == sorted(q[0] for q in runner.PARITY_QUERIES)
    assert out["same"].all()
    assert (out["parquet_rows"] == out["csv_rows"]).all()


def test_format_parity_detects_a_difference(spark):
    # The second side is altered on purpose so the answers differ.
    clean = spark.read.parquet(f"{data_folder('odd')}/smart_daily.parquet")
    altered = clean.where("failure = 0")
    out = runner.format_parity(spark, clean, altered).toPandas()
    assert not out["same"].all()


def test_result_csv_roundtrip_keeps_rows(spark):
    root = data_folder("odd")
    assert_same_rows(runner.result_csv_roundtrip_job(spark, root), TOP_FAILING_VAULTS_SQL, root)


def test_reliability_queries_store_and_log(spark):
    root = data_folder("sf0.001")
    base = fresh_path(spark, "suite")
    clean = spark.read.parquet(f"{root}/smart_daily.parquet")
    clean.write.parquet(f"{base}/disk_data_filtered.parquet")
    write_csv(clean, f"{base}/disk_data_filtered.csv")
    log = runner.run_reliability_queries(
        spark, f"{base}/disk_data_filtered.parquet", f"{base}/disk_data_filtered.csv", f"{base}/results"
    )
    pairs = sorted((r.query_name, r.file_format) for r in log.collect())
    assert pairs == sorted((q, f) for q in ("Query1", "Query2", "Query3") for f in ("Parquet", "CSV"))
    again = runner.run_reliability_queries(
        spark, f"{base}/disk_data_filtered.parquet", f"{base}/disk_data_filtered.csv", f"{base}/results"
    )
    assert again.count() == 12
    assert runner.read_run_log(spark, f"{base}/results/performance").count() == 12
    for name in ("query1", "query2.1", "query2.2", "query3"):
        assert spark.read.json(f"{base}/results/{name}").count() > 0
    q1 = spark.read.json(f"{base}/results/query1")
    assert q1.count() == daily_vault_failures(read_clean_csv(spark, f"{base}/disk_data_filtered.csv")).count()


def test_run_log_rows_format(spark):
    # A made-up run timing.
    rows = runner.run_log_rows(spark, [(datetime.datetime(2024, 6, 13, 10, 5, 7), "Query1", "Parquet", 12.5)])
    (r,) = rows.collect()
    assert r.run_ts == "2024-06-13T10:05:07" and len(r._id) == 24 and r.elapsed_s == 12.5
    assert rows_of(rows.select("query_name").toPandas()) == [("Query1",)]
