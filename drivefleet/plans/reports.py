"""Panel tables of the results dashboard, reshaped from the reliability results and the run log.

All inputs here are already aggregated (a few rows per query), so these are
cheap projections; shares use a scalar-subquery total rather than a global
window, and the runtime matrix is one conditional aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.functions.dates import parse_day_first
from drivefleet.functions.labels import failure_label
from drivefleet.operators.shaping import latest_pivot, percent_share, rows_to_columns
from drivefleet.plans.reliability import (
    DAILY_VAULT_FAILURES_SQL,
    POWER_ON_HOURS_SUMMARY_SQL,
    TOP_FAILING_MODELS_SQL,
    TOP_FAILING_VAULTS_SQL,
    daily_vault_failures,
    power_on_hours_summary,
    top_failing_models,
    top_failing_vaults,
)
from drivefleet.schemas import SUMMARY_COLUMNS
from drivefleet.sources.tables import CLEAN_TABLE, RUN_LOG_TABLE, read_table

FILE_FORMATS = ("Parquet", "CSV")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CLEAN_TABLE)


def report_vault_failures(ranked_vaults: DataFrame) -> DataFrame:
    """Vault ranking panel: vault id as decimal text, failures as a number."""
    return ranked_vaults.select(F.col("vault_id").cast("string").alias("vault_id"), "failures")


def report_vault_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """``report_vault_failures`` over the clean table of the data folder ``root``."""
    return report_vault_failures(top_failing_vaults(_clean(spark, root)))


REPORT_VAULT_FAILURES_SQL = f"SELECT CAST(vault_id AS VARCHAR) AS vault_id, failures FROM ({TOP_FAILING_VAULTS_SQL}) t"


def report_model_ranking(ranked_models: DataFrame) -> DataFrame:
    """Model ranking panel: model unchanged, failures as a number."""
    return ranked_models.select("model", F.col("failures").cast("bigint").alias("failures"))


def report_model_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """``report_model_ranking`` over the clean table of the data folder ``root``."""
    return report_model_ranking(top_failing_models(_clean(spark, root)))


REPORT_MODEL_RANKING_SQL = f"SELECT model, failures FROM ({TOP_FAILING_MODELS_SQL}) t"


def report_failure_levels(vault_days: DataFrame) -> DataFrame:
    """Count and percentage of listed vault-days per failure level, with a '<n> Failure' label."""
    levels = vault_days.groupBy(F.col("failures").cast("bigint").alias("level")).agg(
        F.count(F.lit(1)).alias("vault_days")
    )
    shared = percent_share(levels, "vault_days", "percent")
    return shared.select("level", failure_label("level").alias("label"), "vault_days", "percent")


def report_failure_levels_job(spark: SparkSession, root: str) -> DataFrame:
    """``report_failure_levels`` over the clean table of the data folder ``root``."""
    return report_failure_levels(daily_vault_failures(_clean(spark, root)))


REPORT_FAILURE_LEVELS_SQL = f"""
WITH q AS ({DAILY_VAULT_FAILURES_SQL})
SELECT failures AS level, CAST(failures AS VARCHAR) || ' Failure' AS label, CAST(count(*) AS BIGINT) AS vault_days,
       100.0 * count(*) / (SELECT count(*) FROM q) AS percent
FROM q GROUP BY failures
"""


def report_failure_levels_wide(levels: DataFrame) -> DataFrame:
    """The failure-level counts as one row with a column per label ('2 Failure', ...)."""
    return rows_to_columns(levels, "label", "vault_days", [f"{n} Failure" for n in (2, 3, 4)])


def report_failure_days_by_date(vault_days: DataFrame) -> DataFrame:
    """Listed vault-days per calendar day, parsing the day-first text back into dates."""
    return (
        vault_days.select(parse_day_first("date").alias("date"), "failures")
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("vault_days"), F.sum("failures").cast("bigint").alias("failures"))
    )


def report_failure_days_by_date_job(spark: SparkSession, root: str) -> DataFrame:
    """``report_failure_days_by_date`` over the clean table of the data folder ``root``."""
    return report_failure_days_by_date(daily_vault_failures(_clean(spark, root)))


REPORT_FAILURE_DAYS_BY_DATE_SQL = f"""
SELECT strptime(date, '%d-%m-%Y')::DATE AS date, CAST(count(*) AS BIGINT) AS vault_days,
       CAST(sum(failures) AS BIGINT) AS failures
FROM ({DAILY_VAULT_FAILURES_SQL}) q GROUP BY 1
"""


def report_quantiles(summary: DataFrame) -> DataFrame:
    """The five power-on-hours statistics per labelled cohort ('1 Failure', '0 Failure')."""
    return summary.select(failure_label("failure").alias("label"), *SUMMARY_COLUMNS)


def report_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """``report_quantiles`` over the clean table of the data folder ``root``."""
    return report_quantiles(power_on_hours_summary(_clean(spark, root)))


REPORT_QUANTILES_SQL = f"""
SELECT CAST(failure AS VARCHAR) || ' Failure' AS label, "min", "25th_percentile", "50th_percentile",
       "75th_percentile", "max"
FROM ({POWER_ON_HOURS_SUMMARY_SQL}) s
"""


def report_cohort_counts(summary: DataFrame) -> DataFrame:
    """Drive count per labelled cohort."""
    return summary.select(failure_label("failure").alias("label"), "count")


def report_cohort_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """``report_cohort_counts`` over the clean table of the data folder ``root``."""
    return report_cohort_counts(power_on_hours_summary(_clean(spark, root)))


REPORT_COHORT_COUNTS_SQL = f"""
SELECT CAST(failure AS VARCHAR) || ' Failure' AS label, "count" FROM ({POWER_ON_HOURS_SUMMARY_SQL}) s
"""


def report_runtime_matrix(run_log: DataFrame) -> DataFrame:
    """Seconds per query, one column per file format, from each pair's latest run
    (run_ts text orders as time; ties take the largest seconds). Missing pairs are null."""
    return latest_pivot(
        run_log, "query_name", "file_format", "elapsed_s", "run_ts", FILE_FORMATS
    ).withColumnRenamed("query_name", "query")


def report_runtime_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """``report_runtime_matrix`` over the run log of the data folder ``root``."""
    return report_runtime_matrix(read_table(spark, root, RUN_LOG_TABLE))


REPORT_RUNTIME_MATRIX_SQL = """
SELECT query_name AS query,
       arg_max(elapsed_s, (run_ts, elapsed_s)) FILTER (WHERE file_format = 'Parquet') AS "Parquet",
       arg_max(elapsed_s, (run_ts, elapsed_s)) FILTER (WHERE file_format = 'CSV') AS "CSV"
FROM run_log GROUP BY query_name
"""
