"""The scheduled runs: from raw deliveries to stored answers, and from answers to the tables of the dashboard.

Both may be run again at any time. They replace what they stored, and only the run log grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.functions.labels import encode_enum
from drivefleet.operators.cleaning import clean_readings
from drivefleet.operators.shaping import stack_cohorts
from drivefleet.plans.ingest import CLEAN_RAW_SQL, store_clean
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
from drivefleet.plans.reports import (
    FILE_FORMATS,
    REPORT_RUNTIME_MATRIX_SQL,
    report_cohort_counts,
    report_failure_levels,
    report_failure_levels_wide,
    report_model_ranking,
    report_quantiles,
    report_runtime_matrix,
    report_vault_failures,
)
from drivefleet.plans.runner import QUERY_COLLECTIONS, QUERY_FUNCTIONS, run_reliability_queries
from drivefleet.schemas import SUMMARY_COLUMNS
from drivefleet.session import fresh_path
from drivefleet.sources.files import export_result_csv, read_result_csv, write_collection
from drivefleet.sources.tables import CLEAN_TABLE, RAW_TABLE, RUN_LOG_TABLE, read_table

# ---------------------------------------------------------------- raw deliveries to stored answers


def _statistics(answer: DataFrame, item: Column, statistics: list[str]) -> DataFrame:
    """(item, statistic, value, list_of_models): one row for each statistic of each row of an answer."""
    models = F.col("list_of_models") if "list_of_models" in answer.columns else F.lit(None).cast("array<string>")
    cells = F.array(*(F.struct(F.lit(name).alias("statistic"), F.col(name).cast("double").alias("value")) for name in statistics))
    return answer.select(item.cast("string").alias("item"), F.inline(cells), models.alias("list_of_models")).select(
        "item", "statistic", "value", "list_of_models"
    )


# The columns that name a row of each collection, and the collection's numbers.
COLLECTION_ITEMS = {
    "query1": (["date", "vault_id"], ["failures"]),
    "query2.1": (["model"], ["failures"]),
    "query2.2": (["vault_id"], ["failures"]),
    "query3": (["failure"], [*SUMMARY_COLUMNS, "count"]),
}


def reliability_batch_run(spark: SparkSession, raw: DataFrame, store: str) -> DataFrame:
    """Clean ``raw`` into ``store`` as Parquet and CSV, answer the reliability queries from both, and log the timings.

    Returns the stored answers as (collection, item, statistic, value, list_of_models).
    """
    clean = clean_readings(raw)
    parquet_path, csv_path = store_clean(clean, f"{store.rstrip('/')}/clean", mode="overwrite")
    results = f"{store.rstrip('/')}/results"
    run_reliability_queries(spark, parquet_path, csv_path, results)
    answers = {}
    for query, names in QUERY_COLLECTIONS.items():
        for name, answer in zip(names, QUERY_FUNCTIONS[query], strict=True):
            stored = spark.read.schema(answer(clean).schema).json(f"{results}/{name}")
            keys, statistics = COLLECTION_ITEMS[name]
            answers[name] = _statistics(stored, F.concat_ws(" ", *keys), statistics)
    return stack_cohorts(answers, "collection")


def reliability_batch_run_job(spark: SparkSession, root: str) -> DataFrame:
    """``reliability_batch_run`` over the raw table of the data folder ``root``, into a new folder under the shared one."""
    return reliability_batch_run(spark, read_table(spark, root, RAW_TABLE), fresh_path(spark, "batch-run"))


_SUMMARY_CELLS_SQL = " UNION ALL ".join(
    f"""SELECT 'query3', CAST(failure AS VARCHAR), '{name}', CAST("{name}" AS DOUBLE), NULL FROM q3""" for name in [*SUMMARY_COLUMNS, "count"]
)
RELIABILITY_BATCH_RUN_SQL = f"""
WITH clean AS ({CLEAN_RAW_SQL}),
q1 AS ({DAILY_VAULT_FAILURES_SQL.replace("smart_daily", "clean")}), q21 AS ({TOP_FAILING_MODELS_SQL.replace("smart_daily", "clean")}),
q22 AS ({TOP_FAILING_VAULTS_SQL.replace("smart_daily", "clean")}), q3 AS ({POWER_ON_HOURS_SUMMARY_SQL.replace("smart_daily", "clean")})
SELECT 'query1' AS collection, date || ' ' || vault_id AS item, 'failures' AS statistic, CAST(failures AS DOUBLE) AS value,
       CAST(NULL AS VARCHAR[]) AS list_of_models FROM q1
UNION ALL SELECT 'query2.1', model, 'failures', failures, NULL FROM q21
UNION ALL SELECT 'query2.2', CAST(vault_id AS VARCHAR), 'failures', failures, list_of_models FROM q22
UNION ALL {_SUMMARY_CELLS_SQL}
"""


# ---------------------------------------------------------------- answers to panels

# Fields of each panel of the dashboard, in the order in which it shows them.
PANEL_FIELDS = {
    "Vault id Failures": ["failures"],
    "Ranking Model Failure": ["failures"],
    "Number of Vault id for Failure": ["2 Failure", "3 Failure", "4 Failure"],
    "Quantiles": SUMMARY_COLUMNS,
    "Count": ["count"],
    "Performance": list(FILE_FORMATS),
}


def dashboard_refresh(spark: SparkSession, readings: DataFrame, run_log: DataFrame, store: str) -> DataFrame:
    """Answer the queries, export the answers as CSV, and shape and store one table per panel from the exports.

    Returns the stored panels as (panel, item, field, position, value), without empty cells. The panel of failure levels is
    stored as one row with a column for each level.
    """
    answers = {}
    for query in (daily_vault_failures, top_failing_models, top_failing_vaults, power_on_hours_summary):
        answer, path = query(readings), f"{store.rstrip('/')}/exports/{query.__name__}"
        export_result_csv(answer, path, mode="overwrite")
        answers[query] = read_result_csv(spark, path, answer.schema)
    levels = report_failure_levels_wide(report_failure_levels(answers[daily_vault_failures]))
    tables = {
        "Vault id Failures": report_vault_failures(answers[top_failing_vaults]),
        "Ranking Model Failure": report_model_ranking(answers[top_failing_models]),
        "Number of Vault id for Failure": levels.select(F.lit("all").alias("item"), "*"),
        "Quantiles": report_quantiles(answers[power_on_hours_summary]),
        "Count": report_cohort_counts(answers[power_on_hours_summary]),
        "Performance": report_runtime_matrix(run_log),
    }
    cells = {}
    for panel, table in tables.items():
        fields, name = PANEL_FIELDS[panel], panel.lower().replace(" ", "_")
        write_collection(table.toDF("item", *fields), f"{store.rstrip('/')}/panels", name, fmt="parquet")
        stored = spark.read.parquet(f"{store.rstrip('/')}/panels/{name}")
        rows = _statistics(stored, F.col("item"), fields).where(F.col("value").isNotNull())
        position = encode_enum("statistic", fields).cast("int")
        cells[panel] = rows.select("item", F.col("statistic").alias("field"), position.alias("position"), "value")
    return stack_cohorts(cells, "panel")


def dashboard_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """``dashboard_refresh`` over the tables of the data folder ``root``, into a new folder under the shared one."""
    tables = (read_table(spark, root, name) for name in (CLEAN_TABLE, RUN_LOG_TABLE))
    return dashboard_refresh(spark, *tables, fresh_path(spark, "dashboard"))


def _cells_sql(panel: str, item: str, source: str, columns: list[str]) -> str:
    """One SELECT for each field of a panel over the named query."""
    return " UNION ALL ".join(
        f"""SELECT '{panel}' AS panel, {item} AS item, '{field}' AS field, {k} AS position, CAST("{column}" AS DOUBLE) AS value FROM {source}"""
        for k, (field, column) in enumerate(zip(PANEL_FIELDS[panel], columns))
    )


DASHBOARD_REFRESH_SQL = f"""
WITH q1 AS ({DAILY_VAULT_FAILURES_SQL}), q21 AS ({TOP_FAILING_MODELS_SQL}), q22 AS ({TOP_FAILING_VAULTS_SQL}),
q3 AS ({POWER_ON_HOURS_SUMMARY_SQL}), runs AS ({REPORT_RUNTIME_MATRIX_SQL}),
levels AS (SELECT nullif(count(*) FILTER (WHERE failures = 2), 0) AS two, nullif(count(*) FILTER (WHERE failures = 3), 0) AS three,
                  nullif(count(*) FILTER (WHERE failures = 4), 0) AS four FROM q1)
SELECT * FROM ({_cells_sql("Vault id Failures", "CAST(vault_id AS VARCHAR)", "q22", ["failures"])}
UNION ALL {_cells_sql("Ranking Model Failure", "model", "q21", ["failures"])}
UNION ALL {_cells_sql("Number of Vault id for Failure", "'all'", "levels", ["two", "three", "four"])}
UNION ALL {_cells_sql("Quantiles", "failure || ' Failure'", "q3", SUMMARY_COLUMNS)}
UNION ALL {_cells_sql("Count", "failure || ' Failure'", "q3", ["count"])}
UNION ALL {_cells_sql("Performance", "query", "runs", list(FILE_FORMATS))}) p WHERE value IS NOT NULL
"""
