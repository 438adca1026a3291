"""The reliability job as operated: run the queries on the Parquet store and on its CSV
copy, save each result collection, and append one timing row per query and format to
the run log. Also: parity of the two formats and the CSV export of a result.
"""

from __future__ import annotations

import datetime
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivefleet.plans.reliability import (
    daily_vault_failures,
    power_on_hours_summary,
    top_failing_models,
    top_failing_vaults,
)
from drivefleet.schemas import RUN_LOG_SCHEMA
from drivefleet.session import fresh_path
from drivefleet.sources.files import (
    export_result_csv,
    read_clean_csv,
    read_result_csv,
    write_collection,
    write_csv,
)
from drivefleet.sources.tables import CLEAN_TABLE, read_table, table_path

# Result collection names and run-log query names of the three reliability queries.
QUERY_COLLECTIONS = {
    "Query1": ["query1"],
    "Query2": ["query2.1", "query2.2"],
    "Query3": ["query3"],
}
RUN_LOG_COLLECTION = "performance"

def timed(run: Callable[[], object]) -> float:
    """Seconds a driver-side action takes (the action runs on the cluster)."""
    start = time.perf_counter()
    run()
    return time.perf_counter() - start


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: (parquet_rows, csv_rows, same) where ``same`` is multiset equality of two results.

    Counts each distinct row on both sides (one shuffle on the row) and
    compares the counts; no result is brought to the driver.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    per_row = tagged.groupBy(F.to_json(F.struct(*cols)).alias("_row")).agg(
        F.sum("_a").alias("_ca"), F.sum("_b").alias("_cb")
    )
    return per_row.agg(
        F.coalesce(F.sum("_ca"), F.lit(0)).cast("bigint").alias("parquet_rows"),
        F.coalesce(F.sum("_cb"), F.lit(0)).cast("bigint").alias("csv_rows"),
        F.coalesce(F.bool_and(F.col("_ca") == F.col("_cb")), F.lit(True)).alias("same"),
    )


# (result name, run-log name, function) of the queries compared across formats.
PARITY_QUERIES: list[tuple[str, str, Callable[[DataFrame], DataFrame]]] = [
    ("daily_vault_failures", "Query1", daily_vault_failures),
    ("top_failing_models", "Query2", top_failing_models),
    ("top_failing_vaults", "Query2", top_failing_vaults),
    ("power_on_hours_summary", "Query3", power_on_hours_summary),
]


def run_log_rows(spark: SparkSession, records: Sequence[tuple[datetime.datetime, str, str, float]]) -> DataFrame:
    """Run-log rows from (start time, query name, file format, seconds) records.

    Records are the few timings measured by this process; each gets a fresh
    24-hex-digit id and its start time as 'yyyy-MM-ddTHH:mm:ss' text.
    """
    rows = [
        (uuid.uuid4().hex[:24], start.strftime("%Y-%m-%dT%H:%M:%S"), query, fmt, float(seconds))
        for start, query, fmt, seconds in records
    ]
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def append_run_log(rows: DataFrame, log_path: str) -> None:
    """Append rows to the run log; stored rows are never rewritten."""
    rows.select(*RUN_LOG_SCHEMA.fieldNames()).write.mode("append").parquet(log_path)


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The run log stored at ``log_path``."""
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path)


# The functions that answer each logged query, in the order of its collections.
QUERY_FUNCTIONS: dict[str, list[Callable[[DataFrame], DataFrame]]] = {
    "Query1": [daily_vault_failures],
    "Query2": [top_failing_models, top_failing_vaults],
    "Query3": [power_on_hours_summary],
}


def run_query(
    spark: SparkSession, query: str, parquet_path: str, csv_path: str, store: str, log_path: str | None = None
) -> None:
    """Run one logged query on the Parquet store and on the CSV copy, and append its timings.

    The Parquet run overwrites the query's collections in ``store``; the CSV run writes the
    same answers under ``<store>/csv``, so that both times cover the same work."""
    log_path = log_path or f"{store.rstrip('/')}/{RUN_LOG_COLLECTION}"
    sources = (
        ("Parquet", store, lambda: spark.read.parquet(parquet_path)),
        ("CSV", f"{store.rstrip('/')}/csv", lambda: read_clean_csv(spark, csv_path)),
    )
    records = []
    for fmt, target, load in sources:

        def act(target: str = target, load: Callable[[], DataFrame] = load) -> None:
            readings = load()
            for name, answer in zip(QUERY_COLLECTIONS[query], QUERY_FUNCTIONS[query], strict=True):
                write_collection(answer(readings), target, name, mode="overwrite")

        records.append((datetime.datetime.now(datetime.UTC), query, fmt, timed(act)))
    append_run_log(run_log_rows(spark, records), log_path)


def run_reliability_queries(
    spark: SparkSession,
    parquet_path: str,
    csv_path: str,
    store: str,
    log_path: str | None = None,
) -> DataFrame:
    """Run the three reliability queries with ``run_query`` and return the whole run log
    (default: the store's ``performance`` collection) after the appends."""
    log_path = log_path or f"{store.rstrip('/')}/{RUN_LOG_COLLECTION}"
    for query in QUERY_FUNCTIONS:
        run_query(spark, query, parquet_path, csv_path, store, log_path)
    return read_run_log(spark, log_path)


def _stored_answer(spark: SparkSession, root: str, query: str, place: int = 0) -> DataFrame:
    """Run ``query`` over the clean table of ``root`` and a CSV copy of it, with results and log
    in a new folder under the shared one, and return the stored collection at ``place``."""
    base = fresh_path(spark, query.lower())
    readings = read_table(spark, root, CLEAN_TABLE)
    write_csv(readings, f"{base}/clean_csv")
    run_query(spark, query, table_path(root, CLEAN_TABLE), f"{base}/clean_csv", f"{base}/results")
    schema = QUERY_FUNCTIONS[query][place](readings).schema
    return spark.read.schema(schema).json(f"{base}/results/{QUERY_COLLECTIONS[query][place]}")


def stored_daily_vault_failures(spark: SparkSession, root: str) -> DataFrame:
    """The stored answer of ``daily_vault_failures``, run and timed on both formats."""
    return _stored_answer(spark, root, "Query1")


def stored_top_failing_models(spark: SparkSession, root: str) -> DataFrame:
    """The stored answer of ``top_failing_models``, run and timed on both formats."""
    return _stored_answer(spark, root, "Query2")


def stored_top_failing_vaults(spark: SparkSession, root: str) -> DataFrame:
    """The stored answer of ``top_failing_vaults``, run and timed on both formats."""
    return _stored_answer(spark, root, "Query2", 1)


def stored_power_on_hours_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored answer of ``power_on_hours_summary``, run and timed on both formats."""
    return _stored_answer(spark, root, "Query3")


def format_parity(
    spark: SparkSession,
    parquet: DataFrame,
    csv_copy: DataFrame,
    log_path: str | None = None,
    work: str | None = None,
) -> DataFrame:
    """Per reliability query: row counts on the Parquet table and on its CSV copy, and whether
    the answers are equal as multisets. Each answer is computed once, timed, and written to
    ``work`` (default: a new folder under the shared checkpoint location); the comparison
    reads those small written results. With ``log_path``, one run-log row per query and
    format is appended."""
    work = work or fresh_path(spark, "format-parity-results")
    records = []
    parts = []
    for name, log_name, query in PARITY_QUERIES:
        written = {}
        for fmt, source in (("Parquet", parquet), ("CSV", csv_copy)):
            path = f"{work.rstrip('/')}/{name}/{fmt}"
            start = datetime.datetime.now(datetime.UTC)
            records.append((start, log_name, fmt, timed(lambda q=query(source), p=path: q.write.parquet(p))))
            written[fmt] = spark.read.parquet(path)
        parts.append(same_rows(written["Parquet"], written["CSV"]).select(F.lit(name).alias("query"), "*"))
    if log_path is not None:
        append_run_log(run_log_rows(spark, records), log_path)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def format_parity_job(spark: SparkSession, root: str) -> DataFrame:
    """Write a CSV copy of the clean table to the shared folder and compare the four queries."""
    parquet = read_table(spark, root, CLEAN_TABLE)
    base = fresh_path(spark, "format-parity")
    write_csv(parquet, f"{base}/clean_csv")
    csv_copy = read_clean_csv(spark, f"{base}/clean_csv")
    return format_parity(spark, parquet, csv_copy, f"{base}/performance", f"{base}/results")


RESULT_VAULTS_SCHEMA = T.StructType(
    [
        T.StructField("vault_id", T.IntegerType(), True),
        T.StructField("list_of_models", T.ArrayType(T.StringType()), True),
        T.StructField("failures", T.LongType(), True),
    ]
)


def result_csv_roundtrip(spark: SparkSession, ranked_vaults: DataFrame, path: str) -> DataFrame:
    """Export the vault ranking as CSV (model list as JSON text) and read it back typed."""
    export_result_csv(ranked_vaults, path)
    return read_result_csv(spark, path, RESULT_VAULTS_SCHEMA)


def result_csv_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the vault ranking of the clean table to the shared folder and read it back."""
    ranked = top_failing_vaults(read_table(spark, root, CLEAN_TABLE))
    return result_csv_roundtrip(spark, ranked, fresh_path(spark, "query2.2-export"))
