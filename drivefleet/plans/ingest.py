"""Ingest: raw deliveries -> clean typed store, quarantine, keyed upserts and store copies.

All of these are narrow transformations of the raw rows except the upsert,
which shuffles once on the store key (serial_number, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivefleet.functions.text import DAY_TEXT_PATTERN, DIGITS_PATTERN, HOURS_PATTERN
from drivefleet.operators.cleaning import clean_readings, quarantined_readings
from drivefleet.operators.rows import pick_row
from drivefleet.session import fresh_path
from drivefleet.sources.files import read_raw_csv, write_csv, write_parquet
from drivefleet.sources.tables import RAW_TABLE, read_table

# Dataset names of the clean store, as the query jobs expect them.
CLEAN_PARQUET_NAME = "disk_data_filtered.parquet"
CLEAN_CSV_NAME = "disk_data_filtered.csv"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_TABLE)


def full_match_pattern(pattern: str) -> str:
    """The same pattern for DuckDB's full-match regex (anchors implied)."""
    body = pattern.removeprefix("^")
    return body.removesuffix("\\z").removesuffix("$")


# DuckDB statement of the cleaning rules over a ``smart_raw`` view; extra raw columns pass through.
CLEAN_RAW_WHERE_SQL = f"""
vault_id IS DISTINCT FROM 'vault_id'
AND coalesce(regexp_full_match(date, '{full_match_pattern(DAY_TEXT_PATTERN)}'), false)
AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL
AND serial_number IS NOT NULL AND model IS NOT NULL
AND coalesce(failure IN ('0', '1'), false)
AND coalesce(regexp_full_match(vault_id, '{full_match_pattern(DIGITS_PATTERN)}'), false)
AND TRY_CAST(vault_id AS INTEGER) IS NOT NULL
AND coalesce(regexp_full_match(s9_power_on_hours, '{full_match_pattern(HOURS_PATTERN)}'), false)
"""

CLEAN_RAW_SQL = f"""
SELECT CAST(substr(date, 1, 10) AS DATE) AS date, serial_number, model, CAST(failure AS INTEGER) AS failure,
       CAST(vault_id AS INTEGER) AS vault_id, CAST(s9_power_on_hours AS DOUBLE) AS s9_power_on_hours
FROM smart_raw WHERE {CLEAN_RAW_WHERE_SQL}
"""


def clean_raw_sql(extra: str = "") -> str:
    """``CLEAN_RAW_SQL`` with extra raw columns (comma-led list) kept."""
    return f"""
SELECT CAST(substr(date, 1, 10) AS DATE) AS date, serial_number, model, CAST(failure AS INTEGER) AS failure,
       CAST(vault_id AS INTEGER) AS vault_id, CAST(s9_power_on_hours AS DOUBLE) AS s9_power_on_hours {extra}
FROM smart_raw WHERE {CLEAN_RAW_WHERE_SQL}
"""


# ---------------------------------------------------------------- raw -> clean


def ingest_raw_to_clean(raw: DataFrame) -> DataFrame:
    """The six typed clean columns of every raw row passing the rules; repeats stay."""
    return clean_readings(raw)


def ingest_raw_to_clean_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw table of the data folder ``root``, store it as Parquet and as CSV in a new
    folder under the shared one, and return the stored Parquet rows."""
    parquet_path, _ = store_clean(ingest_raw_to_clean(_raw(spark, root)), fresh_path(spark, "clean-store"))
    return spark.read.parquet(parquet_path)


INGEST_RAW_TO_CLEAN_SQL = CLEAN_RAW_SQL


def store_clean(
    clean: DataFrame, store: str, partition_by: list[str] | None = None, mode: str = "errorifexists"
) -> tuple[str, str]:
    """Write the clean rows as the Parquet dataset and the CSV dataset (with a header line)
    of ``store``; returns both paths. ``partition_by=['date']`` lets day filters prune files;
    ``mode='overwrite'`` replaces a previous store."""
    parquet_path = f"{store.rstrip('/')}/{CLEAN_PARQUET_NAME}"
    csv_path = f"{store.rstrip('/')}/{CLEAN_CSV_NAME}"
    write_parquet(clean, parquet_path, mode=mode, partition_by=partition_by)
    write_csv(clean, csv_path, mode=mode)
    return parquet_path, csv_path


def ingest_raw_files(
    spark: SparkSession, raw_path: str, store: str, partition_by: list[str] | None = None
) -> tuple[str, str]:
    """Read raw CSV deliveries with the 39-field text schema, clean them and store both copies
    (the Parquet copy laid out by ``partition_by`` when given)."""
    return store_clean(clean_readings(read_raw_csv(spark, raw_path)), store, partition_by=partition_by)


def quarantine_invalid_readings(raw: DataFrame) -> DataFrame:
    """Every rejected raw row with its six kept fields as raw text, src_file and first failing rule."""
    return quarantined_readings(raw, keep=("src_file",))


def quarantine_invalid_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean and the rejected rows of the raw table of ``root`` side by side in a new
    folder under the shared one, and return the stored quarantine."""
    store = fresh_path(spark, "clean-store")
    store_with_quarantine(_raw(spark, root), f"{store}/clean", f"{store}/quarantine")
    return spark.read.parquet(f"{store}/quarantine")


def store_with_quarantine(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write passing rows to the clean store and rejected rows, with reasons, next to it."""
    write_parquet(clean_readings(raw, keep=("src_file",)), clean_path)
    write_parquet(quarantined_readings(raw, keep=("src_file",)), quarantine_path)


QUARANTINE_INVALID_READINGS_SQL = f"""
SELECT src_file, date, serial_number, model, failure, vault_id, s9_power_on_hours,
  CASE WHEN vault_id IS NOT DISTINCT FROM 'vault_id' THEN 'header'
       WHEN NOT coalesce(regexp_full_match(date, '{full_match_pattern(DAY_TEXT_PATTERN)}'), false)
            OR try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NULL THEN 'bad_date'
       WHEN serial_number IS NULL THEN 'missing_serial'
       WHEN model IS NULL THEN 'missing_model'
       WHEN NOT coalesce(failure IN ('0', '1'), false) THEN 'bad_failure'
       WHEN NOT coalesce(regexp_full_match(vault_id, '{full_match_pattern(DIGITS_PATTERN)}'), false)
            OR TRY_CAST(vault_id AS INTEGER) IS NULL THEN 'bad_vault_id'
       WHEN NOT coalesce(regexp_full_match(s9_power_on_hours, '{full_match_pattern(HOURS_PATTERN)}'), false) THEN 'bad_hours'
  END AS reason
FROM smart_raw WHERE NOT ({CLEAN_RAW_WHERE_SQL})
"""


# ---------------------------------------------------------------- keyed store


UPSERT_ORDER = [
    ("received_at", "desc"),
    ("s9_power_on_hours", "desc"),
    ("failure", "desc"),
    ("model", "asc"),
    ("vault_id", "asc"),
    ("src_file", "asc"),
]


def upsert_drive_days(store: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """Merge clean delivered rows (with ``src_file`` and ``received_at``) into a store keyed by
    (serial_number, date): per key the reading of the latest delivery wins; ties on delivery
    take the largest hours, then failure, then the smallest model, vault and file name.

    The merge is order-free and idempotent: merging all files at once equals
    merging them one by one, and merging a file again changes nothing. One
    shuffle on the key, with partial aggregation.
    """
    cols = ["serial_number", "date", "model", "failure", "vault_id", "s9_power_on_hours", "src_file", "received_at"]
    rows = delivered.select(*cols)
    if store is not None:
        rows = store.select(*cols).unionByName(rows)
    return pick_row(
        rows,
        ["serial_number", "date"],
        UPSERT_ORDER,
        ["model", "failure", "vault_id", "s9_power_on_hours", "src_file", "received_at"],
    )


def upsert_drive_days_job(spark: SparkSession, root: str) -> DataFrame:
    """The keyed store after merging every delivered file of the raw table."""
    delivered = clean_readings(_raw(spark, root), keep=("src_file", "received_at"))
    return upsert_drive_days(None, delivered).drop("received_at")


UPSERT_DRIVE_DAYS_SQL = f"""
SELECT serial_number, date, model, failure, vault_id, s9_power_on_hours, src_file FROM (
  SELECT *, row_number() OVER (PARTITION BY serial_number, date
     ORDER BY received_at DESC, s9_power_on_hours DESC, failure DESC, model, vault_id, src_file) AS rn
  FROM ({clean_raw_sql(", src_file, received_at")}) c) r WHERE rn = 1
"""
