"""Readers and writers: Parquet and CSV stores, result collections, file audits."""

from drivefleet.sources.audit import audit_parquet_files
from drivefleet.sources.files import (
    export_result_csv,
    read_clean_csv,
    read_csv_inferred,
    read_raw_csv,
    read_result_csv,
    write_collection,
    write_csv,
    write_parquet,
)
from drivefleet.sources.tables import read_table

__all__ = [
    "audit_parquet_files",
    "export_result_csv",
    "read_clean_csv",
    "read_csv_inferred",
    "read_raw_csv",
    "read_result_csv",
    "read_table",
    "write_collection",
    "write_csv",
    "write_parquet",
]
