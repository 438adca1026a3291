"""Named tables of a data folder: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLEAN_TABLE = "smart_daily"
RAW_TABLE = "smart_raw"
RUN_LOG_TABLE = "run_log"
INVENTORY_TABLE = "drive_inventory"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``root`` (any Hadoop URI)."""
    return spark.read.parquet(table_path(root, name))
