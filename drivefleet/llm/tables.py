"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from drivefleet.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared folder and read it back, which also cuts its lineage."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
