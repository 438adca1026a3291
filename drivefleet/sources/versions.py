"""Tables kept as numbered versions, so that readers only ever see what was written whole.

A table is a folder with one subfolder ``version=<n>`` for each write. A version counts once its write was committed, and no
version is ever changed or removed here. Whoever owns the table may delete old versions when nobody reads them any more.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

COMMITTED = "_SUCCESS"


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """Number of each version of ``table``, with whether it was committed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    folders = [status.getPath() for status in fs.listStatus(path) if status.getPath().getName().startswith("version=")]
    return {int(f.getName().removeprefix("version=")): fs.exists(f.suffix(f"/{COMMITTED}")) for f in folders}


def version_path(table: str, number: int) -> str:
    return f"{table.rstrip('/')}/version={number}"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """The committed versions of ``table``, oldest first."""
    return sorted(number for number, whole in _versions(spark, table).items() if whole)


def newest_parts(spark: SparkSession, table: str, column: str) -> dict[str, str]:
    """For each value of the partition ``column``, its folder in the latest committed version that wrote it.

    For tables whose versions hold only the parts they changed. Folders are listed; no data is read.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = {}
    for number in committed_versions(spark, table):
        version = path(version_path(table, number))
        for status in version.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(version):
            name, _, value = status.getPath().getName().partition("=")
            if name == column:
                found[value] = status.getPath().toString()
    return found


def next_version(spark: SparkSession, table: str) -> int:
    """A number that no version has yet, not even one whose write failed."""
    return max(_versions(spark, table), default=-1) + 1


def publish(spark: SparkSession, staged: str, table: str) -> int:
    """Make the folder ``staged``, written by the caller beside the table, its newest version."""
    number = next_version(spark, table)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = path(version_path(table, number))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path(staged), target):
        raise OSError(f"{staged} could not be renamed to {target}")
    return number
