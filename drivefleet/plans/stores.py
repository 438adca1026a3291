"""Stores that grow with every delivery: one reading per drive and day, and the compacted store of clean readings."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivefleet.operators.cleaning import clean_readings
from drivefleet.plans.ingest import upsert_drive_days
from drivefleet.session import fresh_path
from drivefleet.sources.tables import RAW_TABLE, read_table
from drivefleet.sources.versions import committed_versions, newest_parts, next_version, publish, version_path

ROWS_PER_FILE = 1_000_000
FILES_PER_MERGE = 10
MOST_MERGES = 20
DRIVE_DAY_COLUMNS = ["serial_number", "date", "model", "failure", "vault_id", "s9_power_on_hours", "src_file", "received_at"]
DRIVE_DAY_SCHEMA = (
    "serial_number string, model string, failure int, vault_id int, s9_power_on_hours double, src_file string,"
    " received_at timestamp, date date"
)


# ---------------------------------------------------------------- one reading per drive and day


def read_drive_days(spark: SparkSession, store: str, days: Iterable[str] | None = None) -> DataFrame:
    """The readings that the store at ``store`` holds, of all days or of ``days`` (``yyyy-MM-dd``) alone."""
    parts = newest_parts(spark, store, "date")
    wanted = parts if days is None else parts.keys() & set(days)
    rows = [spark.createDataFrame([], DRIVE_DAY_SCHEMA)]
    # One read for each version, so that each gives its own day folders.
    folders: dict[str, list[str]] = {}
    for day in wanted:
        folders.setdefault(parts[day].rpartition("/")[0], []).append(parts[day])
    for version, paths in folders.items():
        rows.append(spark.read.schema(DRIVE_DAY_SCHEMA).option("basePath", version).parquet(*sorted(paths)))
    found = rows[0]
    for part in rows[1:]:
        found = found.unionByName(part)
    return found.select(*DRIVE_DAY_COLUMNS)


def merge_deliveries(delivered: DataFrame, store: str) -> list[str]:
    """Merge clean rows of one or more delivered files into the store and return the days that were rewritten.

    Only days that occur in ``delivered`` are read and written; all other days stay as they are. Per drive and day the
    latest delivery wins, by the rules of ``upsert_drive_days``, so merging a file again, or after a later one, changes no
    reading. A merge that fails leaves the store as it was.
    """
    spark = delivered.sparkSession
    days = [str(row["date"]) for row in delivered.select("date").distinct().collect()]
    if days:
        merged = upsert_drive_days(read_drive_days(spark, store, days), delivered)
        target = version_path(store, next_version(spark, store))
        # A day's rows are brought together for few files, and a very large day is split between tasks.
        merged.hint("rebalance", "date").write.partitionBy("date").parquet(target)
    return sorted(days)


def merged_drive_days(spark: SparkSession, raw: DataFrame, store: str, files_per_merge: int = FILES_PER_MERGE) -> DataFrame:
    """Merge every delivered file of ``raw`` into the store, oldest first, and read it.

    A merge takes ``files_per_merge`` files, or more if they would need over ``MOST_MERGES`` merges: each merge rewrites the
    days it touches, so many small ones would write the store again and again. The raw rows are cleaned and dealt to the
    merges in one pass.
    """
    files = raw.groupBy("src_file").agg(F.min("received_at").alias("at"))
    size = max(files_per_merge, math.ceil(files.count() / MOST_MERGES))
    # One row per file, so one task can number them.
    number = F.row_number().over(Window.orderBy("at", "src_file")) - 1
    merges = files.select("src_file", F.floor(number / size).cast("int").alias("merge"))
    delivered = clean_readings(raw, keep=("src_file", "received_at")).join(F.broadcast(merges), "src_file")
    path = fresh_path(spark, "deliveries")
    delivered.write.partitionBy("merge").parquet(path)
    dealt = spark.read.schema(delivered.schema).parquet(path)
    for merge in sorted(row["merge"] for row in dealt.select("merge").distinct().collect()):
        merge_deliveries(dealt.where(F.col("merge") == merge).drop("merge"), store)
    return read_drive_days(spark, store)


def merged_drive_days_job(spark: SparkSession, root: str) -> DataFrame:
    """The keyed store after merging the deliveries in the raw table of the data folder ``root``."""
    return merged_drive_days(spark, read_table(spark, root, RAW_TABLE), fresh_path(spark, "drive-days")).drop("received_at")


# ---------------------------------------------------------------- compaction


def _day_digests(readings: DataFrame) -> DataFrame:
    """One row per day that stays the same as long as the day's rows do, in whatever order; copies count."""
    row = F.xxhash64(*sorted(readings.columns))
    total, mixed = F.sum(row.cast("decimal(20,0)")), F.bit_xor(F.xxhash64(row, F.lit("again")))
    return readings.groupBy("date").agg(F.count("*").alias("readings"), total.alias("total"), mixed.alias("mixed"))


def compact_store(spark: SparkSession, store: str, rows_per_file: int = ROWS_PER_FILE) -> tuple[str, str]:
    """Rewrite the newest version of a store of clean readings with one file per day and started ``rows_per_file`` rows.

    The result becomes the newest version only after it was read back and every day was found equal to the old one, copies
    included. Otherwise this raises, and readers keep the old version. Returns the paths of the old and the new version.
    """
    old = version_path(store, committed_versions(spark, store)[-1])
    readings = spark.read.parquet(old)
    days = readings.groupBy("date").agg(F.ceil(F.count("*") / rows_per_file).alias("files"))
    places = days.withColumn("first", F.sum("files").over(Window.orderBy("date")) - F.col("files"))
    files = days.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]
    # Rows are dealt out in turn, so that a day of any size fills its files evenly. ``places`` has one row per calendar
    # day, which is why it can be broadcast however large the store is.
    dealt = readings.withColumn("turn", F.monotonically_increasing_id()).join(F.broadcast(places), "date")
    target = (F.col("first") + F.pmod("turn", "files")).cast("int")
    staged = f"{store.rstrip('/')}/staged-{uuid.uuid4().hex[:12]}"
    dealt.repartitionById(max(files, 1), target).select(*readings.columns).write.parquet(staged)
    before, after = _day_digests(readings), _day_digests(spark.read.parquet(staged))
    if before.unionByName(after).groupBy(*before.columns).count().where("count != 2").count():
        raise RuntimeError(f"{staged} does not hold the rows of {old}; the store was left as it was")
    return old, version_path(store, publish(spark, staged, store))


def compaction_report(spark: SparkSession, old: str, new: str) -> DataFrame:
    """(date, readings, files_before, files_after): the rows of each day, and the files that held and now hold them."""

    def files_of(path: str, name: str) -> DataFrame:
        per_file = spark.read.parquet(path).groupBy("date", F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
        return per_file.groupBy("date").agg(F.sum("rows").alias("readings"), F.count("*").alias(name))

    return files_of(new, "files_after").join(files_of(old, "files_before").drop("readings"), "date").select(
        "date", "readings", "files_before", "files_after"
    )
