"""Questions that need a drive's record over time: its firmware, its capacity, and the days on which it was silent.

``*_SQL`` constants give the DuckDB statement of each result over views of the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivefleet.operators.cleaning import clean_readings
from drivefleet.plans.ingest import CLEAN_RAW_SQL, clean_raw_sql
from drivefleet.sources.tables import CLEAN_TABLE, INVENTORY_TABLE, RAW_TABLE, read_table


def _drive_days(readings: DataFrame, group: str) -> DataFrame:
    """Distinct (group, drive, day) with ``failed`` as 0 or 1, so repeated readings change nothing."""
    failed = F.max(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("failed")
    return readings.groupBy(group, "serial_number", "date").agg(failed)


def firmware_failure_rate(readings: DataFrame, inventory: DataFrame) -> DataFrame:
    """Annualized failure rate per model and the firmware in force on each drive-day, to find bad releases.

    A drive's entries and days are sorted together once, and each day takes the last firmware before it. No day is
    paired with every entry of its drive. Days before a drive's first known firmware count under a null firmware.
    """
    days = _drive_days(readings, "model").withColumn("firmware", F.lit(None).cast("string"))
    entries = inventory.where(F.col("firmware").isNotNull()).groupBy("serial_number", F.col("valid_from").alias("date"))
    record = days.unionByName(entries.agg(F.max("firmware").alias("firmware")), allowMissingColumns=True)
    so_far = Window.partitionBy("serial_number").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, 0)
    dated = record.withColumn("firmware", F.last("firmware", ignorenulls=True).over(so_far)).where(F.col("failed").isNotNull())
    return (
        dated.groupBy("model", "firmware")
        .agg(
            F.count_distinct("serial_number").alias("drives"),
            F.count("*").alias("drive_days"),
            F.sum("failed").cast("bigint").alias("failures"),
        )
        .withColumn("afr_pct", F.lit(100.0) * F.col("failures") / (F.col("drive_days") / F.lit(365.0)))
    )


def firmware_failure_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """``firmware_failure_rate`` over the clean and inventory tables of the data folder ``root``."""
    return firmware_failure_rate(read_table(spark, root, CLEAN_TABLE), read_table(spark, root, INVENTORY_TABLE))


FIRMWARE_FAILURE_RATE_SQL = """
WITH d AS (SELECT model, serial_number, date, max(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS failed
           FROM smart_daily GROUP BY ALL),
e AS (SELECT serial_number, valid_from, max(firmware) AS firmware
      FROM drive_inventory WHERE firmware IS NOT NULL GROUP BY ALL)
SELECT d.model, e.firmware, count(DISTINCT d.serial_number) AS drives, count(*) AS drive_days,
       CAST(sum(d.failed) AS BIGINT) AS failures, 100.0 * sum(d.failed) / (count(*) / 365.0) AS afr_pct
FROM d ASOF LEFT JOIN e ON d.serial_number = e.serial_number AND d.date >= e.valid_from
GROUP BY ALL
"""


def capacity_weighted_failure_rate(readings: DataFrame, inventory: DataFrame) -> DataFrame:
    """Annualized failure rate per vault weighted by capacity, with the terabytes lost, to plan rebuilds.

    Days are counted per vault and drive before capacities join, so the join moves one row for each of these. Sums are
    exact decimals. Drive-days without a known capacity are only counted in ``unknown_days``.
    """
    per_drive = _drive_days(readings, "vault_id").groupBy("vault_id", "serial_number").agg(
        F.count("*").alias("days"), F.sum("failed").alias("failed_days")
    )
    sizes = inventory.groupBy("serial_number").agg(F.max("capacity_bytes").cast("decimal(19,0)").alias("capacity"))
    known = per_drive.join(sizes, "serial_number", "left")

    def terabytes(days: str) -> Column:
        total = F.sum(F.col("capacity") * F.col(days).cast("decimal(9,0)")).cast("double")
        return F.coalesce(total, F.lit(0.0)) / F.lit(1e12)

    rates = known.groupBy("vault_id").agg(
        terabytes("days").alias("tb_days"),
        terabytes("failed_days").alias("failed_tb"),
        F.sum(F.when(F.col("capacity").isNull(), F.col("days")).otherwise(0)).alias("unknown_days"),
    )
    afr = F.when(F.col("tb_days") > 0, F.lit(100.0) * F.col("failed_tb") / (F.col("tb_days") / F.lit(365.0)))
    return rates.select("vault_id", "tb_days", "failed_tb", afr.alias("afr_pct"), "unknown_days")


def capacity_weighted_failure_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """``capacity_weighted_failure_rate`` over the clean and inventory tables of the data folder ``root``."""
    return capacity_weighted_failure_rate(read_table(spark, root, CLEAN_TABLE), read_table(spark, root, INVENTORY_TABLE))


CAPACITY_WEIGHTED_FAILURE_RATE_SQL = """
WITH d AS (SELECT vault_id, serial_number, date, max(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS failed
           FROM smart_daily GROUP BY ALL),
c AS (SELECT serial_number, max(capacity_bytes) AS capacity FROM drive_inventory GROUP BY ALL),
t AS (SELECT vault_id, CAST(coalesce(sum(capacity), 0) AS DOUBLE) / 1e12 AS tb_days,
             CAST(coalesce(sum(capacity * failed), 0) AS DOUBLE) / 1e12 AS failed_tb,
             count(*) FILTER (WHERE capacity IS NULL) AS unknown_days
      FROM d LEFT JOIN c USING (serial_number) GROUP BY vault_id)
SELECT vault_id, tb_days, failed_tb, CASE WHEN tb_days > 0 THEN 100.0 * failed_tb / (tb_days / 365.0) END AS afr_pct,
       unknown_days
FROM t
"""


def drive_reporting_gaps(raw: DataFrame) -> DataFrame:
    """Stretches of days on which a drive gave no clean reading, with whether it had failed by then.

    The last gap of a drive runs to the latest clean day of the whole feed and has no ``next_seen``: a drive that fell
    silent for good. Copies collapse to one row per drive and day before the window over each drive.
    """
    clean = clean_readings(raw)
    last_day = clean.agg(F.max("date")).scalar()
    days = clean.groupBy("serial_number", "date").agg(F.max(F.col("failure") == 1).alias("failed"))
    by_day = Window.partitionBy("serial_number").orderBy("date")
    seen = days.select(
        "serial_number",
        F.col("date").alias("last_seen"),
        F.lead("date").over(by_day).alias("next_seen"),
        F.max("failed").over(by_day).alias("failed"),
    )
    missing = F.coalesce(F.date_diff("next_seen", "last_seen") - 1, F.date_diff(last_day, "last_seen"))
    gaps = seen.select("serial_number", "last_seen", "next_seen", missing.alias("missing_days"), "failed")
    return gaps.where(F.col("missing_days") > 0)


def drive_reporting_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """``drive_reporting_gaps`` over the raw table of the data folder ``root``."""
    return drive_reporting_gaps(read_table(spark, root, RAW_TABLE))


DRIVE_REPORTING_GAPS_SQL = f"""
WITH clean AS ({CLEAN_RAW_SQL}),
d AS (SELECT serial_number, date, bool_or(failure = 1) AS failed FROM clean GROUP BY ALL),
s AS (SELECT serial_number, date AS last_seen, lead(date) OVER w AS next_seen, bool_or(failed) OVER w AS failed
      FROM d WINDOW w AS (PARTITION BY serial_number ORDER BY date)),
g AS (SELECT *, CAST(coalesce(next_seen - last_seen - 1, (SELECT max(date) FROM clean) - last_seen) AS INTEGER) AS missing_days
      FROM s)
SELECT serial_number, last_seen, next_seen, missing_days, failed FROM g WHERE missing_days > 0
"""


# The alarms that ``streaming.jobs.stream_silent_drive_alarms`` has raised once all deliveries were taken in.
SILENT_DRIVE_ALARMS_SQL = f"""
WITH h AS (SELECT serial_number, received_at, bool_or(failure = 1) AS failing
           FROM ({clean_raw_sql(", received_at")}) c GROUP BY ALL),
s AS (SELECT serial_number, received_at, lead(received_at) OVER w AS heard_next, bool_or(failing) OVER w AS failed
      FROM h WINDOW w AS (PARTITION BY serial_number ORDER BY received_at))
SELECT serial_number, CAST(received_at AS TIMESTAMP) AS silent_since, failed FROM s
WHERE coalesce(heard_next > received_at + INTERVAL 240 HOURS, true)
  AND (SELECT max(received_at) FROM smart_raw) > received_at + INTERVAL 240 HOURS
"""
