"""Per-drive, per-vault and per-model views of the clean store.

Per-drive questions shuffle once on ``serial_number`` (a drive's readings are
bounded by its lifetime), and questions about failed drives first cut the
table down to those drives; per-group counts rely on partial aggregation so
a hot vault or model costs no more than any other. ``*_SQL`` constants give the
DuckDB statement of each result over a ``smart_daily`` view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivefleet.functions.dates import month_text
from drivefleet.operators.rows import pick_row
from drivefleet.operators.shaping import top_k
from drivefleet.sources.tables import CLEAN_TABLE, read_table

CLEAN_COLUMNS = ["date", "serial_number", "model", "failure", "vault_id", "s9_power_on_hours"]


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CLEAN_TABLE)


# ---------------------------------------------------------------- one reading per drive


def latest_reading_per_drive(readings: DataFrame) -> DataFrame:
    """Each drive's latest reading (ties: largest hours, largest failure, smallest model,
    smallest vault) and ``ever_failed``, in one partially aggregated pass."""
    order = [
        ("date", "desc"),
        ("s9_power_on_hours", "desc"),
        ("failure", "desc"),
        ("model", "asc"),
        ("vault_id", "asc"),
    ]
    ever = F.max(F.when(F.col("failure") == 1, 1).otherwise(0)).cast("int")
    return pick_row(
        readings,
        ["serial_number"],
        order,
        ["date", "model", "vault_id", "failure", "s9_power_on_hours"],
        {"ever_failed": ever},
    )


def latest_reading_per_drive_job(spark: SparkSession, root: str) -> DataFrame:
    """``latest_reading_per_drive`` over the clean table of the data folder ``root``."""
    return latest_reading_per_drive(_clean(spark, root))


LATEST_READING_PER_DRIVE_SQL = """
SELECT serial_number, date, model, vault_id, failure, s9_power_on_hours, ever_failed FROM (
  SELECT *, max(CASE WHEN failure = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY serial_number) AS ever_failed,
         row_number() OVER (PARTITION BY serial_number
             ORDER BY date DESC, s9_power_on_hours DESC, failure DESC, model, vault_id) AS rn
  FROM smart_daily) r WHERE rn = 1
"""


def first_reading_per_drive(readings: DataFrame) -> DataFrame:
    """Each drive's earliest reading (ties: smallest hours, failure, model, vault)."""
    order = [
        ("date", "asc"),
        ("s9_power_on_hours", "asc"),
        ("failure", "asc"),
        ("model", "asc"),
        ("vault_id", "asc"),
    ]
    return pick_row(
        readings, ["serial_number"], order, ["date", "model", "vault_id", "failure", "s9_power_on_hours"]
    )


def first_reading_per_drive_job(spark: SparkSession, root: str) -> DataFrame:
    """``first_reading_per_drive`` over the clean table of the data folder ``root``."""
    return first_reading_per_drive(_clean(spark, root))


FIRST_READING_PER_DRIVE_SQL = """
SELECT serial_number, date, model, vault_id, failure, s9_power_on_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY serial_number
             ORDER BY date, s9_power_on_hours, failure, model, vault_id) AS rn
  FROM smart_daily) r WHERE rn = 1
"""


# ---------------------------------------------------------------- anomalies in the store


def duplicate_drive_days(readings: DataFrame) -> DataFrame:
    """Drive-days stored more than once, with how many distinct hours values the copies carry."""
    return (
        readings.groupBy("serial_number", "date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("s9_power_on_hours").alias("distinct_hours"),
            F.min("s9_power_on_hours").alias("min_hours"),
            F.max("s9_power_on_hours").alias("max_hours"),
        )
        .where(F.col("readings") >= 2)
    )


def duplicate_drive_days_job(spark: SparkSession, root: str) -> DataFrame:
    """``duplicate_drive_days`` over the clean table of the data folder ``root``."""
    return duplicate_drive_days(_clean(spark, root))


DUPLICATE_DRIVE_DAYS_SQL = """
SELECT serial_number, date, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT s9_power_on_hours) AS BIGINT) AS distinct_hours,
       min(s9_power_on_hours) AS min_hours, max(s9_power_on_hours) AS max_hours
FROM smart_daily GROUP BY serial_number, date HAVING count(*) >= 2
"""


def drives_reporting_after_failure(readings: DataFrame) -> DataFrame:
    """Drives with a reading dated after their first failure day.

    First failure days come from failure rows only (pushed into the scan), a
    table of one row per failed drive. Joining it back keeps only those
    drives' later rows, so the wide table is never shuffled by drive; when the
    failed-drive table is small, adaptive execution broadcasts it.
    """
    failed = (
        readings.where(F.col("failure") == 1)
        .groupBy("serial_number")
        .agg(F.min("date").alias("failure_date"))
    )
    later = readings.select("serial_number", "date").join(failed, "serial_number").where(
        F.col("date") > F.col("failure_date")
    )
    return later.groupBy("serial_number").agg(
        F.min("failure_date").alias("failure_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("readings_after"),
    )


def drives_reporting_after_failure_job(spark: SparkSession, root: str) -> DataFrame:
    """``drives_reporting_after_failure`` over the clean table of the data folder ``root``."""
    return drives_reporting_after_failure(_clean(spark, root))


DRIVES_REPORTING_AFTER_FAILURE_SQL = """
WITH f AS (SELECT serial_number, min(date) AS failure_date FROM smart_daily WHERE failure = 1 GROUP BY 1)
SELECT d.serial_number, f.failure_date, max(d.date) AS last_date,
       CAST(count(*) FILTER (WHERE d.date > f.failure_date) AS BIGINT) AS readings_after
FROM smart_daily d JOIN f USING (serial_number)
GROUP BY d.serial_number, f.failure_date
HAVING count(*) FILTER (WHERE d.date > f.failure_date) > 0
"""


def hours_counter_regressions(readings: DataFrame) -> DataFrame:
    """Readings whose hours fall below the largest hours of an earlier day of the same drive.

    Readings first become one row per drive and day, so the window over a drive is bounded by the calendar, even for a
    placeholder serial number that many drives share. Only days that hold a regression, which are few, meet the readings
    again. Repeated readings come out as often as they went in.
    """
    days = readings.groupBy("serial_number", "date").agg(
        F.min("s9_power_on_hours").alias("least"), F.max("s9_power_on_hours").alias("most")
    )
    earlier = (
        Window.partitionBy("serial_number")
        .orderBy(F.unix_date("date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    regressing = days.withColumn("prior_max_hours", F.max("most").over(earlier)).where("least < prior_max_hours")
    found = readings.join(regressing.select("serial_number", "date", "prior_max_hours"), ["serial_number", "date"])
    return found.where("s9_power_on_hours < prior_max_hours").select(
        "serial_number", "date", "s9_power_on_hours", "prior_max_hours"
    )


def hours_counter_regressions_job(spark: SparkSession, root: str) -> DataFrame:
    """``hours_counter_regressions`` over the clean table of the data folder ``root``."""
    return hours_counter_regressions(_clean(spark, root))


HOURS_COUNTER_REGRESSIONS_SQL = """
SELECT serial_number, date, s9_power_on_hours, prior_max_hours FROM (
  SELECT serial_number, date, s9_power_on_hours,
         max(s9_power_on_hours) OVER (PARTITION BY serial_number ORDER BY date
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior_max_hours
  FROM smart_daily) r
WHERE s9_power_on_hours < prior_max_hours
"""


# ---------------------------------------------------------------- failures


def multi_failure_vault_days(readings: DataFrame, min_drives: int = 2) -> DataFrame:
    """Vault-days where at least ``min_drives`` distinct drives failed, naming them.

    Only failure rows pass the scan; each vault-day's set holds the drives that
    failed there that day, which is small.
    """
    failed = readings.where(F.col("failure") == 1).select("date", "vault_id", "serial_number")
    return (
        failed.groupBy("date", "vault_id")
        .agg(F.sort_array(F.collect_set("serial_number")).alias("serials"))
        .select("date", "vault_id", F.size("serials").cast("bigint").alias("failed_drives"), "serials")
        .where(F.col("failed_drives") >= min_drives)
    )


def multi_failure_vault_days_job(spark: SparkSession, root: str) -> DataFrame:
    """``multi_failure_vault_days`` over the clean table of the data folder ``root``."""
    return multi_failure_vault_days(_clean(spark, root))


MULTI_FAILURE_VAULT_DAYS_SQL = """
SELECT date, vault_id, CAST(count(DISTINCT serial_number) AS BIGINT) AS failed_drives,
       list_sort(list(DISTINCT serial_number)) AS serials
FROM smart_daily WHERE failure = 1 GROUP BY date, vault_id
HAVING count(DISTINCT serial_number) >= 2
"""


def failed_drive_lifetimes(readings: DataFrame) -> DataFrame:
    """One row per drive failure day: hours at failure, first day seen and distinct days before.

    A left-semi join on the failed drives (one row each, from failure rows
    only; broadcast by adaptive execution when small) keeps just their
    readings, which collapse to one row per drive-day (combined map-side, so
    repeated copies cost nothing downstream). Windows over each drive's
    distinct days then give its first day and the rank of every day.
    """
    failed = readings.where(F.col("failure") == 1).select("serial_number").distinct()
    days = (
        readings.select("serial_number", "date", "failure", "s9_power_on_hours")
        .join(failed, "serial_number", "left_semi")
        .groupBy("serial_number", "date")
        .agg(
            F.max(F.when(F.col("failure") == 1, F.col("s9_power_on_hours"))).alias("hours_at_failure"),
            F.max(F.col("failure") == 1).alias("failed"),
        )
    )
    drive = Window.partitionBy("serial_number")
    by_day = Window.partitionBy("serial_number").orderBy("date")
    return (
        days.select(
            "*",
            F.min("date").over(drive).alias("first_date"),
            (F.row_number().over(by_day) - 1).cast("bigint").alias("days_before"),
        )
        .where(F.col("failed"))
        .select(
            "serial_number",
            F.col("date").alias("failure_date"),
            "hours_at_failure",
            "first_date",
            "days_before",
        )
    )


def failed_drive_lifetimes_job(spark: SparkSession, root: str) -> DataFrame:
    """``failed_drive_lifetimes`` over the clean table of the data folder ``root``."""
    return failed_drive_lifetimes(_clean(spark, root))


FAILED_DRIVE_LIFETIMES_SQL = """
WITH f AS (SELECT serial_number, date AS failure_date, max(s9_power_on_hours) AS hours_at_failure
           FROM smart_daily WHERE failure = 1 GROUP BY 1, 2),
d AS (SELECT DISTINCT serial_number, date FROM smart_daily)
SELECT f.serial_number, f.failure_date, f.hours_at_failure, min(d.date) AS first_date,
       CAST(count(*) FILTER (WHERE d.date < f.failure_date) AS BIGINT) AS days_before
FROM f JOIN d USING (serial_number)
GROUP BY f.serial_number, f.failure_date, f.hours_at_failure
"""


def model_annualized_failure_rate(readings: DataFrame) -> DataFrame:
    """Annualized failure rate per model over distinct drive-days, so repeated rows and
    second readings of a day change nothing: 100 * failed drive-days / (drive-days / 365).

    Drive-days are deduplicated first (shuffle on model, drive, day), then
    counted per drive and per model; each step shrinks the data.
    """
    days = readings.groupBy("model", "serial_number", "date").agg(
        F.max(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("failed")
    )
    per_drive = days.groupBy("model", "serial_number").agg(
        F.count(F.lit(1)).alias("days"), F.sum("failed").alias("failed_days")
    )
    per_model = per_drive.groupBy("model").agg(
        F.count(F.lit(1)).alias("drives"),
        F.sum("days").cast("bigint").alias("drive_days"),
        F.sum("failed_days").cast("bigint").alias("failures"),
    )
    return per_model.withColumn("afr_pct", F.lit(100.0) * F.col("failures") / (F.col("drive_days") / F.lit(365.0)))


def model_annualized_failure_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """``model_annualized_failure_rate`` over the clean table of the data folder ``root``."""
    return model_annualized_failure_rate(_clean(spark, root))


MODEL_ANNUALIZED_FAILURE_RATE_SQL = """
WITH d AS (SELECT model, serial_number, date, max(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS failed
           FROM smart_daily GROUP BY 1, 2, 3)
SELECT model, CAST(count(DISTINCT serial_number) AS BIGINT) AS drives, CAST(count(*) AS BIGINT) AS drive_days,
       CAST(sum(failed) AS BIGINT) AS failures, 100.0 * sum(failed) / (count(*) / 365.0) AS afr_pct
FROM d GROUP BY model
"""


# ---------------------------------------------------------------- fleet counts


def vault_model_failures(readings: DataFrame) -> DataFrame:
    """Drives, readings and failures for every (vault, model) pair that has rows."""
    return readings.groupBy("vault_id", "model").agg(
        F.count_distinct("serial_number").alias("drives"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("failure").cast("bigint").alias("failures"),
    )


def vault_model_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """``vault_model_failures`` over the clean table of the data folder ``root``."""
    return vault_model_failures(_clean(spark, root))


VAULT_MODEL_FAILURES_SQL = """
SELECT vault_id, model, CAST(count(DISTINCT serial_number) AS BIGINT) AS drives,
       CAST(count(*) AS BIGINT) AS readings, CAST(sum(failure) AS BIGINT) AS failures
FROM smart_daily GROUP BY vault_id, model
"""


def daily_fleet_failures(readings: DataFrame) -> DataFrame:
    """Per day: distinct drives reporting, readings and summed failures."""
    return readings.groupBy("date").agg(
        F.count_distinct("serial_number").alias("drives"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("failure").cast("bigint").alias("failures"),
    )


def daily_fleet_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """``daily_fleet_failures`` over the clean table of the data folder ``root``."""
    return daily_fleet_failures(_clean(spark, root))


DAILY_FLEET_FAILURES_SQL = """
SELECT date, CAST(count(DISTINCT serial_number) AS BIGINT) AS drives, CAST(count(*) AS BIGINT) AS readings,
       CAST(sum(failure) AS BIGINT) AS failures
FROM smart_daily GROUP BY date
"""


def fleet_size_by_vault(readings: DataFrame) -> DataFrame:
    """Per vault: drives, readings, distinct models and the vault's share of all readings.

    Readings are counted per drive and model first: two distinct counts multiply the rows they read.
    The table total is a scalar subquery counting rows, which Parquet answers
    from row-group metadata without reading a column; not an unpartitioned window.
    """
    per_drive = readings.groupBy("vault_id", "serial_number", "model").agg(F.count(F.lit(1)).alias("readings"))
    sizes = per_drive.groupBy("vault_id").agg(
        F.count_distinct("serial_number").alias("drives"),
        F.sum("readings").alias("readings"),
        F.count_distinct("model").alias("models"),
    )
    total = readings.agg(F.count(F.lit(1))).scalar()
    return sizes.withColumn("share_of_readings", F.col("readings") / total)


def fleet_size_by_vault_job(spark: SparkSession, root: str) -> DataFrame:
    """``fleet_size_by_vault`` over the clean table of the data folder ``root``."""
    return fleet_size_by_vault(_clean(spark, root))


FLEET_SIZE_BY_VAULT_SQL = """
SELECT vault_id, CAST(count(DISTINCT serial_number) AS BIGINT) AS drives, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT model) AS BIGINT) AS models,
       count(*) / (SELECT count(*) FROM smart_daily) AS share_of_readings
FROM smart_daily GROUP BY vault_id
"""


def monthly_failures_by_model(readings: DataFrame) -> DataFrame:
    """Per calendar month ('yyyy-MM') and model: distinct drives reporting and summed failures."""
    return (
        readings.withColumn("month", month_text("date"))
        .groupBy("month", "model")
        .agg(F.count_distinct("serial_number").alias("drives"), F.sum("failure").cast("bigint").alias("failures"))
    )


def monthly_failures_by_model_job(spark: SparkSession, root: str) -> DataFrame:
    """``monthly_failures_by_model`` over the clean table of the data folder ``root``."""
    return monthly_failures_by_model(_clean(spark, root))


MONTHLY_FAILURES_BY_MODEL_SQL = """
SELECT strftime(date, '%Y-%m') AS month, model, CAST(count(DISTINCT serial_number) AS BIGINT) AS drives,
       CAST(sum(failure) AS BIGINT) AS failures
FROM smart_daily GROUP BY 1, 2
"""


def preview_clean_readings(readings: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the store ordered by every column, for a quick look (a per-task
    top-k merged once, no full sort)."""
    order = [F.col(c).asc() for c in ["date", "serial_number", "s9_power_on_hours", "failure", "model", "vault_id"]]
    return top_k(readings.select(*CLEAN_COLUMNS), order, n)


def preview_clean_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """``preview_clean_readings`` over the clean table of the data folder ``root``."""
    return preview_clean_readings(_clean(spark, root))


PREVIEW_CLEAN_READINGS_SQL = """
SELECT date, serial_number, model, failure, vault_id, s9_power_on_hours FROM smart_daily
ORDER BY date, serial_number, s9_power_on_hours, failure, model, vault_id LIMIT 10
"""


def failure_rate_by_hours_band(readings: DataFrame, band_hours: int = 1000) -> DataFrame:
    """Annualized failure rate per model and power-on-hours band, to tell early-life failures
    from wear-out: each distinct drive-day (its largest hours when copies disagree) falls in
    band ``floor(hours / band_hours) * band_hours``; failures count drive-days with a failure row.

    Drive-days are deduplicated first (one shuffle on model, drive, day, combined map-side),
    then counted per (model, band).
    """
    days = readings.groupBy("model", "serial_number", "date").agg(
        F.max("s9_power_on_hours").alias("hours"),
        F.max(F.when(F.col("failure") == 1, 1).otherwise(0)).alias("failed"),
    )
    banded = days.withColumn("hours_band", (F.floor(F.col("hours") / band_hours) * band_hours).cast("bigint"))
    return (
        banded.groupBy("model", "hours_band")
        .agg(
            F.count_distinct("serial_number").alias("drives"),
            F.count(F.lit(1)).alias("drive_days"),
            F.sum("failed").cast("bigint").alias("failures"),
        )
        .withColumn("afr_pct", F.lit(100.0) * F.col("failures") / (F.col("drive_days") / F.lit(365.0)))
    )


def failure_rate_by_hours_band_job(spark: SparkSession, root: str) -> DataFrame:
    """``failure_rate_by_hours_band`` over the clean table of the data folder ``root``."""
    return failure_rate_by_hours_band(_clean(spark, root))


FAILURE_RATE_BY_HOURS_BAND_SQL = """
WITH d AS (SELECT model, serial_number, date, max(s9_power_on_hours) AS hours,
                  max(CASE WHEN failure = 1 THEN 1 ELSE 0 END) AS failed
           FROM smart_daily GROUP BY 1, 2, 3)
SELECT model, CAST(floor(hours / 1000) * 1000 AS BIGINT) AS hours_band,
       CAST(count(DISTINCT serial_number) AS BIGINT) AS drives, CAST(count(*) AS BIGINT) AS drive_days,
       CAST(sum(failed) AS BIGINT) AS failures, 100.0 * sum(failed) / (count(*) / 365.0) AS afr_pct
FROM d GROUP BY 1, 2
"""


def vault_failure_bursts(readings: DataFrame, deviations: float = 3.0, min_failures: int = 2) -> DataFrame:
    """Vault-days whose failures stand out against the vault's other days: at least
    ``min_failures`` and more than ``deviations`` sample standard deviations above the mean
    daily failures of all other days the vault reported, of which there must be two.
    ``z_score`` is null when the other days do not vary.

    Daily sums per vault are one partial aggregation (a hot vault is cheap); the sums over
    the other days come from windows over that vault's days, bounded by the date span.
    """
    daily = readings.groupBy("vault_id", "date").agg(F.sum("failure").cast("bigint").alias("failures"))
    vault = Window.partitionBy("vault_id")
    f = F.col("failures")
    others = daily.select(
        "*",
        (F.count("*").over(vault) - 1).alias("_n"),
        (F.sum(f).over(vault) - f).alias("_sum"),
        (F.sum(f * f).over(vault) - f * f).alias("_squares"),
    ).where("_n >= 2")
    spread = (F.col("_n") * F.col("_squares") - F.col("_sum") * F.col("_sum")) / (F.col("_n") * (F.col("_n") - 1))
    scored = others.select(
        "date", "vault_id", "failures", (F.col("_sum") / F.col("_n")).alias("mean_failures"), F.sqrt(spread).alias("std_failures")
    )
    above = f - F.col("mean_failures")
    return scored.where((f >= min_failures) & (above > deviations * F.col("std_failures"))).select(
        "*", F.when(F.col("std_failures") > 0, above / F.nullif("std_failures", F.lit(0.0))).alias("z_score")
    )


def vault_failure_bursts_job(spark: SparkSession, root: str) -> DataFrame:
    """``vault_failure_bursts`` over the clean table of the data folder ``root``."""
    return vault_failure_bursts(_clean(spark, root))


VAULT_FAILURE_BURSTS_SQL = """
WITH d AS (SELECT vault_id, date, CAST(sum(failure) AS BIGINT) AS failures FROM smart_daily GROUP BY 1, 2),
s AS (SELECT a.date, a.vault_id, a.failures, avg(b.failures) AS mean_failures, stddev_samp(b.failures) AS std_failures
      FROM d a JOIN d b ON a.vault_id = b.vault_id AND a.date <> b.date GROUP BY ALL HAVING count(*) >= 2)
SELECT *, (failures - mean_failures) / nullif(std_failures, 0) AS z_score
FROM s WHERE failures >= 2 AND failures > mean_failures + 3.0 * std_failures
"""


def survival_by_model(readings: DataFrame, band_hours: int = 1000) -> DataFrame:
    """Kaplan-Meier survival of drives per model over power-on hours, in bands of ``band_hours``.

    Each drive is one subject: its model and hours come from its latest reading (latest
    date, then largest hours, then smallest model); a drive that failed ends at the largest
    hours of its first failure day, counted as a failure, and any other drive is censored at
    its latest hours. A drive counts from the band of its first reading, as nothing is known of
    drives that failed before they were observed. Per (model, band): at_risk = drives of the
    model first seen in this band or earlier whose end lies in this band or later, failures and censored = drives ending in the band, survival = product
    over bands up to this one of (1 - failures / at_risk).

    Drives are reduced to one row each (one partially aggregated shuffle on the drive),
    then to one row per (model, band); the running sums are windows over a model's bands,
    whose number is bounded by the hours range, so a hot model costs no more than others.
    """
    first_failure = F.min(
        F.when(F.col("failure") == 1, F.struct(F.unix_date("date").alias("d"), (-F.col("s9_power_on_hours")).alias("h")))
    )
    drives = pick_row(
        readings,
        ["serial_number"],
        [("date", "desc"), ("s9_power_on_hours", "desc"), ("model", "asc")],
        ["model", "s9_power_on_hours"],
        {"_first_failure": first_failure, "_first": F.min(F.struct("date", F.col("s9_power_on_hours").alias("h")))},
    )
    ends = drives.select(
        "model",
        F.coalesce(-F.col("_first_failure.h"), F.col("s9_power_on_hours")).alias("_end"),
        F.col("_first_failure").isNotNull().cast("int").alias("_failed"),
        F.col("_first.h").alias("_start"),
    )
    marks = ends.select(
        "model",
        F.inline(
            F.array(
                F.struct(F.col("_end").alias("_at"), F.col("_failed"), F.lit(1).alias("_ends"), F.lit(0).alias("_starts")),
                F.struct(
                    F.least("_start", "_end").alias("_at"), F.lit(0).alias("_failed"), F.lit(0).alias("_ends"), F.lit(1).alias("_starts")
                ),
            )
        ),
    )
    bands = (
        marks.groupBy("model", (F.floor(F.col("_at") / band_hours) * band_hours).cast("bigint").alias("hours_band"))
        .agg(
            F.sum("_failed").cast("bigint").alias("failures"),
            F.sum("_ends").alias("_ending"),
            F.sum("_starts").alias("_starting"),
        )
        .withColumn("censored", F.col("_ending") - F.col("failures"))
    )
    later_first = Window.partitionBy("model").orderBy(F.col("hours_band").desc())
    still_to_come = F.sum("_starting").over(later_first) - F.col("_starting")
    at_risk = bands.withColumn("at_risk", F.sum("_ending").over(later_first) - still_to_come).where("_ending > 0")
    up_to = Window.partitionBy("model").orderBy("hours_band")
    step = F.lit(1.0) - F.col("failures") / F.col("at_risk")
    survival = F.when(F.max((step <= 0).cast("int")).over(up_to) == 1, F.lit(0.0)).otherwise(
        F.exp(F.sum(F.log(F.when(step > 0, step))).over(up_to))
    )
    return at_risk.select("model", "hours_band", "at_risk", "failures", "censored", survival.alias("survival"))


def survival_by_model_job(spark: SparkSession, root: str) -> DataFrame:
    """``survival_by_model`` over the clean table of the data folder ``root``."""
    return survival_by_model(_clean(spark, root))


SURVIVAL_BY_MODEL_SQL = """
WITH r AS (
  SELECT serial_number, model, s9_power_on_hours,
         first_value(s9_power_on_hours) OVER (PARTITION BY serial_number ORDER BY date, s9_power_on_hours) AS start_hours,
         row_number() OVER (PARTITION BY serial_number ORDER BY date DESC, s9_power_on_hours DESC, model) AS rn
  FROM smart_daily),
f AS (
  SELECT serial_number, arg_min(s9_power_on_hours, (date, -s9_power_on_hours)) AS fail_hours
  FROM smart_daily WHERE failure = 1 GROUP BY serial_number),
e AS (
  SELECT r.model, coalesce(f.fail_hours, r.s9_power_on_hours) AS end_hours,
         least(r.start_hours, coalesce(f.fail_hours, r.s9_power_on_hours)) AS start_hours,
         CASE WHEN f.serial_number IS NULL THEN 0 ELSE 1 END AS failed
  FROM r LEFT JOIN f USING (serial_number) WHERE r.rn = 1),
b AS (
  SELECT model, CAST(floor(end_hours / 1000) * 1000 AS BIGINT) AS hours_band,
         CAST(sum(failed) AS BIGINT) AS failures, count(*) AS ending
  FROM e GROUP BY 1, 2),
k AS (
  SELECT b.*, (SELECT count(*) FROM e WHERE e.model = b.model AND floor(e.start_hours / 1000) * 1000 <= b.hours_band
               AND floor(e.end_hours / 1000) * 1000 >= b.hours_band) AS at_risk FROM b)
SELECT model, hours_band, CAST(at_risk AS BIGINT) AS at_risk, failures, CAST(ending - failures AS BIGINT) AS censored,
       CASE WHEN max(CASE WHEN 1.0 - failures / at_risk <= 0 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY model ORDER BY hours_band) = 1 THEN 0.0
            ELSE exp(sum(ln(CASE WHEN 1.0 - failures / at_risk > 0 THEN 1.0 - failures / at_risk END))
                     OVER (PARTITION BY model ORDER BY hours_band)) END AS survival
FROM k
"""
