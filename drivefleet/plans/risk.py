"""Risk of a drive failing within two weeks, learned from how its attributes rose before earlier failures."""

from __future__ import annotations

import datetime
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivefleet.functions.text import parse_decimal_text
from drivefleet.operators.cleaning import clean_readings
from drivefleet.schemas import ATTRIBUTE_FIELDS
from drivefleet.session import fresh_path
from drivefleet.sources.tables import RAW_TABLE, read_table

LEARN_UNTIL = datetime.date(2024, 11, 30)
HORIZON_DAYS = 14
HISTORY_DAYS = 14
# Drive-days of each outcome that the model is fitted on at most, picked by a hash of drive and day.
FITTED_DAYS = 1_000_000


def attribute_days(raw: DataFrame, attributes: list[str] = ATTRIBUTE_FIELDS) -> DataFrame:
    """(serial_number, date, failed, attributes): one row per drive and day with a clean reading, each attribute as the
    largest finite number reported that day. Copies change nothing."""
    delivered = [name for name in attributes if name != "s9_power_on_hours"]
    values = {name: F.col(name) if name == "s9_power_on_hours" else parse_decimal_text(name) for name in attributes}
    return clean_readings(raw, keep=delivered).groupBy("serial_number", "date").agg(
        F.max(F.col("failure") == 1).alias("failed"), *(F.max(value).alias(name) for name, value in values.items())
    )


def attribute_rises(days: DataFrame, attributes: list[str] = ATTRIBUTE_FIELDS) -> DataFrame:
    """Each drive-day with a vector ``rises``: how far every attribute stands above its least value of the last two weeks,
    on a logarithmic scale. Only the drive's own earlier days count."""
    recent = Window.partitionBy("serial_number").orderBy(F.unix_date("date")).rangeBetween(1 - HISTORY_DAYS, 0)

    def rise(name: str) -> Column:
        return F.coalesce(F.log1p(F.last(name, ignorenulls=True).over(recent) - F.min(name).over(recent)), F.lit(0.0))

    named = days.select("serial_number", "date", "failed", *(rise(name).alias(name) for name in attributes))
    return VectorAssembler(inputCols=attributes, outputCol="rises").transform(named).select("serial_number", "date", "failed", "rises")


def labelled_days(rises: DataFrame, until: datetime.date) -> DataFrame:
    """(serial_number, date, rises, label) of the days up to ``until`` whose outcome was known by then.

    The label is 1 if the drive failed within the next two weeks. Days from the first failure on are left out, and so are
    days too late for two weeks to have passed.
    """
    known = rises.where(F.col("date") <= F.lit(until))
    first_failure = F.min(F.when(F.col("failed"), F.col("date"))).over(Window.partitionBy("serial_number"))
    ahead = F.date_diff(first_failure, "date")
    label = F.when(ahead.isNull() | (ahead > HORIZON_DAYS), 0.0).when(ahead > 0, 1.0)
    passed = F.date_diff(F.lit(until), "date") >= HORIZON_DAYS
    return known.withColumn("label", label).where((F.col("label") == 1) | (F.col("label") == 0) & passed)


def predict_drive_failures(raw: DataFrame, learn_until: datetime.date = LEARN_UNTIL) -> DataFrame:
    """(serial_number, date, risk) for every drive and day after ``learn_until`` with a clean reading.

    The rises are written once and serve both the fit and the scores. A logistic model is fitted on at most ``FITTED_DAYS``
    drive-days of each outcome, weighted by how many they stand for. Without failures to learn from all risks are 0.
    """
    path = fresh_path(raw.sparkSession, "attribute-rises")
    attribute_rises(attribute_days(raw)).write.parquet(path)
    rises = raw.sparkSession.read.parquet(path)
    scored = rises.where(F.col("date") > F.lit(learn_until))
    labelled = labelled_days(rises, learn_until)
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return scored.select("serial_number", "date", F.lit(0.0).alias("risk"))
    parts = {label: math.ceil(count / FITTED_DAYS) for label, count in counts.items()}
    part = F.when(F.col("label") == 1, parts[1.0]).otherwise(parts[0.0])
    # Both outcomes weigh the same in total: what counts is the order of risks.
    weight = F.when(F.col("label") == 1, parts[1.0] / counts[1.0]).otherwise(parts[0.0] / counts[0.0])
    sample = labelled.where(F.pmod(F.xxhash64("serial_number", "date"), part) == 0).withColumn("weight", weight)
    fit = LogisticRegression(featuresCol="rises", weightCol="weight", regParam=0.01, maxIter=50).fit(sample)
    chances = fit.transform(scored).select("serial_number", "date", vector_to_array("probability")[1].alias("risk"))
    return chances


def predict_drive_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """``predict_drive_failures`` over the raw table of the data folder ``root``."""
    return predict_drive_failures(read_table(spark, root, RAW_TABLE))
