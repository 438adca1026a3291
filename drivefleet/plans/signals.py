"""What S.M.A.R.T. attributes tell: what is normal for a model, which error signals come before failures, and which running
drives decline the way a failed one did."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivefleet.functions.text import parse_decimal_text
from drivefleet.operators.cleaning import clean_readings
from drivefleet.plans.ingest import CLEAN_RAW_WHERE_SQL
from drivefleet.plans.risk import attribute_days
from drivefleet.schemas import ATTRIBUTE_FIELDS
from drivefleet.session import fresh_path
from drivefleet.sources.tables import RAW_TABLE, read_table

# ---------------------------------------------------------------- what is normal for a model

# Values that a sketch keeps on each level. Quantiles are then off by about 0.3 percent of the values, and exact for fewer.
SKETCH_SIZE = 1_000


def attribute_summaries(raw: DataFrame, attributes: list[str] = ATTRIBUTE_FIELDS) -> DataFrame:
    """(model, date, attribute, readings, min, max, sketch): a summary of bounded size of each attribute's finite values.

    All attributes are summarised side by side in one pass, before they become rows, so readings are never multiplied.
    """
    delivered = [name for name in attributes if name != "s9_power_on_hours"]
    values = {name: F.col(name) if name == "s9_power_on_hours" else parse_decimal_text(name) for name in attributes}
    readings = clean_readings(raw, keep=delivered).select("model", "date", *(value.alias(name) for name, value in values.items()))

    def summary(name: str) -> Column:
        sketch = F.kll_sketch_agg_double(F.col(name), F.lit(SKETCH_SIZE))
        return F.struct(F.count(name).alias("readings"), F.min(name).alias("min"), F.max(name).alias("max"), sketch.alias("sketch"))

    wide = readings.groupBy("model", "date").agg(*(summary(name).alias(name) for name in attributes))
    rows = wide.unpivot(["model", "date"], attributes, "attribute", "summary").select("model", "date", "attribute", "summary.*")
    return rows.where(F.col("readings") > 0)


def attribute_baselines(summaries: DataFrame) -> DataFrame:
    """Count, extremes and quartiles per model, attribute and period, from ``attribute_summaries`` alone.

    Periods are months (``yyyy-MM``) and ``all``. Quartiles are values that occurred, within one percent of their rank.
    """
    parts = summaries.withColumn("period", F.explode(F.array(F.date_format("date", "yyyy-MM"), F.lit("all"))))
    merged = parts.groupBy("model", "attribute", "period").agg(
        F.sum("readings").alias("readings"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
    )
    quartiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"{p}th_percentile") for p in (25, 50, 75)]
    return merged.select("model", "attribute", "period", "readings", "min", *quartiles, "max")


def attribute_baselines_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily summaries of the raw table of ``root`` in the shared folder and answer every period from them."""
    path = fresh_path(spark, "attribute-summaries")
    attribute_summaries(read_table(spark, root, RAW_TABLE)).write.parquet(path)
    return attribute_baselines(spark.read.parquet(path))


# ---------------------------------------------------------------- signals before failures

SIGNALS = ["s5", "s10", "s183", "s187", "s188", "s189", "s196", "s197", "s198", "s199", "s200", "s223"]
SIGNAL_FIELDS = [next(name for name in ATTRIBUTE_FIELDS if name.startswith(f"{signal}_")) for signal in SIGNALS]
# Share of the failed drives that must show a set of signals for it to be listed, as one in so many.
LISTED_ONE_IN = 10


def failure_signal_rules(raw: DataFrame) -> DataFrame:
    """Sets of error signals that at least a tenth of the failed drives showed, with how often drives showing them failed.

    A drive shows a signal once its counter was above zero, up to its first failure. Each drive becomes one number with a
    bit for each signal, so after one count there are at most 4,096 rows, whatever the fleet's size, and every set's count
    is the sum over the numbers that hold all of its bits.
    """
    shown = F.lit(0)
    for bit, name in enumerate(SIGNAL_FIELDS):
        shown = shown + F.when(parse_decimal_text(name) > 0, 1 << bit).otherwise(0)
    days = clean_readings(raw, keep=SIGNAL_FIELDS).withColumn("shown", shown).groupBy("serial_number", "date").agg(
        F.bit_or("shown").alias("shown"), F.max(F.col("failure") == 1).alias("failed")
    )
    first_failure = F.min(F.when(F.col("failed"), F.col("date"))).over(Window.partitionBy("serial_number"))
    known = days.withColumn("end", first_failure).where(F.col("end").isNull() | (F.col("date") <= F.col("end")))
    drives = known.groupBy("serial_number").agg(F.bit_or("shown").alias("shown"), F.max("failed").alias("failed"))
    kinds = drives.groupBy("shown").agg(F.count("*").alias("drives"), F.count_if("failed").alias("failed_drives"))
    total = kinds.agg(F.sum("failed_drives")).scalar()
    sets = F.filter(F.sequence(F.lit(1), F.lit((1 << len(SIGNALS)) - 1)), lambda s: s.bitwiseAND(F.col("shown")) == s)
    counted = kinds.where(F.col("shown") > 0).withColumn("set", F.explode(sets)).groupBy("set").agg(
        F.sum("failed_drives").alias("failed_drives"), F.sum("drives").alias("drives")
    )
    listed = counted.where((F.col("failed_drives") > 0) & (F.col("failed_drives") * LISTED_ONE_IN >= total))
    names = F.array_compact(F.array(*(F.when(F.col("set").bitwiseAND(1 << bit) > 0, name) for bit, name in enumerate(SIGNALS))))
    return listed.select(
        F.array_join(names, ",").alias("signals"), "failed_drives", "drives", (F.col("failed_drives") / F.col("drives")).alias("confidence")
    )


def failure_signal_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """``failure_signal_rules`` over the raw table of the data folder ``root``."""
    return failure_signal_rules(read_table(spark, root, RAW_TABLE))


_SHOWN_SQL = " + ".join(
    f"CASE WHEN isfinite(TRY_CAST({name} AS DOUBLE)) AND TRY_CAST({name} AS DOUBLE) > 0 THEN {1 << bit} ELSE 0 END"
    for bit, name in enumerate(SIGNAL_FIELDS)
)
FAILURE_SIGNAL_RULES_SQL = f"""
WITH c AS (SELECT serial_number, CAST(substr(date, 1, 10) AS DATE) AS date, failure = '1' AS failed, {_SHOWN_SQL} AS shown
           FROM smart_raw WHERE {CLEAN_RAW_WHERE_SQL}),
e AS (SELECT serial_number, min(date) FILTER (WHERE failed) AS failed_on FROM c GROUP BY 1),
d AS (SELECT serial_number, bit_or(shown) AS shown, bool_or(failed) AS failed
      FROM c JOIN e USING (serial_number) WHERE failed_on IS NULL OR date <= failed_on GROUP BY 1),
s AS (SELECT s, count(*) FILTER (WHERE failed) AS failed_drives, count(*) AS drives
      FROM range(1, {1 << len(SIGNALS)}) r(s), d WHERE s & shown = s GROUP BY s)
SELECT concat_ws(',', {", ".join(f"CASE WHEN s & {1 << bit} > 0 THEN '{name}' END" for bit, name in enumerate(SIGNALS))}) AS signals,
       failed_drives, drives, failed_drives / drives AS confidence
FROM s WHERE failed_drives > 0 AND failed_drives * {LISTED_ONE_IN} >= (SELECT count(*) FROM d WHERE failed)
"""


# ---------------------------------------------------------------- drives that decline like a failed one

DECLINE_FIELDS = [
    "s5_reallocated_sector_count", "s187_reported_uncorrectable_errors", "s197_current_pending_sector", "s198_offline_uncorrectable"
]
DECLINE_DAYS = 30
ALIKE = 0.9
# Curves that are compared at a time: a block of them takes 4 MB, and their similarities to one of another block less than 40.
BLOCK_CURVES = 4096
ROWS_AT_ONCE = 1024
MOST_TASKS = 200


def decline_curves(raw: DataFrame) -> DataFrame:
    """(serial_number, failed, curve) of each drive whose counters changed: how far they rose since the first of the 30 days
    up to its first failure or else its last reading, scaled to length 1."""
    days = attribute_days(raw, DECLINE_FIELDS)
    drive = Window.partitionBy("serial_number")
    end = F.coalesce(F.min(F.when(F.col("failed"), F.col("date"))).over(drive), F.max("date").over(drive))
    placed = days.withColumn("ever", F.max("failed").over(drive)).withColumn("day", DECLINE_DAYS - 1 - F.date_diff(end, "date"))
    placed = placed.where(F.col("day").between(0, DECLINE_DAYS - 1))
    drives = placed.groupBy("serial_number").agg(
        F.max("ever").alias("failed"), F.sort_array(F.collect_list(F.struct("day", *DECLINE_FIELDS))).alias("days")
    )

    def rise(name: str) -> Column:
        known = F.filter("days", lambda d: d[name].isNotNull())
        held = F.transform(
            F.sequence(F.lit(0), F.lit(DECLINE_DAYS - 1)),
            lambda day: F.try_element_at(F.filter(known, lambda d: d["day"] <= day), F.lit(-1))[name] - F.get(known, F.lit(0))[name],
        )
        return F.transform(held, lambda v: F.coalesce(v, F.lit(0.0)))

    curves = drives.select("serial_number", "failed", F.concat(*(rise(name) for name in DECLINE_FIELDS)).alias("curve"))
    length = F.sqrt(F.aggregate("curve", F.lit(0.0), lambda total, v: total + v * v))
    curves = curves.withColumn("length", length).where(F.col("length") > 0)
    return curves.select("serial_number", "failed", F.transform("curve", lambda v: v / F.col("length")).alias("curve"))


def _blocks(curves: DataFrame, names: str, values: str) -> DataFrame:
    """The drives of ``curves`` in blocks of about ``BLOCK_CURVES``: their serial numbers in order, and their curves end to end."""

    def block(table: pa.Table) -> pa.Table:
        table = table.sort_by("serial_number")
        numbers = pc.list_flatten(table["curve"]).to_numpy()
        return pa.table({names: [table["serial_number"].to_pylist()], values: [numbers.tobytes()]})

    count = max(1, -(-curves.count() // BLOCK_CURVES))
    dealt = curves.select("serial_number", "curve", F.pmod(F.xxhash64("serial_number"), F.lit(count)).alias("block"))
    return dealt.groupBy("block").applyInArrow(block, f"{names} array<string>, {values} binary").repartition(min(count, MOST_TASKS))


def _most_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every running drive of a block, the most similar failed drive of another block, if it is alike."""
    for batch in batches:
        for row in range(batch.num_rows):
            running, curves, failed, failed_curves = (column[row] for column in batch.columns)
            ours, theirs = (np.frombuffer(x.as_buffer(), np.float64).reshape(-1, DECLINE_DAYS * len(DECLINE_FIELDS)) for x in (curves, failed_curves))
            for start in range(0, len(ours), ROWS_AT_ONCE):
                # Rounded, so that equal curves tie and the smallest serial number wins, whatever the blocks.
                similarity = np.round(ours[start : start + ROWS_AT_ONCE] @ theirs.T, 12)
                best = similarity.argmax(axis=1)
                value = similarity[np.arange(len(best)), best]
                found = np.flatnonzero(value >= ALIKE)
                yield pa.RecordBatch.from_arrays(
                    [running.values.take(pa.array(start + found)), failed.values.take(pa.array(best[found])), pa.array(value[found])],
                    ["serial_number", "failed_serial", "similarity"],
                )


def drives_declining_like_failed(raw: DataFrame) -> DataFrame:
    """(serial_number, failed_serial, similarity): running drives with the most similar failed drive, if it is alike.

    Every running drive is compared with every failed one, a block of each at a time, so a task's memory does not depend on
    the fleet's size. Failed drives with equal curves are compared once, under the smallest serial number.
    """
    path = fresh_path(raw.sparkSession, "decline-curves")
    decline_curves(raw).write.parquet(path)
    curves = raw.sparkSession.read.parquet(path)
    failed = curves.where("failed").groupBy("curve").agg(F.min("serial_number").alias("serial_number"))
    pairs = _blocks(curves.where("NOT failed"), "running", "curves").crossJoin(_blocks(failed, "failed", "failed_curves"))
    alike = pairs.mapInArrow(_most_alike, "serial_number string, failed_serial string, similarity double")
    best = alike.groupBy("serial_number").agg(F.min(F.struct((-F.col("similarity")).alias("far"), "failed_serial")).alias("best"))
    return best.select("serial_number", F.col("best.failed_serial"), F.least(-F.col("best.far"), F.lit(1.0)).alias("similarity"))


def drives_declining_like_failed_job(spark: SparkSession, root: str) -> DataFrame:
    """``drives_declining_like_failed`` over the raw table of the data folder ``root``."""
    return drives_declining_like_failed(read_table(spark, root, RAW_TABLE))
