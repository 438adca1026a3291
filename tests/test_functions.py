"""Column functions, small operators and sources on rows built here (including malformed text)."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from drivefleet.functions import (
    encode_enum,
    failure_label,
    format_day,
    format_timestamp,
    is_day_text,
    is_finite_decimal_text,
    is_hours_text,
    is_int32_text,
    label_values,
    parse_day_first,
    parse_decimal_text,
)
from drivefleet.operators.shaping import last_not_null, rows_to_columns, stack_cohorts
from drivefleet.plans.reports import report_failure_levels_wide
from drivefleet.sources.files import read_csv_inferred


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_text_predicates(spark):
    # Made-up field texts, malformed on purpose, as they appear in a dirty raw feed.
    assert one_col(spark, ["2024-02-29", "2023-02-29", "2024-02-29T00:00:00.000000", "2024-2-9", "date", None], is_day_text) == [
        True, False, True, False, False, False]
    assert one_col(spark, ["12", "0012", "2147483647", "2147483648", "1016.0", "v12", "N/A", "-1", None], is_int32_text) == [
        True, True, True, False, False, False, False, False, False]
    assert one_col(spark, ["1234.5", "0.0", "-3", "+3.25", "NaN", "1e3", "12.", "", None], is_hours_text) == [
        True, True, True, True, False, False, False, False, False]
    assert one_col(spark, ["7614.0", "1e2", "NaN", "inf", "x", None], is_finite_decimal_text) == [
        True, True, False, False, False, False]
    assert one_col(spark, ["42.5", "NaN"], parse_decimal_text) == [42.5, None]


def test_dates_and_labels(spark):
    df = spark.createDataFrame([(datetime.date(2023, 4, 1), datetime.datetime(2024, 6, 13, 10, 5, 7), 1, "04-01-2023")],
                               "d date, t timestamp, f int, s string")
    row = df.select(
        format_day("d"), format_timestamp("t"), failure_label("f"), parse_day_first("s"),
        label_values(F.col("f"), [("^0$", "0 Failure"), ("^1$", "1 Failure")]),
        encode_enum(F.lit("CSV"), ["Parquet", "CSV"]), encode_enum(F.lit("JSON"), ["Parquet", "CSV"]),
    ).first()
    assert tuple(row) == ("01-04-2023", "2024-06-13T10:05:07", "1 Failure", datetime.date(2023, 1, 4), "1 Failure", 1, None)


def test_last_not_null_skips_missing_values(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, None), ("a", 2, 3.0), ("b", 1, None)], "k string, o int, v double")
    assert sorted(tuple(r) for r in last_not_null(df, ["k"], "v", "o").collect()) == [("a", 3.0), ("b", None)]


def test_rows_to_columns_and_stacking(spark):
    levels = spark.createDataFrame([("2 Failure", 27), ("4 Failure", 1)], "label string, vault_days long")
    assert tuple(report_failure_levels_wide(levels).first()) == (27, None, 1)
    assert tuple(rows_to_columns(levels, "label", "vault_days", ["4 Failure"]).first()) == (1,)
    a = spark.createDataFrame([(1.0,)], "m double")
    b = spark.createDataFrame([(2.0,)], "m double")
    assert sorted(tuple(r) for r in stack_cohorts({1: a, 0: b}, "failure").collect()) == [(0, 2.0), (1, 1.0)]


def test_read_csv_inferred(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "d.csv"), "w") as f:
        f.write("date,vault_id,s9_power_on_hours,extra\n2024-10-01,7,12.5,x\n2024-10-02,8,0.0,y\n")
    df = read_csv_inferred(spark, folder, ["vault_id", "s9_power_on_hours"])
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double"]


def test_shuffle_partitions_scale_with_input():
    from drivefleet.session import PARTITION_BYTES, shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 100 * 1024**4 // PARTITION_BYTES
