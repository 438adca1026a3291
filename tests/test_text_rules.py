"""Property test: the Spark text rules agree with plain-Python statements of the same rules
on generated texts, near-valid ones included (bad days, overflow, signs, trailing breaks)."""

from __future__ import annotations

import datetime
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drivefleet.functions.text import (
    is_day_text,
    is_double_text,
    is_finite_decimal_text,
    is_hours_text,
    is_int32_text,
)

DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?)?")
DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")


def py_day(s: str) -> bool:
    if not DAY.fullmatch(s):
        return False
    try:
        datetime.date(int(s[0:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return False
    return True


def py_int32(s: str) -> bool:
    return bool(re.fullmatch(r"[0-9]+", s)) and int(s) <= 2**31 - 1


def py_hours(s: str) -> bool:
    return bool(re.fullmatch(r"[+-]?[0-9]+([.][0-9]+)?", s))


def py_finite_decimal(s: str) -> bool:
    return bool(DECIMAL.fullmatch(s)) and math.isfinite(float(s))


def py_double(s: str) -> bool:
    return s == "NaN" or bool(DECIMAL.fullmatch(s))


near_days = st.from_regex(
    r"\A(1[0-9]|20)[0-9]{2}-[01][0-9]-[0-3][0-9](T[0-2][0-9]:[0-6][0-9](:[0-6][0-9](\.[0-9]{1,6})?)?)?\n?\Z"
)
near_numbers = st.from_regex(r"\A[+-]?[0-9]{0,12}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?\n?\Z")
fragments = st.lists(
    st.sampled_from(["1", "0", "9", "12", "-", "+", ".", "T", ":", " ", "\n", "e", "NaN", "v", "2024-02-29", "N/A"]),
    max_size=6,
).map("".join)
texts = st.lists(st.one_of(near_days, near_numbers, fragments), min_size=150, max_size=150)

RULES = [
    ("day", is_day_text, py_day),
    ("int32", is_int32_text, py_int32),
    ("hours", is_hours_text, py_hours),
    ("finite_decimal", is_finite_decimal_text, py_finite_decimal),
    ("double", is_double_text, py_double),
]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(values=texts)
def test_spark_rules_match_python_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select("x", *[rule(F.col("x")).alias(name) for name, rule, _ in RULES]).collect()
    for row in rows:
        for name, _, python_rule in RULES:
            assert row[name] == python_rule(row.x), (name, repr(row.x))


def py_reason(date, serial, model, failure, vault, hours):
    """The first failing cleaning rule of a raw row, or None for a clean row."""
    if vault == "vault_id":
        return "header"
    if date is None or not py_day(date):
        return "bad_date"
    if serial is None:
        return "missing_serial"
    if model is None:
        return "missing_model"
    if failure not in ("0", "1"):
        return "bad_failure"
    if vault is None or not py_int32(vault):
        return "bad_vault_id"
    if hours is None or not py_hours(hours):
        return "bad_hours"
    return None


# Made-up raw field values, valid and malformed, for generated rows.
raw_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["date", "2024-10-01", "2024-02-30", "2024-10-01T00:00:00.000000", "01-10-2024"]), near_days),
        st.one_of(st.none(), st.sampled_from(["S1", "S-2", "serial_number", " S3"])),
        st.one_of(st.none(), st.sampled_from(["M A", "M A ", "model"])),
        st.one_of(st.none(), st.sampled_from(["0", "1", "2", "failure", " 1", "1.0"])),
        st.one_of(st.none(), st.sampled_from(["7", "0012", "vault_id", "v7", "7.0", "N/A", "2147483648", "7\n"])),
        st.one_of(st.none(), st.sampled_from(["0.0", "12.5", "NaN", "-3", "s9_power_on_hours", "1e3", "12.5\n"]), near_numbers),
    ),
    min_size=1,
    max_size=120,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(rows=raw_rows)
def test_cleaning_reasons_match_the_rules(spark, rows):
    from drivefleet.operators.cleaning import clean_readings, quarantined_readings

    cols = ["date", "serial_number", "model", "failure", "vault_id", "s9_power_on_hours"]
    tagged = [(*r, f"f{i}") for i, r in enumerate(rows)]
    df = spark.createDataFrame(tagged, ", ".join(f"{c} string" for c in [*cols, "src_file"]))
    reasons = {r.src_file: r.reason for r in quarantined_readings(df).collect()}
    kept = {r.src_file: r for r in clean_readings(df, keep=("src_file",)).collect()}
    for *values, tag in tagged:
        want = py_reason(*values)
        assert reasons.get(tag) == want, (values, reasons.get(tag), want)
        assert (tag in kept) == (want is None)
        if want is None:
            row = kept[tag]
            assert row.date == datetime.date(int(values[0][:4]), int(values[0][5:7]), int(values[0][8:10]))
            assert (row.failure, row.vault_id, row.s9_power_on_hours) == (int(values[3]), int(values[4]), float(values[5]))
            assert (row.serial_number, row.model) == (values[1], values[2])
