"""Cleaning of raw drive reports into the six typed columns.

A raw row is kept when every rule passes; otherwise the first failing rule,
in ``REJECT_REASONS`` order, is its reason. Cleaning is a narrow
transformation (filter + casts), so it never shuffles and runs in one
code-generated stage next to the scan.

The rules also accept a frame whose columns already carry the clean types,
so cleaning a clean table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivefleet.functions.text import is_day_text, is_failure_text, is_header, is_hours_text, is_int32_text
from drivefleet.schemas import KEPT_FIELDS

# Reasons a raw row is rejected, in the order the rules are applied.
REJECT_REASONS = [
    "header",
    "bad_date",
    "missing_serial",
    "missing_model",
    "bad_failure",
    "bad_vault_id",
    "bad_hours",
]


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _rules(df: DataFrame) -> dict[str, Column]:
    """Per kept column, true when its value passes its rule (never null)."""
    col = F.col
    rules: dict[str, Column] = {
        "serial_number": col("serial_number").isNotNull(),
        "model": col("model").isNotNull(),
    }
    rules["date"] = is_day_text("date") if _is_text(df, "date") else col("date").isNotNull()
    rules["failure"] = (
        is_failure_text("failure") if _is_text(df, "failure") else F.coalesce(col("failure").isin(0, 1), F.lit(False))
    )
    rules["vault_id"] = is_int32_text("vault_id") if _is_text(df, "vault_id") else col("vault_id").isNotNull()
    hours = col("s9_power_on_hours")
    rules["s9_power_on_hours"] = (
        is_hours_text(hours) if _is_text(df, "s9_power_on_hours") else hours.isNotNull() & ~F.isnan(hours)
    )
    return rules


def _values(df: DataFrame) -> dict[str, Column]:
    """Per kept column, its typed value; exact wherever the column's rule passes, so after a
    filter on the rules plain casts suffice and the rules are not evaluated twice."""
    date = F.substring("date", 1, 10) if _is_text(df, "date") else F.col("date")
    return {
        "date": date.cast("date"),
        "serial_number": F.col("serial_number"),
        "model": F.col("model"),
        "failure": F.col("failure").cast("int"),
        "vault_id": F.col("vault_id").cast("int"),
        "s9_power_on_hours": F.col("s9_power_on_hours").cast("double"),
    }


def _typed(df: DataFrame) -> dict[str, Column]:
    """Typed value of each kept column; null when the value does not pass its rule."""
    rules, values = _rules(df), _values(df)
    return {name: F.when(rules[name], values[name]) for name in KEPT_FIELDS}


def _reason(df: DataFrame, typed: dict[str, Column]) -> Column:
    header = is_header("vault_id") if _is_text(df, "vault_id") else F.lit(False)
    checks = [
        ("header", header),
        ("bad_date", typed["date"].isNull()),
        ("missing_serial", typed["serial_number"].isNull()),
        ("missing_model", typed["model"].isNull()),
        ("bad_failure", typed["failure"].isNull()),
        ("bad_vault_id", typed["vault_id"].isNull()),
        ("bad_hours", typed["s9_power_on_hours"].isNull()),
    ]
    reason: Column = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def assess_readings(raw: DataFrame) -> DataFrame:
    """Add ``_reason`` (null for a clean row) and the typed kept columns prefixed with ``_``."""
    typed = _typed(raw)
    cols = [typed[name].alias(f"_{name}") for name in KEPT_FIELDS]
    return raw.select("*", *cols).withColumn("_reason", _reason(raw, typed))


def clean_readings(raw: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rows that pass every rule, as the six typed columns plus the ``keep`` columns unchanged.

    Repeated rows stay; nothing is deduplicated. The rules are evaluated once,
    in the filter; the projection then only casts.
    """
    passes = ~is_header("vault_id") if _is_text(raw, "vault_id") else F.lit(True)
    for rule in _rules(raw).values():
        passes = passes & rule
    values = _values(raw)
    return raw.where(passes).select(*[values[name].alias(name) for name in KEPT_FIELDS], *keep)


def quarantined_readings(raw: DataFrame, keep: list[str] | tuple[str, ...] = ("src_file",)) -> DataFrame:
    """Rows that cleaning rejects: ``keep`` columns, the six kept fields as raw text, and the reason."""
    typed = _typed(raw)
    reason = _reason(raw, typed)
    text = [F.col(name).cast("string").alias(name) for name in KEPT_FIELDS]
    return raw.select(*keep, *text, reason.alias("reason")).where(F.col("reason").isNotNull())
