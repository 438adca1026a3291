"""Attribute baselines, signal rules and similar declines against exact versions of the same rules."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from drivefleet.functions.text import parse_decimal_text
from drivefleet.operators.cleaning import clean_readings
from drivefleet.plans import signals
from drivefleet.plans.risk import attribute_days
from tests.conftest import assert_same_rows, data_folder, rows_of


def raw_table(spark, folder):
    return spark.read.parquet(f"{data_folder(folder)}/smart_raw.parquet")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_baselines_are_within_one_percent_of_their_rank(spark, folder):
    names = [name for name in signals.ATTRIBUTE_FIELDS if name != "s9_power_on_hours"]
    clean = clean_readings(raw_table(spark, folder), keep=names)
    table = clean.select("model", "date", "s9_power_on_hours", *(parse_decimal_text(name).alias(name) for name in names)).toPandas()
    values = defaultdict(list)
    for name in signals.ATTRIBUTE_FIELDS:
        for model, date, value in table[["model", "date", name]].dropna().itertuples(index=False):
            values[model, name, f"{date:%Y-%m}"].append(value)
            values[model, name, "all"].append(value)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in signals.attribute_baselines_job(spark, data_folder(folder)).collect()}
    assert found.keys() == values.keys()
    for key, (n, least, *quartiles, most) in found.items():
        own = np.sort(values[key])
        assert (n, least, most) == (len(own), own[0], own[-1])
        for p, value in zip((0.25, 0.5, 0.75), quartiles):
            first, last = np.searchsorted(own, value, "left") + 1, np.searchsorted(own, value, "right")
            assert last >= first and first - math.ceil(0.01 * n) <= math.ceil(p * n) <= last + math.ceil(0.01 * n), key


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_signal_rules_match_sql(spark, folder):
    assert_same_rows(signals.failure_signal_rules_job(spark, data_folder(folder)), signals.FAILURE_SIGNAL_RULES_SQL, data_folder(folder))


def plain_curve(days: list[tuple]) -> np.ndarray:
    """The 120 numbers of one drive from its (date, failed, four counters) rows."""
    failed = [d for d, f, *_ in days if f]
    end = min(failed) if failed else max(d for d, *_ in days)
    curve = np.zeros((4, 30))
    for k in range(4):
        first = last = None
        held = {29 - (end - d).days: v[k] for d, _, *v in days if 0 <= (end - d).days < 30 and v[k] is not None}
        for day in range(30):
            last = held.get(day, last)
            first = last if first is None else first
            curve[k, day] = 0 if last is None else last - first
    return curve.ravel()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_similar_declines_against_all_pairs(spark, folder):
    raw, drives = raw_table(spark, folder), defaultdict(list)
    for serial, *day in map(tuple, attribute_days(raw, signals.DECLINE_FIELDS).collect()):
        drives[serial].append(day)
    curves = {serial: plain_curve(days) for serial, days in drives.items()}
    curves = {serial: curve / np.linalg.norm(curve) for serial, curve in curves.items() if curve.any()}
    failed = {serial for serial, days in drives.items() if any(f for _, f, *_ in days)}
    wanted = {s for s, c in curves.items() if s not in failed and any(c @ curves[f] >= 0.9 for f in failed & curves.keys())}
    found = {r.serial_number: r for r in signals.drives_declining_like_failed(raw).collect()}
    assert wanted and found.keys() <= wanted and len(found) >= 0.9 * len(wanted)
    for serial, row in found.items():
        assert row.failed_serial in failed
        assert row.similarity == pytest.approx(curves[serial] @ curves[row.failed_serial]) and row.similarity >= 0.9


def test_similar_declines_do_not_depend_on_the_blocks(spark, monkeypatch):
    whole = rows_of(signals.drives_declining_like_failed(raw_table(spark, "sf0.01")).toPandas())
    monkeypatch.setattr(signals, "BLOCK_CURVES", 7)
    assert whole and rows_of(signals.drives_declining_like_failed(raw_table(spark, "sf0.01")).toPandas()) == whole


def test_no_readings(spark):
    empty = raw_table(spark, "odd").limit(0)
    assert signals.attribute_baselines(signals.attribute_summaries(empty)).count() == 0
    assert signals.failure_signal_rules(empty).count() == signals.drives_declining_like_failed(empty).count() == 0
