"""Reusable DataFrame -> DataFrame operators of the telemetry jobs."""

from drivefleet.operators.cleaning import REJECT_REASONS, assess_readings, clean_readings, quarantined_readings
from drivefleet.operators.quantiles import approx_quantiles, exact_quantiles
from drivefleet.operators.rows import pick_row
from drivefleet.operators.shaping import (
    global_row_number,
    last_not_null,
    latest_pivot,
    percent_share,
    rows_to_columns,
    stack_cohorts,
    top_k,
)

__all__ = [
    "REJECT_REASONS",
    "approx_quantiles",
    "assess_readings",
    "clean_readings",
    "exact_quantiles",
    "global_row_number",
    "last_not_null",
    "latest_pivot",
    "percent_share",
    "pick_row",
    "quarantined_readings",
    "rows_to_columns",
    "stack_cohorts",
    "top_k",
]
