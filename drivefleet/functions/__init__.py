"""Column expressions used across the telemetry jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation on the executors.
"""

from drivefleet.functions.dates import format_day, format_timestamp, month_text, parse_day_first
from drivefleet.functions.labels import encode_enum, failure_label, label_values
from drivefleet.functions.text import (
    fits_int_text,
    is_day_text,
    is_double_text,
    is_failure_text,
    is_finite_decimal_text,
    is_header,
    is_hours_text,
    is_int32_text,
    is_plain_day_text,
    parse_day_text,
    parse_decimal_text,
)

__all__ = [
    "encode_enum",
    "failure_label",
    "fits_int_text",
    "format_day",
    "format_timestamp",
    "is_day_text",
    "is_double_text",
    "is_failure_text",
    "is_finite_decimal_text",
    "is_header",
    "is_hours_text",
    "is_int32_text",
    "is_plain_day_text",
    "label_values",
    "month_text",
    "parse_day_first",
    "parse_day_text",
    "parse_decimal_text",
]
