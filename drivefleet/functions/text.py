r"""Validation and parsing of raw report text.

The raw feed delivers every field as text. These predicates decide whether a
field is well formed; they never raise on bad text (ANSI casts would), and a
null input gives ``False`` so they can be combined freely in filters.

Patterns end with ``\z`` (the very end of the text): ``$`` would also accept a
trailing line break, which casts then trim away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD', optionally followed by 'T' and a time of day such as 00:00:00.000000.
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?)?\z"
# One or more ASCII digits, nothing else.
DIGITS_PATTERN = r"^[0-9]+\z"
# Optional sign, digits, optional fraction.
HOURS_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# A decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Optional minus sign then ASCII digits.
SIGNED_DIGITS_PATTERN = r"^-?[0-9]+\z"
# A decimal number with optional fraction and exponent, or the text NaN.
DOUBLE_TEXT_PATTERN = r"^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"
# Exactly 'YYYY-MM-DD'.
PLAIN_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matches(c: Column | str, pattern: str) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(pattern), F.lit(False))


def is_header(vault_id: Column | str = "vault_id") -> Column:
    """True for a header line left inside a file: its vault_id is the text 'vault_id'."""
    return _col(vault_id).eqNullSafe(F.lit("vault_id"))


def parse_day_text(c: Column | str) -> Column:
    """The calendar day of a 'YYYY-MM-DD[Thh:mm[:ss[.f]]]' text, or null when it is not one."""
    c = _col(c)
    return F.when(_matches(c, DAY_TEXT_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def is_day_text(c: Column | str) -> Column:
    """True when the text names a real calendar day, optionally with a time of day."""
    return parse_day_text(c).isNotNull()


def is_plain_day_text(c: Column | str) -> Column:
    """True for exactly 'YYYY-MM-DD' naming a real calendar day."""
    c = _col(c)
    return _matches(c, PLAIN_DAY_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def is_failure_text(c: Column | str) -> Column:
    """True for exactly '0' or '1'."""
    return F.coalesce(_col(c).isin("0", "1"), F.lit(False))


def is_int32_text(c: Column | str) -> Column:
    """True for one or more ASCII digits whose value fits a 32-bit signed integer."""
    c = _col(c)
    return _matches(c, DIGITS_PATTERN) & c.try_cast("int").isNotNull()


def is_hours_text(c: Column | str) -> Column:
    """True for an optional sign, digits and an optional fraction ('NaN' is not hours)."""
    return _matches(c, HOURS_PATTERN)


def parse_decimal_text(c: Column | str) -> Column:
    """The value of a finite decimal number text, else null ('NaN', 'inf' and junk are missing)."""
    c = _col(c)
    value = c.try_cast("double")
    return F.when(_matches(c, DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def is_finite_decimal_text(c: Column | str) -> Column:
    """True when the text parses as a finite decimal number."""
    return parse_decimal_text(c).isNotNull()


def fits_int_text(c: Column | str, bits: int) -> Column:
    """True for '-'? digits whose value fits a signed integer of ``bits`` bits."""
    c = _col(c)
    target = "int" if bits == 32 else "bigint"
    return _matches(c, SIGNED_DIGITS_PATTERN) & c.try_cast(target).isNotNull()


def is_double_text(c: Column | str) -> Column:
    """True for a decimal number with optional fraction and exponent, or 'NaN'."""
    return _matches(c, DOUBLE_TEXT_PATTERN)
