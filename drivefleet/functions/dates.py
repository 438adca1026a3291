"""Date rendering and parsing used by the result tables and the run log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_day(c: Column | str) -> Column:
    """Render a date as day-first text 'dd-MM-yyyy'."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def parse_day_first(c: Column | str) -> Column:
    """Parse day-first text 'dd-MM-yyyy' back into a date; null for other text."""
    return F.try_to_date(_col(c), "dd-MM-yyyy")


def format_timestamp(c: Column | str) -> Column:
    """Render a timestamp as ISO text to the second with no zone, 'yyyy-MM-ddTHH:mm:ss'."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss")


def month_text(c: Column | str) -> Column:
    """The calendar month of a date as 'yyyy-MM'."""
    return F.date_format(_col(c), "yyyy-MM")
