"""Labels and codes for the dashboard panel tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def failure_label(c: Column | str) -> Column:
    """Label a failure value or level: 1 becomes '1 Failure', 0 becomes '0 Failure'."""
    return F.concat(_col(c).cast("string"), F.lit(" Failure"))


def label_values(c: Column | str, rules: Sequence[tuple[str, str]], default: Column | None = None) -> Column:
    """Map text to labels by the first matching regex of ``rules`` (pattern, label)."""
    c = _col(c).cast("string")
    out = default if default is not None else c
    for pattern, label in reversed(list(rules)):
        out = F.when(c.rlike(pattern), F.lit(label)).otherwise(out)
    return out


def encode_enum(c: Column | str, values: Sequence[str]) -> Column:
    """0-based position of the value in ``values``; null when it is not listed."""
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), _col(c).cast("string"))
    return F.when(pos > 0, pos - 1)
