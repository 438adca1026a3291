"""Choosing one row per key by an explicit, fully tie-broken order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ascending_key(df: DataFrame, name: str, direction: str) -> Column:
    """A column that sorts ascending the way ``name`` sorts in ``direction``."""
    c = F.col(name)
    if direction == "asc":
        return c
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.NumericType):
        return -c
    raise ValueError(f"descending order on {dtype.simpleString()} column {name!r} is not supported")


def _recover(df: DataFrame, name: str, direction: str, key: Column) -> Column | None:
    """The original value of ``name`` from its ascending key, or None when it cannot be undone."""
    if direction == "asc":
        return key
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(-key)
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(-key)
    if isinstance(dtype, T.NumericType):
        return (-key).cast(dtype)
    return None


def pick_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    payload: Sequence[str],
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per ``keys``: the first row under ``order`` [(column, 'asc'|'desc'), ...].

    Written as ``min(struct(order keys..., payload...))`` so Spark aggregates
    partially before the shuffle (one candidate per key per task) instead of
    moving and sorting every row of a key, which matters for hot keys. The
    result does not depend on row order or partitioning. Payload columns that
    are also order columns are read back from their keys rather than carried
    twice, which keeps the compared struct narrow. ``extra`` aggregates
    (name -> expression) are computed in the same pass.
    """
    sort_fields = [_ascending_key(df, name, d).alias(f"_k{i}") for i, (name, d) in enumerate(order)]
    positions = {name: (i, d) for i, (name, d) in enumerate(order)}
    picked: list[Column] = []
    carried: list[Column] = []
    for name in payload:
        if name in positions:
            i, direction = positions[name]
            value = _recover(df, name, direction, F.col(f"_best._k{i}"))
            if value is not None:
                picked.append(value.alias(name))
                continue
        carried.append(F.col(name).alias(name))
        picked.append(F.col(f"_best.{name}").alias(name))
    best = F.min(F.struct(*sort_fields, *carried)).alias("_best")
    extra = dict(extra or {})
    aggs = [best, *[c.alias(name) for name, c in extra.items()]]
    return df.groupBy(*keys).agg(*aggs).select(*keys, *picked, *extra)
