"""Ranking, shares, pivots and stacking over aggregated rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as a per-task top-k then a final merge
    (``TakeOrderedAndProject``), never a full sort."""
    return df.orderBy(*order).limit(k)


def percent_share(df: DataFrame, col: str, name: str) -> DataFrame:
    """Add ``name`` = 100 * col / sum(col) over all rows.

    The total is a scalar subquery (one small aggregate job whose value is
    inlined), so rows are never gathered into one partition as an unpartitioned
    window would do.
    """
    total = df.agg(F.sum(col)).scalar()
    return df.withColumn(name, F.lit(100.0) * F.col(col) / total)


def latest_pivot(
    df: DataFrame,
    row: str,
    column: str,
    value: str,
    order: str,
    names: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per ``row`` with one column per listed ``column`` value holding ``value`` of the
    row with the largest ``order`` (ties: largest value). Missing cells are null; unlisted
    column values are ignored but still give their ``row`` a row.

    Written as one conditional aggregation, so it needs no pass to discover the column values.
    """
    aliases = dict(aliases or {})
    cells = [
        F.max(F.when(F.col(column) == F.lit(name), F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))[
            "v"
        ].alias(aliases.get(name, name))
        for name in names
    ]
    return df.groupBy(row).agg(*cells)


def stack_cohorts(frames: Mapping[object, DataFrame], label: str) -> DataFrame:
    """Stack per-cohort summaries into one table with a ``label`` column naming the cohort."""
    out: DataFrame | None = None
    for key, frame in frames.items():
        tagged = frame.select(F.lit(key).alias(label), "*")
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("no cohorts to stack")
    return out


def global_row_number(
    df: DataFrame,
    order: Sequence[tuple[str, str]],
    name: str,
    split_width: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row under ``order`` [(column, 'asc'|'desc'), ...].

    A plain ``row_number()`` over an unpartitioned window sends every row to
    one task. Here rows are split into blocks that follow the order: by the
    first order column and, with ``split_width``, by ranges of ``split_width``
    values of the second (numeric) order column, so a first-column value
    shared by many rows is cut into blocks of bounded size. One small
    aggregate counts the rows of each block, a running sum over those counts
    (one row per block) gives each block's offset, and rows are numbered
    inside their block. The order must be total (the last columns a unique
    key) for the result to be deterministic.
    """

    def directed(c: Column, d: str) -> Column:
        return c.asc() if d == "asc" else c.desc()

    first, direction = order[0]
    blocks = [F.col(first).alias("_b0")]
    block_order = [directed(F.col("_b0"), direction)]
    if split_width:
        second, second_direction = order[1]
        blocks.append(F.floor(F.col(second) / F.lit(split_width)).alias("_b1"))
        block_order.append(directed(F.col("_b1"), second_direction))
    keyed = df.select("*", *blocks)
    block_keys = [c for c in ("_b0", "_b1") if c in keyed.columns]
    counts = keyed.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        *block_keys,
        (F.sum("_rows").over(Window.orderBy(*block_order)) - F.col("_rows")).alias("_offset"),
    )
    rest = [directed(F.col(c), d) for c, d in order[1:]] or [directed(F.col(first), direction)]
    numbered = keyed.withColumn("_pos", F.row_number().over(Window.partitionBy(*block_keys).orderBy(*rest)))
    return numbered.join(offsets, block_keys).select(
        *df.columns, (F.col("_offset") + F.col("_pos")).cast("bigint").alias(name)
    )


def last_not_null(df: DataFrame, keys: Sequence[str], col: str, order: str, name: str | None = None) -> DataFrame:
    """Per group of ``keys`` (all rows when empty), the value of ``col`` from the row with the
    largest ``order`` among rows where ``col`` is not null; ties take the largest value."""
    picked = F.max(F.when(F.col(col).isNotNull(), F.struct(F.col(order).alias("o"), F.col(col).alias("v"))))["v"]
    return df.groupBy(*keys).agg(picked.alias(name or col))


def rows_to_columns(df: DataFrame, name: str, value: str, names: Sequence[str]) -> DataFrame:
    """Turn (name, value) rows into one wide row with a column per listed name (null when absent).

    The names are given, so no pass is spent discovering them.
    """
    return df.groupBy().pivot(name, list(names)).agg(F.max(value))
