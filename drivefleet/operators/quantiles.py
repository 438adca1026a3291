"""Exact and approximate order statistics per group.

``exact_quantiles`` returns the observed value at a 1-based rank such as
``max(1, ceil(p * n))`` of each group's ascending values. Rows are first counted
per distinct value, combined before the shuffle, so a group with most of the rows
costs no more than another; a running count over the distinct values then gives the
value at each rank. A window holds one range of values of a group, never a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values are counted on within ranges of this width.
RANGE_WIDTH = 4096.0


def _rank(p: float, n: Column, rule: str) -> Column:
    scaled = F.lit(p).cast("decimal(20,12)") * n.cast("decimal(20,0)")
    r = F.ceil(scaled) if rule == "ceil" else F.floor(scaled)
    return F.greatest(F.lit(1).cast("bigint"), r.cast("bigint"))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    rule: str = "ceil",
    width: float = RANGE_WIDTH,
) -> DataFrame:
    """Per group of ``keys``: ``n``, ``min``, ``max`` and, for each p, the observed value at
    1-based rank max(1, ceil(p*n)) (``rule='ceil'``) or max(1, floor(p*n)) (``rule='floor'``).

    Null values are ignored. Output columns: keys, n, min, max, then ``names``. ``width`` is
    the range of values that one window counts through; choose it so that a range holds a
    bounded number of distinct values.
    """
    keys = list(keys)
    if rule not in ("ceil", "floor"):
        raise ValueError("rule must be 'ceil' or 'floor'")
    counts = (
        df.select(*keys, F.col(value).alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_range", F.floor(F.col("_v") / width))
    )
    within = Window.partitionBy(*keys, "_range").orderBy("_v")
    ranged = counts.withColumn("_cum", F.sum("_c").over(within)).groupBy(*keys, "_range").agg(
        F.sum("_c").alias("_c"), F.sort_array(F.collect_list(F.struct("_cum", "_v"))).alias("_values")
    )
    group = Window.partitionBy(*keys)
    placed = ranged.withColumn("_before", F.sum("_c").over(group.orderBy("_range")) - F.col("_c")).withColumn(
        "_n", F.sum("_c").over(group)
    )

    def at(p: float) -> Column:
        """The least value of the range whose running count reaches the rank, if the range holds it."""
        rank = _rank(p, F.col("_n"), rule) - F.col("_before")
        reached = F.filter("_values", lambda x: x["_cum"] >= rank)
        return F.min(F.when((rank >= 1) & (rank <= F.col("_c")), F.get(reached, F.lit(0))["_v"]))

    return placed.groupBy(*keys).agg(
        F.max("_n").alias("n"),
        F.min(F.get("_values", F.lit(0))["_v"]).alias("min"),
        F.max(F.element_at("_values", -1)["_v"]).alias("max"),
        *[at(p).alias(name) for p, name in zip(probs, names, strict=True)],
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: exact n, min and max, and sketch-based quantiles in a single aggregation.

    Each quantile is an observed value whose rank is within n/accuracy of the target rank.
    """
    keys = list(keys)
    v = F.col(value)
    agg = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.percentile_approx(v, list(probs), accuracy).alias("_q"),
    )
    return agg.select(*keys, "n", "min", "max", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
