"""Exact percentiles per group that scale to very large, skewed groups.

Spark's ``percentile`` aggregate merges every distinct value of a group in one
task, so a group holding a third of a large table would not fit. Here the number
line is cut into fixed slices. Counts per slice tell in which slice each wanted
position lies, and only the values of those slices are shuffled and ordered, each with
its number of repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024.0  # per factor of e; about a thousandth of the value each, however small it is
_LOWEST = 746.0  # above -ln of the smallest double
BROADCAST_ROWS = 100_000  # chosen slices, a few for each group


def number_slice(value: Column) -> Column:
    """A number that never falls when ``value`` rises."""
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * F.rint((F.ln(F.abs(value)) + _LOWEST) * SLICES))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Linearly interpolated percentiles of ``value`` per group of ``keys``.

    For fraction q over n sorted values the position is q x (n - 1) from 0;
    a whole position gives that value, otherwise the two neighbours are
    interpolated. NULL values are left out (turn NaN into NULL first if it
    should not count). Returns ``keys``, ``n`` and one column per name; groups
    without values are absent.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    values = values.withColumn("_slice", number_slice(F.col("_v")))
    group = Window.partitionBy(*keys)
    before = Window.unboundedPreceding, -1
    slices = (
        values.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("n", F.sum("_c").over(group))
        .withColumn("_first", F.coalesce(F.sum("_c").over(group.orderBy("_slice").rowsBetween(*before)), F.lit(0)))
    )
    # Positions counted from 0 that the results are made of, as SQL text: one expression
    # each instead of many small ones, which take Spark long to put together.
    ranks = [f"({float(q)!r}D * (n - 1))" for q in fractions]
    held = "({0} >= _first AND {0} < _first + _c)"  # by a run of ``_c`` equal rows from ``_first`` on
    wanted = " OR ".join(held.format(f"{end}({rank})") for rank in ranks for end in ("floor", "ceil"))
    chosen = slices.where(wanted or "false").select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_slice").alias("_in"), "n", F.col("_first").alias("_from"))
    chosen = chosen.checkpoint()
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys), F.col("_slice") == F.col("_in"))
    running = Window.partitionBy(*keys, "_slice").orderBy("_v").rowsBetween(*before)
    found = (
        values.join(chosen, same).groupBy(*keys, "_slice", "n", "_from", "_v").agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_first", F.col("_from") + F.coalesce(F.sum("_c").over(running), F.lit(0)))
    )
    ends = [
        F.expr(f"max(CASE WHEN {held.format(f'{end}({rank})')} THEN _v END) AS _{end}{i}")
        for i, rank in enumerate(ranks) for end in ("floor", "ceil")
    ]
    # Equal ends are returned as they are, infinities included.
    between = "CASE WHEN _floor{0} = _ceil{0} THEN _floor{0} ELSE _floor{0} * (1 - {1}) + _ceil{0} * {1} END"
    results = [F.expr(between.format(i, f"({rank} - floor({rank}))")).alias(name) for i, (rank, name) in enumerate(zip(ranks, names, strict=True))]
    return found.groupBy(*keys, "n").agg(*ends).select(*keys, "n", *results)
