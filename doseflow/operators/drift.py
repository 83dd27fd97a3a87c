"""Drift between groups of rows: distances between distributions, and effects of
factors that were varied together."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseflow.functions import is_finite
from doseflow.operators.quantiles import number_slice


def _long(df: DataFrame, keep: Sequence[str], numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """One row per feature: ``feature``, ``number`` and ``level``, one of them NULL or both if missing."""
    none = F.lit(None)
    entries = [F.struct(F.lit(c).alias("feature"), F.when(is_finite(c), F.col(c).cast("double")).alias("number"), none.cast("string").alias("level")) for c in numeric]
    entries += [F.struct(F.lit(c).alias("feature"), none.cast("double").alias("number"), F.col(c).alias("level")) for c in text]
    return df.select(*keep, F.inline(F.array(*entries)))


def _ranked(values: DataFrame) -> DataFrame:
    """The values that occur in ``mine``, with the rows of ``theirs`` that have the ``same`` value, up to it (``below``) or any (``all``).

    The number line is cut into slices. Numbers are ranked within their slice and whole
    slices are added up before it, so that no feature is ordered by one task.
    """
    # Never NULL: Spark would filter NULL slices below one use of ``values`` but not the other, and read the tables for each.
    place = F.coalesce(number_slice(F.col("number")), F.hash("level").cast("double"))
    values = values.withColumn("slice", place)
    upto = Window.partitionBy("feature").orderBy("slice")
    slices = values.groupBy("feature", "slice").agg(F.coalesce(F.sum("theirs"), F.lit(0)).alias("held"), F.count("mine").alias("asked")).select(
        "feature", "slice", "asked", (F.sum("held").over(upto) - F.col("held")).alias("before"), F.sum("held").over(Window.partitionBy("feature")).alias("all")
    ).where("asked > 0").drop("asked")
    inside = Window.partitionBy("feature", "slice").orderBy("number", "level")
    equal = inside.rangeBetween(Window.currentRow, Window.currentRow)
    counted = values.withColumns({"inside": F.sum("theirs").over(inside), "same": F.sum("theirs").over(equal)})
    counted = counted.fillna(0, ["inside", "same"]).where("mine is not null")
    return counted.join(slices, ["feature", "slice"]).withColumn("below", F.col("before") + F.col("inside"))


def _largest_gap() -> Column:
    """Largest difference between the shares of numbers up to any value, over the ranked numbers of a group.

    It is reached at a number of the group or just before one.
    """
    def gap(mine: Column, theirs: Column) -> Column:
        return F.abs(F.try_divide(mine, F.col("n")) - F.try_divide(theirs, F.col("all")))

    at, just_before = gap(F.col("reached"), F.col("below")), gap(F.col("reached") - F.col("mine"), F.col("below") - F.col("same"))
    return F.max(F.when(F.col("number").isNotNull(), F.greatest(at, just_before)))


def _level_distance() -> Column:
    """Half the summed differences between the shares of levels, over the levels of a group.

    That is what is left of 1 after the shares both have in common, so levels that
    only one side has need not be listed.
    """
    both = F.least(F.try_divide(F.col("mine"), F.col("n")), F.try_divide(F.col("same"), F.col("all")))
    common = F.sum(F.when(F.col("level").isNotNull() & (F.col("all") > 0), both))
    return F.when(common.isNotNull(), F.greatest(F.lit(0.0), 1 - common))


def distribution_drift(known: DataFrame, new: DataFrame, group: str, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """How far each feature of each group in ``new`` lies from the ``known`` rows.

    Returns ``group``, ``feature``, ``rows``, ``missing`` (NULL, NaN or infinite) and
    ``distance`` from 0 to 1 over the other rows: the largest gap between the two
    cumulative distributions of a number, or the total variation distance of a text.
    It is NULL where either side has no such row, and for rows without a group.

    Equal values are counted first, so both sides are read once.
    """
    present = F.col("number").isNotNull() | F.col("level").isNotNull()
    theirs = _long(known, [], numeric, text).where(present).groupBy("feature", "number", "level").agg(F.count("*").alias("theirs"))
    mine = _long(new, [group], numeric, text).groupBy(group, "feature", "number", "level").agg(F.count("*").alias("mine"))
    own, usable = Window.partitionBy(group, "feature"), F.when(present, F.col("mine"))
    met = _ranked(mine.unionByName(theirs, allowMissingColumns=True))
    met = met.withColumn("reached", F.sum(usable).over(own.orderBy("number", "level"))).withColumn("n", F.sum(usable).over(own))
    found = met.groupBy(group, "feature").agg(
        F.sum("mine").alias("rows"), F.sum(F.when(present, 0).otherwise(F.col("mine"))).alias("missing"),
        F.coalesce(_largest_gap(), _level_distance()).alias("distance"),
    )
    return found.withColumn("distance", F.when(F.col(group).isNotNull(), F.col("distance")))


def solve_additive(counts: Sequence[np.ndarray], pairs: dict[tuple[int, int], tuple[np.ndarray, ...]], sums: Sequence[np.ndarray]) -> tuple[float, list[np.ndarray]]:
    """Level and effects that minimise squared errors plus squared effects.

    ``counts[f]`` and ``sums[f]`` hold the rows and the summed value of each level of factor
    f, ``pairs[f, g]`` the rows in which two levels meet (level of f, level of g, rows).
    Solved by conjugate gradients, so memory grows with the pairs that occur.
    """
    starts = np.cumsum([1, *(len(c) for c in counts)])
    total = counts[0].sum()
    right = np.concatenate([[sums[0].sum()], *sums])
    own = np.concatenate([[total], *(c + 1 for c in counts)]).astype(float)
    rows = np.concatenate([np.zeros(starts[-1] - 1, int), *(starts[f] + a for (f, _), (a, _, _) in pairs.items())])
    columns = np.concatenate([np.arange(1, starts[-1]), *(starts[g] + b for (_, g), (_, b, _) in pairs.items())])
    weights = np.concatenate([*counts, *(n for _, _, n in pairs.values())]).astype(float)

    def product(x: np.ndarray) -> np.ndarray:
        return own * x + np.bincount(rows, weights * x[columns], len(x)) + np.bincount(columns, weights * x[rows], len(x))

    x = np.zeros(len(right))
    left = right - product(x)
    step = left / own
    size = left @ step
    goal = 1e-28 * size
    for _ in range(20 * len(x)):
        if size <= goal:
            break
        along = product(step)
        reach = size / (step @ along)
        x, left = x + reach * step, left - reach * along
        scaled = left / own
        size, last = left @ scaled, size
        step = scaled + size / last * step
    return float(x[0]), np.split(x[1:], starts[1:-1] - 1)


def additive_effects(df: DataFrame, value: str, factors: Sequence[str]) -> tuple[float, list[DataFrame]]:
    """Split ``value`` into a common level and one effect for each level of every factor.

    Effects are shrunk: the sum of their squares is added to that of the errors. Returns
    the common level and, for each factor, its levels with ``rows``, ``mean`` and ``effect``.

    Rows are counted on the cluster. The driver gets how often two levels meet, which
    depends on how many compounds, cell lines or batches there are and not on the rows.
    """
    spark, levels, places = df.sparkSession, [], []
    for factor in factors:
        table = df.groupBy(factor).agg(F.count("*").alias("rows"), F.sum(value).alias("total")).orderBy(factor).toArrow()
        levels.append(table)
        places.append(table[factor].to_numpy())
    pairs = {}
    for i, first in enumerate(factors):
        for j in range(i + 1, len(factors)):
            met = df.groupBy(first, factors[j]).agg(F.count("*").alias("rows")).toArrow()
            at = (np.searchsorted(places[k], met[c].to_numpy()) for k, c in ((i, first), (j, factors[j])))
            pairs[i, j] = (*at, met["rows"].to_numpy())
    if not len(places[0]):
        return 0.0, [spark.createDataFrame([], f"{f} long, rows long, mean double, effect double") for f in factors]
    level, effects = solve_additive([t["rows"].to_numpy() for t in levels], pairs, [t["total"].to_numpy() for t in levels])
    out = []
    for factor, table, effect in zip(factors, levels, effects, strict=True):
        mean = table["total"].to_numpy() / table["rows"].to_numpy()
        out.append(spark.createDataFrame(pa.table({factor: table[factor], "rows": table["rows"], "mean": mean, "effect": effect})))
    return level, out
