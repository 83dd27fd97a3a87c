"""Comparing groups of measured things: rank-sum tests and correlations.

Both start from one value per (subject, feature), such as a cell line's response to a
compound, so their cost depends on how many of those there are and not on how many
measurements lie behind them.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """Chance that a standard normal value lies at least as far out as ``z``.

    Spark has no error function, and a series would lose the small tails. It runs on
    one row per comparison only.
    """
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2.0)), na_action="ignore").astype("float64")


def rank_sum_tests(values: DataFrame, feature: str, group: str, value: str, smallest: int = 3) -> DataFrame:
    """Mann-Whitney test of each group's values of a feature against all others.

    ``values`` has one row per feature and subject; subjects without a group count only
    among the others. Returns a row per feature and group with at least ``smallest``
    subjects inside and outside: ``n_in``, ``n_out``, ``lower`` (the share of pairs in
    which the group's member has the lower value, ties counting half), ``z`` and
    ``p_value`` from the normal approximation with tie correction.
    """
    # Equal values share the middle of their ranks. A window holds the distinct
    # values of one feature, at most one for each subject.
    runs = values.groupBy(feature, value).agg(F.count("*").alias("_ties"))
    upto = Window.partitionBy(feature).orderBy(value)
    ranked = runs.select(
        feature, value, (F.sum("_ties").over(upto) - (F.col("_ties") - 1) / 2).alias("_rank"),
    )
    totals = runs.groupBy(feature).agg(
        F.sum("_ties").alias("_n"), F.sum(F.pow(F.col("_ties").cast("double"), 3) - F.col("_ties")).alias("_tied")
    )
    inside = values.where(F.col(group).isNotNull()).join(ranked, [feature, value])
    sums = inside.groupBy(feature, group).agg(F.count("*").alias("n_in"), F.sum("_rank").alias("_ranks")).join(totals, feature)
    n_in, n_out, n = F.col("n_in"), F.col("n_out"), F.col("_n").cast("double")
    higher = F.col("_ranks") - n_in * (n_in + 1) / 2  # pairs in which the member is higher
    spread = F.sqrt(n_in * n_out / 12 * ((n + 1) - F.col("_tied") / (n * (n - 1))))
    tested = (
        sums.withColumn("n_out", F.col("_n") - n_in)
        .where((n_in >= smallest) & (n_out >= smallest))
        .withColumn("lower", 1 - higher / (n_in * n_out))
        # One run of ties over all subjects leaves nothing to compare.
        .withColumn("z", F.when(F.col("_tied") == F.pow(n, 3) - n, 0.0).otherwise((F.col("lower") - 0.5) * n_in * n_out / spread))
    )
    return tested.select(feature, group, "n_in", "n_out", "lower", "z", two_sided_p("z").alias("p_value"))


def false_discovery_rate(tests: DataFrame, p_value: str = "p_value", name: str = "q_value") -> DataFrame:
    """Add the Benjamini-Hochberg adjustment of ``p_value`` over all rows.

    All p-values are put in one order, so ``tests`` should hold summaries (one row for
    each comparison made), not measurements.
    """
    counts = tests.groupBy(p_value).agg(F.count("*").alias("_c"))
    rising = Window.orderBy(p_value)
    ranked = counts.withColumn("_rank", F.sum("_c").over(rising)).withColumn("_all", F.sum("_c").over(Window.partitionBy()))
    own = F.col(p_value) * F.col("_all") / F.col("_rank")
    later = Window.orderBy(F.col(p_value).desc())
    adjusted = ranked.select(p_value, F.least(F.lit(1.0), F.min(own).over(later)).alias(name))
    return tests.join(adjusted, p_value).select(*tests.columns, name)


def correlated_features(values: DataFrame, feature: str, subject: str, value: str, shared: int = 10) -> DataFrame:
    """Pearson correlation of every two features over the subjects that have both.

    ``values`` has one row per feature and subject. Returns ``feature``,
    ``similar_<feature>``, ``correlation`` and ``shared``, each pair in both directions.
    Pairs with fewer than ``shared`` common subjects, or where one side does not vary over
    them, are left out. Features meet through their subjects: the join makes as many rows
    as there are pairs of features on each subject.
    """
    other = f"similar_{feature}"
    left = values.select(subject, F.col(feature), F.col(value).alias("_a"))
    right = values.select(subject, F.col(feature).alias(other), F.col(value).alias("_b"))
    pairs = left.join(right, subject).where(F.col(feature) < F.col(other)).groupBy(feature, other).agg(
        F.count("*").alias("shared"),
        # Spark's own correlation fails where a side does not vary.
        F.try_divide(F.covar_pop("_a", "_b"), F.stddev_pop("_a") * F.stddev_pop("_b")).alias("_r"),
        (F.min("_a") < F.max("_a")).alias("_varies_a"), (F.min("_b") < F.max("_b")).alias("_varies_b"),
    )
    bounded: Column = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_r")))
    usable = pairs.where((F.col("shared") >= shared) & F.col("_varies_a") & F.col("_varies_b"))
    both = F.array(F.struct(F.col(feature).alias("x"), F.col(other).alias("y")), F.struct(F.col(other).alias("x"), F.col(feature).alias("y")))
    return usable.select(F.explode(both).alias("_p"), bounded.alias("correlation"), "shared").select(
        F.col("_p.x").alias(feature), F.col("_p.y").alias(other), "correlation", "shared"
    )
