"""Choosing what to measure: values predicted for untested pairs, and small covering sets.

A pair's value is modelled as a common level, an offset for each side and the product of
learned factors (alternating least squares) for what the offsets leave.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SHRINK = 5.0  # pairs' worth of doubt about an offset


@dataclass
class PairModel:
    """Level, offsets and factors of ``row`` and ``item``."""

    level: float
    rows: DataFrame
    items: DataFrame
    factors: ALSModel

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to pairs whose row and item were both seen in training."""
        offsets = pairs.join(self.rows, "row").join(self.items, "item")
        product = self.factors.transform(offsets).withColumnRenamed("prediction", "_product")
        value = F.lit(self.level) + F.col("row_offset") + F.col("item_offset") + F.coalesce("_product", F.lit(0.0))
        return product.select(*pairs.columns, value.alias("prediction"))

    def save(self, path: str) -> None:
        """Store the model below ``path``, to be read by ``load_pair_model``."""
        self.factors.write().save(f"{path}/factors")
        self.rows.write.parquet(f"{path}/rows")
        self.items.write.parquet(f"{path}/items")
        spark = self.rows.sparkSession
        spark.createDataFrame([(self.level,)], "level double").write.parquet(f"{path}/level")  # last: marks a whole model


def load_pair_model(spark: SparkSession, path: str) -> PairModel:
    read = spark.read.parquet
    return PairModel(read(f"{path}/level").first()[0], read(f"{path}/rows"), read(f"{path}/items"), ALSModel.load(f"{path}/factors"))


def fit_pairs(pairs: DataFrame, rank: int = 8, regularisation: float = 0.15, rounds: int = 10, seed: int = 42) -> PairModel:
    """Learn from ``row`` and ``item`` (32-bit integers, one row for each pair) and ``value``.

    The outermost thousandth of values at either end is drawn in to where it starts,
    so that a few absurd measurements don't bend the fit.
    """
    low, high = pairs.agg(F.percentile_approx("value", [0.001, 0.999], 10_000)).first()[0]
    drawn = pairs.select("row", "item", F.least(F.greatest("value", F.lit(low)), F.lit(high)).alias("value"))
    level = drawn.agg(F.avg("value")).first()[0]

    def offsets(known: DataFrame, side: str) -> DataFrame:
        return known.groupBy(side).agg((F.sum("left") / (F.count("*") + SHRINK)).alias(f"{side}_offset")).checkpoint()

    left = drawn.withColumn("left", F.col("value") - level)
    items = offsets(left, "item")
    left = left.join(items, "item").withColumn("left", F.col("left") - F.col("item_offset"))
    rows = offsets(left, "row")
    left = left.join(rows, "row").select("row", "item", (F.col("left") - F.col("row_offset")).cast("float").alias("left"))
    als = ALS(userCol="row", itemCol="item", ratingCol="left", rank=rank, regParam=regularisation, maxIter=rounds, seed=seed)
    return PairModel(level, rows, items, als.fit(left))


def held_out_error(pairs: DataFrame, share: float = 0.1) -> DataFrame:
    """One row: ``pairs`` held out, ``rmse`` on them and ``mean_rmse`` when predicting the mean.

    Pairs are held out by a hash of their ids. Those whose row or item is left without
    any other pair cannot be predicted and are not counted.
    """
    held = F.pmod(F.xxhash64("row", "item"), F.lit(10_000)) < int(share * 10_000)
    model = fit_pairs(pairs.where(~held))
    judged = model.predict(pairs.where(held))
    error = [F.sqrt(F.avg(F.pow(F.col("value") - p, 2))) for p in (F.col("prediction"), F.lit(model.level))]
    return judged.agg(F.count("*").alias("pairs"), error[0].alias("rmse"), error[1].alias("mean_rmse"))


def untested_pairs(tested: DataFrame, valued: DataFrame) -> DataFrame:
    """Pairs of a known row and a known item that were never tested together.

    Each row lists the items it lacks, so no table is crossed with another. The list of
    all items, one for each column of the matrix, has to fit in a single value.
    """
    every = valued.agg(F.collect_set("item")).scalar()
    own = tested.join(valued.select("row").distinct(), "row", "left_semi").groupBy("row").agg(F.collect_set("item").alias("own"))
    return own.select("row", F.explode(F.array_except(every, F.col("own"))).alias("item"))


def greedy_cover(sets: np.ndarray, members: np.ndarray) -> list[tuple[int, int, int]]:
    """Sets that together hold every member, each chosen for the most members still missing.

    ``sets`` and ``members`` give the pairs, without repeats. Returns each chosen set with
    the members it added and those reached so far. Ties go to the smallest set id.
    """
    names, owner = np.unique(sets, return_inverse=True)
    known, member = np.unique(members, return_inverse=True)
    missing, chosen, reached = np.ones(len(known), bool), [], 0
    while missing.any():
        gains = np.bincount(owner[missing[member]], minlength=len(names))
        best = int(gains.argmax())
        missing[member[owner == best]] = False
        reached += int(gains[best])
        chosen.append((int(names[best]), int(gains[best]), reached))
    return chosen
