"""Feature preparation, a seeded split, standardization, a random forest and
its evaluation, on DataFrames.

Only small things reach the driver: the category levels (one per feature
column), the per-feature means and scales, and the fitted trees. The rows
stay on the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseflow.functions import split_digits
from doseflow.operators.clean import finite_predicate
from doseflow.operators.forest import Splits, Trees, grow

def select_features(
    df: DataFrame, key: str, label: str, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Rows usable by a model: label and numeric features present and finite.

    Returns ``key``, ``label`` (double), the numeric features as doubles and
    the categorical columns unchanged.
    """
    usable = finite_predicate([label, *numeric])
    return df.filter(usable).select(
        key,
        F.col(label).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in numeric],
        *categorical,
    )


def left_out_count(df: DataFrame, label: str, numeric: Sequence[str]) -> DataFrame:
    """One row: rows in ``df``, rows usable by a model, and rows left out."""
    usable = finite_predicate([label, *numeric])
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(usable).alias("usable"),
    ).withColumn("left_out", F.col("rows") - F.col("usable"))


def level_counts(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Rows of each level of each categorical column."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
        for c in categorical
    ]
    # Rows are counted by all columns first, so that not every row is taken apart.
    return (
        df.groupBy(*categorical)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_rows", F.inline(F.array(*entries)))
        .groupBy("column_name", "level")
        .agg(F.sum("_rows").alias("rows"))
    )


def one_hot_levels(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Levels of each categorical column with their row counts.

    ``kept`` is false for the first level in code-point order of each column,
    the reference level whose indicator is dropped.
    """
    return mark_reference(level_counts(df, categorical))


def mark_reference(counts: DataFrame) -> DataFrame:
    """Name the feature of each level in ``counts`` and tell which levels are kept."""
    # The reference level is each column's smallest level: a grouped minimum
    # joined back, so no column's levels are ranked in one task.
    first = counts.groupBy("column_name").agg(F.min("level").alias("_first"))
    return counts.join(F.broadcast(first), "column_name").select(
        "column_name",
        "level",
        F.concat(F.col("column_name"), F.lit("_"), F.coalesce(F.col("level"), F.lit("None"))).alias(
            "feature_name"
        ),
        (~F.col("level").eqNullSafe(F.col("_first"))).alias("kept"),
        "rows",
    )


def kept_levels(levels: DataFrame) -> dict[str, list[str]]:
    """Kept levels per column, in code-point order, gathered to the driver.

    They become feature columns.
    """
    kept = levels.filter("kept").select("column_name", "level")
    out: dict[str, list[str]] = {}
    for row in kept.orderBy("column_name", "level").collect():
        out.setdefault(row["column_name"], []).append(row["level"])
    return out


def indicator_columns(levels: dict[str, list[str]], order: Sequence[str]) -> list[tuple[str, Column]]:
    """(feature name, 0/1 column) per kept level; an unseen level sets all of
    its column's indicators to 0."""
    out = []
    for c in order:
        for level in levels.get(c, []):
            flag = F.when(F.col(c) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
            out.append((f"{c}_{level}", flag))
    return out


def split_assignment(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42) -> Column:
    """True for test rows: a hash of the key below ``test_fraction`` of 2^32.

    Every row of a key falls on the same side, on every run and under any
    partitioning.
    """
    # Compared as digits, which spares turning each hash into a number; 2^32 has nine.
    return F.concat(F.lit("0"), split_digits(key, seed)) < F.lit(f"{math.ceil(test_fraction * 2.0**32):09x}")


def train_test_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """One row per distinct key: its side and row count."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(key, split_assignment(df, key, test_fraction, seed).alias("is_test"), "rows")
    )


@dataclass
class Scaling:
    """Training means and scales (population std, 1.0 where it is 0)."""

    names: list[str]
    means: list[float]
    scales: list[float]

    def columns(self) -> list[Column]:
        return [
            ((F.col(n) - F.lit(m)) / F.lit(s)).alias(n)
            for n, m, s in zip(self.names, self.means, self.scales)
        ]


def standardization(train: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per feature: mean and scale over the training rows (one pass)."""
    aggs = []
    for i, n in enumerate(names):
        aggs += [F.avg(n).alias(f"_m{i}"), F.stddev_pop(n).alias(f"_s{i}")]
    one = train.agg(*aggs)
    entries = [
        F.struct(
            F.lit(n).alias("feature_name"),
            F.col(f"_m{i}").alias("mean"),
            F.when(F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) == 0, F.lit(1.0))
            .otherwise(F.col(f"_s{i}"))
            .alias("scale"),
        )
        for i, n in enumerate(names)
    ]
    return one.select(F.inline(F.array(*entries)))


def fit_scaling(train: DataFrame, names: Sequence[str]) -> Scaling:
    rows = {r["feature_name"]: r for r in standardization(train, names).collect()}
    return Scaling(
        list(names),
        [float(rows[n]["mean"]) for n in names],
        [float(rows[n]["scale"]) for n in names],
    )


@dataclass
class ForestSettings:
    trees: int = 100
    seed: int = 42
    max_depth: int = 10
    max_bins: int = 32
    # Share of the features tried at each split. A third makes trees differ more than all do.
    feature_share: float = 1 / 3


@dataclass
class FittedForest:
    """A forest with the encoding and scaling it was trained with."""

    numeric: list[str]
    categorical: list[str]
    levels: dict[str, list[str]]
    scaling: Scaling  # of the label, then of every feature
    cuts: list[list[float]]  # where splits may part each scaled numeric feature
    trees: Trees
    left_out: int = 0

    @property
    def feature_names(self) -> list[str]:
        return self.scaling.names[1:]

    @property
    def splits(self) -> Splits:
        return Splits.of([len(at) for at in self.cuts], [len(self.levels.get(c, [])) for c in self.categorical])

    def features(self) -> list[Column]:
        """The scaled numeric features, and for each category the number of its level.

        That number stands for the level's indicators: it says which of them is 1, from 1
        on, and is 0 for the reference level and for unseen ones.
        """
        numbers = self.scaling.columns()[1 : len(self.numeric) + 1]
        listed = [F.array(*map(F.lit, self.levels.get(c, []))).cast("array<string>") for c in self.categorical]
        places = [F.array_position(at, F.col(c).cast("string")) for at, c in zip(listed, self.categorical, strict=True)]
        return [*numbers, *[F.coalesce(at, F.lit(0)).alias(c) for at, c in zip(places, self.categorical, strict=True)]]

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` and the prediction for each row, encoded and scaled exactly as in training."""
        trees, splits, cuts = self.trees, self.splits, [np.array(at) for at in self.cuts]
        mean, scale = self.scaling.means[0], self.scaling.scales[0]

        def predicted(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            paths = trees.paths(splits)
            for columns in batches:
                codes = splits.codes([c.to_numpy() for c in columns], cuts)
                yield pd.Series(trees.predict(codes, splits, paths) * scale + mean)

        return rows.select(*keep, F.pandas_udf(predicted, "double")(*self.features()).alias("prediction"))


def _indicator_scaling(rows: DataFrame, count: int, levels: dict[str, list[str]], categorical: Sequence[str]) -> Scaling:
    """What ``standardization`` gives for the indicators, from the rows of each level."""
    found = {(r["column_name"], r["level"]): r["rows"] for r in level_counts(rows, categorical).collect()}
    # Nothing equals a null level, so its indicator is always 0.
    shares = [found.get((c, level), 0) / count if level is not None else 0.0 for c in categorical for level in levels.get(c, [])]
    names = [name for name, _ in indicator_columns(levels, categorical)]
    return Scaling(names, shares, [math.sqrt(p * (1 - p)) or 1.0 for p in shares])


def fit_forests(
    rows: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    levels: dict[str, list[str]],
    settings: ForestSettings,
    depths: Sequence[int],
) -> list[FittedForest]:
    """One forest per depth, whatever ``settings`` say about it.

    A forest's upper levels do not depend on how deep it becomes. So one forest is grown, to
    the largest depth, and the others are cut from it.
    """
    # Several passes follow; what chose these rows need not be worked out in each.
    rows = rows.select("label", *numeric, *categorical).persist()
    places = [i / settings.max_bins for i in range(1, settings.max_bins)]
    count, *quantiles = rows.agg(F.count("*"), *[F.percentile_approx(n, places) for n in numeric]).first()
    scaling, indicators = fit_scaling(rows, ["label", *numeric]), _indicator_scaling(rows, count, levels, categorical)
    numbers = zip(quantiles, scaling.means[1:], scaling.scales[1:], strict=True)
    cuts = [np.unique((np.array(at) - mean) / scale) for at, mean, scale in numbers]
    every = Scaling(*(a + b for a, b in zip(vars(scaling).values(), vars(indicators).values(), strict=True)))
    encoding = FittedForest(list(numeric), list(categorical), levels, every, [at.tolist() for at in cuts], None)
    tried = max(1, math.ceil(settings.feature_share * len(encoding.feature_names)))
    coded = rows.select(every.columns()[0], *encoding.features())
    sizes = [len(levels.get(c, [])) for c in categorical]
    trees = grow(coded, count, cuts, sizes, settings.trees, max(depths), tried, settings.seed)
    rows.unpersist()
    return [replace(encoding, trees=trees.cut(depth)) for depth in depths]


def fit_forest(
    rows: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    levels: dict[str, list[str]],
    settings: ForestSettings = ForestSettings(),
) -> FittedForest:
    """Standardize with training statistics and fit the random forest."""
    return fit_forests(rows, numeric, categorical, levels, settings, [settings.max_depth])[0]


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, MSE, RMSE and R^2 (1 - SSE / SST).

    With constant labels R^2 is 1 for perfect predictions and 0 otherwise.
    """
    y, p = F.col(label), F.col(prediction)
    m = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(y - p, 2)).alias("mse"),
        F.sum(F.pow(y - p, 2)).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = (
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
        .when(F.col("_sse") == 0, F.lit(1.0))
        .when(F.col("n") > 0, F.lit(0.0))
    )
    return m.select("n", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def importances(fitted: FittedForest, spark) -> DataFrame:
    """Impurity importance of every feature, named as in training."""
    values = fitted.trees.importances(fitted.splits, len(fitted.feature_names)).tolist()
    rows = list(zip(fitted.feature_names, values))
    return spark.createDataFrame(rows, "feature_name string, importance double")


def top_importances(imp: DataFrame, k: int = 10) -> DataFrame:
    """The k largest importances, ties by name, ranked from 1."""
    w = Window.orderBy(F.col("importance").desc(), F.col("feature_name"))
    return (
        imp.orderBy(F.col("importance").desc(), F.col("feature_name"))
        .limit(k)
        .select(F.row_number().over(w).cast("int").alias("rank"), "feature_name", "importance")
    )
