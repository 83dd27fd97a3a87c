"""Profiling: table shape, cardinalities, frequent values, missing values,
descriptive statistics, histograms, kernel densities, group medians and box
statistics. Plots are replaced by the tables of numbers behind them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseflow.functions import is_finite, nan_to_null, row_jitter
from doseflow.operators.quantiles import exact_percentiles
from doseflow.operators.topk import top_k_per_group


def _unpivot(df: DataFrame, cols: Sequence[str], value: Column | None = None, as_text: bool = False):
    """Rows of (column_name, value) for each listed column."""
    entries = []
    for c in cols:
        v = F.col(c).cast("string") if as_text else F.col(c).cast("double")
        entries.append(F.struct(F.lit(c).alias("column_name"), v.alias("value")))
    return df.select(F.inline(F.array(*entries)))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column type: row count, column count, columns of that type."""
    by_type: dict[str, list[str]] = {}
    for field in df.schema.fields:
        by_type.setdefault(field.dataType.simpleString(), []).append(field.name)
    entries = [
        F.struct(
            F.lit(t).alias("data_type"),
            F.lit(len(df.columns)).alias("columns"),
            F.lit(len(names)).alias("type_columns"),
            F.array(*[F.lit(n) for n in names]).alias("names"),
        )
        for t, names in by_type.items()
    ]
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("rows", F.inline(F.array(*entries))).select(
        "data_type", "rows", "columns", "type_columns", "names"
    )


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-NULL values of each column."""
    one = df.agg(*[F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(cols)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("bigint").alias("distinct_values"))
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*entries)))


def top_values(df: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """The k most frequent values of each column as text, NULL being one value.

    Ties go to the smaller value, and NULL comes after every value.
    """
    counts = _unpivot(df, cols, as_text=True).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    # Numbers are compared as numbers, though they are returned as text.
    numeric = [c for c in cols if dict(df.dtypes)[c] in ("int", "bigint", "double", "float")]
    number = F.when(F.col("column_name").isin(numeric), F.col("value").try_cast("decimal(38,9)"))
    order = [F.col("rows").desc(), number.asc_nulls_last(), F.col("value").asc_nulls_last()]
    ranked = top_k_per_group(counts, ["column_name"], order, k, spread_cols=["value"])
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "rows")


def missing_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL or NaN values per column; infinities are not missing."""
    one = df.agg(
        *[
            F.sum(F.when(F.col(c).isNull() | F.isnan(c), 1).otherwise(0)).alias(f"_m{i}")
            for i, c in enumerate(cols)
        ]
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.coalesce(F.col(f"_m{i}"), F.lit(0)).cast("bigint").alias("missing"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*entries)))


DESCRIBE_FRACTIONS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
DESCRIBE_NAMES = ("p01", "p05", "p25", "p50", "p75", "p95", "p99")


def describe_numeric(
    df: DataFrame,
    cols: Sequence[str],
    fractions: Sequence[float] = DESCRIBE_FRACTIONS,
    names: Sequence[str] = DESCRIBE_NAMES,
) -> DataFrame:
    """Count, mean, sample std, min, exact percentiles and max per column.

    NULL and NaN are left out; infinities stay, so results may be infinite or
    NaN.
    """
    long = _unpivot(df, cols).select("column_name", nan_to_null("value").alias("value"))
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    pct = exact_percentiles(long, ["column_name"], "value", fractions, names).drop("n")
    listed = long.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = listed.join(moments, "column_name", "left").join(pct, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mean",
        "std",
        "min",
        *names,
        "max",
    )


def _finite_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).cast("double").alias("v")).filter(
        F.col("v").isNotNull() & is_finite("v")
    )


def histogram(df: DataFrame, col: str, bins: int = 60) -> DataFrame:
    """Counts of finite values in ``bins`` equal-width bins from min to max.

    The last bin also holds the maximum; empty bins are kept.
    """
    values = _finite_values(df, col)
    # One pass for the bounds; they are inlined as constants below.
    st = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = F.lit(st["lo"]).cast("double"), F.lit(st["hi"]).cast("double")
    width = (hi - lo) / F.lit(float(bins))
    idx = F.when(width > 0, F.least(F.floor((F.col("v") - lo) / width), F.lit(bins - 1))).otherwise(
        F.lit(0)
    )
    counts = values.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("lower"),
            (lo + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def _kernel_sums(batches: Iterator[pa.RecordBatch], places: np.ndarray, width: float) -> Iterator[pa.RecordBatch]:
    """Summed kernels of a task's weighted values at each place."""
    sums = np.zeros(len(places))
    for batch in batches:
        values, weights = batch["v"].to_numpy(), batch["w"].to_numpy()
        for i, place in enumerate(places):
            sums[i] += weights @ np.exp(-0.5 * ((place - values) / width) ** 2)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(places), dtype=np.int32)), pa.array(sums)], ["point", "s"])


def kernel_density(df: DataFrame, col: str, points: int = 200, bins: int = 60) -> DataFrame:
    """Gaussian kernel density of the finite values on ``points`` grid points.

    Bandwidth: sample std x n^(-1/5). The density is scaled by n x bin width
    so that it reads on the histogram's count scale. Repeated values are
    folded first. Each task then sums the kernels of its values at every grid
    point, so only one row per point and task is shuffled.
    """
    values = _finite_values(df, col)
    # One pass for the statistics; they are inlined as constants below.
    st = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.stddev_samp("v").alias("sd"),
    ).first()
    n, lo, hi, sd = (F.lit(st[f]).cast("double") for f in ("n", "lo", "hi", "sd"))
    h = F.nullif(sd * F.pow(n, F.lit(-0.2)), F.lit(0.0))  # no spread, no density
    step = (hi - lo) / F.lit(float(points - 1))
    folded = values.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    spread = (st["sd"] or 0.0) * max(st["n"], 1) ** -0.2
    places = np.linspace(st["lo"], st["hi"], points) if spread else np.zeros(0)
    partial_sums = folded.mapInArrow(partial(_kernel_sums, places=places, width=spread), "point int, s double")
    sums = partial_sums.groupBy("point").agg(F.sum("s").alias("s"))
    grid_x = lo + F.col("point") * step
    grid = df.sparkSession.range(points).select(F.col("id").cast("int").alias("point"))
    norm = F.lit(1.0 / math.sqrt(2.0 * math.pi)) / h * (hi - lo) / F.lit(float(bins))
    return grid.join(F.broadcast(sums), "point", "left").select(
        F.col("point").cast("int").alias("point"),
        grid_x.alias("x"),
        (F.col("s") * norm).alias("density"),
    )


def group_medians(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Median of ``value`` (NULL and NaN left out) per non-NULL value of each
    grouping column, with the group's row count including missing values."""
    entries = [
        F.struct(
            F.lit(g).alias("group_column"),
            F.col(g).cast("string").alias("group_value"),
            nan_to_null(F.col(value).cast("double")).alias("v"),
        )
        for g in group_cols
    ]
    long = df.select(F.inline(F.array(*entries))).filter(F.col("group_value").isNotNull())
    keys = ["group_column", "group_value"]
    rows = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    med = exact_percentiles(long, keys, "v", [0.5], ["median_ln_ic50"]).drop("n")
    return rows.join(med, keys, "left").select(*keys, "median_ln_ic50", "rows")


def box_stats(df: DataFrame, key: str, value: str, whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts of finite values per non-NULL key.

    Whiskers reach the furthest values within ``whis`` x IQR of the box and
    never end inside it.
    """
    vals = df.select(F.col(key), F.col(value).cast("double").alias("v")).filter(
        F.col(key).isNotNull() & F.col("v").isNotNull() & is_finite("v")
    )
    q = exact_percentiles(vals, [key], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    fence_lo = F.col("q1") - F.lit(whis) * F.col("_iqr")
    fence_hi = F.col("q3") + F.lit(whis) * F.col("_iqr")
    joined = vals.join(q.select(key, "q1", "q3", "_iqr"), key)
    ends = joined.groupBy(key).agg(
        F.min(F.when(F.col("v") >= fence_lo, F.col("v"))).alias("_lo"),
        F.max(F.when(F.col("v") <= fence_hi, F.col("v"))).alias("_hi"),
        F.count_if((F.col("v") < fence_lo) | (F.col("v") > fence_hi)).alias("outliers"),
    )
    return q.join(ends, key).select(
        key,
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.coalesce(F.col("_lo"), F.col("q1")), F.col("q1")).alias("whisker_low"),
        F.greatest(F.coalesce(F.col("_hi"), F.col("q3")), F.col("q3")).alias("whisker_high"),
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def lowest_median_groups(medians: DataFrame, key: str, median: str, k: int = 12) -> DataFrame:
    """The k groups with the lowest non-NULL median, ties by key; rank from 1."""
    top = medians.filter(F.col(median).isNotNull()).orderBy(F.col(median), F.col(key)).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(median), F.col(key))).cast("int")
    )


def most_frequent_groups(df: DataFrame, key: str, k: int = 12) -> DataFrame:
    """The k non-NULL keys with the most rows, ties by key."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col(key))
        .limit(k)
    )


def strip_points(
    df: DataFrame, groups: DataFrame, key: str, value: str, jitter: float = 0.35
) -> DataFrame:
    """Every finite value of the chosen (few, ranked) groups at rank - 1 plus a
    jitter that is fixed for a given row."""
    vals = df.filter(F.col(value).isNotNull() & is_finite(value))
    jit = row_jitter(df.columns, jitter)
    return vals.join(F.broadcast(groups.select(key, "rank")), key).select(
        key,
        "rank",
        F.col(value).cast("double").alias(value.lower()),
        ((F.col("rank") - 1).cast("double") + jit).alias("x"),
    )


def preview(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows under a total order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)
