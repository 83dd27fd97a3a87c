"""Grouped summaries and lookups: baselines, response summaries, tiers, joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseflow.functions import round_half_away

def group_baseline(
    df: DataFrame, key: str, value: str, out: str = "baseline_ic50", digits: int = 4
) -> DataFrame:
    """Mean of ``value`` per ``key`` in double precision, rounded half away from zero.

    Map-side partial aggregation keeps a hot key from landing on one task.
    """
    return df.groupBy(key).agg(round_half_away(F.avg(F.col(value).cast("double")), digits).alias(out))


def response_summary(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    means: dict[str, str],
    lows: dict[str, str],
    highs: dict[str, str],
) -> DataFrame:
    """Per group: row count of ``count_col``, unrounded double means, minima
    and maxima, named by the output names given as dict keys.

    One shuffle on the keys after map-side partial aggregation.
    """
    return df.groupBy(*keys).agg(
        F.count(count_col).alias("_count"),
        *[F.avg(F.col(c).cast("double")).alias(out) for out, c in means.items()],
        *[F.min(c).alias(out) for out, c in lows.items()],
        *[F.max(c).alias(out) for out, c in highs.items()],
    )


@dataclass(frozen=True)
class Band:
    """A labelled band of values: ``lo <= v`` and, if ``hi`` is set, ``v <= hi``."""

    label: str
    lo: float
    hi: float | None = None

    def contains(self, v: Column) -> Column:
        cond = v >= F.lit(self.lo)
        if self.hi is not None:
            cond = cond & (v <= F.lit(self.hi))
        return cond


def effectiveness_tier(value: Column, bands: Sequence[Band], default: str) -> Column:
    """Label of the first band holding ``value``, else ``default``.

    Bands need not be contiguous: a value in a gap between two bands gets the
    default label.
    """
    expr = None
    for b in bands:
        expr = F.when(b.contains(value), F.lit(b.label)) if expr is None else expr.when(
            b.contains(value), F.lit(b.label)
        )
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


LOOKUP_ROWS = 100_000  # a few megabytes


def counted_lookup(summary: DataFrame) -> DataFrame:
    """A summary with one row per key, checkpointed, and broadcast to joins if it has few rows.

    Spark estimates its size from the rows that were summed up, and would shuffle all of
    those again to join it.
    """
    kept = summary.checkpoint()
    return F.broadcast(kept) if kept.count() <= LOOKUP_ROWS else kept


def attach_baseline(df: DataFrame, baselines: DataFrame, key: str) -> DataFrame:
    """Many-to-one left join of per-key values, keeping ``df``'s column order first."""
    extra = [c for c in baselines.columns if c != key]
    joined = df.join(baselines, on=key, how="left")
    return joined.select(*df.columns, *extra)


def keep_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in ``groups`` (a semi-join against a small chosen set)."""
    return df.join(F.broadcast(groups.select(key)), on=key, how="left_semi")


def label_group_sizes(df: DataFrame, groups: DataFrame, key: str, out: str = "label") -> DataFrame:
    """Add ``'<key> (n=<rows>)'`` to each chosen group, counting all of its rows."""
    sizes = df.join(F.broadcast(groups.select(key)), on=key, how="left_semi").groupBy(key).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        groups.join(sizes, on=key, how="left")
        .withColumn(out, F.format_string("%s (n=%d)", F.col(key), F.coalesce(F.col("_n"), F.lit(0))))
        .drop("_n")
    )
