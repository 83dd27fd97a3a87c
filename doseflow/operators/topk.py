"""Top-k rows per group without gathering a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    buckets: int = 64,
    spread_cols: Sequence[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    Two rounds: rows are first spread over ``buckets`` sub-groups by a hash of
    ``spread_cols`` and each sub-group keeps its own top k; the survivors (at
    most ``buckets`` x k per group) are then ranked per group. A hot group is
    thus cut down in parallel before any task sees all of it. ``order`` must be
    a total order (end it with a unique tie-break) for a repeatable result.
    """
    group_cols = list(group_cols)
    spread = list(spread_cols) if spread_cols else [c for c in df.columns if c not in group_cols]
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets)))
    local = (
        salted.withColumn(
            "_r", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order))
        )
        .filter(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    return local.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    ).filter(F.col(rank_col) <= k)
