"""Declarative data-quality rules, their scores, assertions and audits.

A rule is metadata plus an aggregate expression that counts the failing rows.
All rules over one table are evaluated by a single aggregation, so a rule set
costs one scan per table however many rules it holds; the per-rule rows are
then produced by unpivoting that one-row result.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseflow.functions import is_finite, round_half_away, tally

RULE_COLUMNS = (
    "table_name",
    "quality_dimension",
    "column_name",
    "rule",
    "total_records",
    "failed_records",
    "threshold_pct",
)


@dataclass(frozen=True)
class Rule:
    """One quality rule: where it applies, how it is described, what fails it."""

    dimension: str
    column_name: str
    text: str
    failed: Column
    threshold_pct: float = 100.0


def rule_complete(cols: Sequence[str], dimension: str, text: str) -> list[Rule]:
    """NULL fails."""
    return [Rule(dimension, c, text, tally(F.col(c).isNull())) for c in cols]


def rule_unique(col: str, dimension: str, text: str) -> Rule:
    """Rows minus distinct non-NULL values: every extra copy and every NULL fails."""
    return Rule(dimension, col, text, (F.count(F.lit(1)) - F.count_distinct(F.col(col))).cast("bigint"))


def rule_non_negative(cols: Sequence[str], dimension: str, text: str) -> list[Rule]:
    """NULL or negative fails."""
    return [Rule(dimension, c, text, tally(F.col(c).isNull() | (F.col(c) < 0))) for c in cols]


def rule_between(col: str, lo: float, hi: float, dimension: str, text: str) -> Rule:
    """NULL or outside [lo, hi] fails; NaN lies above every number and fails."""
    c = F.col(col)
    return Rule(dimension, col, text, tally(c.isNull() | (c < lo) | (c > hi)))


def rule_ordered_pair(lo: str, hi: str, dimension: str, text: str, sep: str = "/") -> Rule:
    """Either side NULL, or ``hi < lo``, fails."""
    a, b = F.col(lo), F.col(hi)
    return Rule(dimension, f"{lo}{sep}{hi}", text, tally(a.isNull() | b.isNull() | (b < a)))


def rule_finite(col: str, dimension: str, text: str) -> Rule:
    """NULL, NaN and infinities fail."""
    c = F.col(col)
    return Rule(dimension, col, text, tally(c.isNull() | ~is_finite(c)))


def evaluate_rules(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """Counts of every rule over ``df`` from one aggregation (one scan).

    Returns one row per rule with the columns of ``RULE_COLUMNS``, in the
    order the rules are given.
    """
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        r.failed.alias(f"_f{i}") for i, r in enumerate(rules)
    ]
    one_row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i).alias("rule_order"),
            F.lit(table_name).alias("table_name"),
            F.lit(r.dimension).alias("quality_dimension"),
            F.lit(r.column_name).alias("column_name"),
            F.lit(r.text).alias("rule"),
            F.col("_total").cast("bigint").alias("total_records"),
            F.coalesce(F.col(f"_f{i}"), F.lit(0)).cast("bigint").alias("failed_records"),  # no rows, no failures
            F.lit(float(r.threshold_pct)).alias("threshold_pct"),
        )
        for i, r in enumerate(rules)
    ]
    return one_row.select(F.inline(F.array(*entries)))


def evaluate_rules_by(
    df: DataFrame, keys: Sequence[Column], table_name: str, rules: Sequence[Rule]
) -> DataFrame:
    """Counts of every rule per group of ``keys``, from one grouped aggregation.

    Returns the group columns followed by the columns of ``evaluate_rules``.
    """
    key_cols = list(keys)
    per_group = df.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("_total"), *[r.failed.alias(f"_f{i}") for i, r in enumerate(rules)]
    )
    names = [c for c in per_group.columns if c != "_total" and not c.startswith("_f")]
    entries = [
        F.struct(
            F.lit(i).alias("rule_order"),
            F.lit(table_name).alias("table_name"),
            F.lit(r.dimension).alias("quality_dimension"),
            F.lit(r.column_name).alias("column_name"),
            F.lit(r.text).alias("rule"),
            F.col("_total").cast("bigint").alias("total_records"),
            F.coalesce(F.col(f"_f{i}"), F.lit(0)).cast("bigint").alias("failed_records"),  # no rows, no failures
            F.lit(float(r.threshold_pct)).alias("threshold_pct"),
        )
        for i, r in enumerate(rules)
    ]
    return per_group.select(*names, F.inline(F.array(*entries)))


def stack_rules(results: Iterable[DataFrame]) -> DataFrame:
    """Append rule results of several tables, keeping their order."""
    frames = list(results)
    out = frames[0].withColumn("table_order", F.lit(0))
    for i, f in enumerate(frames[1:], start=1):
        out = out.unionByName(f.withColumn("table_order", F.lit(i)))
    return out


def score_expr(total: Column, failed: Column) -> Column:
    """Percentage of passing rows to two places; NULL for an empty table."""
    passed = total - failed
    return round_half_away(F.try_divide(passed.cast("double") * F.lit(100.0), total.cast("double")), 2)


def status_expr(score: Column, threshold: Column) -> Column:
    return F.when(score >= threshold, F.lit("Cumple")).otherwise(F.lit("No cumple"))


def score_rules(metrics: DataFrame) -> DataFrame:
    """Add passed count, score and status to rule counts.

    The status compares the rounded score with the threshold, so a handful of
    failures in a large table can still round to 100.00 and pass.
    """
    total, failed = F.col("total_records"), F.col("failed_records")
    score = score_expr(total, failed)
    ordering = [c for c in ("table_order", "rule_order") if c in metrics.columns]
    out = metrics.select(
        *ordering,
        "table_name",
        "quality_dimension",
        "column_name",
        "rule",
        "total_records",
        (total - failed).alias("passed_records"),
        "failed_records",
        score.alias("quality_score_pct"),
        F.col("threshold_pct").cast("double").alias("threshold_pct"),
        status_expr(score, F.col("threshold_pct")).alias("status"),
    )
    return out


def quality_report(quality_mart: DataFrame) -> DataFrame:
    """The quality mart in reading order: dimension, table, column, rule."""
    return quality_mart.orderBy("quality_dimension", "table_name", "column_name", "rule")


# Assertions: each returns the violating rows; an empty result passes.


def assert_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


@dataclass(frozen=True)
class Assertion:
    """A named data test over one table, as an aggregate counting its failures."""

    name: str
    table_name: str
    failures: Column


def not_null_test(table_name: str, col: str) -> Assertion:
    return Assertion(f"not_null_{table_name}_{col}", table_name, tally(F.col(col).isNull()))


def accepted_values_test(table_name: str, col: str, values: Sequence[str]) -> Assertion:
    bad = F.col(col).isNotNull() & ~F.col(col).isin(list(values))
    return Assertion(
        f"accepted_values_{table_name}_{col}",
        table_name,
        F.count_distinct(F.when(bad, F.col(col))).cast("bigint"),
    )


def evaluate_assertions(df: DataFrame, tests: Sequence[Assertion]) -> DataFrame:
    """Failure counts of every test over one table from one aggregation."""
    aggs = [F.coalesce(t.failures, F.lit(0)).cast("bigint").alias(f"_t{i}") for i, t in enumerate(tests)]
    one_row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(t.name).alias("test_name"),
            F.lit(t.table_name).alias("table_name"),
            F.col(f"_t{i}").alias("failures"),
        )
        for i, t in enumerate(tests)
    ]
    return one_row.select(F.inline(F.array(*entries)))


def duplicated_values_count(df: DataFrame, col: str, test_name: str, table_name: str) -> DataFrame:
    """One-row failure count of a uniqueness test: non-NULL values seen twice or more.

    Grouping by the key is a shuffle with map-side partial counts, so hot keys
    are pre-aggregated before they move.
    """
    per_key = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).cast("bigint").alias("failures")).select(
        F.lit(test_name).alias("test_name"), F.lit(table_name).alias("table_name"), "failures"
    )


def with_status(results: DataFrame) -> DataFrame:
    return results.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def consistency_score(
    layer: str, total: Column, failed: Column, threshold: float
) -> list[Column]:
    """Columns of a consistency score: totals, passed, score and status."""
    score = score_expr(total, failed)
    return [
        F.lit(layer).alias("layer"),
        total.cast("bigint").alias("total"),
        failed.cast("bigint").alias("failed"),
        (total - failed).cast("bigint").alias("passed"),
        score.alias("score_pct"),
        F.lit(float(threshold)).alias("threshold_pct"),
        status_expr(score, F.lit(float(threshold))).alias("status"),
    ]


def audit_counts(df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    """One-row audit: ``total_filas`` and one tally per named predicate."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_filas"),
        *[F.coalesce(expr, F.lit(0)).cast("bigint").alias(name) for name, expr in counts.items()],
    )
