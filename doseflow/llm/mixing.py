"""Mixing sources to target weights by hierarchical token budgets.

Documents hang in a tree (domain, language, source). A token budget flows from
the root to the leaves by the weights of siblings. A node never gets more than
its leaves can supply; what it cannot take goes to its siblings first and
reaches the parent's siblings only when all of them are full. Each leaf then
gives whole epochs and a prefix, by tokens, of one more seeded epoch.

All steps are DataFrame operations. Only sums per leaf are shuffled; the
documents themselves stay where they were read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.llm.common import read_table, stored

LEVELS = ("domain", "lang", "source")
BUCKETS = 4096  # parts of an epoch's order; only the part at the prefix's end is sorted

DOMAINS = {"src0": "crawl"}
UNNAMED = 0.05  # weight that all values without one of their own share, where the named ones sum to 1
WEIGHTS = {"domain": {"crawl": 0.3, "curated": 0.7}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}


def _lookup(column: Column, values: dict[str, float | str], default: Column) -> Column:
    """The entry of a small mapping for a column's value."""
    return reduce(lambda otherwise, kv: F.when(column == kv[0], F.lit(kv[1])).otherwise(otherwise), values.items(), default)


def _join(left: DataFrame, right: DataFrame, levels: list[str], how: str = "inner") -> DataFrame:
    """Join on levels where null equals null; keeps the left copies."""
    right = right.withColumnsRenamed({c: f"_{c}" for c in levels})
    on = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels))
    return left.join(right, on, how).drop(*(f"_{c}" for c in levels))


def _weight(level: str, weights: dict[str, float], parent: list[str]) -> Column:
    """A node's weight: its own, or its part, by capacity, of what unnamed siblings share."""
    if not weights:
        return F.lit(1.0)
    named = _lookup(F.col(level), weights, F.lit(None).cast("double"))
    unnamed = F.when(named.isNull(), F.col("capacity"))
    siblings = Window.partitionBy(*([F.col(c) for c in parent] or [F.lit(0)]))
    part = F.coalesce(F.try_divide(unnamed, F.sum(unnamed).over(siblings)), F.lit(0.0))
    return F.coalesce(named, part * F.lit(UNNAMED * sum(weights.values())))


def share_budget(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` over children with ``weight`` and ``capacity``.

    Children fill in the order of capacity per weight. Those that the common
    level ``budget left / weight left`` would overfill get their capacity; the
    first that it would not fixes the level of all others.
    """
    # Without a parent all children are siblings; there are few at the root.
    siblings = Window.partitionBy(*([F.col(c) for c in parent] or [F.lit(0)]))
    ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    ordered = siblings.orderBy("ratio", "weight", "capacity", children.columns[len(parent)])
    before = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(rest > 0, F.greatest(F.col("budget") - before, F.lit(0.0)) / rest).otherwise(F.lit(0.0))
    common = F.coalesce(F.max(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(siblings), F.lit(0.0))
    share = F.when(F.col("level") >= F.col("ratio"), F.col("capacity")).otherwise(F.col("common") * F.col("weight"))
    return (
        children.withColumn("ratio", ratio)
        .withColumn("level", level)
        .withColumn("common", common)
        .withColumn("budget", share)
        .drop("ratio", "level", "common")
    )


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], share: float, max_epochs: int
) -> DataFrame:
    """Token budget of each leaf (``levels``, ``supply``) for ``share`` of all tokens.

    ``weights`` gives the weight of a value among its siblings, by level. Values
    that a level does not name, null among them, together weigh ``UNNAMED`` of
    the level's named weights. In a level without weights, all values weigh the same.
    """
    total = leaves.agg((F.sum("supply") * F.lit(float(share))).alias("budget"))
    known = leaves.withColumn("capacity", F.col("supply") * F.lit(float(max_epochs)))
    budgets = total
    for depth, level in enumerate(levels, 1):
        nodes = known.groupBy(*levels[:depth]).agg(F.sum("capacity").alias("capacity"))
        parent = levels[: depth - 1]
        nodes = nodes.withColumn("weight", _weight(level, weights.get(level, {}), parent).cast("double"))
        nodes = _join(nodes, budgets, parent) if parent else nodes.crossJoin(F.broadcast(total))  # total: one row
        budgets = share_budget(nodes, parent).select(*levels[:depth], "budget")
    return _join(leaves, budgets, levels)


def mix_sources(
    docs: DataFrame,
    weights: dict[str, dict[str, float]],
    share: float,
    levels: tuple[str, ...] = LEVELS,
    tokens: Column | None = None,
    max_epochs: int = 4,
    seed: int = 42,
    min_epochs: int = 0,
) -> DataFrame:
    """The documents of the mixture, with ``epochs``: how often each is used.

    ``tokens`` is a document's size, by default a quarter of its UTF-8 bytes,
    rounded up. The document that crosses a leaf's budget is still taken, so a
    leaf exceeds its budget by less than one document. With ``min_epochs``, every
    document is used at least so often, even where its leaf's budget is smaller;
    the mixture grows by that.

    Null levels are a value of their own. Null and empty texts have no tokens
    and follow their neighbours in the seeded order. Repeated rows are used
    each. All columns are kept, but an ``epochs`` column of the input is replaced;
    an empty table gives no rows.
    """
    docs, names = docs.drop("epochs"), list(levels)
    size = F.ceil(F.octet_length(F.coalesce(F.col("text"), F.lit(""))) / 4) if tokens is None else tokens
    sized = docs.withColumn("_tokens", size.cast("long"))
    leaves = sized.groupBy(*names).agg(F.sum("_tokens").alias("supply"))
    full = F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply") + F.lit(1e-9))).otherwise(F.lit(min_epochs))
    plan = leaf_budgets(leaves, names, weights, share, max_epochs)
    plan = plan.withColumn("budget", F.greatest("budget", F.col("supply") * F.lit(float(min_epochs)))).withColumn("_full", full.cast("int"))
    plan = stored(plan.select(*names, "_full", (F.col("budget") - F.col("_full") * F.col("supply")).alias("_left")))
    # Each epoch has its own order; the leaf's last one is used up to a prefix.
    order = F.xxhash64(F.lit(seed), F.col("_full"), "doc_id", "text")
    placed = _join(sized, plan, names).withColumn("_order", order).withColumn("_part", F.shiftrightunsigned("_order", 52))
    parts = placed.groupBy(*names, "_part", "_left").agg(F.sum("_tokens").alias("held"))
    upto = F.sum("held").over(Window.partitionBy(*names).orderBy("_part"))
    edges = parts.withColumn("_before", upto - F.col("held")).where(F.col("_before") < F.col("_left"))
    edges = stored(edges.groupBy(*names).agg(F.max("_part").alias("_edge"), F.max("_before").alias("_before")))
    bounded = _join(placed, edges, names, "left")
    inside = bounded.where(F.coalesce(F.col("_part") != F.col("_edge"), F.lit(True)))
    inside = inside.withColumn("epochs", F.col("_full") + F.coalesce((F.col("_part") < F.col("_edge")).cast("int"), F.lit(0)))
    running = Window.partitionBy(*names).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    edge = bounded.where(F.col("_part") == F.col("_edge"))
    used = F.col("_before") + F.coalesce(F.sum("_tokens").over(running), F.lit(0)) < F.col("_left")
    edge = edge.withColumn("epochs", F.col("_full") + used.cast("int"))
    chosen = inside.unionByName(edge).where(F.col("epochs") > 0)
    return chosen.select(*docs.columns, "epochs")


def with_domain(docs: DataFrame, domains: dict[str, str] = DOMAINS, default: str = "curated") -> DataFrame:
    """Add the ``domain`` that each source belongs to, in place of a column of that name."""
    return docs.withColumn("domain", _lookup(F.col("source"), domains, F.lit(default)))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mixture of half the corpus's tokens by domain, language and source."""
    docs = with_domain(read_table(spark, sf_dir, "documents"))
    return mix_sources(docs, WEIGHTS, share=0.5).select("doc_id", "domain", "lang", "source", "epochs")
