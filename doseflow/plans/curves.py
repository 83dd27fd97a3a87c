"""Curve history, revisions, registries and approximate summaries, as jobs
over a folder of screening tables (``(spark, data_dir)``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.functions import is_finite, name_key
from doseflow.operators import history as H
from doseflow.operators.quantiles import exact_percentiles
from doseflow.operators.topk import top_k_per_group
from doseflow.plans import layers as L
from doseflow.plans.pipeline import raw_curves
from doseflow.sources.files import (
    latest_version,
    materialize_parquet,
    materialize_table,
    read_table,
    output_dir,
    save_parquet,
    source_key,
)

CURVE_KEY = "NLME_CURVE_ID"
LATEST_ORDER = ["LOADED_AT", "NLME_RESULT_ID"]
REVISED_FIELDS = {"LN_IC50": "ln_ic50", "AUC": "auc", "RMSE": "rmse", "Z_SCORE": "z_score"}
REVISION_ORDER = ["changed_at", "revision_id"]


def latest_curves(raw: DataFrame) -> DataFrame:
    """Current state of each delivered curve: its most recently loaded row."""
    return H.latest_per_key(raw, CURVE_KEY, LATEST_ORDER)


def latest_curve_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_curves(raw_curves(spark, data_dir))


def revision_state(revisions: DataFrame) -> DataFrame:
    """Per curve: the last revision and the latest non-NULL upserted values."""
    feed = revisions.select(
        F.col("nlme_curve_id").alias(CURVE_KEY), "op", "changed_at", "revision_id", *REVISED_FIELDS.values()
    )
    return H.change_state(
        feed, CURVE_KEY, {v: v for v in REVISED_FIELDS.values()}, REVISION_ORDER
    )


def revised_curves(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Latest curves with the revision feed merged in; deleted curves removed."""
    return H.apply_changes(latest_curves(raw), revision_state(revisions), CURVE_KEY, REVISED_FIELDS)


REVISED_COLUMNS = [
    "NLME_CURVE_ID",
    "COSMIC_ID",
    "DRUG_ID",
    "LN_IC50",
    "AUC",
    "RMSE",
    "Z_SCORE",
    "LOADED_AT",
    "last_revision_id",
]


def apply_curve_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge revisions into the current curves and store the result as the curve table.

    The merge starts from the delivered curves each time, so rerunning it with
    the same feed writes the same table.
    """
    merged = revised_curves(raw_curves(spark, data_dir), read_table(spark, data_dir, "curve_revisions"))
    table = materialize_table(merged, "curves_current", f"{output_dir(spark)}/curves_current")
    return table.select(*REVISED_COLUMNS)


def bi_mart_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """BI mart rebuilt from revised curves, replacing the published mart."""
    raw = raw_curves(spark, data_dir)
    merged = revised_curves(raw, read_table(spark, data_dir, "curve_revisions")).drop("last_revision_id")
    mart = L.bi_mart(L.staging(merged))
    return materialize_parquet(mart, L.BI_MART, f"{output_dir(spark)}/{L.BI_MART}.parquet")


DEFAULT_AS_OF = dt.datetime(2022, 1, 1)


def bronze_as_of(spark: SparkSession, data_dir: str, instant: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return H.as_of(raw_curves(spark, data_dir), "LOADED_AT", instant).select(
        "NLME_CURVE_ID", "DRUG_ID", "COSMIC_ID", "LN_IC50", "AUC", "RUN_TS", "LOADED_AT", "SOURCE_FILE"
    )


LATE_DAYS = 30


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load month: rows, rows loaded over 30 days after fitting, worst delay."""
    raw = raw_curves(spark, data_dir)
    # Both times have no zone, so their difference must not depend on the session's.
    delay = F.col("LOADED_AT") - F.col("RUN_TS")
    worst = F.max("_d")
    days = F.extract(F.lit("DAY"), worst)
    return (
        raw.select(
            F.trunc(F.col("LOADED_AT").cast("date"), "month").alias("load_month"), delay.alias("_d")
        )
        .groupBy("load_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_d") > F.make_dt_interval(F.lit(LATE_DAYS))).alias("late_rows"),
            (days - (worst < F.make_dt_interval(days)).cast("int")).cast("bigint").alias("max_delay_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def drug_sensitivity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug, the five cell lines with the lowest mean latest ln IC50."""
    latest = latest_curves(raw_curves(spark, data_dir)).filter(
        F.col("DRUG_ID").isNotNull()
        & F.col("COSMIC_ID").isNotNull()
        & F.col("LN_IC50").isNotNull()
        & is_finite("LN_IC50")
    )
    pairs = latest.groupBy("DRUG_ID", "COSMIC_ID").agg(
        F.avg("LN_IC50").alias("mean_ln_ic50"), F.count(F.lit(1)).alias("curves")
    )
    ranked = top_k_per_group(
        pairs, ["DRUG_ID"], [F.col("mean_ln_ic50"), F.col("COSMIC_ID")], 5, spread_cols=["COSMIC_ID"]
    )
    return ranked.select(
        F.col("DRUG_ID").alias("drug_id"),
        F.col("rank").cast("int"),
        F.col("COSMIC_ID").alias("cosmic_id"),
        "mean_ln_ic50",
        "curves",
    )


# Registries ------------------------------------------------------------------


def cell_line_versions(cell_lines: DataFrame) -> DataFrame:
    """Registry history: each version's validity interval, number and current flag."""
    versions = cell_lines.dropDuplicates(["RECORD_ID"])
    return H.validity_intervals(versions, "COSMIC_ID", "RECORD_ID", "UPDATED_AT")


HISTORY_TABLE = "cell_line_history"


def cell_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry history kept as a stored table.

    The first run builds it from every version; later runs merge the
    registry's versions into the stored table, closing the open version of
    each cell line that received a new one. Versions already recorded change
    nothing, so rerunning gives the same table.
    """
    versions = read_table(spark, data_dir, "cell_lines")
    # One history table per registry source.
    path = f"{output_dir(spark)}/{HISTORY_TABLE}-{source_key(data_dir)}"
    if last := latest_version(spark, path):
        hist = H.merge_history(spark.read.parquet(last), versions, "COSMIC_ID", "RECORD_ID", "UPDATED_AT")
    else:
        hist = cell_line_versions(versions)
    return save_parquet(hist, path).select(
        "RECORD_ID",
        "COSMIC_ID",
        "CELL_LINE_NAME",
        "TCGA_DESC",
        "TISSUE",
        "valid_from",
        "valid_to",
        "is_current",
        "version",
    )


def curve_registry_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves whose cancer type or name disagrees with the registry version
    valid when the curve was fitted (the earliest version before any)."""
    latest = latest_curves(raw_curves(spark, data_dir)).filter(F.col("COSMIC_ID").isNotNull())
    hist = cell_line_versions(read_table(spark, data_dir, "cell_lines")).select(
        "COSMIC_ID",
        F.col("RECORD_ID").alias("record_id"),
        F.col("TCGA_DESC").alias("registry_tcga"),
        F.col("CELL_LINE_NAME").alias("registry_name"),
        "valid_from",
        "valid_to",
        "version",
    )
    # Each cell line has a handful of versions, so the key join fans out by a
    # small bounded factor before the interval test picks exactly one.
    joined = latest.select(
        CURVE_KEY,
        "COSMIC_ID",
        "RUN_TS",
        F.col("TCGA_DESC").alias("curve_tcga"),
        F.col("CELL_LINE_NAME").alias("curve_name"),
    ).join(hist, "COSMIC_ID")
    ts = F.col("RUN_TS")
    valid = (
        (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))
    ) | ((F.col("version") == 1) & (ts < F.col("valid_from")))
    matched = joined.filter(valid)
    tcga_differs = ~F.col("curve_tcga").eqNullSafe(F.col("registry_tcga"))
    name_differs = ~name_key("curve_name").eqNullSafe(name_key("registry_name"))
    return (
        matched.withColumn("tcga_differs", tcga_differs)
        .withColumn("name_differs", name_differs)
        .filter(F.col("tcga_differs") | F.col("name_differs"))
        .select(
            CURVE_KEY,
            "COSMIC_ID",
            "record_id",
            "curve_tcga",
            "registry_tcga",
            "curve_name",
            "registry_name",
            "tcga_differs",
            "name_differs",
        )
    )


def orphan_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve rows naming a compound or cell line missing from the registries."""
    raw = raw_curves(spark, data_dir).select(CURVE_KEY, "DRUG_ID", "COSMIC_ID", "SOURCE_FILE")
    drugs = read_table(spark, data_dir, "compounds").select("DRUG_ID").distinct()
    lines = read_table(spark, data_dir, "cell_lines").select("COSMIC_ID").distinct()
    no_drug = raw.filter(F.col("DRUG_ID").isNotNull()).join(
        drugs, "DRUG_ID", "left_anti"
    )
    no_line = raw.filter(F.col("COSMIC_ID").isNotNull()).join(
        lines, "COSMIC_ID", "left_anti"
    )
    cols = [CURVE_KEY, "DRUG_ID", "COSMIC_ID", "SOURCE_FILE"]
    return no_drug.select(*cols, F.lit("drug").alias("reason")).unionByName(
        no_line.select(*cols, F.lit("cell_line").alias("reason"))
    )


def unlisted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw categorical values outside their accepted sets, with row counts."""
    raw = raw_curves(spark, data_dir)
    spark_ = raw.sparkSession
    accepted = (
        spark_.createDataFrame([("WEBRELEASE", "Y"), ("WEBRELEASE", "N")], "column_name string, value string")
        .unionByName(
            read_table(spark, data_dir, "compounds").select(
                F.lit("PATHWAY_NAME").alias("column_name"), F.col("PATHWAY_NAME").alias("value")
            )
        )
        .unionByName(
            read_table(spark, data_dir, "cell_lines").select(
                F.lit("TCGA_DESC").alias("column_name"), F.col("TCGA_DESC").alias("value")
            )
        )
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in ("WEBRELEASE", "PATHWAY_NAME", "TCGA_DESC")
    ]
    long = raw.select(F.inline(F.array(*entries))).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(accepted, ["column_name", "value"], "left_anti")


def drug_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name keys (trimmed, upper-cased) carried by more than one compound id."""
    raw = raw_curves(spark, data_dir).filter(
        F.col("DRUG_ID").isNotNull() & F.col("DRUG_NAME").isNotNull()
    )
    key = F.upper(F.regexp_replace("DRUG_NAME", r"^[\s\p{Zs}]+|[\s\p{Zs}]+$", ""))
    per_id = raw.groupBy(key.alias("name_key"), "DRUG_ID").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_id.groupBy("name_key")
        .agg(
            F.array_sort(F.collect_list("DRUG_ID")).alias("drug_ids"),
            F.sum("_n").cast("bigint").alias("rows"),
        )
        .filter(F.size("drug_ids") > 1)
    )


def compound_response_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered compound with its staged curve volume and response."""
    stg = L.staging(raw_curves(spark, data_dir))
    per_drug = stg.groupBy("drug_id").agg(
        F.count(F.lit(1)).alias("curves"),
        F.count_distinct("cell_line_id").alias("cell_lines"),
        F.avg(F.col("auc_value").cast("double")).alias("mean_auc"),
    )
    finite = stg.filter(is_finite("ln_ic50")).select("drug_id", "ln_ic50")
    med = exact_percentiles(finite, ["drug_id"], "ln_ic50", [0.5], ["median_ln_ic50"]).drop("n")
    compounds = read_table(spark, data_dir, "compounds").select(
        "DRUG_ID", "DRUG_NAME", "PATHWAY_NAME", "SCREENING_SITE"
    )
    stats = per_drug.join(med, "drug_id", "left").withColumnRenamed("drug_id", "_drug")
    return compounds.join(stats, compounds["DRUG_ID"] == stats["_drug"], "left").select(
        "DRUG_ID",
        "DRUG_NAME",
        "PATHWAY_NAME",
        "SCREENING_SITE",
        F.coalesce(F.col("curves"), F.lit(0)).cast("bigint").alias("curves"),
        F.coalesce(F.col("cell_lines"), F.lit(0)).cast("bigint").alias("cell_lines"),
        "mean_auc",
        "median_ln_ic50",
    )


# Approximate summaries ---------------------------------------------------------

APPROX_DISTINCT_COLUMNS = [
    "DRUG_NAME",
    "DRUG_ID",
    "PUTATIVE_TARGET",
    "PATHWAY_NAME",
    "TCGA_DESC",
    "COSMIC_ID",
    "NLME_CURVE_ID",
]
APPROX_FRACTIONS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Rank error of percentile_approx is at most n / ACCURACY.
ACCURACY = 10_000


# HyperLogLog++ relative standard deviation: 2^12 registers, about 1.6%, so
# the allowed 5% error is about three standard deviations away.
DISTINCT_RSD = 0.02


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ cardinalities of the main columns, one pass."""
    raw = raw_curves(spark, data_dir)
    one = raw.agg(
        *[
            F.approx_count_distinct(c, DISTINCT_RSD).alias(f"_a{i}")
            for i, c in enumerate(APPROX_DISTINCT_COLUMNS)
        ]
    )
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_a{i}").cast("bigint").alias("approx_distinct"))
                    for i, c in enumerate(APPROX_DISTINCT_COLUMNS)
                ]
            )
        )
    )


def _long_responses(raw: DataFrame) -> DataFrame:
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in ("LN_IC50", "AUC", "Z_SCORE", "RMSE")
    ]
    return raw.select(F.inline(F.array(*entries))).filter(F.col("v").isNotNull() & ~F.isnan("v"))


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _long_responses(raw_curves(spark, data_dir))
    qs = F.array(*[F.lit(q) for q in APPROX_FRACTIONS])
    per_col = long.groupBy("column_name").agg(
        F.percentile_approx("v", qs, ACCURACY).alias("_vals")
    )
    return per_col.select(
        "column_name",
        F.inline(
            F.arrays_zip(qs.alias("q"), F.col("_vals").alias("value"))
        ),
    )


def approx_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_curves(spark, data_dir)
    vals = raw.select("TCGA_DESC", F.col("LN_IC50").alias("v")).filter(
        F.col("TCGA_DESC").isNotNull() & F.col("v").isNotNull() & ~F.isnan("v")
    )
    return vals.groupBy(F.col("TCGA_DESC").alias("cancer_type")).agg(
        F.percentile_approx("v", 0.5, ACCURACY).alias("approx_median")
    )


def approx_top_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Most frequent drug ids and cell lines from one scan.

    Counts are combined map-side, so the shuffle carries one row per distinct
    id per task; the counts are exact, well inside the allowed error.
    """
    raw = raw_curves(spark, data_dir)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("DRUG_ID", "COSMIC_ID")
    ]
    counts = (
        raw.select(F.inline(F.array(*entries)))
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    ranked = top_k_per_group(
        counts, ["column_name"], [F.col("approx_rows").desc(), F.col("value")], k, spread_cols=["value"]
    )
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "approx_rows")


def approx_describe_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = L.staging(raw_curves(spark, data_dir)).filter(is_finite("ln_ic50"))
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    return stg.groupBy("drug_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("ln_ic50").cast("double"), qs, ACCURACY).alias("_q"),
    ).select(
        "drug_id",
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


# Trends and drift -----------------------------------------------------------------


def quality_trend_by_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten bronze rule scores per load month, to date the start of a
    delivery problem. One grouped aggregation over the raw curves."""
    from doseflow.operators import quality as Q

    raw = raw_curves(spark, data_dir)
    month = F.trunc(F.col("LOADED_AT").cast("date"), "month").alias("load_month")
    counts = Q.evaluate_rules_by(raw, [month], L.BRONZE, L.bronze_rules())
    total, failed = F.col("total_records"), F.col("failed_records")
    score = Q.score_expr(total, failed)
    return counts.select(
        "load_month",
        "quality_dimension",
        "column_name",
        "rule",
        "total_records",
        "failed_records",
        score.alias("quality_score_pct"),
        Q.status_expr(score, F.col("threshold_pct")).alias("status"),
    )


REGISTRY_ATTRIBUTES = ["DRUG_NAME", "PUTATIVE_TARGET", "PATHWAY_NAME"]


def compound_registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered compound names, targets and pathways that differ from the
    registry row of the same compound id, with row counts.

    Values compare exactly (NULL equals only NULL); curves of unregistered
    compounds are left to the orphan report.
    """
    raw = raw_curves(spark, data_dir).filter(F.col("DRUG_ID").isNotNull())
    registry = read_table(spark, data_dir, "compounds").select(
        "DRUG_ID", *[F.col(c).alias(f"reg_{c}") for c in REGISTRY_ATTRIBUTES]
    )
    joined = raw.select("DRUG_ID", *REGISTRY_ATTRIBUTES).join(registry, "DRUG_ID")
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("delivered"),
            F.col(f"reg_{c}").alias("registered"),
        )
        for c in REGISTRY_ATTRIBUTES
    ]
    long = joined.select("DRUG_ID", F.inline(F.array(*entries)))
    return (
        long.filter(~F.col("delivered").eqNullSafe(F.col("registered")))
        .groupBy("DRUG_ID", "column_name", "delivered", "registered")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
