"""Exploratory profile of the raw curves, as jobs over a folder of tables.

Each job returns the table of numbers behind one view of the exploratory
report; ``eda_report`` runs them all and writes each table as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.operators import profile as P
from doseflow.operators.aggregate import keep_groups, label_group_sizes
from doseflow.operators.quantiles import exact_percentiles
from doseflow.plans.pipeline import raw_curves
from doseflow.sources.files import output_dir, save_parquet

CATEGORICAL = ["DRUG_NAME", "DRUG_ID", "PUTATIVE_TARGET", "PATHWAY_NAME", "TCGA_DESC"]
RESPONSES = ["LN_IC50", "AUC", "Z_SCORE", "RMSE"]
TOP_GROUPS = 12
BOX_COLUMNS = ["q1", "median", "q3", "whisker_low", "whisker_high"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_profile(raw_curves(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_counts(raw_curves(spark, data_dir), CATEGORICAL)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_values(raw_curves(spark, data_dir), CATEGORICAL, 10)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_counts(raw_curves(spark, data_dir), RESPONSES)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(raw_curves(spark, data_dir), RESPONSES)


def histogram_ln_ic50(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.histogram(raw_curves(spark, data_dir), "LN_IC50", 60)


def kernel_density_ln_ic50(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.kernel_density(raw_curves(spark, data_dir), "LN_IC50", 200, 60)


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.group_medians(raw_curves(spark, data_dir), ["TCGA_DESC", "DRUG_NAME"], "LN_IC50")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.box_stats(raw_curves(spark, data_dir), "TCGA_DESC", "LN_IC50").withColumnRenamed(
        "TCGA_DESC", "cancer_type"
    ).select("cancer_type", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_curves(spark, data_dir)
    order = [
        F.col("NLME_CURVE_ID").asc_nulls_last(),
        F.col("LOADED_AT").asc_nulls_last(),
        F.col("NLME_RESULT_ID").asc_nulls_last(),
    ]
    return P.preview(raw, order, 5).select(
        "NLME_CURVE_ID",
        "NLME_RESULT_ID",
        "COSMIC_ID",
        "DRUG_ID",
        "CELL_LINE_NAME",
        "DRUG_NAME",
        "LN_IC50",
        "AUC",
        "LOADED_AT",
    )


def _tissue_medians(raw: DataFrame) -> DataFrame:
    med = P.group_medians(raw, ["TCGA_DESC"], "LN_IC50")
    return med.select(F.col("group_value").alias("cancer_type"), "median_ln_ic50")


def lowest_tissues(raw: DataFrame) -> DataFrame:
    """The twelve cancer types with the lowest median ln IC50, ranked."""
    return P.lowest_median_groups(_tissue_medians(raw), "cancer_type", "median_ln_ic50", TOP_GROUPS)


def lowest_median_tissues(spark: SparkSession, data_dir: str) -> DataFrame:
    return lowest_tissues(raw_curves(spark, data_dir)).select("rank", "cancer_type", "median_ln_ic50")


def most_tested(raw: DataFrame) -> DataFrame:
    """The twelve most screened drug names, ranked by median ln IC50."""
    top = P.most_frequent_groups(raw, "DRUG_NAME", TOP_GROUPS)
    chosen = keep_groups(raw, top, "DRUG_NAME")
    vals = chosen.select("DRUG_NAME", F.when(~F.isnan("LN_IC50"), F.col("LN_IC50")).alias("v"))
    med = exact_percentiles(vals, ["DRUG_NAME"], "v", [0.5], ["median_ln_ic50"]).drop("n")
    ranked = top.join(med, "DRUG_NAME", "left")
    order = Window.orderBy(F.col("median_ln_ic50").asc_nulls_last(), F.col("DRUG_NAME"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.col("DRUG_NAME").alias("drug_name"),
        "rows",
        "median_ln_ic50",
    )


def most_tested_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_tested(raw_curves(spark, data_dir))


def strip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_curves(spark, data_dir)
    groups = lowest_tissues(raw).select(F.col("cancer_type").alias("TCGA_DESC"), "rank")
    return P.strip_points(raw, groups, "TCGA_DESC", "LN_IC50").withColumnRenamed(
        "TCGA_DESC", "cancer_type"
    )


def _labelled_boxes(raw: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Chosen groups with their ``name (n=rows)`` label and box statistics."""
    boxes = P.box_stats(keep_groups(raw, groups, key), key, "LN_IC50").select(key, *BOX_COLUMNS)
    return label_group_sizes(raw, groups, key).join(boxes, key, "left")


def response_by_tissue(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_curves(spark, data_dir)
    groups = lowest_tissues(raw).select(F.col("cancer_type").alias("TCGA_DESC"), "rank").checkpoint()  # used twice
    out = _labelled_boxes(raw, groups, "TCGA_DESC")
    return out.select("rank", F.col("TCGA_DESC").alias("cancer_type"), "label", *BOX_COLUMNS)


def response_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_curves(spark, data_dir)
    groups = most_tested(raw).select(F.col("drug_name").alias("DRUG_NAME"), "rank").checkpoint()  # used twice
    out = _labelled_boxes(raw, groups, "DRUG_NAME")
    return out.select("rank", F.col("DRUG_NAME").alias("drug_name"), "label", *BOX_COLUMNS)


REPORT_SECTIONS = {
    "table_profile": table_profile,
    "distinct_counts": distinct_counts,
    "top_values": top_values,
    "missing_counts": missing_counts,
    "describe_numeric": describe_numeric,
    "histogram_ln_ic50": histogram_ln_ic50,
    "kernel_density_ln_ic50": kernel_density_ln_ic50,
    "group_median": group_median,
    "box_stats": box_stats,
    "preview_rows": preview_rows,
    "response_by_tissue": response_by_tissue,
    "strip_points": strip_points,
    "response_by_drug": response_by_drug,
}


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every section of the exploratory profile and publish each as Parquet.

    The two figures of the report are represented by their data: the
    histogram with its density curve, and the labelled box and strip tables.
    Returns one row per section with its row count and location.
    """
    base = f"{output_dir(spark)}/eda"
    written = []
    for name, job in REPORT_SECTIONS.items():
        path = f"{base}/{name}.parquet"
        written.append((name, save_parquet(job(spark, data_dir), path).count(), path))
    return spark.createDataFrame(written, "section string, rows bigint, path string")
