"""Jobs over a folder of screening tables: each takes ``(spark, data_dir)``.

A job reads the raw tables it needs from ``data_dir``, runs the layer or
report, writes what the layer publishes under this application's folder in
the shared ``spark.checkpoint.dir`` and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.functions import count_true
from doseflow.operators import quality as Q
from doseflow.plans import layers as L
from doseflow.sources.files import (
    csv_to_parquet,
    materialize_parquet,
    materialize_table,
    materialize_view,
    read_table,
    output_dir,
)

RAW = "dose_curves"


def raw_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW)


def publish_bronze(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Store the raw deliveries unchanged as the bronze table (full refresh)."""
    return materialize_table(raw, L.BRONZE, f"{output_dir(spark)}/{L.BRONZE}")


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_bronze(spark, raw_curves(spark, data_dir))


def build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_view(L.staging(raw_curves(spark, data_dir)), L.STAGING)


def build_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_view(L.baselines(L.staging(raw_curves(spark, data_dir))), L.BASELINES)


def publish_bi_mart(spark: SparkSession, stg: DataFrame) -> DataFrame:
    return materialize_parquet(L.bi_mart(stg), L.BI_MART, f"{output_dir(spark)}/{L.BI_MART}.parquet")


def publish_ml_mart(spark: SparkSession, stg: DataFrame, base: DataFrame | None = None) -> DataFrame:
    return materialize_parquet(
        L.ml_mart(stg, base), L.ML_MART, f"{output_dir(spark)}/{L.ML_MART}.parquet"
    )


def publish_quality_mart(spark: SparkSession, bronze: DataFrame, stg: DataFrame) -> DataFrame:
    return materialize_table(
        L.quality_mart(bronze, stg), L.QUALITY_MART, f"{output_dir(spark)}/{L.QUALITY_MART}"
    )


def build_bi_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_bi_mart(spark, L.staging(raw_curves(spark, data_dir)))


def build_ml_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_ml_mart(spark, L.staging(raw_curves(spark, data_dir)))


def build_quality_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_curves(spark, data_dir)
    return publish_quality_mart(spark, raw, L.staging(raw))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_curves(spark, data_dir)
    return Q.quality_report(L.quality_mart(raw, L.staging(raw))).select(
        "quality_dimension",
        "table_name",
        "column_name",
        "rule",
        "total_records",
        "failed_records",
        "quality_score_pct",
        "status",
    )


def run_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nineteen data tests over staging and the three marts built from it.

    Staging feeds five of the aggregations, so it is kept (memory, then disk)
    while they run, without the columns that no test or tested mart reads; the
    19-row result is checkpointed before it is released.
    """
    raw = raw_curves(spark, data_dir)
    stg = L.staging(raw).select(*L.ML_STAGING_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tests = L.run_assertions(stg, L.quality_mart(raw, stg), L.bi_mart(stg), L.ml_mart(stg))
        return tests.checkpoint()
    finally:
        stg.unpersist()


LAYERS = ["bronze", "staging", "baselines", "bi_mart", "ml_mart", "quality_mart"]


def build_all(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Build every layer in order and return each layer's row count.

    Bronze is written first and staging is read back from it, so later layers
    do not go back to the landed files. Staging is read by four layers and is
    persisted while they run. A failing layer raises, leaving the earlier
    layers written and skipping the later ones.
    """
    counts: list[tuple[str, int]] = []
    bronze = publish_bronze(spark, raw)
    counts.append(("bronze", bronze.count()))
    stg = materialize_view(L.staging(bronze), L.STAGING).persist()
    try:
        counts.append(("staging", stg.count()))
        base = materialize_view(L.baselines(stg), L.BASELINES)
        base_rows = base.checkpoint()
        counts.append(("baselines", base_rows.count()))
        counts.append(("bi_mart", publish_bi_mart(spark, stg).count()))
        counts.append(("ml_mart", publish_ml_mart(spark, stg, base_rows).count()))
        counts.append(("quality_mart", publish_quality_mart(spark, bronze, stg).count()))
    finally:
        stg.unpersist()
    return spark.createDataFrame(counts, "layer string, rows bigint")


def build_from_csv(spark: SparkSession, csv_path: str, raw_parquet: str) -> DataFrame:
    """From a delivered CSV export to every layer: the CSV is copied to Parquet
    once (every row and column), then the layers are built from that copy."""
    return build_all(spark, csv_to_parquet(spark, csv_path, raw_parquet))


def build_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_all(spark, raw_curves(spark, data_dir))


def audit_raw_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.audit_raw_nulls(raw_curves(spark, data_dir))


def audit_raw_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.audit_raw_duplicates(raw_curves(spark, data_dir))


def audit_raw_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.audit_raw_validity(raw_curves(spark, data_dir))


def audit_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.audit_imputation(raw_curves(spark, data_dir))


def audit_ml_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.audit_ml_mart(L.ml_mart(L.staging(raw_curves(spark, data_dir))))


def audit_bi_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.audit_bi_mart(L.bi_mart(L.staging(raw_curves(spark, data_dir))))


def tier_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.tier_mismatches(L.bi_mart(L.staging(raw_curves(spark, data_dir))))


def layer_consistency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = L.staging(raw_curves(spark, data_dir))
    return L.layer_consistency_scores(L.bi_mart(stg), L.ml_mart(stg))


def release_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.release_flag(raw_curves(spark, data_dir))


def valid_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.valid_range_violations(L.staging(raw_curves(spark, data_dir)))


def duplicate_curve_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.duplicate_curve_ids(L.staging(raw_curves(spark, data_dir)))


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows staging drops for a missing id or response, with the first missing one."""
    raw = raw_curves(spark, data_dir)
    rows = raw.select(*L.staging_projection(raw, ("NLME_CURVE_ID", "SOURCE_FILE")))
    missing = F.when(F.col("curve_id").isNull(), F.lit("curve_id"))
    for c in ("cell_line_id", "drug_id", "ln_ic50"):
        missing = missing.when(F.col(c).isNull(), F.lit(c))
    return rows.select("NLME_CURVE_ID", "SOURCE_FILE", missing.alias("missing")).filter(
        F.col("missing").isNotNull()
    )


def staging_loss_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release file: delivered, kept and dropped rows, exact repeats, load span.

    Exact repeats are counted by grouping identical rows first; that shuffle
    carries one row per distinct row with its multiplicity, and the second
    aggregation per file sums them, so no file is held in one task.
    """
    raw = raw_curves(spark, data_dir)
    flagged = raw.withColumn("_kept", L.kept_by_staging(raw))
    per_row = flagged.groupBy(*raw.columns).agg(
        F.count(F.lit(1)).alias("_n"), count_true(F.col("_kept")).alias("_k")
    )
    return per_row.groupBy("SOURCE_FILE").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum("_k").cast("bigint").alias("kept"),
        (F.sum("_n") - F.sum("_k")).cast("bigint").alias("dropped"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
        F.min("LOADED_AT").alias("first_loaded"),
        F.max("LOADED_AT").alias("last_loaded"),
    )


def tissue_response_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = L.staging(raw_curves(spark, data_dir), carry=("RUN_TS",))
    return stg.groupBy(
        "cancer_type", F.trunc(F.col("RUN_TS").cast("date"), "month").alias("run_month")
    ).agg(
        F.count(F.lit(1)).alias("curves"),
        F.avg(F.col("auc_value").cast("double")).alias("mean_auc"),
    )
