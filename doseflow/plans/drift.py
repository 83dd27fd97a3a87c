"""Drift of deliveries and of fitting batches. Jobs take ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.functions import is_finite
from doseflow.operators.drift import additive_effects, distribution_drift
from doseflow.plans import layers as L
from doseflow.plans.ingest import ingest, landed_lines
from doseflow.plans.learning import CATEGORICAL, NUMERIC
from doseflow.plans.pipeline import raw_curves
from doseflow.sources.files import output_dir, save_parquet

ADJUSTED = "batch_adjusted_curves"


def new_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each landed file lies from the training data, feature by feature.

    Landed rows pass the same rules as the training data. A large distance hints at a
    faulty delivery, to be looked at before its curves are scored.
    """
    known = L.ml_features(L.staging(raw_curves(spark, data_dir)))
    landed = ingest(spark, landed_lines(spark, data_dir), f"{output_dir(spark)}/landed")
    stg = L.staging(landed, carry=("file_name",)).where("biological_pathway != 'unknown'")
    new = stg.withColumn("dose_amplitude", F.col("max_concentration") - F.col("min_concentration"))
    return distribution_drift(known, new, "file_name", NUMERIC, CATEGORICAL)


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ln IC50 of each fitting batch, as measured and with its compounds and cell lines allowed for.

    The curves with their batch's effect taken off ln IC50 are published as the mart
    ``batch_adjusted_curves``.
    """
    stg = L.staging(raw_curves(spark, data_dir), carry=("NLME_RESULT_ID",)).withColumnRenamed("NLME_RESULT_ID", "batch")
    finite = stg.where(is_finite("ln_ic50")).select("drug_id", "cell_line_id", "batch", F.col("ln_ic50").cast("double").alias("value")).checkpoint()
    level, (_, _, batches) = additive_effects(finite, "value", ["drug_id", "cell_line_id", "batch"])
    effect = F.coalesce("effect", F.lit(0.0))
    adjusted = stg.join(batches.select("batch", "effect"), "batch", "left").withColumn("ln_ic50", (F.col("ln_ic50") - effect).cast("float"))
    save_parquet(adjusted.select(*stg.columns), f"{output_dir(spark)}/{ADJUSTED}")
    return batches.select("batch", "rows", F.col("mean").alias("raw_mean"), (F.lit(level) + F.col("effect")).alias("adjusted_mean"))
