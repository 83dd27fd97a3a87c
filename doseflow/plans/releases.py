"""Building and replacing published tables: from landed files to tested marts, and from
one release of the dashboards' mart to the next. Jobs take ``(spark, data_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.functions import is_finite, match_key
from doseflow.operators import history as H
from doseflow.operators.aggregate import counted_lookup
from doseflow.plans import curves as C
from doseflow.plans import ingest as I
from doseflow.plans import layers as L
from doseflow.plans.compounds import current_cell_lines
from doseflow.plans.pipeline import build_all, publish_bi_mart, publish_ml_mart, raw_curves
from doseflow.sources.files import committed, csv_scan, new_version, output_dir, read_mart, read_table

# The layer each test's table belongs to.
TESTED_LAYERS = {L.STAGING: "staging", L.BI_MART: "bi_mart", L.ML_MART: "ml_mart", L.QUALITY_MART: "quality_mart"}


def published_tests(spark: SparkSession) -> DataFrame:
    """The nineteen data tests, run on what has been published."""
    stg = L.staging(read_mart(spark, L.BRONZE))
    return L.run_assertions(stg, *(read_mart(spark, mart) for mart in (L.QUALITY_MART, L.BI_MART, L.ML_MART)))


def build_layers_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """From landed CSV lines to tested marts: one row per layer with its tests.

    Lines are parsed by their files' headers and stored, bad ones apart. Bronze is what
    was stored, and all layers are built from it and published in place of earlier
    ones. The tests then read the published copies, as a consumer would.
    """
    landed = I.ingest(spark, I.landed_lines(spark, data_dir), f"{output_dir(spark)}/landed")
    counts = build_all(spark, landed.select(*I.EXPECTED_HEADER))
    of_layer = F.create_map(*[F.lit(x) for pair in TESTED_LAYERS.items() for x in pair])
    tests = published_tests(spark).groupBy(of_layer[F.col("table_name")].alias("layer")).agg(
        F.count("*").alias("tests"), F.count_if(F.col("status") == "fail").alias("failed_tests")
    )
    return counts.join(tests, "layer", "left").select(
        "layer", "rows", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("tests", "failed_tests")]
    )


FIRST_RELEASE = dt.datetime(2024, 6, 1)
SECOND_RELEASE = dt.datetime(2024, 7, 1)
BI_KEYS = ["cancer_type", "biological_pathway", "drug_id"]
# Figures that dashboards show, by their short names in the report.
BI_FIGURES = {
    "experiments": "total_experimentos_realizados",
    "auc": "efectividad_promedio_auc",
    "tier": "nivel_efectividad_droga",
}


def bi_mart_release_diff(
    spark: SparkSession, data_dir: str, first: dt.datetime = FIRST_RELEASE, second: dt.datetime = SECOND_RELEASE
) -> DataFrame:
    """Replace the BI mart as of ``first`` by that as of ``second``; list what changed.

    The earlier release is published under the mart's name and read back by it, so the
    comparison is with what dashboards show. One row per group that is new or has any
    other figure, before and after.
    """
    raw = raw_curves(spark, data_dir)
    publish_bi_mart(spark, L.staging(H.as_of(raw, "LOADED_AT", first)))
    shown = read_mart(spark, L.BI_MART)
    renewed = publish_bi_mart(spark, L.staging(H.as_of(raw, "LOADED_AT", second)))
    figures = [F.col(f"{side}.{column}").alias(f"{name}_{side}") for name, column in BI_FIGURES.items() for side in ("before", "after")]
    return H.changed_rows(shown, renewed, BI_KEYS).select(*BI_KEYS, "change", *figures)


def revised_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest row of every curve with its revisions applied, in bronze's columns."""
    return C.revised_curves(raw_curves(spark, data_dir), read_table(spark, data_dir, "curve_revisions")).drop("last_revision_id")


def with_new_z_scores(stg: DataFrame) -> DataFrame:
    """Add ``z_after``: ln IC50 against the finite values of the same compound."""
    value = F.col("ln_ic50").cast("double")
    finite = stg.where(is_finite("ln_ic50"))
    spread = finite.groupBy("drug_id").agg(
        F.avg(value).alias("_mean"), F.stddev_pop(value).alias("_std"), (F.min(value) < F.max(value)).alias("_varies")
    )
    score = F.when(~F.col("_varies"), 0.0).otherwise(F.try_divide(value - F.col("_mean"), F.col("_std")))
    return stg.join(counted_lookup(spread), "drug_id", "left").withColumn("z_after", F.when(is_finite("ln_ic50"), score)).drop("_mean", "_std", "_varies")


def refresh_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of all revised curves against their compound, before and after.

    A revision shifts the mean and spread of its whole compound, so every score is worked
    out anew from the finite ln IC50 values. The ML mart is published again with them.
    """
    stg = L.staging(revised_bronze(spark, data_dir)).select(*L.ML_STAGING_COLUMNS).checkpoint()
    scored = with_new_z_scores(stg).checkpoint()
    publish_ml_mart(spark, scored.withColumn("z_score", F.col("z_after").cast("float")))
    return scored.select("curve_id", "drug_id", F.col("z_score").alias("z_before"), "z_after")


WEB_RELEASE = "web_release"
RELEASE_SCHEMA = (
    "curve_id int, drug_id int, drug_name string, cell_line_id int, cell_line_name string, "
    "ln_ic50 float, auc_value float, rmse_score float, z_score float, cancer_type string"
)
RELEASE_COLUMNS = ["curve_id", "drug_id", "drug_name", "cell_line_id", "cell_line_name", "cancer_type", "ln_ic50", "auc_value", "rmse_score", "z_score"]
FILES_PER_TYPE = 8  # at most, so that the largest type is not one task's work


def released_curves(bronze: DataFrame, compounds: DataFrame, cell_lines: DataFrame) -> DataFrame:
    """Public curves under current registry names.

    Both the curve and its compound must be released (exactly ``Y``). Curves whose
    compound or cell line is not registered are held back.
    """
    public = L.staging(bronze, carry=("WEBRELEASE",)).where("WEBRELEASE = 'Y'").drop("drug_name", "cell_line_name", "cancer_type")
    drugs = compounds.where("WEBRELEASE = 'Y'").select(F.col("DRUG_ID").cast("int").alias("drug_id"), F.col("DRUG_NAME").alias("drug_name"))
    lines = current_cell_lines(cell_lines).select(
        F.col("COSMIC_ID").cast("int").alias("cell_line_id"), match_key("CELL_LINE_NAME").alias("cell_line_name"),
        F.coalesce("TCGA_DESC", F.lit("UNCLASSIFIED")).alias("cancer_type"),
    )
    return public.join(drugs, "drug_id").join(lines, "cell_line_id").select(*RELEASE_COLUMNS)


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete release below ``path``, from its CSV files."""
    done = committed(spark, f"{path}/v*/manifest")
    if not done:
        raise LookupError(f"no release at {path}")
    return csv_scan(spark, done[-1].removesuffix("manifest") + "curves", RELEASE_SCHEMA).select(*RELEASE_COLUMNS)


def publish_web_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the public release of the screen and return it as a reader gets it.

    CSV files with headers lie in one folder per cancer type. The manifest gives each
    folder's row count; it is written last, and a release counts from then on, so readers
    see the old one or the new one as a whole.
    """
    path = f"{output_dir(spark)}/{WEB_RELEASE}"
    curves = released_curves(revised_bronze(spark, data_dir), read_table(spark, data_dir, "compounds"), read_table(spark, data_dir, "cell_lines"))
    version = new_version(spark, path)
    dealt = curves.repartition("cancer_type", F.pmod("curve_id", F.lit(FILES_PER_TYPE)))
    as_they_are = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    dealt.write.options(**as_they_are).partitionBy("cancer_type").csv(f"{version}/curves")
    written = csv_scan(spark, f"{version}/curves", RELEASE_SCHEMA)
    manifest = written.groupBy("cancer_type").agg(F.count("*").alias("rows"))
    manifest.select(F.concat(F.lit("cancer_type="), "cancer_type").alias("folder"), "rows").coalesce(1).write.option("header", True).csv(f"{version}/manifest")
    return read_release(spark, path)
