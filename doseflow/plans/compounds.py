"""What the screen says about compounds: associations with cancer types, compounds
that act alike and compounds worth testing next. Jobs take ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.functions import is_finite
from doseflow.operators import recommend as R
from doseflow.operators.associations import correlated_features, false_discovery_rate, rank_sum_tests
from doseflow.operators.history import latest_per_key
from doseflow.operators.topk import top_k_per_group
from doseflow.plans import layers as L
from doseflow.plans.pipeline import raw_curves
from doseflow.sources.files import new_version, output_dir, read_table, save_parquet, source_key

RECOMMENDED = 5
SIMILAR = 5
ERRORS = "recommendation_errors"
MODEL = "recommendation_model"


def line_values(stg: DataFrame) -> DataFrame:
    """Mean finite ln IC50 per ``drug_id`` and ``cell_line_id``, repeats counted.

    The compound that holds a tenth of all curves shrinks to a row per cell line here.
    """
    return stg.where(is_finite("ln_ic50")).groupBy("drug_id", "cell_line_id").agg(F.avg(F.col("ln_ic50").cast("double")).alias("value"))


def current_cell_lines(cell_lines: DataFrame) -> DataFrame:
    """The registry's current version of each cell line."""
    return latest_per_key(cell_lines, "COSMIC_ID", ["UPDATED_AT", "RECORD_ID"])


def tissue_drug_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do cell lines of a cancer type respond to a compound differently from all others?

    One row per compound and type with three cell lines inside and outside: the share of
    pairs in which the type's line is the more sensitive, and the test's z, p and
    q values. Lines without a known type count among the others.
    """
    types = current_cell_lines(read_table(spark, data_dir, "cell_lines")).select(
        F.col("COSMIC_ID").cast("int").alias("cell_line_id"), F.nullif(F.col("TCGA_DESC"), F.lit("UNCLASSIFIED")).alias("cancer_type")
    )
    values = line_values(L.staging(raw_curves(spark, data_dir))).join(types, "cell_line_id", "left").checkpoint()
    tests = rank_sum_tests(values, "drug_id", "cancer_type", "value").checkpoint()
    return false_discovery_rate(tests).withColumnRenamed("lower", "more_sensitive")


def similar_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five compounds whose effect across cell lines is most like each compound's."""
    values = line_values(L.staging(raw_curves(spark, data_dir))).checkpoint()
    pairs = correlated_features(values, "drug_id", "cell_line_id", "value")
    order = [F.col("correlation").desc(), F.col("similar_drug_id")]
    ranked = top_k_per_group(pairs, ["drug_id"], order, SIMILAR, buckets=1)
    return ranked.select("drug_id", F.col("rank").cast("int").alias("rank"), "similar_drug_id", "correlation", "shared")


def recommend_untested_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cell line, the five compounds not tested on it that should act most strongly.

    The fitted model is stored, and its error on held-out pairs, beside that of
    predicting the mean, is published as the mart ``recommendation_errors``.
    """
    stg = L.staging(raw_curves(spark, data_dir))
    # One pass for both: every tested pair, with its mean value if it has a finite one.
    value = F.avg(F.when(is_finite("ln_ic50"), F.col("ln_ic50").cast("double"))).alias("value")
    tested = stg.groupBy(F.col("cell_line_id").alias("row"), F.col("drug_id").alias("item")).agg(value).checkpoint()
    valued = tested.where("value is not null")
    empty = spark.createDataFrame([], "cell_line_id int, rank int, drug_id int, prediction double")
    if valued.isEmpty():
        return empty
    save_parquet(R.held_out_error(valued), f"{output_dir(spark)}/{ERRORS}")
    model = R.fit_pairs(valued)
    model.save(new_version(spark, f"{output_dir(spark)}/{MODEL}-{source_key(data_dir)}"))
    predicted = model.predict(R.untested_pairs(tested, valued))
    ranked = top_k_per_group(predicted, ["row"], [F.col("prediction"), F.col("item")], RECOMMENDED, buckets=1)
    return ranked.select(F.col("row").alias("cell_line_id"), F.col("rank").cast("int").alias("rank"), F.col("item").alias("drug_id"), "prediction")


def choose_compound_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A small panel of compounds that acts on every cell line that any compound acts on.

    A compound acts on a line when their mean AUC reaches the bound of the highest
    effectiveness tier. Compounds are chosen one by one, always the one that adds most.
    The choice is made on the driver, from one row per compound and line it acts on.
    """
    acts = L.staging(raw_curves(spark, data_dir)).groupBy("drug_id", "cell_line_id").agg(F.avg(F.col("auc_value").cast("double")).alias("auc"))
    pairs = acts.where(F.col("auc") >= L.TIER_BANDS[0].lo).select("drug_id", "cell_line_id").toArrow()
    chosen = R.greedy_cover(pairs["drug_id"].to_numpy(), pairs["cell_line_id"].to_numpy())
    return spark.createDataFrame([(rank, *c) for rank, c in enumerate(chosen, 1)], "rank int, drug_id int, new_lines long, reached long")
