"""Finding and mending curves that disagree with the registries, and curves whose fits
keep moving. Jobs take ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.functions import is_finite, match_key
from doseflow.operators import history as H
from doseflow.plans import curves as C
from doseflow.plans.compounds import current_cell_lines
from doseflow.plans.pipeline import raw_curves
from doseflow.sources.files import materialize_table, output_dir, read_table

REPAIRED = "bronze_repaired"


def unambiguous(entries: DataFrame, key: str, value: str) -> DataFrame:
    """Keys that stand for exactly one value, with that value."""
    found = entries.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value), F.max(value).alias("_most"))
    return found.where(F.col(value) == F.col("_most")).drop("_most")


def filled_ids(rows: DataFrame, compounds: DataFrame, cell_lines: DataFrame) -> DataFrame:
    """``rows`` with missing compound and cell-line ids looked up in the registries.

    A compound is known by its name or any synonym, a cell line by its model id in any
    version. A text that fits several ids fills nothing.
    """
    names = F.concat(F.array("DRUG_NAME"), F.coalesce("SYNONYMS", F.array().cast("array<string>")))
    drugs = compounds.select("DRUG_ID", F.explode(names).alias("name")).select(match_key("name").alias("_name"), F.col("DRUG_ID").alias("_drug"))
    lines = cell_lines.select(match_key("SANGER_MODEL_ID").alias("_model"), F.col("COSMIC_ID").alias("_line"))
    found = rows.join(unambiguous(drugs, "_name", "_drug"), match_key("DRUG_NAME") == F.col("_name"), "left").join(
        unambiguous(lines, "_model", "_line"), match_key("SANGER_MODEL_ID") == F.col("_model"), "left"
    )
    filled = {"DRUG_ID": F.coalesce("DRUG_ID", "_drug"), "COSMIC_ID": F.coalesce("COSMIC_ID", "_line")}
    return found.select(*[filled.get(c, F.col(c)).alias(c) for c in rows.columns])


def repair_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves without a compound or cell-line id, after looking the ids up.

    Every curve is also stored in the table ``bronze_repaired``, from which staging can be
    built without losing the mended ones. Only curves that lack an id are joined.
    """
    raw = raw_curves(spark, data_dir)
    lacking = F.col("DRUG_ID").isNull() | F.col("COSMIC_ID").isNull()
    mended = filled_ids(raw.where(lacking), read_table(spark, data_dir, "compounds"), read_table(spark, data_dir, "cell_lines"))
    materialize_table(raw.where(~lacking).unionByName(mended), REPAIRED, f"{output_dir(spark)}/{REPAIRED}")
    whole = F.col("DRUG_ID").isNotNull() & F.col("COSMIC_ID").isNotNull()
    return mended.select("NLME_CURVE_ID", "SOURCE_FILE", "DRUG_ID", "COSMIC_ID", whole.alias("repaired"))


def stale_cell_line_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current curves under a cell-line name that the registry has given up since.

    Counted per release file, cell line and name. A change of case or padding is no
    renaming, and names that the registry never had are not stale.
    """
    versions = read_table(spark, data_dir, "cell_lines")
    current = current_cell_lines(versions).select("COSMIC_ID", match_key("CELL_LINE_NAME").alias("current_name"))
    known = versions.select("COSMIC_ID", match_key("CELL_LINE_NAME").alias("stale_name")).distinct()
    given_up = known.join(current, "COSMIC_ID").where(~F.col("stale_name").eqNullSafe(F.col("current_name")))
    latest = C.latest_curves(raw_curves(spark, data_dir)).select("SOURCE_FILE", "COSMIC_ID", match_key("CELL_LINE_NAME").alias("stale_name"))
    carried = latest.groupBy("SOURCE_FILE", "COSMIC_ID", "stale_name").agg(F.count("*").alias("curves"))
    return carried.join(given_up, ["COSMIC_ID", "stale_name"]).select("SOURCE_FILE", "COSMIC_ID", "stale_name", "current_name", "curves")


def revision_churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revised curve: how often it was revised and how far its ln IC50 moved.

    ``rank`` counts the curves revised more often. The path of a curve starts at its
    delivered value and follows the revisions by the time they took effect.
    """
    feed = read_table(spark, data_dir, "curve_revisions").withColumnRenamed("nlme_curve_id", "revised")
    latest = C.latest_curves(raw_curves(spark, data_dir)).select(C.CURVE_KEY, F.col("LN_IC50").alias("value")).checkpoint()
    updates = feed.distinct().where(match_key("op") == "UPSERT").join(latest.select(C.CURVE_KEY), F.col("revised") == F.col(C.CURVE_KEY))
    updates = updates.select(C.CURVE_KEY, F.col("ln_ic50").alias("value"), "changed_at", "revision_id").checkpoint()
    counts = updates.groupBy(C.CURVE_KEY).agg(F.count("*").alias("revisions"))
    start = latest.join(counts, C.CURVE_KEY, "left_semi").select("*", F.lit(None).cast(updates.schema["changed_at"].dataType).alias("changed_at"), F.lit(None).cast("long").alias("revision_id"))
    # The delivered value has no time and so comes first.
    path = start.unionByName(updates).where(F.col("value").isNotNull() & is_finite("value"))
    moved = H.value_paths(path, C.CURVE_KEY, "value", ["changed_at", "revision_id"])
    # Ranks are found per number of revisions, of which there are few.
    oftener = Window.orderBy(F.desc("revisions")).rowsBetween(Window.unboundedPreceding, -1)
    above = counts.groupBy("revisions").agg(F.count("*").alias("_curves")).select("revisions", F.sum("_curves").over(oftener).alias("_above"))
    gone = C.revision_state(feed.withColumnRenamed("revised", "nlme_curve_id")).where("last_op = 'DELETE'").select(C.CURVE_KEY, F.lit(True).alias("_gone"))
    report = counts.join(above, "revisions", "left").join(moved, C.CURVE_KEY, "left").join(gone, C.CURVE_KEY, "left")
    return report.select(
        C.CURVE_KEY, (F.coalesce("_above", F.lit(0)) + 1).alias("rank"), "revisions",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("net_change", "total_change", "largest_step")],
        F.coalesce("_gone", F.lit(False)).alias("withdrawn"),
    )
