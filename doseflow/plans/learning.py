"""Learning on the ML mart: a random forest of log IC50, its evaluation and
its use on newly landed curves, as jobs over a folder of screening tables.

The forest is fitted once per state of the curve table and stored; jobs that need it
load it, in later applications too. A changed table leads to a new forest.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.functions import split_bucket
from doseflow.operators import ml as M
from doseflow.operators.clean import finite_predicate
from doseflow.operators.forest import Trees
from doseflow.plans import layers as L
from doseflow.plans.ingest import ingest, landed_lines
from doseflow.plans.pipeline import RAW, raw_curves
from doseflow.sources.files import committed, data_files, new_version, output_dir, save_parquet, source_key, table_path

KEY = "curve_id"
LABEL = "ln_ic50"
NUMERIC = ["dose_amplitude", "min_concentration", "max_concentration", "rmse_score", "z_score"]
CATEGORICAL = ["cancer_type", "biological_pathway"]
SEED = 42
TEST_FRACTION = 0.2
FOLDS = 3
DEPTHS = (4, 7, 10)  # tree depths to choose from
TREES = "tree int, split array<int>, gain array<double>, value array<double>"  # as forests are stored

_FITTED: dict[tuple[str, str], M.FittedForest] = {}


def _state(spark: SparkSession, data_dir: str, *more: str) -> str:
    """A short name for the curve table as it is now, and for what else is given."""
    return source_key("|".join([data_dir, *more, *data_files(spark, table_path(data_dir, RAW))]))


def ml_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.ml_mart(L.staging(raw_curves(spark, data_dir)))


def ml_feature_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ML mart's rows without the baselines, which the forest does not use."""
    return L.ml_features(L.staging(raw_curves(spark, data_dir)))


def stored_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ml_feature_source``, written once per state of the curve table and read back.

    A forest reads these rows several times. Conditions on columns that are still to be
    cleaned would also repeat the cleaning rules, which costs more than all the rest.
    """
    path = f"{output_dir(spark)}/forest_rows/{_state(spark, data_dir)}"
    stored = committed(spark, f"{path}/v*")
    if stored:
        return spark.read.parquet(stored[-1])
    return save_parquet(ml_feature_source(spark, data_dir).select(KEY, "drug_id", LABEL, *NUMERIC, *CATEGORICAL), path)


def feature_rows(mart: DataFrame) -> DataFrame:
    return M.select_features(mart, KEY, LABEL, NUMERIC, CATEGORICAL)


def with_side(rows: DataFrame) -> DataFrame:
    return rows.withColumn("is_test", M.split_assignment(rows, KEY, TEST_FRACTION, SEED))


def ml_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns that a model can use.

    How many mart rows were left out is published as the mart ``ml_left_out``.
    """
    mart = ml_feature_source(spark, data_dir)
    save_parquet(M.left_out_count(mart, LABEL, NUMERIC), f"{output_dir(spark)}/ml_left_out")
    return feature_rows(mart)


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.one_hot_levels(feature_rows(ml_feature_source(spark, data_dir)), CATEGORICAL)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.train_test_split(feature_rows(ml_feature_source(spark, data_dir)), KEY, TEST_FRACTION, SEED)


def _levels(rows: DataFrame) -> dict[str, list[str]]:
    # The few counts are kept, as marking the reference levels reads them twice.
    return M.kept_levels(M.mark_reference(M.level_counts(rows, CATEGORICAL).checkpoint()))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feature_rows(ml_feature_source(spark, data_dir))
    levels = _levels(rows)
    indicators = M.indicator_columns(levels, CATEGORICAL)
    train = with_side(rows).filter(~F.col("is_test"))
    encoded = train.select(*NUMERIC, *[c.alias(n) for n, c in indicators])
    return M.standardization(encoded, NUMERIC + [n for n, _ in indicators])


def baseline_predictor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the cancer-type baseline used as the prediction."""
    mart = ml_mart_rows(spark, data_dir)
    rows = M.select_features(mart, KEY, LABEL, NUMERIC, [*CATEGORICAL, "baseline_ic50"])
    test = with_side(rows).filter(F.col("is_test"))
    return M.regression_metrics(test, "label", "baseline_ic50")


def _trained_on(spark: SparkSession, data_dir: str, settings: M.ForestSettings) -> str:
    """A short name for these settings and the curve table as it is now."""
    return _state(spark, data_dir, str(settings))


def fitted_forest(
    spark: SparkSession, data_dir: str, settings: M.ForestSettings | None = None, retrain: bool = False
) -> M.FittedForest:
    """The forest for the curves as they are now: in memory, else stored, else newly fitted.

    Levels are taken from all usable rows before the split; scaling and trees
    from the training rows only. The model and its encoding are stored among the
    outputs, where later applications find them. ``retrain`` fits a new one.
    """
    settings = settings or M.ForestSettings()
    trained_on = _trained_on(spark, data_dir, settings)
    cache_key = (spark.sparkContext.applicationId, trained_on)
    if cache_key in _FITTED and not retrain:
        return _FITTED[cache_key]
    base = f"{output_dir(spark)}/forest-{trained_on}"
    stored = committed(spark, f"{base}/v*/encoding")
    if stored and not retrain:
        _FITTED[cache_key] = _load_forest(spark, stored[-1].removesuffix("/encoding"))
        return _FITTED[cache_key]
    source = stored_source(spark, data_dir)
    counts = M.left_out_count(source, LABEL, NUMERIC).first()
    rows = feature_rows(source)
    levels = _levels(rows)
    train = with_side(rows).filter(~F.col("is_test"))
    fitted = M.fit_forest(train, NUMERIC, CATEGORICAL, levels, settings)
    fitted.left_out = int(counts["left_out"])
    _store_forest(spark, base, fitted)
    _FITTED[cache_key] = fitted
    return fitted


def _store_forest(spark: SparkSession, base: str, fitted: M.FittedForest) -> None:
    """Write the model and its encoding as the new version at ``base``.

    The encoding is written last, so it marks a complete model.
    """
    path = new_version(spark, base)
    arrays = [fitted.trees.split.tolist(), fitted.trees.gain.tolist(), fitted.trees.value.tolist()]
    trees = spark.createDataFrame(list(zip(range(len(arrays[0])), *arrays)), TREES)
    trees.coalesce(1).write.parquet(f"{path}/trees")
    spec = {
        "numeric": fitted.numeric,
        "categorical": fitted.categorical,
        "levels": fitted.levels,
        "cuts": fitted.cuts,
        "scaling": vars(fitted.scaling),
        "left_out": fitted.left_out,
    }
    spark.createDataFrame([(json.dumps(spec),)], "spec string").coalesce(1).write.text(f"{path}/encoding")


def _load_forest(spark: SparkSession, path: str) -> M.FittedForest:
    spec = json.loads(spark.read.text(f"{path}/encoding").first()[0])
    rows = spark.read.schema(TREES).parquet(f"{path}/trees").orderBy("tree").collect()
    trees = Trees(*(np.array([r[name] for r in rows]) for name in ("split", "gain", "value")))
    return M.FittedForest(scaling=M.Scaling(**spec.pop("scaling")), trees=trees, **spec)


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_side(feature_rows(stored_source(spark, data_dir))).filter(F.col("is_test"))


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = fitted_forest(spark, data_dir)
    return fitted.predict(test_rows(spark, data_dir), [KEY, "label"]).select(KEY, "label", "prediction")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.importances(fitted_forest(spark, data_dir), spark)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_importances(feature_importances(spark, data_dir), 10)


def train_evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest; held-out R^2, MSE and RMSE, then its ten top features."""
    fitted = fitted_forest(spark, data_dir, retrain=True)
    pred = fitted.predict(test_rows(spark, data_dir), [KEY, "label"])
    m = M.regression_metrics(pred)
    metrics = m.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("metric"),
                        F.lit(None).cast("string").alias("feature"),
                        F.col(name).alias("value"),
                    )
                    for name in ("r2", "mse", "rmse")
                ]
            )
        )
    )
    top = M.top_importances(M.importances(fitted, spark), 10).select(
        F.concat(F.lit("importance_"), F.col("rank").cast("string")).alias("metric"),
        F.col("feature_name").alias("feature"),
        F.col("importance").alias("value"),
    )
    return metrics.unionByName(top)


def unseen_compound_errors(spark: SparkSession, data_dir: str, settings: M.ForestSettings | None = None) -> DataFrame:
    """How well the forest predicts compounds it has never seen, per compound.

    A fifth of the compounds is held out with all their curves; levels, scaling and trees
    come from the others. ``baseline_rmse`` is the error of predicting the mean training
    label of the curve's cancer type, or of all training curves for a type they lack.
    """
    rows = M.select_features(stored_source(spark, data_dir), "drug_id", LABEL, NUMERIC, CATEGORICAL)
    sides = rows.withColumn("held", M.split_assignment(rows, "drug_id", TEST_FRACTION, SEED))
    train, test = (sides.filter(F.col("held") == side).drop("held") for side in (False, True))
    fitted = M.fit_forest(train, NUMERIC, CATEGORICAL, _levels(train), settings or M.ForestSettings())
    means = train.groupBy("cancer_type").agg(F.avg("label").alias("baseline"))
    overall = fitted.scaling.means[0]  # the mean training label
    judged = fitted.predict(test, ["drug_id", "label", "cancer_type"]).join(means, "cancer_type", "left")

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("label") - prediction, 2)))

    return judged.groupBy("drug_id").agg(
        F.count("*").alias("rows"),
        rmse(F.col("prediction")).alias("rmse"),
        rmse(F.coalesce("baseline", F.lit(overall))).alias("baseline_rmse"),
    )


def tune_forest(
    spark: SparkSession, data_dir: str, depths: Sequence[int] = DEPTHS, settings: M.ForestSettings | None = None
) -> DataFrame:
    """Cross-validated error of the forest at each tree depth, and the chosen depth's test error.

    Training curves are dealt into three folds by the hash that also splits off the
    test curves. Each fold is predicted by a forest that saw only the other two, its
    levels and scaling included. The depth of least error, ties to the smaller, is
    fitted on all training curves and measured once on the test curves. That forest is
    stored; ``tuned_forest`` finds it, and ``score_new_curves`` can use it.
    """
    settings = settings or M.ForestSettings()
    rows = with_side(feature_rows(stored_source(spark, data_dir))).withColumn("fold", split_bucket(KEY, SEED) % FOLDS)
    rows = rows.persist()  # every fold reads them again
    train, test = rows.filter(~F.col("is_test")), rows.filter(F.col("is_test"))

    def fit(seen: DataFrame, *wanted: int) -> list[M.FittedForest]:
        return M.fit_forests(seen, NUMERIC, CATEGORICAL, _levels(seen), settings, wanted)

    squares, count = dict.fromkeys(sorted(depths), 0.0), 0
    for fold in range(FOLDS):
        forests = fit(train.filter(F.col("fold") != fold), *squares)
        held = train.filter(F.col("fold") == fold)
        for depth, forest in zip(squares, forests, strict=True):
            found = M.regression_metrics(forest.predict(held, ["label"])).first()
            squares[depth] += (found["mse"] or 0.0) * found["n"]
        count += found["n"]
    errors = {depth: math.sqrt(total / count) for depth, total in squares.items()}
    best = min(errors, key=lambda depth: (errors[depth], depth))
    chosen = fit(train, best)[0]
    _store_forest(spark, f"{output_dir(spark)}/tuned-{_trained_on(spark, data_dir, settings)}", chosen)
    test_rmse = M.regression_metrics(chosen.predict(test, ["label"])).first()["rmse"]
    rows.unpersist()
    result = [(depth, error, depth == best, test_rmse if depth == best else None) for depth, error in errors.items()]
    return spark.createDataFrame(result, "depth int, cv_rmse double, chosen boolean, test_rmse double")


def tuned_forest(spark: SparkSession, data_dir: str, settings: M.ForestSettings | None = None) -> M.FittedForest:
    """The forest that ``tune_forest`` last chose for the curves as they are now."""
    found = committed(spark, f"{output_dir(spark)}/tuned-{_trained_on(spark, data_dir, settings or M.ForestSettings())}/v*/encoding")
    if not found:
        raise LookupError(f"no tuned forest for the present curves of {data_dir}; run tune_forest first")
    return _load_forest(spark, found[-1].removesuffix("/encoding"))


def score_new_curves(spark: SparkSession, data_dir: str, forest: M.FittedForest | None = None) -> DataFrame:
    """Predictions for newly landed curves with the trained encoding and scaling.

    New rows go through the staging and ML-mart rules as if they were bronze
    rows; rows with a missing or non-finite feature are not scored. Without a
    ``forest``, that of ``fitted_forest`` is used.
    """
    fitted = forest or fitted_forest(spark, data_dir)
    # Ingestion writes the parsed rows as Parquet; scoring reads them back, so
    # the parsing expressions are not re-planned inside the feature pipeline.
    rows = ingest(spark, landed_lines(spark, data_dir), f"{output_dir(spark)}/landed")
    # Conditions on rows still to be cleaned would repeat the cleaning rules.
    stg = L.staging(rows, carry=("file_name", "line_no")).checkpoint()
    new = stg.filter(F.col("biological_pathway") != F.lit("unknown")).withColumn(
        "dose_amplitude", F.col("max_concentration") - F.col("min_concentration")
    )
    usable = new.filter(finite_predicate(NUMERIC)).select(
        "file_name", "line_no", KEY, *[F.col(c).cast("double").alias(c) for c in NUMERIC], *CATEGORICAL
    )
    return fitted.predict(usable, ["file_name", "line_no", KEY]).select(
        "file_name", "line_no", KEY, "prediction"
    )
