"""Model preparation and the forest's required properties."""

import hashlib
import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from doseflow.operators import forest
from doseflow.operators import ml as M
from doseflow.plans import learning


@pytest.fixture(scope="module")
def data(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_standardize_matches_numpy(spark, data):
    got = {r["feature_name"]: (r["mean"], r["scale"]) for r in learning.standardize_features(spark, data).collect()}
    rows = learning.with_side(learning.feature_rows(learning.ml_mart_rows(spark, data)))
    pdf = rows.filter(~F.col("is_test")).toPandas()
    levels = M.kept_levels(M.one_hot_levels(learning.feature_rows(learning.ml_mart_rows(spark, data)), learning.CATEGORICAL))
    for c in learning.NUMERIC:
        x = pdf[c].to_numpy(dtype=float)
        sd = x.std() or 1.0
        assert math.isclose(got[c][0], x.mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[c][1], sd, rel_tol=1e-9)
    for col, lv in levels.items():
        for level in lv:
            x = (pdf[col] == level).to_numpy(dtype=float)
            sd = x.std() or 1.0
            assert math.isclose(got[f"{col}_{level}"][0], x.mean(), rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(got[f"{col}_{level}"][1], sd, rel_tol=1e-9)


def test_small_operator_cases(spark):
    # Population scale, one-hot reference level and metrics on tiny inputs.
    df = spark.createDataFrame([(1.0,), (2.0,), (6.0,)], "x double")
    s = M.standardization(df, ["x"]).first()
    assert s["mean"] == 3.0 and math.isclose(s["scale"], 2.160247, rel_tol=1e-6)
    lv = M.one_hot_levels(spark.createDataFrame([("b",), ("a",), ("c",)], "c string"), ["c"])
    assert {r["level"]: r["kept"] for r in lv.collect()} == {"a": False, "b": True, "c": True}
    m = M.regression_metrics(
        spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "label double, prediction double")
    ).first()
    assert math.isclose(m["mse"], 1 / 3) and math.isclose(m["r2"], 0.5)
    const = M.regression_metrics(
        spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "label double, prediction double")
    ).first()
    assert const["r2"] == 1.0


def test_split_is_by_key_and_about_a_fifth(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    split = learning.train_test_split(spark, data)
    share = split.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.17 < share < 0.23
    again = learning.train_test_split(spark, data).repartition(3)
    assert split.exceptAll(again).count() == 0


def test_forest_laws(spark, data):
    small = M.ForestSettings(trees=20, max_depth=6)
    fitted = learning.fitted_forest(spark, data, small)
    rows = learning.test_rows(spark, data)
    pred = fitted.predict(rows, ["curve_id", "label"]).toPandas()
    train = learning.with_side(learning.feature_rows(learning.ml_mart_rows(spark, data))).filter(~F.col("is_test"))
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    assert np.isfinite(pred["prediction"]).all()
    assert (pred["prediction"] >= lo - 1e-9).all() and (pred["prediction"] <= hi + 1e-9).all()
    mse = ((pred["label"] - pred["prediction"]) ** 2).mean()
    assert mse < pred["label"].var(ddof=0)
    imp = M.importances(fitted, spark).toPandas()
    assert (imp["importance"] >= 0).all() and abs(imp["importance"].sum() - 1) < 1e-6
    top = M.top_importances(M.importances(fitted, spark)).toPandas()
    assert list(top["rank"]) == list(range(1, 11))
    assert (np.diff(top["importance"].to_numpy()) <= 0).all()


def test_a_changed_table_gets_a_new_forest(spark, data, tmp_path):
    curves = spark.read.parquet(f"{data}/dose_curves.parquet")
    tiny = M.ForestSettings(trees=3, max_depth=2)
    curves.write.parquet(f"{tmp_path}/dose_curves.parquet")
    first = learning.fitted_forest(spark, str(tmp_path), tiny)
    assert learning.fitted_forest(spark, str(tmp_path), tiny) is first
    shifted = curves.withColumn("LN_IC50", F.col("LN_IC50") + 100)
    shifted.write.mode("overwrite").parquet(f"{tmp_path}/dose_curves.parquet")
    spark.catalog.refreshByPath(str(tmp_path))
    second = learning.fitted_forest(spark, str(tmp_path), tiny)
    asked = learning.test_rows(spark, data)
    means = [f.predict(asked, ["curve_id"]).agg(F.avg("prediction")).first()[0] for f in (first, second)]
    assert means[1] - means[0] > 90


def test_errors_on_unseen_compounds(spark, data):
    got = {r["drug_id"]: r for r in learning.unseen_compound_errors(spark, data, M.ForestSettings(trees=5, max_depth=4)).collect()}
    rows = M.select_features(learning.ml_feature_source(spark, data), "drug_id", "ln_ic50", learning.NUMERIC, learning.CATEGORICAL).toPandas()
    held = rows["drug_id"].map(lambda d: int(hashlib.md5(f"42:{d}".encode()).hexdigest()[:8], 16) < 0.2 * 2**32)
    train, test = rows[~held], rows[held]
    baseline = test["cancer_type"].map(train.groupby("cancer_type")["label"].mean()).fillna(train["label"].mean())
    want = ((test["label"] - baseline) ** 2).groupby(test["drug_id"]).mean() ** 0.5
    assert got.keys() == set(want.index) and got
    for drug, r in got.items():
        assert r["rows"] == (test["drug_id"] == drug).sum() and math.isfinite(r["rmse"])
        assert math.isclose(r["baseline_rmse"], want[drug], rel_tol=1e-9)


def test_tuned_depth(spark, data):
    tiny = M.ForestSettings(trees=3)
    got = learning.tune_forest(spark, data, (1, 5), tiny).collect()
    assert [r["depth"] for r in got] == [1, 5]
    chosen = [r for r in got if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["cv_rmse"] == min(r["cv_rmse"] for r in got)
    assert [r["test_rmse"] is None for r in got] == [not r["chosen"] for r in got]
    # Every training curve was predicted once: no worse than the mean, no better than the labels allow.
    rows = learning.with_side(learning.feature_rows(learning.ml_feature_source(spark, data)))
    spread = rows.filter(~F.col("is_test")).agg(F.stddev_pop("label")).first()[0]
    assert all(0 < r["cv_rmse"] < 1.1 * spread for r in got)
    stored = learning.tuned_forest(spark, data, tiny)
    error = M.regression_metrics(stored.predict(learning.test_rows(spark, data), ["label"])).first()["rmse"]
    assert math.isclose(error, chosen[0]["test_rmse"], rel_tol=1e-9)
    assert learning.score_new_curves(spark, data, stored).count() > 0


def test_forests_find_steps_and_hold_shallower_ones(spark):
    cells = [(x, c) for x in range(10) for c in ("a", "b", "c", None)] * 20
    rows = spark.createDataFrame([(10.0 * (x > 4) + 3.0 * (c == "b"), float(x), c) for x, c in cells], "label double, x double, c string")
    levels = M.kept_levels(M.one_hot_levels(rows, ["c"]))
    everything = M.ForestSettings(trees=5, feature_share=1.0)
    one, two = M.fit_forests(rows, ["x"], ["c"], levels, everything, [1, 2])
    found = two.predict(rows, ["label"]).toPandas()
    assert len(found) == len(cells) and np.allclose(found["label"], found["prediction"], atol=1e-9)
    alone = M.fit_forest(rows, ["x"], ["c"], levels, M.ForestSettings(trees=5, feature_share=1.0, max_depth=1))
    assert (one.trees.split == alone.trees.split).all() and one.trees.value.shape == (5, 3)
    shares = {r["feature_name"]: r["importance"] for r in M.importances(two, spark).collect()}
    assert shares["x"] > shares["c_b"] > 0 and shares["c_c"] == shares["c_None"] == 0
    scaling = dict(zip(two.scaling.names, zip(two.scaling.means, two.scaling.scales)))
    indicators = M.indicator_columns(levels, ["c"])
    encoded = rows.select("label", "x", *[flag.alias(name) for name, flag in indicators])
    for r in M.standardization(encoded, encoded.columns).collect():
        assert np.allclose(scaling[r["feature_name"]], (r["mean"], r["scale"]))


def test_forests_read_rows_that_are_already_clean(spark, data):
    files = learning.test_rows(spark, data).inputFiles()
    assert files and all("/forest_rows/" in f for f in files)
    assert learning.test_rows(spark, data).inputFiles() == files  # cleaned once for all that use them


@pytest.mark.parametrize("levels", [20, 300])
def test_trees_lead_rows_as_a_plain_walk_does(levels):
    rng, depth = np.random.default_rng(1), 7
    splits = forest.Splits.of([9, 4], [levels])
    numbers = [rng.integers(0, 10, 500), rng.integers(0, 5, 500)]
    codes = splits.codes([*numbers, rng.integers(0, levels + 1, 500)], [np.arange(9), np.arange(4)])
    inner = 2**depth - 1
    possible = np.append(np.flatnonzero(splits.feature >= 0), -1)
    trees = forest.Trees(rng.choice(possible, (3, inner)), np.zeros((3, inner)), rng.random((3, 2 * inner + 1)))
    wanted = []
    for row in codes.T.tolist():
        reached = []
        for split, value in zip(trees.split, trees.value):
            node = 0
            while node < inner:
                column, low = splits.column[split[node]], splits.low[split[node]]
                right = split[node] >= 0 and (row[column] >= low if column < 2 else row[column] == low)
                node = 2 * node + 1 + right
            reached.append(value[node])
        wanted.append(np.mean(reached))
    assert np.allclose(trees.predict(codes, splits), wanted)


def test_samples_draw_rows_as_often_as_chance_does():
    times = forest._times_drawn(200_001, [1, 2, 3])
    assert len(times) == 200_001 and abs(times.mean() - 1) < 0.01 and abs(times.var() - 1) < 0.02
    assert abs((times == 0).mean() - math.exp(-1)) < 0.005


def test_fitting_works_out_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.createDataFrame([(float(i % 7), float(i), "ab"[i % 2]) for i in range(200)], "label double, x double, c string")
    M.fit_forest(rows.mapInPandas(counted, rows.schema), ["x"], ["c"], {"c": ["b"]}, M.ForestSettings(trees=2, max_depth=2))
    assert seen.value == 200


def test_levels_are_counted_in_one_pass(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.createDataFrame([("b", "x"), ("a", None), ("c", "y")], "cancer_type string, biological_pathway string")
    levels = learning._levels(rows.mapInPandas(counted, rows.schema))
    assert levels == {"cancer_type": ["b", "c"], "biological_pathway": [None, "y"]} and seen.value == 3


def test_tuning_works_out_its_rows_once(spark, data, monkeypatch):
    seen, source = spark.sparkContext.accumulator(0), learning.stored_source(spark, data)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(learning, "stored_source", lambda *_: source.mapInArrow(counted, source.schema))
    learning.tune_forest(spark, data, (1, 2), M.ForestSettings(trees=2))
    assert seen.value == source.count()


@pytest.mark.parametrize("rows", [60, 40_000])
def test_columns_counted_together_give_the_sums_of_each(rows):
    rng, level, seed = np.random.default_rng(2), 7, 3
    splits = forest.Splits.of([9, 4], [5])
    codes = np.stack([rng.integers(0, size, rows) for size in splits.sizes]).astype(splits.low.dtype)
    labels, features = rng.random(rows), splits.feature.max() + 1
    split = rng.choice(np.flatnonzero(splits.feature >= 0), (1, 2**level - 1))
    split[0, -3] = -1
    block = pa.RecordBatch.from_pylist([{"block": 0, "codes": codes.tobytes(), "labels": labels.tobytes()}])
    found = pa.Table.from_batches(forest._counts(iter([block]), split, level, splits, features, seed)).to_pylist()
    times, sums = forest._times_drawn(rows, [seed, 0, 0]), np.zeros((2**level, len(splits.column)), complex)
    for row, often, label in zip(codes.T.tolist(), times.tolist(), labels.tolist()):
        node = 0
        while node < 2**level - 1:
            entry = split[0, node]
            right = entry >= 0 and splits.low[entry] <= row[splits.column[entry]] < int(splits.low[entry]) + splits.width[entry]
            node = 2 * node + 1 + int(right)
        own = np.cumsum([0, *splits.sizes[:-1]]) + row
        sums[node - 2**level + 1, [*own, -1]] += often * (1 + 1j * label)
    wanted = forest._considered(splits, features, seed, 0, split[0], level)
    expected = [sums[r["part"] : r["part"] + forest.NODES_A_GROUP][wanted[r["part"] : r["part"] + forest.NODES_A_GROUP]] for r in found]
    assert len(found) == 2 and all(np.allclose(np.frombuffer(r["counts"], complex), e) for r, e in zip(found, expected))


def test_rows_pass_several_levels_in_one_step():
    splits = forest.Splits.of([31] * 5, [28, 20])
    paths = forest.Trees(np.full((1, 1023), -1), np.zeros((1, 1023)), np.zeros((1, 2047))).paths(splits)
    assert [levels for levels, _ in paths[0].steps] == [6, 4]


@pytest.mark.parametrize("share", [0.0, 0.2, 0.5, 1.0])
def test_sides_follow_the_number_of_the_hash(spark, share):
    rows = spark.range(500).withColumn("key", F.when(F.col("id") > 0, F.col("id")))
    sides = rows.select("key", M.split_assignment(rows, "key", share).alias("side")).collect()
    hashes = {r["key"]: int(hashlib.md5(f"42:{r['key']}".encode()).hexdigest()[:8], 16) for r in sides}
    assert all(r["side"] == (None if r["key"] is None else hashes[r["key"]] < share * 2**32) for r in sides)


def test_errors_on_unseen_compounds_need_no_pass_for_the_mean(spark, data, monkeypatch):
    seen, source = spark.sparkContext.accumulator(0), learning.stored_source(spark, data)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(learning, "stored_source", lambda *_: source.mapInArrow(counted, source.schema))
    learning.unseen_compound_errors(spark, data, M.ForestSettings(trees=2, max_depth=2))
    assert seen.value == 2 * source.count()  # for the levels and for the forest
