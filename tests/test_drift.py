"""Drift measures against plain counting and a dense least-squares solution."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from doseflow.operators.drift import distribution_drift
from doseflow.plans import drift, ingest, layers, learning, pipeline
from doseflow.sources.files import read_mart

FEATURES = [*learning.NUMERIC, *learning.CATEGORICAL]


def plain_distance(mine, known):
    """Every value of either side tried; levels one by one."""
    if not mine or not known:
        return None
    if isinstance(mine[0], str):
        a, b = Counter(mine), Counter(known)
        return sum(abs(a[x] / len(mine) - b[x] / len(known)) for x in a.keys() | b.keys()) / 2
    values = np.unique([*mine, *known])
    shares = [np.searchsorted(np.sort(x), values, side="right") / len(x) for x in (mine, known)]
    return float(np.abs(shares[0] - shares[1]).max())


def usable(rows, feature):
    values = [r[feature] for r in rows]
    return [v for v in values if v is not None and (isinstance(v, str) or math.isfinite(v))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_files_against_training_data(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    known = pipeline.build_ml_mart(spark, data).collect()
    landed = layers.staging(ingest.ingest_landed_csv(spark, data), carry=("file_name",))
    files = defaultdict(list)
    for r in landed.where("biological_pathway != 'unknown'").collect():
        files[r["file_name"]].append(r.asDict() | {"dose_amplitude": float(np.float32(r["max_concentration"]) - np.float32(r["min_concentration"]))})
    got = {(r["file_name"], r["feature"]): r for r in drift.new_file_drift(spark, data).collect()}
    assert got.keys() == {(f, c) for f in files for c in FEATURES} and got
    for (name, feature), r in got.items():
        mine = usable(files[name], feature)
        assert (r["rows"], r["missing"]) == (len(files[name]), len(files[name]) - len(mine))
        assert r["distance"] == pytest.approx(plain_distance(mine, usable(known, feature)), abs=1e-12)


def test_distances_without_rows_to_compare(spark):
    schema = "f string, x double, t string"
    known = spark.createDataFrame([("", 1.0, None), ("", float("nan"), None)], schema)
    new = spark.createDataFrame([("a", None, "u"), ("b", 1.0, None), ("b", 3.0, "u")], schema)
    got = {(r["f"], r["feature"]): tuple(r)[2:] for r in distribution_drift(known, new, "f", ["x"], ["t"]).collect()}
    assert got == {("a", "x"): (1, 1, None), ("a", "t"): (1, 0, None), ("b", "x"): (2, 0, 0.5), ("b", "t"): (2, 1, None)}


def test_repeated_rows_and_rows_without_a_group(spark):
    schema = "f string, x double, t string"
    known = spark.createDataFrame([("", 0.0, "u"), ("", 0.0, "u"), ("", 2.0, "v"), ("", 2.0, None)], schema)
    new = spark.createDataFrame([("a", -0.0, "u"), ("a", -0.0, "u"), ("a", 2.0, "w"), ("a", None, None), (None, 0.0, "u")], schema)
    got = {(r["f"], r["feature"]): tuple(r)[2:] for r in distribution_drift(known, new, "f", ["x"], ["t"]).collect()}
    assert got == {
        ("a", "x"): (4, 1, pytest.approx(1 / 6)), ("a", "t"): (4, 1, pytest.approx(1 / 3)),
        (None, "x"): (1, 0, None), (None, "t"): (1, 0, None),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_effects(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = layers.staging(pipeline.raw_curves(spark, data), carry=("NLME_RESULT_ID",)).collect()
    finite = [r for r in rows if math.isfinite(r["ln_ic50"])]
    names = sorted({(c, r[c]) for r in finite for c in ("drug_id", "cell_line_id", "NLME_RESULT_ID")})
    place = {name: i + 1 for i, name in enumerate(names)}
    design = np.zeros((len(finite), len(names) + 1))
    design[:, 0] = 1
    for i, r in enumerate(finite):
        design[i, [place[c, r[c]] for c in ("drug_id", "cell_line_id", "NLME_RESULT_ID")]] = 1
    values = np.array([r["ln_ic50"] for r in finite])
    solved = np.linalg.solve(design.T @ design + np.diag([0.0] + [1.0] * len(names)), design.T @ values)
    got = {r["batch"]: r for r in drift.batch_drift(spark, data).collect()}
    assert got.keys() == {v for c, v in names if c == "NLME_RESULT_ID"}
    for batch, r in got.items():
        own = [x["ln_ic50"] for x in finite if x["NLME_RESULT_ID"] == batch]
        assert (r["rows"], r["raw_mean"]) == (len(own), pytest.approx(np.mean(own)))
        assert r["adjusted_mean"] == pytest.approx(solved[0] + solved[place["NLME_RESULT_ID", batch]], abs=1e-8)
    assert np.mean([r["adjusted_mean"] for r in got.values()]) == pytest.approx(solved[0], abs=1e-8)
    mart = read_mart(spark, drift.ADJUSTED).collect()
    assert len(mart) == len(rows)
    shift = {b: solved[place["NLME_RESULT_ID", b]] for b in got}
    want = sorted(r["ln_ic50"] - shift[r["NLME_RESULT_ID"]] for r in finite)
    assert sorted(r["ln_ic50"] for r in mart if math.isfinite(r["ln_ic50"])) == pytest.approx(want, abs=1e-4)
