"""Compound jobs against results worked out in plain Python, and their laws."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from doseflow.operators import recommend
from doseflow.operators.associations import correlated_features, false_discovery_rate, rank_sum_tests
from doseflow.plans import compounds, layers, pipeline
from doseflow.sources.files import read_mart


def staged(spark, folder):
    rows = layers.staging(pipeline.raw_curves(spark, folder)).select("drug_id", "cell_line_id", "ln_ic50").collect()
    values, tested = defaultdict(list), set()
    for r in rows:
        tested.add((r["drug_id"], r["cell_line_id"]))
        if math.isfinite(r["ln_ic50"]):
            values[r["drug_id"], r["cell_line_id"]].append(r["ln_ic50"])
    return {k: math.fsum(v) / len(v) for k, v in values.items()}, tested


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def plain_tests(values, types):
    """Every pair of a member and another counted; z by the textbook formula."""
    out = {}
    by_drug = defaultdict(dict)
    for (drug, line), v in values.items():
        by_drug[drug][line] = v
    for drug, lines in by_drug.items():
        n = len(lines)
        ties = defaultdict(int)
        for v in lines.values():
            ties[v] += 1
        for kind in {types.get(x) for x in lines} - {None, "UNCLASSIFIED"}:
            inside = [v for x, v in lines.items() if types.get(x) == kind]
            outside = [v for x, v in lines.items() if types.get(x) != kind]
            if min(len(inside), len(outside)) < 3:
                continue
            product = len(inside) * len(outside)
            share = sum((a < b) + (a == b) / 2 for a in inside for b in outside) / product
            variance = product / 12 * (n + 1 - sum(t**3 - t for t in ties.values()) / (n * (n - 1)))
            z = (share - 0.5) * product / math.sqrt(variance) if len(ties) > 1 else 0.0
            out[drug, kind] = (len(inside), len(outside), share, z, math.erfc(abs(z) / math.sqrt(2)))
    least, adjusted = 1.0, {}
    order = sorted(out, key=lambda k: out[k][4])
    for i in range(len(order), 0, -1):
        least = min(least, out[order[i - 1]][4] * len(order) / i)
        adjusted[order[i - 1]] = least
    return {k: (*v, adjusted[k]) for k, v in out.items()}


def test_associations(spark, folder):
    versions = spark.read.parquet(f"{folder}/cell_lines.parquet").collect()
    types = {r["COSMIC_ID"]: r["TCGA_DESC"] for r in sorted(versions, key=lambda r: (r["UPDATED_AT"], r["RECORD_ID"]))}
    want = plain_tests(staged(spark, folder)[0], types)
    df = compounds.tissue_drug_associations(spark, folder)
    assert df.columns == ["drug_id", "cancer_type", "n_in", "n_out", "more_sensitive", "z", "p_value", "q_value"]
    got = {tuple(r[:2]): tuple(r[2:]) for r in df.collect()}
    assert got.keys() == want.keys() and got
    for key, row in got.items():
        assert row == pytest.approx(want[key], abs=1e-9)


def test_rank_sums_with_ties(spark):
    rows = [(1, g, float(v)) for g, v in [("a", 1), ("a", 1), ("a", 2), ("b", 2), ("b", 2), ("b", 3), (None, 1)]]
    rows += [(2, g, 5.0) for g in "aaabbb"] + [(3, g, 1.0) for g in "aab"]
    got = {tuple(r[:2]): r for r in rank_sum_tests(spark.createDataFrame(rows, "f int, g string, v double"), "f", "g", "v").collect()}
    assert got.keys() == {(1, "a"), (1, "b"), (2, "a"), (2, "b")}
    assert got[1, "a"]["lower"] == pytest.approx(9 / 12)  # ties count half
    assert (got[2, "a"]["lower"], got[2, "a"]["z"], got[2, "a"]["p_value"]) == (0.5, 0.0, 1.0)


def test_discovery_rate_keeps_order_and_ties(spark):
    p = [0.01, 0.02, 0.02, 0.5, 0.9]
    got = false_discovery_rate(spark.createDataFrame([(x,) for x in p], "p_value double")).orderBy("p_value").collect()
    assert [r["q_value"] for r in got] == pytest.approx([0.1 / 3, 0.1 / 3, 0.1 / 3, 0.625, 0.9])


def test_similar_compounds(spark, folder):
    by_drug = defaultdict(dict)
    for (drug, line), v in staged(spark, folder)[0].items():
        by_drug[drug][line] = v
    want = {}
    for a, of_a in by_drug.items():
        for b, of_b in by_drug.items():
            both = sorted(of_a.keys() & of_b.keys())
            x, y = [of_a[c] for c in both], [of_b[c] for c in both]
            if a != b and len(both) >= 10 and len(set(x)) > 1 and len(set(y)) > 1:
                want[a, b] = (np.corrcoef(x, y)[0, 1], len(both))
    got = defaultdict(list)
    for r in compounds.similar_compounds(spark, folder).orderBy("drug_id", "rank").collect():
        assert (r["correlation"], r["shared"]) == pytest.approx(want[r["drug_id"], r["similar_drug_id"]], abs=1e-9)
        got[r["drug_id"]].append(r["correlation"])
        assert r["rank"] == len(got[r["drug_id"]])
    for drug in by_drug:
        best = sorted((v[0] for k, v in want.items() if k[0] == drug), reverse=True)[:5]
        assert got[drug] == pytest.approx(best, abs=1e-9)


def test_constant_features_have_no_correlation(spark):
    rows = [(f, s, float(s if f == 1 else -s if f == 2 else 0.1)) for f in (1, 2, 3) for s in range(12)]
    got = correlated_features(spark.createDataFrame(rows, "f int, s int, v double"), "f", "s", "v").collect()
    assert sorted((r[0], r[1], round(r[2], 12), r[3]) for r in got) == [(1, 2, -1.0, 12), (2, 1, -1.0, 12)]


def test_recommendations_keep_their_laws(spark, folder):
    values, tested = staged(spark, folder)
    drugs, lines = ({k[i] for k in values} for i in (0, 1))
    got = defaultdict(list)
    for r in compounds.recommend_untested_compounds(spark, folder).orderBy("cell_line_id", "rank").collect():
        assert math.isfinite(r["prediction"]) and (r["drug_id"], r["cell_line_id"]) not in tested
        got[r["cell_line_id"]].append((r["prediction"], r["drug_id"]))
    chosen, passed = [], []
    sums = defaultdict(list)
    for (drug, _), v in values.items():
        sums[drug].append(v)
    for line in lines:
        untested = {d for d in drugs if (d, line) not in tested}
        mine = {d for _, d in got[line]}
        assert len(mine) == len(got[line]) == min(5, len(untested)) and mine <= untested
        assert got[line] == sorted(got[line])
        chosen += [np.mean(sums[d]) for d in mine]
        passed += [np.mean(sums[d]) for d in untested - mine]
    assert np.mean(chosen) < np.mean(passed)
    error = read_mart(spark, compounds.ERRORS).first()
    assert error["pairs"] > 100 and error["rmse"] < error["mean_rmse"]


def test_stored_model_predicts_the_same(spark, tmp_path):
    rng = np.random.default_rng(3)
    left, right = rng.normal(size=(40, 2)), rng.normal(size=(30, 2))
    pairs = [(i, j, float(left[i] @ right[j] + i / 10)) for i in range(40) for j in range(30) if (i * 7 + j) % 5]
    df = spark.createDataFrame(pairs, "row int, item int, value double")
    model = recommend.fit_pairs(df)
    model.save(f"{tmp_path}/model")
    asked = recommend.untested_pairs(df, df)
    assert asked.count() == 40 * 30 - len(pairs)
    want = {tuple(r[:2]): r["prediction"] for r in model.predict(asked).collect()}
    again = recommend.load_pair_model(spark, f"{tmp_path}/model").predict(asked).collect()
    assert {tuple(r[:2]): r["prediction"] for r in again} == pytest.approx(want)
    error = recommend.held_out_error(df).first()
    assert error["rmse"] < 0.5 * error["mean_rmse"]


def test_panel_reaches_every_line(spark, folder):
    auc = defaultdict(list)
    for r in layers.staging(pipeline.raw_curves(spark, folder)).collect():
        auc[r["drug_id"], r["cell_line_id"]].append(r["auc_value"])
    acts = defaultdict(set)
    for (drug, line), values in auc.items():
        if math.fsum(values) / len(values) >= 0.85:
            acts[drug].add(line)
    want, reached = [], set()
    while best := max(acts, key=lambda d: (len(acts[d] - reached), -d)):
        new = acts[best] - reached
        if not new:
            break
        reached |= new
        want.append((len(want) + 1, best, len(new), len(reached)))
    assert [tuple(r) for r in compounds.choose_compound_panel(spark, folder).orderBy("rank").collect()] == want and want


def test_nothing_to_cover():
    none = np.zeros(0, int)
    assert recommend.greedy_cover(none, none) == []
