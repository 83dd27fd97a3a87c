"""From landed lines to tested marts, and from one release to the next."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from doseflow.plans import ingest, layers, pipeline, releases
from doseflow.sources.files import committed, output_dir, read_mart


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_layers_from_landed_lines(spark, folder):
    got = {r["layer"]: r for r in releases.build_layers_from_csv(spark, folder).collect()}
    landed = ingest.ingest_landed_csv(spark, folder)
    stg = layers.staging(landed)
    assert {k: r["tests"] for k, r in got.items()} == {"bronze": 0, "staging": 10, "baselines": 0, "bi_mart": 2, "ml_mart": 1, "quality_mart": 6}
    assert (got["bronze"]["rows"], got["staging"]["rows"], got["quality_mart"]["rows"]) == (landed.count(), stg.count(), 18)
    assert read_mart(spark, layers.BRONZE).columns == ingest.EXPECTED_HEADER
    # The tests that fail are those with violations in a plain reading of the rows.
    rows = stg.collect()
    ids = [r["curve_id"] for r in rows]
    bad_ranges = any(not abs(r["ln_ic50"]) < float("inf") or r["max_concentration"] < r["min_concentration"] for r in rows)
    assert got["staging"]["failed_tests"] == (len(set(ids)) < len(ids)) + bad_ranges
    later = spark.newSession()  # a rerun elsewhere replaces every output
    assert {r["layer"]: r for r in releases.build_layers_from_csv(later, folder).collect()} == got
    mart = read_mart(later, layers.BI_MART).collect()
    assert sum(r["total_experimentos_realizados"] for r in mart) == len(rows)


def test_changed_figures_between_releases(spark, folder):
    raw = pipeline.raw_curves(spark, folder)
    marts = []
    for instant in (releases.FIRST_RELEASE, releases.SECOND_RELEASE):
        mart = layers.bi_mart(layers.staging(raw.where(raw["LOADED_AT"] <= instant))).collect()
        marts.append({tuple(r)[:3]: r for r in mart})
    before, after = marts
    want = {}
    for key, new in after.items():
        old = before.get(key)
        if repr(old) != repr(new):
            figures = [(old[c] if old else None, new[c]) for c in releases.BI_FIGURES.values()]
            want[key] = ("changed" if old else "added", *(x for pair in figures for x in pair))
    got = releases.bi_mart_release_diff(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want) > 0
    assert len(read_mart(spark, layers.BI_MART).collect()) == len(after)
    assert all(r["experiments_after"] > r["experiments_before"] for r in got if r["change"] == "changed")


def revised_rows(spark, folder):
    """Staged rows of revised curves, with their raw release flag."""
    merged = releases.revised_bronze(spark, folder)
    return layers.staging(merged, carry=("WEBRELEASE",)).collect()


def test_refreshed_scores(spark, folder):
    drugs = defaultdict(list)
    rows = revised_rows(spark, folder)
    for r in rows:
        if math.isfinite(r["ln_ic50"]):
            drugs[r["drug_id"]].append(r["ln_ic50"])
    got = {r["curve_id"]: r for r in releases.refresh_z_scores(spark, folder).collect()}
    assert got.keys() == {r["curve_id"] for r in rows} and len(got) == len(rows)
    for r in rows:
        values, new = drugs[r["drug_id"]], got[r["curve_id"]]
        assert new["z_before"] == r["z_score"]
        if not math.isfinite(r["ln_ic50"]):
            assert new["z_after"] is None
        else:
            want = (r["ln_ic50"] - np.mean(values)) / np.std(values) if len(set(values)) > 1 else 0.0
            assert new["z_after"] == pytest.approx(want, abs=1e-9)
    mart = read_mart(spark, layers.ML_MART).collect()
    assert mart and all(r["z_score"] == (None if got[r["curve_id"]]["z_after"] is None else np.float32(got[r["curve_id"]]["z_after"])) for r in mart)


def test_web_release(spark, folder):
    compounds = {r["DRUG_ID"]: r for r in spark.read.parquet(f"{folder}/compounds.parquet").collect()}
    versions = spark.read.parquet(f"{folder}/cell_lines.parquet").collect()
    lines = {r["COSMIC_ID"]: r for r in sorted(versions, key=lambda r: (r["UPDATED_AT"], r["RECORD_ID"]))}
    want = {}
    for r in revised_rows(spark, folder):
        drug, line = compounds.get(r["drug_id"]), lines.get(r["cell_line_id"])
        if r["WEBRELEASE"] == "Y" and drug and line and drug["WEBRELEASE"] == "Y":
            names = (drug["DRUG_NAME"], r["cell_line_id"], line["CELL_LINE_NAME"].strip().upper(), line["TCGA_DESC"] or "UNCLASSIFIED")
            want[r["curve_id"]] = (r["drug_id"], *names, r["ln_ic50"], r["auc_value"], r["rmse_score"], r["z_score"])
    df = releases.publish_web_release(spark, folder)
    got = df.collect()
    assert df.columns == releases.RELEASE_COLUMNS and len(got) == len(want) > 0
    assert {r["curve_id"]: repr(tuple(r)[1:]) for r in got} == {k: repr(v) for k, v in want.items()}
    last = committed(spark, f"{output_dir(spark)}/{releases.WEB_RELEASE}/v*/manifest")[-1]
    counts = {r["folder"]: int(r["rows"]) for r in spark.read.option("header", True).csv(last).collect()}
    assert counts == Counter(f"cancer_type={v[4]}" for v in want.values())
