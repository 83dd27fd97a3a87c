"""Staging, marts and quality scores against a plain reading of the rules.

The expected values are worked out row by row in Python from the raw table.
"""

import math
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from doseflow.plans import curves, layers, learning, pipeline
from doseflow.sources.files import read_mart


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _float(v):
    if v is None:
        return None
    with np.errstate(over="ignore"):
        f = float(np.float32(v))
    return None if math.isinf(f) and not math.isinf(v) else f


def _int(v):
    return v if v is not None and -(2**31) <= v < 2**31 else None


@pytest.fixture(scope="module")
def bronze(odd):
    return pq.read_table(os.path.join(odd, "dose_curves.parquet")).to_pylist()


def _staged(r):
    """The cleaned row, or None if staging drops it."""
    s = {"curve_id": _int(r["NLME_CURVE_ID"]), "cell_line_id": _int(r["COSMIC_ID"]), "drug_id": _int(r["DRUG_ID"])}
    s |= {"ln_ic50": _float(r["LN_IC50"]), "auc_value": _float(r["AUC"]), "rmse_score": _float(r["RMSE"])}
    s |= {"min_concentration": _float(r["MIN_CONC"]), "max_concentration": _float(r["MAX_CONC"]), "z_score": _float(r["Z_SCORE"])}
    s["cancer_type"] = "UNCLASSIFIED" if r["TCGA_DESC"] is None else r["TCGA_DESC"]
    s["biological_pathway"] = "unknown" if r["PATHWAY_NAME"] is None else r["PATHWAY_NAME"]
    s["drug_target"] = "unknown" if r["PUTATIVE_TARGET"] is None else r["PUTATIVE_TARGET"]
    present = all(s[c] is not None for c in ("curve_id", "cell_line_id", "drug_id", "ln_ic50", "auc_value"))
    measures = [s[c] for c in ("rmse_score", "min_concentration", "max_concentration")]
    kept = present and 0 <= s["auc_value"] <= 1 and all(m is not None and not m < 0 for m in measures)
    return s if kept else None


@pytest.fixture(scope="module")
def staged(bronze):
    return [s for r in bronze if (s := _staged(r))]


def _key(values):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in values)


def test_staging_keeps_the_right_rows(spark, odd, staged):
    columns = list(staged[0])
    got = pipeline.build_staging(spark, odd).select(*columns).collect()
    assert sorted(map(_key, got), key=str) == sorted((_key(s.values()) for s in staged), key=str)


def test_bi_mart_summaries(spark, odd, staged):
    groups = defaultdict(list)
    for s in staged:
        groups[s["cancer_type"], s["biological_pathway"], s["drug_id"]].append(s)
    got = {(r[0], r[1], r[2]): r for r in pipeline.build_bi_mart(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        mean = sum(s["auc_value"] for s in rows) / len(rows)
        tier = "Alta Efectividad" if mean >= 0.85 else "Moderada" if 0.5 <= mean <= 0.84 else "Baja Efectividad"
        assert got[key]["total_experimentos_realizados"] == len(rows)
        assert abs(got[key]["efectividad_promedio_auc"] - mean) <= 0.5001e-4
        assert got[key]["nivel_efectividad_droga"] == tier


def test_ml_mart_rows_and_baselines(spark, odd, staged):
    by_type = defaultdict(list)
    for s in staged:
        by_type[s["cancer_type"]].append(s["ln_ic50"])
    got = pipeline.build_ml_mart(spark, odd).collect()
    assert len(got) == sum(s["biological_pathway"] != "unknown" for s in staged)
    for r in got:
        mean = sum(by_type[r["cancer_type"]]) / len(by_type[r["cancer_type"]])
        # Baselines are rounded to four decimals.
        assert math.isclose(r["baseline_ic50"], mean, abs_tol=0.5001e-4) or math.isnan(mean) and math.isnan(r["baseline_ic50"])


def test_quality_scores(spark, odd, bronze):
    got = {(r["column_name"], r["rule"]): r for r in pipeline.build_quality_mart(spark, odd).collect() if r["table_name"] == layers.BRONZE}
    ids = [r["NLME_CURVE_ID"] for r in bronze]

    def outside(v, bad):
        return sum(r[v] is None or bad(r[v]) for r in bronze)

    want = {
        ("NLME_CURVE_ID", layers.TEXT_NOT_NULL): ids.count(None),
        ("NLME_CURVE_ID", layers.TEXT_UNIQUE): len(ids) - len(set(ids) - {None}),
        ("MIN_CONC", layers.TEXT_NON_NEGATIVE): outside("MIN_CONC", lambda x: x < 0),
        ("AUC", layers.TEXT_BETWEEN): outside("AUC", lambda x: not 0 <= x <= 1),
        ("LN_IC50", layers.TEXT_FINITE): outside("LN_IC50", lambda x: not math.isfinite(x)),
    }
    for (column, rule), failed in want.items():
        row = next(r for (c, text), r in got.items() if re.fullmatch(column, c, re.I) and text == rule)
        assert (row["failed_records"], row["total_records"]) == (failed, len(bronze)), (column, rule)
        assert row["status"] == ("Cumple" if round(100 * (1 - failed / len(bronze)), 2) >= 100 else "No cumple")


def _bi_groups(rows):
    groups = defaultdict(list)
    for s in rows:
        groups[s["cancer_type"], s["biological_pathway"], s["drug_id"]].append(s)
    return groups


def test_raw_audits(spark, odd, bronze):
    def count(test):
        return sum(map(test, bronze))

    nulls = [count(lambda r, c=c: r[c] is None) for c in ("NLME_CURVE_ID", "COSMIC_ID", "DRUG_ID")]
    assert list(pipeline.audit_raw_nulls(spark, odd).first()) == [len(bronze), *nulls] and all(nulls)
    distinct = len({r["NLME_CURVE_ID"] for r in bronze} - {None})
    assert list(pipeline.audit_raw_duplicates(spark, odd).first()) == [len(bronze), distinct, len(bronze) - distinct]
    both = [(r["MIN_CONC"], r["MAX_CONC"]) for r in bronze if None not in (r["MIN_CONC"], r["MAX_CONC"])]
    want = [
        len(bronze),
        count(lambda r: r["MIN_CONC"] is None or r["MIN_CONC"] < 0),
        count(lambda r: r["MAX_CONC"] is None or r["MAX_CONC"] < 0),
        sum(high < low for low, high in both),
        count(lambda r: r["AUC"] is None or not 0 <= r["AUC"] <= 1),  # NaN lies above 1
        count(lambda r: r["RMSE"] is None or r["RMSE"] < 0),
    ]
    assert list(pipeline.audit_raw_validity(spark, odd).first()) == want and all(want)


def test_imputation_audit(spark, odd, bronze, staged):
    want = {
        "total_filas": len(bronze),
        "nulos_tcga_desc": sum(r["TCGA_DESC"] is None for r in bronze),
        "nulos_putative_target": sum(r["PUTATIVE_TARGET"] is None for r in bronze),
        "total_filas_stg": len(staged),
        "unclassified_en_stg": sum(s["cancer_type"] == "UNCLASSIFIED" for s in staged),
        "unknown_en_stg": sum(s["drug_target"] == "unknown" for s in staged),
        "nulos_cancer_type_stg": 0,
        "nulos_drug_target_stg": 0,
    }
    assert pipeline.audit_imputation(spark, odd).first().asDict() == want


def test_contradicted_tiers(spark):
    # Groups whose label, from the unrounded mean, disagrees with the mean as shown.
    shown = [(0.85, "Baja Efectividad"), (0.84, "Baja Efectividad"), (0.84, "Moderada"), (0.845, "Baja Efectividad"), (0.5, "Baja Efectividad"), (0.9, "Alta Efectividad"), (None, "Moderada")]
    rows = [("T", "P", i, 3, auc, 0.0, 0.0, 1.0, tier) for i, (auc, tier) in enumerate(shown)]
    mart = spark.createDataFrame(rows, "cancer_type string, biological_pathway string, drug_id int, total_experimentos_realizados long, efectividad_promedio_auc double, concentracion_promedio_ic50 double, dosis_minima_historica double, dosis_maxima_historica double, nivel_efectividad_droga string")
    wrong = layers.tier_mismatches(mart).collect()
    assert sorted(map(tuple, wrong)) == [("T", "P", i, 3, *shown[i]) for i in (0, 1, 4)]
    ml_rows = [(1, 1.0, 0.5, 1.5, "P"), (None, 1.0, 0.5, 1.5, "P"), (1, -1.0, 1.5, 0.5, "P"), (4, 2.0, 0.5, 1.5, "unknown"), (5, None, None, 1.5, "P")]
    ml = spark.createDataFrame(ml_rows, "curve_id int, dose_amplitude double, min_concentration double, max_concentration double, biological_pathway string")
    scores = {r["layer"]: tuple(r)[1:] for r in layers.layer_consistency_scores(mart, ml).collect()}
    assert scores == {"bi": (7, 3, 4, 57.14, 98.0, "No cumple"), "ml": (5, 4, 1, 20.0, 100.0, "No cumple")}


def test_layer_scores_of_a_table(spark, odd, staged):
    scores = {r["layer"]: r for r in pipeline.layer_consistency_scores(spark, odd).collect()}
    assert scores["bi"]["total"] == len(_bi_groups(staged))
    assert scores["bi"]["failed"] == pipeline.tier_mismatches(spark, odd).count()
    ml = [s for s in staged if s["biological_pathway"] != "unknown"]
    assert (scores["ml"]["total"], scores["ml"]["failed"]) == (len(ml), sum(s["max_concentration"] < s["min_concentration"] for s in ml))


def test_quality_report_is_in_reading_order(spark, odd):
    columns = ["quality_dimension", "table_name", "column_name", "rule", "total_records", "failed_records", "quality_score_pct", "status"]
    mart = [tuple(r[c] for c in columns) for r in pipeline.build_quality_mart(spark, odd).collect()]
    assert [tuple(r) for r in pipeline.quality_report(spark, odd).collect()] == sorted(mart, key=lambda r: r[:4]) and len(mart) == 18


def test_losses_by_file(spark, odd, bronze):
    files = defaultdict(list)
    for r in bronze:
        files[r["SOURCE_FILE"]].append(r)
    got = {r["SOURCE_FILE"]: tuple(r)[1:] for r in pipeline.staging_loss_by_file(spark, odd).collect()}
    assert got.keys() == files.keys()
    for name, rows in files.items():
        kept, loaded = sum(_staged(r) is not None for r in rows), [r["LOADED_AT"] for r in rows]
        repeats = len(rows) - len({_key(r.values()) for r in rows})
        assert got[name] == (len(rows), kept, len(rows) - kept, repeats, min(loaded), max(loaded))


def test_monthly_response(spark, odd, bronze):
    months = defaultdict(list)
    for r in bronze:
        if s := _staged(r):
            months[s["cancer_type"], r["RUN_TS"].date().replace(day=1)].append(s["auc_value"])
    got = {(r[0], r[1]): r for r in pipeline.tissue_response_by_month(spark, odd).collect()}
    assert got.keys() == months.keys()
    for key, values in months.items():
        assert got[key]["curves"] == len(values) and math.isclose(got[key]["mean_auc"], sum(values) / len(values))


def test_selected_features(spark, odd, staged):
    want = []
    for s in staged:
        amplitude = float(np.float32(s["max_concentration"]) - np.float32(s["min_concentration"]))
        row = [s["ln_ic50"], amplitude, *(s[c] for c in ("min_concentration", "max_concentration", "rmse_score", "z_score"))]
        if s["biological_pathway"] != "unknown" and all(x is not None and math.isfinite(x) for x in row):
            want.append((s["curve_id"], *row, s["cancer_type"], s["biological_pathway"]))
    assert sorted(map(tuple, learning.ml_feature_selection(spark, odd).collect())) == sorted(want)
    left_out = read_mart(spark, "ml_left_out").first()
    assert (left_out["usable"], left_out["rows"]) == (len(want), sum(s["biological_pathway"] != "unknown" for s in staged))


def test_bi_mart_after_revisions(spark, odd):
    feed = defaultdict(dict)
    for r in pq.read_table(os.path.join(odd, "curve_revisions.parquet")).to_pylist():
        if r["op"] is not None:
            feed[r["nlme_curve_id"]][r["changed_at"], r["revision_id"]] = r
    groups = []
    for row in curves.latest_curve_version(spark, odd).collect():
        r, revisions = row.asDict(), [x for _, x in sorted(feed[row["NLME_CURVE_ID"]].items())]
        if revisions and revisions[-1]["op"].strip().upper() == "DELETE":
            continue
        for change in revisions:
            if change["op"].strip().upper() == "UPSERT":
                r |= {c: change[c.lower()] for c in ("LN_IC50", "AUC", "RMSE", "Z_SCORE") if change[c.lower()] is not None}
        groups.append(_staged(r))
    groups = _bi_groups(filter(None, groups))
    got = {tuple(r)[:3]: r for r in curves.bi_mart_after_revisions(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        assert got[key]["total_experimentos_realizados"] == len(rows)
        assert abs(got[key]["efectividad_promedio_auc"] - sum(s["auc_value"] for s in rows) / len(rows)) <= 0.5001e-4


def test_compound_profiles(spark, odd, staged):
    drugs = defaultdict(list)
    for s in staged:
        drugs[s["drug_id"]].append(s)
    got = curves.compound_response_profile(spark, odd).collect()
    compounds = pq.read_table(os.path.join(odd, "compounds.parquet")).to_pylist()
    assert len(got) == len(compounds)
    for r in got:
        rows = drugs[r["DRUG_ID"]]
        finite = [s["ln_ic50"] for s in rows if math.isfinite(s["ln_ic50"])]
        assert (r["curves"], r["cell_lines"]) == (len(rows), len({s["cell_line_id"] for s in rows}))
        assert r["mean_auc"] == (pytest.approx(np.mean([s["auc_value"] for s in rows])) if rows else None)
        assert r["median_ln_ic50"] == (pytest.approx(np.median(finite)) if finite else None)
