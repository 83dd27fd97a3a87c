"""Twenty hand-made curve rows whose results were worked out by hand."""

import datetime as dt
import math
import tempfile

import pytest

from doseflow.plans import layers as L
from doseflow.plans import pipeline

BASE = dict(
    DATASET="SCREEN",
    NLME_RESULT_ID=1,
    COSMIC_ID=100,
    CELL_LINE_NAME=" pc-3 ",
    SANGER_MODEL_ID="SIDM1",
    TCGA_DESC="PAAD",
    DRUG_ID=1,
    DRUG_NAME="A",
    PUTATIVE_TARGET="T",
    PATHWAY_NAME="P",
    COMPANY_ID="1046",
    WEBRELEASE="Y",
    MIN_CONC=0.5,
    MAX_CONC=8.0,
    LN_IC50=2.0,
    AUC=0.75,
    RMSE=0.125,
    Z_SCORE=0.0,
    RUN_TS=dt.datetime(2020, 1, 1),
    LOADED_AT=dt.datetime(2020, 1, 2),
    SOURCE_FILE="edge.csv",
)
CHANGES = {
    2: dict(DRUG_ID=2, AUC=0.845),
    3: dict(DRUG_ID=3, AUC=0.84997),
    4: dict(DRUG_ID=4, AUC=0.84003),
    5: dict(DRUG_ID=5, AUC=1.0),
    6: dict(DRUG_ID=6, AUC=0.0),
    7: dict(TCGA_DESC=None, PUTATIVE_TARGET=None, LN_IC50=-1.0),
    8: dict(PATHWAY_NAME=None, LN_IC50=13.0),
    9: dict(MIN_CONC=16.0),
    10: dict(NLME_CURVE_ID=1),
    11: dict(Z_SCORE=None),
    12: dict(NLME_CURVE_ID=None),
    13: dict(COSMIC_ID=None),
    14: dict(DRUG_ID=None),
    15: dict(LN_IC50=None),
    16: dict(AUC=1.25),
    17: dict(RMSE=-0.125),
    18: dict(MIN_CONC=-1.0),
    19: dict(MAX_CONC=-2.0),
    20: dict(TCGA_DESC="ESCA", LN_IC50=float("inf")),
}
COLUMNS = [
    "DATASET", "NLME_RESULT_ID", "NLME_CURVE_ID", "COSMIC_ID", "CELL_LINE_NAME", "SANGER_MODEL_ID",
    "TCGA_DESC", "DRUG_ID", "DRUG_NAME", "PUTATIVE_TARGET", "PATHWAY_NAME", "COMPANY_ID", "WEBRELEASE",
    "MIN_CONC", "MAX_CONC", "LN_IC50", "AUC", "RMSE", "Z_SCORE", "RUN_TS", "LOADED_AT", "SOURCE_FILE",
]
SCHEMA = (
    "DATASET string, NLME_RESULT_ID bigint, NLME_CURVE_ID bigint, COSMIC_ID bigint, CELL_LINE_NAME string, "
    "SANGER_MODEL_ID string, TCGA_DESC string, DRUG_ID bigint, DRUG_NAME string, PUTATIVE_TARGET string, "
    "PATHWAY_NAME string, COMPANY_ID string, WEBRELEASE string, MIN_CONC double, MAX_CONC double, "
    "LN_IC50 double, AUC double, RMSE double, Z_SCORE double, RUN_TS timestamp_ntz, "
    "LOADED_AT timestamp_ntz, SOURCE_FILE string"
)


@pytest.fixture(scope="module")
def edge_dir(spark):
    rows = []
    for n in range(1, 21):
        r = dict(BASE, NLME_CURVE_ID=n)
        r.update(CHANGES.get(n, {}))
        rows.append(tuple(r[c] for c in COLUMNS))
    folder = tempfile.mkdtemp(prefix="doseflow-edge-")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/dose_curves.parquet")
    return folder


def test_row_counts(spark, edge_dir):
    raw = pipeline.raw_curves(spark, edge_dir)
    stg = L.staging(raw)
    assert raw.count() == 20
    assert stg.count() == 12
    assert L.baselines(stg).count() == 3
    assert L.ml_mart(stg).count() == 11
    assert L.bi_mart(stg).count() == 9
    assert L.quality_mart(raw, stg).count() == 18


def test_staging_values(spark, edge_dir):
    stg = {r["curve_id"]: r for r in L.staging(pipeline.raw_curves(spark, edge_dir)).collect()}
    assert stg[2]["cell_line_name"] == "PC-3"
    assert stg[7]["cancer_type"] == "UNCLASSIFIED" and stg[7]["drug_target"] == "unknown"
    assert stg[11]["z_score"] is None
    assert set(stg) == {1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 20}


def test_baselines(spark, edge_dir):
    base = {r[0]: r[1] for r in L.baselines(L.staging(pipeline.raw_curves(spark, edge_dir))).collect()}
    assert base["PAAD"] == 3.1 and base["UNCLASSIFIED"] == -1.0 and base["ESCA"] == math.inf


def test_tiers_and_marts(spark, edge_dir):
    stg = L.staging(pipeline.raw_curves(spark, edge_dir))
    bi = {(r["cancer_type"], r["biological_pathway"], r["drug_id"]): r for r in L.bi_mart(stg).collect()}
    assert bi[("PAAD", "P", 1)]["nivel_efectividad_droga"] == "Moderada"
    assert bi[("PAAD", "P", 1)]["total_experimentos_realizados"] == 4
    assert bi[("PAAD", "P", 2)]["nivel_efectividad_droga"] == "Baja Efectividad"
    assert bi[("PAAD", "P", 3)]["efectividad_promedio_auc"] == 0.85
    assert bi[("PAAD", "P", 3)]["nivel_efectividad_droga"] == "Baja Efectividad"
    assert bi[("PAAD", "P", 5)]["nivel_efectividad_droga"] == "Alta Efectividad"
    assert bi[("PAAD", "P", 6)]["nivel_efectividad_droga"] == "Baja Efectividad"
    ml = {r["curve_id"]: r for r in L.ml_mart(stg).collect() if r["curve_id"] == 9}
    assert ml[9]["dose_amplitude"] == -8.0


def test_quality_counts(spark, edge_dir):
    raw = pipeline.raw_curves(spark, edge_dir)
    mart = L.quality_mart(raw, L.staging(raw)).collect()
    failed = [r["failed_records"] for r in mart]
    assert failed == [1, 1, 1, 2, 1, 1, 2, 2, 1, 1] + [0, 1, 0, 0, 1, 1, 0, 0]
    assert sum(r["status"] == "Cumple" for r in mart) == 5
    assert {r["quality_score_pct"] for r in mart[:10]} == {95.0, 90.0}
    assert {r["quality_score_pct"] for r in mart[10:]} == {100.0, 91.67}


def test_assertions_and_audits(spark, edge_dir):
    raw = pipeline.raw_curves(spark, edge_dir)
    stg = L.staging(raw)
    tests = {r["test_name"]: r["failures"] for r in
             L.run_assertions(stg, L.quality_mart(raw, stg), L.bi_mart(stg), L.ml_mart(stg)).collect()}
    assert len(tests) == 19
    failing = {k: v for k, v in tests.items() if v}
    assert failing == {"unique_stg_drugresponse_curve_id": 1, "valid_ranges": 2}
    assert sorted(r["curve_id"] for r in L.valid_range_violations(stg).collect()) == [9, 20]
    assert tuple(L.audit_bi_mart(L.bi_mart(stg)).first()) == (9, 0, 0, 0, 2)
    assert tuple(L.audit_ml_mart(L.ml_mart(stg)).first()) == (11, 0, 1, 0, 1, 0, 0)


def test_empty_table_scores_are_null(spark):
    empty = spark.createDataFrame([], SCHEMA)
    mart = L.quality_mart(empty, L.staging(empty)).collect()
    assert all(r["total_records"] == 0 and r["quality_score_pct"] is None for r in mart)
    assert all(r["status"] == "No cumple" for r in mart)
    assert len(mart) == 18 and all(r["failed_records"] == r["passed_records"] == 0 for r in mart)


def test_one_failure_in_many_rows_still_passes(spark):
    from pyspark.sql import functions as F

    df = spark.range(25_000).select(F.when(F.col("id") == 0, None).otherwise(F.col("id")).alias("c"))
    from doseflow.operators import quality as Q

    scored = Q.score_rules(Q.evaluate_rules(df, "t", Q.rule_complete(["c"], "d", "r"))).first()
    assert scored["failed_records"] == 1 and scored["quality_score_pct"] == 100.0
    assert scored["status"] == "Cumple"
