"""Physical plan shape of the core layers."""

import os

import pytest

from doseflow.operators import aggregate
from doseflow.operators.drift import distribution_drift
from doseflow.plans import layers as L
from doseflow.plans import pipeline
from doseflow.plans.releases import with_new_z_scores


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark):
    return pipeline.raw_curves(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_staging_pushes_null_tests_to_the_scan(raw):
    text = plan(L.staging(raw))
    assert "PushedFilters: [IsNotNull(NLME_CURVE_ID)" in text
    assert "Exchange" not in text


def test_bi_mart_is_one_scan_and_one_shuffle(raw):
    text = plan(L.bi_mart(L.staging(raw)))
    assert text.count("FileScan parquet") == 1
    assert text.count("Exchange hashpartitioning") == 1
    assert "SUPPLIER" not in text.upper() and "Z_SCORE" not in text.split("ReadSchema")[1].split("\n")[0]


def test_quality_mart_scans_each_table_once(raw):
    text = plan(L.quality_mart(raw, L.staging(raw)))
    assert text.count("FileScan parquet") == 2


def test_ml_mart_broadcasts_the_baselines(raw):
    text = plan(L.ml_mart(L.staging(raw)))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_assertions_keep_no_unread_columns(spark, monkeypatch):
    kept, run = [], L.run_assertions
    monkeypatch.setattr(L, "run_assertions", lambda stg, *marts: kept.append((stg.is_cached, stg.columns)) or run(stg, *marts))
    assert pipeline.run_assertions(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).count() == 19
    assert kept == [(True, L.ML_STAGING_COLUMNS)]


@pytest.fixture
def no_estimates(spark):
    """Spark broadcasts nothing for its estimated size, as with large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_few_summary_rows_are_joined_without_shuffling_curves(raw, no_estimates, monkeypatch):
    stg = L.staging(raw)
    for df in (L.ml_mart(stg), with_new_z_scores(stg)):
        assert "Exchange hashpartitioning" not in plan(df)
    monkeypatch.setattr(aggregate, "LOOKUP_ROWS", 10)
    for df in (L.ml_mart(stg), with_new_z_scores(stg)):
        assert "BroadcastHashJoin" not in plan(df)


def test_drift_reads_each_side_once(raw):
    rows = raw.select("SOURCE_FILE", "AUC", "TCGA_DESC")
    df = distribution_drift(rows, rows, "SOURCE_FILE", ["AUC"], ["TCGA_DESC"])
    assert df.collect()
    assert plan(df).split("== Initial Plan ==")[0].count("FileScan parquet") == 2


def test_no_python_in_core_plans(raw):
    stg = L.staging(raw)
    for df in (stg, L.bi_mart(stg), L.ml_mart(stg), L.quality_mart(raw, stg), L.audit_imputation(raw)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
