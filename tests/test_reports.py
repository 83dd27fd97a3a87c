"""Queries without reference SQL: approximate summaries, table shape, strip
points, the full report and rerun behaviour of the published layers."""

import os

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from doseflow.plans import curves, eda, ingest, pipeline


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _duck(data, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW dose_curves AS SELECT * FROM read_parquet('{data}/dose_curves.parquet')")
    return con.execute(sql).fetchall()


def test_approx_distinct_within_five_percent(spark, data):
    got = {r[0]: r[1] for r in curves.approx_distinct_counts(spark, data).collect()}
    for c, est in got.items():
        exact = _duck(data, f"SELECT COUNT(DISTINCT {c}) FROM dose_curves")[0][0]
        assert abs(est - exact) <= 0.05 * exact, c


def _rank_ok(values, v, q, tol):
    # One rank of slack: for small groups no whole rank may lie in the band.
    n = len(values)
    lo = np.searchsorted(values, v, side="left") + 1
    hi = np.searchsorted(values, v, side="right")
    return v in values and lo <= q * n + tol * n + 1 and hi >= q * n - tol * n - 1


def test_approx_percentiles_rank_error(spark, data):
    t = pq.read_table(f"{data}/dose_curves.parquet").to_pandas()
    for r in curves.approx_percentiles(spark, data).collect():
        vals = np.sort(t[r["column_name"]].dropna().to_numpy())
        vals = vals[~np.isnan(vals)]
        assert _rank_ok(vals, r["value"], r["q"], 0.01), (r["column_name"], r["q"])


def test_approx_group_median_rank_error(spark, data):
    t = pq.read_table(f"{data}/dose_curves.parquet").to_pandas()
    for r in curves.approx_group_median(spark, data).collect():
        vals = t.loc[t["TCGA_DESC"] == r["cancer_type"], "LN_IC50"].dropna().to_numpy()
        vals = np.sort(vals[~np.isnan(vals)])
        assert _rank_ok(vals, r["approx_median"], 0.5, 0.01)


def test_approx_top_values_bounds(spark, data):
    got = curves.approx_top_values(spark, data).collect()
    n = _duck(data, "SELECT COUNT(*) FROM dose_curves")[0][0]
    for col in ("DRUG_ID", "COSMIC_ID"):
        exact = dict(_duck(data, f"SELECT {col}, COUNT(*) FROM dose_curves WHERE {col} IS NOT NULL GROUP BY 1"))
        mine = [r for r in got if r["column_name"] == col]
        assert len(mine) == min(10, len(exact))
        for r in mine:
            assert abs(r["approx_rows"] - exact[r["value"]]) <= 0.001 * n
        tenth = sorted(exact.values(), reverse=True)[9]
        must = {k for k, v in exact.items() if v > tenth + 0.002 * n}
        assert must <= {r["value"] for r in mine}


def test_approx_describe_by_drug(spark, data):
    got = curves.approx_describe_by_drug(spark, data).collect()
    stg = __import__("doseflow.plans.layers", fromlist=["x"]).staging(pipeline.raw_curves(spark, data))
    pdf = stg.filter(F.col("ln_ic50").isNotNull()).select("drug_id", F.col("ln_ic50").cast("double")).toPandas()
    pdf = pdf[np.isfinite(pdf["ln_ic50"])]
    for r in got[:50]:
        vals = np.sort(pdf.loc[pdf["drug_id"] == r["drug_id"], "ln_ic50"].to_numpy())
        assert r["n"] == len(vals)
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(vals, r[name], q, 0.01)


def test_table_profile(spark, data):
    rows = {r["data_type"]: r for r in eda.table_profile(spark, data).collect()}
    schema = spark.read.parquet(f"{data}/dose_curves.parquet").schema
    assert sum(r["type_columns"] for r in rows.values()) == len(schema.fields) == 22
    assert rows["timestamp_ntz"]["names"] == ["RUN_TS", "LOADED_AT"]
    assert all(r["rows"] == 11732 and r["columns"] == 22 for r in rows.values())


def test_strip_points(spark, data):
    pts = eda.strip_points(spark, data)
    rows = pts.collect()
    ranks = {r["cancer_type"]: r["rank"] for r in eda.lowest_median_tissues(spark, data).collect()}
    assert all(abs(r["x"] - (r["rank"] - 1)) <= 0.35 for r in rows)
    assert all(ranks[r["cancer_type"]] == r["rank"] for r in rows)
    names = ", ".join(f"'{k}'" for k in ranks)
    n = _duck(data, f"SELECT COUNT(*) FROM dose_curves WHERE TCGA_DESC IN ({names}) AND isfinite(LN_IC50)")[0][0]
    assert len(rows) == n
    again = eda.strip_points(spark, data)
    assert pts.exceptAll(again).count() == 0


def test_csv_schema_drift(spark, data):
    rows = {r["header"]: r for r in ingest.csv_schema_drift(spark, data).collect()}
    expected = ",".join(ingest.EXPECTED_HEADER)
    assert rows[expected]["missing"] == [] and not rows[expected]["reordered"]
    for h, r in rows.items():
        names = h.split(",")
        assert r["missing"] == sorted(set(ingest.EXPECTED_HEADER) - set(names))
        assert r["extra"] == sorted(set(names) - set(ingest.EXPECTED_HEADER))
        present = [n for n in names if n in ingest.EXPECTED_HEADER]
        assert r["reordered"] == (present != [n for n in ingest.EXPECTED_HEADER if n in names])


def test_build_all_layers_rerun_replaces(spark, data):
    first = dict(pipeline.build_all_layers(spark, data).collect())
    second = dict(pipeline.build_all_layers(spark, data).collect())
    assert first == second
    assert first["bronze"] == 11732 and first["quality_mart"] == 18
    assert spark.table("bronze_drugresponse").count() == 11732
    assert pipeline.load_bronze(spark, data).count() == 11732


def test_eda_report_writes_every_section(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = {r["section"]: r["rows"] for r in eda.eda_report(spark, small).collect()}
    assert set(rows) == set(eda.REPORT_SECTIONS)
    assert rows["histogram_ln_ic50"] == 60 and rows["kernel_density_ln_ic50"] == 200


def test_quality_trend_matches_per_month_marts(spark, data):
    from doseflow.plans import layers

    trend = curves.quality_trend_by_load_month(spark, data)
    raw = pipeline.raw_curves(spark, data)
    months = [r[0] for r in trend.select("load_month").distinct().orderBy("load_month").limit(3).collect()]
    for m in months:
        one = raw.filter(F.trunc(F.col("LOADED_AT").cast("date"), "month") == F.lit(m))
        want = layers.quality_mart(one, layers.staging(one)).filter(F.col("table_name") == layers.BRONZE)
        got = trend.filter(F.col("load_month") == F.lit(m)).drop("load_month").collect()
        want_rows = want.select(*[c for c in trend.columns if c != "load_month"]).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want_rows))
