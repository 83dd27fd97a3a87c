"""Single operators on small inputs with known answers."""

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from doseflow.functions import parse_double, round_half_away, safe_float32, safe_int32, strip_spaces
from doseflow.operators import profile as P
from doseflow.sources.files import csv_scan


def test_safe_int32(spark):
    texts = spark.createDataFrame([("1.5",), ("2.5",), ("12.0",), (" 7 ",), ("1e2",)], "s string")
    assert [r[0] for r in texts.select(safe_int32("s")).collect()] == [2, 3, 12, 7, 100]
    nums = spark.createDataFrame([(1.5,), (2.5,), (1.9,), (3e9,)], "x double")
    assert [r[0] for r in nums.select(safe_int32("x")).collect()] == [2, 3, 2, None]


def test_safe_float32(spark):
    df = spark.createDataFrame([("1e40",), ("inf",), ("nan",), ("x",)], "s string")
    got = [r[0] for r in df.select(safe_float32("s")).collect()]
    assert got[0] is None and got[1] == math.inf and math.isnan(got[2]) and got[3] is None


def test_strip_spaces_keeps_tabs(spark):
    df = spark.createDataFrame([(" a ",), ("\ta",)], "s string")
    assert [r[0] for r in df.select(F.upper(strip_spaces("s"))).collect()] == ["A", "\tA"]


def test_rounding_half_away(spark):
    df = spark.createDataFrame([(1.005, 2), (0.00015, 4), (0.50005, 4)], "x double, d int")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()[:1]]
    got += [r[0] for r in df.select(round_half_away("x", 4)).collect()[1:]]
    assert got == [1.0, 0.0001, 0.5001]


def test_parse_double(spark):
    df = spark.createDataFrame([("-INF",), ("1e-05",), ("n/a",), ("0.5.1",)], "s string")
    got = [r[0] for r in df.select(parse_double("s")).collect()]
    assert got == [-math.inf, 1e-05, None, None]


def test_csv_scan(spark, tmp_path):
    # A made-up CSV file covering quoting, empty fields and infinity.
    p = tmp_path / "x.csv"
    p.write_text('a,b,c\n"x, ""y""",,inf\n')
    row = csv_scan(spark, str(p)).first()
    assert row["a"] == 'x, "y"' and row["b"] is None and row["c"] == math.inf


def test_describe_percentiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "v double")
    r = P.describe_numeric(df, ["v"]).first()
    assert math.isclose(r["p01"], 1.03) and math.isclose(r["p25"], 1.75) and math.isclose(r["p99"], 7.88)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (10.0,)], "v double")
    rows = P.histogram(df, "v", 60).orderBy("bin").collect()
    assert len(rows) == 60 and rows[0]["rows"] == 1 and rows[59]["rows"] == 1
    assert sum(r["rows"] for r in rows) == 2


def test_box_stats(spark):
    df = spark.createDataFrame([("g", v) for v in (1.0, 2.0, 3.0, 4.0, 100.0)], "k string, v double")
    r = P.box_stats(df, "k", "v").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (1.0, 4.0, 1)


def test_exact_percentiles_on_a_hot_group(spark):
    from doseflow.operators.quantiles import exact_percentiles

    # One group holds most rows.
    df = spark.range(0, 50_001).select(
        F.when(F.col("id") % 10 == 0, F.lit("small")).otherwise(F.lit("hot")).alias("k"),
        F.col("id").cast("double").alias("v"),
    )
    got = {r["k"]: r for r in exact_percentiles(df, ["k"], "v", [0.5, 0.9], ["p50", "p90"]).collect()}
    import numpy as np

    hot = np.array([i for i in range(50_001) if i % 10 != 0], dtype=float)
    few = np.array([i for i in range(50_001) if i % 10 == 0], dtype=float)
    assert math.isclose(got["hot"]["p50"], np.percentile(hot, 50))
    assert math.isclose(got["hot"]["p90"], np.percentile(hot, 90))
    assert math.isclose(got["small"]["p50"], np.percentile(few, 50))
    assert got["hot"]["n"] == len(hot)


def test_csv_export_to_layers(spark, tmp_path):
    # A made-up two-row export: one kept curve and one without a drug id.
    from doseflow.plans import pipeline

    header = (
        "DATASET,NLME_RESULT_ID,NLME_CURVE_ID,COSMIC_ID,CELL_LINE_NAME,SANGER_MODEL_ID,TCGA_DESC,"
        "DRUG_ID,DRUG_NAME,PUTATIVE_TARGET,PATHWAY_NAME,COMPANY_ID,WEBRELEASE,MIN_CONC,MAX_CONC,"
        "LN_IC50,AUC,RMSE,Z_SCORE"
    )
    lines = [
        header,
        'S,1,10,100, pc-3 ,SIDM1,PAAD,1,A,"T1, T2",P,1046,Y,0.5,8,2.0,0.75,0.125,0.0',
        "S,1,11,100,pc-3,SIDM1,PAAD,,A,T,P,1046,Y,0.5,8,inf,0.75,0.125,",
    ]
    csv = tmp_path / "export.csv"
    csv.write_text("\n".join(lines) + "\n")
    counts = dict(pipeline.build_from_csv(spark, str(csv), str(tmp_path / "raw.parquet")).collect())
    assert counts["bronze"] == 2 and counts["staging"] == 1 and counts["quality_mart"] == 18


def test_percentiles_of_infinities_and_repeats(spark):
    from doseflow.operators.quantiles import exact_percentiles

    inf = math.inf
    rows = {"low": [-inf, 1.0], "high": [inf, inf], "same": [2.5] * 9 + [-7.0, 1e300], "one": [0.0], "signs": [-3.0, -1.0, 2.0]}
    df = spark.createDataFrame([(k, v) for k, vs in rows.items() for v in vs] + [(None, 4.0), ("none", None)], "k string, v double")
    got = {r["k"]: r["m"] for r in exact_percentiles(df, ["k"], "v", [0.5], ["m"]).collect()}
    assert got == {"low": -inf, "high": inf, "same": 2.5, "one": 0.0, "signs": -1.0, None: 4.0}


def test_density_of_a_constant_column_is_undefined(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = P.kernel_density(df, "v").collect()
    assert len(rows) == 200 and all(r["x"] == 3.0 and r["density"] is None for r in rows)


def test_top_values_orders_tied_numbers_as_numbers(spark):
    df = spark.createDataFrame([(1000,), (999,), (None,), (999,), (1000,)], "DRUG_ID bigint")
    assert [r["value"] for r in P.top_values(df, ["DRUG_ID"]).orderBy("rank").collect()] == ["999", "1000", None]


def test_late_arrivals_do_not_depend_on_the_time_zone(spark, tmp_path):
    from doseflow.plans import curves

    # Made-up times around a change to summer time in New York: 30 days to the microsecond, and one more.
    spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-01 12:00:00' RUN_TS, TIMESTAMP_NTZ '2024-03-31 12:00:00' LOADED_AT UNION ALL "
        "SELECT TIMESTAMP_NTZ '2024-03-01 12:00:00', TIMESTAMP_NTZ '2024-03-31 12:00:00.000001'"
    ).write.parquet(str(tmp_path / "dose_curves.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            row = curves.late_arrival_report(spark, str(tmp_path)).first()
            assert (row["rows"], row["late_rows"], row["max_delay_days"]) == (2, 1, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_percentiles_of_tiny_values(spark):
    from doseflow.operators.quantiles import exact_percentiles, number_slice

    rng = np.random.default_rng(6)
    values = np.concatenate([rng.normal(size=4000) * 1e-9, [0.0, -0.0, 5e-324, -1e300]]).tolist()
    df = spark.createDataFrame([("a", v) for v in values], "k string, v double")
    got = exact_percentiles(df, ["k"], "v", [0.0, 0.31, 0.5, 1.0], ["low", "p31", "p50", "high"]).first()
    assert [got[c] for c in ("low", "p31", "p50", "high")] == pytest.approx(np.percentile(values, [0, 31, 50, 100]).tolist(), rel=1e-12, abs=0)
    # Small numbers are told apart as well as large ones, and in their order.
    cut = [r[0] for r in df.orderBy("v").select(number_slice(F.col("v"))).collect()]
    assert cut == sorted(cut) and len(set(cut)) > 2000
