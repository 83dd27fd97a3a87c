"""Round trips and incremental merges that must reproduce a whole-table result."""

import os

import pytest
from pyspark.sql import functions as F
from doseflow.plans import curves, ingest, layers, learning, pipeline
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_bronze_is_an_exact_copy(spark, odd):
    raw = pipeline.raw_curves(spark, odd)
    bronze = pipeline.load_bronze(spark, odd)
    assert bronze.schema == raw.schema
    assert bronze.exceptAll(raw).count() == 0 and raw.exceptAll(bronze).count() == 0
    # A rerun replaces the table instead of adding to it.
    assert pipeline.load_bronze(spark, odd).count() == raw.count()


def test_score_new_curves_covers_every_usable_new_row(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    scored = learning.score_new_curves(spark, data)
    rows, _ = ingest.parse_landed(ingest.landed_lines(spark, data))
    stg = layers.staging(rows, carry=("file_name", "line_no"))
    usable = stg.filter(F.col("biological_pathway") != "unknown").withColumn(
        "dose_amplitude", F.col("max_concentration") - F.col("min_concentration")
    )
    from doseflow.operators.clean import finite_predicate

    want = usable.filter(finite_predicate(learning.NUMERIC)).select("file_name", "line_no", "curve_id")
    got = scored.collect()
    assert sorted((r[0], r[1], r[2]) for r in got) == sorted(map(tuple, want.collect()))
    import math

    assert got and all(math.isfinite(r["prediction"]) for r in got)


def test_cell_line_history_job_merges_on_rerun(spark, odd):
    first = curves.cell_line_history(spark, odd).collect()
    second = curves.cell_line_history(spark, odd).collect()
    assert_rows_equal(second, first)
    assert len(first) == spark.read.parquet(os.path.join(odd, "cell_lines.parquet")).dropDuplicates(
        ["RECORD_ID"]
    ).count()
