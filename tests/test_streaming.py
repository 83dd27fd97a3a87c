"""Streaming jobs reach the batch results, also across stops and replays."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from doseflow.plans import curves, ingest, layers, pipeline
from doseflow.streaming import jobs
from tests.compare import assert_rows_equal


def _split_table(data_dir: str, table: str, parts: int, order_by: str | None = None) -> str:
    """A folder holding ``table`` cut into ``parts`` files, named in arrival order."""
    folder = tempfile.mkdtemp(prefix="doseflow-stream-src-")
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    if order_by:
        t = t.sort_by(order_by)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"{table}-{i:04d}.parquet"))
    return folder


def _replay_last_batch(checkpoint: str) -> None:
    # Forget the last committed batch, as if the job had died before committing it.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_latest_curves_stream_matches_batch(spark, odd_dir):
    src = _split_table(odd_dir, "dose_curves", 4)
    work = tempfile.mkdtemp(prefix="doseflow-stream-")
    schema = spark.read.parquet(os.path.join(odd_dir, "dose_curves.parquet")).schema
    jobs.latest_curves_stream(spark, src, work, max_files=1, schema=schema)
    _replay_last_batch(f"{work}/checkpoint")
    got = jobs.latest_curves_stream(spark, src, work, max_files=1, schema=schema)
    want = curves.latest_curve_version(spark, odd_dir).select(*jobs.LATEST_COLUMNS)
    assert_rows_equal(got.collect(), want.collect())


def test_bi_mart_stream_restarts_without_double_counting(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="doseflow-stream-src-")
    full = _split_table(odd_dir, "dose_curves", 3)
    files = sorted(os.listdir(full))
    work = tempfile.mkdtemp(prefix="doseflow-stream-")
    schema = spark.read.parquet(os.path.join(odd_dir, "dose_curves.parquet")).schema
    # First run sees one delivery, the restart sees the rest.
    os.link(os.path.join(full, files[0]), os.path.join(src, files[0]))
    jobs.bi_mart_stream(spark, src, work, max_files=1, schema=schema)
    for f in files[1:]:
        os.link(os.path.join(full, f), os.path.join(src, f))
    jobs.bi_mart_stream(spark, src, work, max_files=1, schema=schema)
    _replay_last_batch(f"{work}/checkpoint")
    got = jobs.bi_mart_stream(spark, src, work, max_files=1, schema=schema)
    want = layers.bi_mart(layers.staging(pipeline.raw_curves(spark, odd_dir)))
    assert_rows_equal(got.collect(), want.collect(), tol=1e-12)


def test_daily_load_counts_stream(spark, odd_dir):
    src = _split_table(odd_dir, "dose_curves", 3)
    work = tempfile.mkdtemp(prefix="doseflow-stream-")
    schema = spark.read.parquet(os.path.join(odd_dir, "dose_curves.parquet")).schema
    got = jobs.daily_load_counts_stream(spark, src, work, max_files=1, schema=schema)
    raw = pipeline.raw_curves(spark, odd_dir)
    from pyspark.sql import functions as F

    want = raw.groupBy(F.to_date("LOADED_AT").alias("load_day"), "TCGA_DESC").count()
    assert_rows_equal(got.collect(), want.collect())


def test_quality_counts_stream_counts_repeats_across_batches(spark, odd_dir):
    src = _split_table(odd_dir, "dose_curves", 5)
    work = tempfile.mkdtemp(prefix="doseflow-stream-")
    schema = spark.read.parquet(os.path.join(odd_dir, "dose_curves.parquet")).schema
    got = jobs.quality_counts_stream(spark, src, work, max_files=1, schema=schema)
    mart = pipeline.build_quality_mart(spark, odd_dir)
    want = mart.filter(mart.table_name == layers.BRONZE)
    assert_rows_equal(got.collect(), want.collect())


def test_revisions_stream_ignores_arrival_order(spark, odd_dir):
    # Revisions arrive in revision-id order, which disagrees with effect order.
    src = _split_table(odd_dir, "curve_revisions", 4, order_by="revision_id")
    work = tempfile.mkdtemp(prefix="doseflow-stream-")
    schema = spark.read.parquet(os.path.join(odd_dir, "curve_revisions.parquet")).schema
    base = curves.latest_curves(pipeline.raw_curves(spark, odd_dir))
    jobs.revisions_stream(spark, src, work, max_files=1, schema=schema, curves=base)
    _replay_last_batch(f"{work}/checkpoint")
    got = jobs.revisions_stream(spark, src, work, max_files=1, schema=schema, curves=base)
    want = curves.apply_curve_revisions(spark, odd_dir).select(*jobs.REVISION_STREAM_COLUMNS)
    assert_rows_equal(got.collect(), want.collect())


def test_incremental_ingest_survives_restart(spark, odd_dir):
    lines = pq.read_table(os.path.join(odd_dir, "curve_csv_lines.parquet")).sort_by("landed_at")
    src = tempfile.mkdtemp(prefix="doseflow-stream-src-")
    landings = sorted(set(lines.column("landed_at").to_pylist()))
    import pyarrow.compute as pc

    work = tempfile.mkdtemp(prefix="doseflow-stream-")
    schema = spark.read.parquet(os.path.join(odd_dir, "curve_csv_lines.parquet")).schema
    half = len(landings) // 2
    for i, when in enumerate(landings):
        part = lines.filter(pc.equal(lines.column("landed_at"), when))
        pq.write_table(part, os.path.join(src, f"curve_csv_lines-{i:04d}.parquet"))
        if i == half:
            jobs.ingest_stream(spark, src, work, max_files=2, schema=schema)
    _replay_last_batch(f"{work}/checkpoint")
    got = jobs.ingest_stream(spark, src, work, max_files=2, schema=schema)
    want = ingest.parse_landed(ingest.landed_lines(spark, odd_dir))[0]
    assert_rows_equal(got.collect(), want.collect())


def test_lines_may_arrive_in_any_order(spark, odd_dir):
    import random

    lines = pq.read_table(os.path.join(odd_dir, "curve_csv_lines.parquet"))
    order = list(range(lines.num_rows))
    random.Random(5).shuffle(order)
    shuffled, src = lines.take(order), tempfile.mkdtemp(prefix="doseflow-stream-src-")
    for i in range(5):
        pq.write_table(shuffled.slice(i * len(order) // 5, (i + 1) * len(order) // 5 - i * len(order) // 5), f"{src}/curve_csv_lines-{i}.parquet")
    work = tempfile.mkdtemp(prefix="doseflow-stream-")
    schema = spark.read.parquet(os.path.join(odd_dir, "curve_csv_lines.parquet")).schema
    jobs.ingest_stream(spark, src, work, max_files=1, schema=schema)
    _replay_last_batch(f"{work}/checkpoint")
    got = jobs.ingest_stream(spark, src, work, max_files=1, schema=schema)
    assert_rows_equal(got.collect(), ingest.parse_landed(ingest.landed_lines(spark, odd_dir))[0].collect())


@pytest.mark.parametrize("parts", [None, 3])
def test_whole_tables_are_streamed_in_either_layout(spark, odd_dir, tmp_path, parts):
    # The table as one file, and as a folder of part files.
    for table in ("dose_curves", "curve_revisions", "curve_csv_lines"):
        df = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet"))
        if parts:
            df.repartition(parts).write.parquet(str(tmp_path / f"{table}.parquet"))
        else:
            pq.write_table(pq.read_table(os.path.join(odd_dir, f"{table}.parquet")), tmp_path / f"{table}.parquet")
    data = str(tmp_path)
    raw = pipeline.raw_curves(spark, odd_dir)
    assert_rows_equal(jobs.stream_latest_curves(spark, data).collect(), curves.latest_curves(raw).select(*jobs.LATEST_COLUMNS).collect())
    assert sum(r["rows"] for r in jobs.stream_daily_load_counts(spark, data).collect()) == raw.count()
    assert_rows_equal(jobs.incremental_ingest_restart(spark, data).collect(), ingest.parse_landed(ingest.landed_lines(spark, odd_dir))[0].collect())


def test_a_rewritten_table_is_not_counted_twice(spark, odd_dir, tmp_path):
    data, table = str(tmp_path), tmp_path / "dose_curves.parquet"
    rows = pq.read_table(os.path.join(odd_dir, "dose_curves.parquet"))
    pq.write_table(rows, table)
    pq.write_table(rows, tmp_path / "dose_curves_old.parquet")  # another table with a like name

    def total():
        return sum(r["rows"] for r in jobs.stream_daily_load_counts(spark, data).collect())

    assert total() == total() == rows.num_rows
    pq.write_table(rows.slice(0, 300), table)
    assert total() == 300
    pq.write_table(rows.slice(300, 50), tmp_path / "dose_curves-more.parquet")  # a delivery
    assert total() == total() == 350
