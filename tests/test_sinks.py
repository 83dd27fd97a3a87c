"""Outputs get new versions, survive the application and never touch other data."""

import pytest

from doseflow.sources import files
from doseflow.streaming import sinks


def test_existing_location_is_refused(spark, tmp_path):
    target = str(tmp_path / "someone_elses")
    spark.range(3).write.parquet(target)
    with pytest.raises(FileExistsError):
        files.materialize_parquet(spark.range(5), "other_mart", target)
    assert spark.read.parquet(target).count() == 3


def test_newest_complete_version_is_the_output(spark, tmp_path):
    target = str(tmp_path / "mine")
    files.save_parquet(spark.range(3), target)
    files.save_parquet(spark.range(5), target)
    # A version whose write was cut short has no success mark.
    (tmp_path / "mine" / "v9-cut-short").mkdir()
    assert spark.read.parquet(files.latest_version(spark, target)).count() == 5


def test_stored_table_is_replaced_by_a_later_session(spark, tmp_path):
    files.materialize_table(spark.range(2), "stored_by_us", str(tmp_path / "t"))
    later = spark.newSession()
    files.materialize_table(later.range(7), "stored_by_us", str(tmp_path / "t"))
    spark.catalog.refreshTable("stored_by_us")  # this session remembers where the table was
    assert spark.table("stored_by_us").count() == later.table("stored_by_us").count() == 7
    spark.range(1).write.saveAsTable("stored_by_others")
    with pytest.raises(ValueError):
        files.materialize_table(spark.range(2), "stored_by_others", str(tmp_path / "o"))


def test_mart_is_found_by_name_in_another_session(spark):
    files.materialize_parquet(spark.range(4), "named_mart", f"{files.output_dir(spark)}/named_mart.parquet")
    later = spark.newSession()
    assert files.read_mart(later, "named_mart").count() == 4
    with pytest.raises(LookupError):
        files.read_mart(spark, "never_published_mart")


def test_replayed_batch_counts_once_and_a_partial_one_not(spark, tmp_path):
    table = str(tmp_path / "batches")
    partial = f"{sinks.batch_path(table, 7)}/attempt=cut"
    spark.range(2).write.parquet(partial)
    (tmp_path / "batches" / "batch_id=000000000007" / "attempt=cut" / "_SUCCESS").unlink()
    sinks.write_batch(spark.range(4), table, 7)
    sinks.write_batch(spark.range(4), table, 7)
    assert sinks.read_batches(spark, table).count() == 4
