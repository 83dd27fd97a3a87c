"""Sources and sinks for the streaming jobs.

Streaming aggregations keep their per-key state in Spark's checkpointed
state store and emit, per micro-batch, the keys whose values changed
("update" mode). ``foreachBatch`` writes those rows to a folder named after
the batch id; of a batch replayed after a failure only one complete copy is
read, so nothing is counted twice. The current
table is the latest row per key across the batch folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from doseflow.sources.files import committed, data_files, latest_version, save_parquet

BATCH_COL = "batch_id"


def _table_pattern(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}{{.parquet,-*}}"


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` as they arrive.

    The table may be one file ``<name>.parquet``, a folder of that name with part
    files, or files named ``<name>-<anything>`` (deliveries landing over time).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_table_pattern(folder, name))


def progress_folder(spark: SparkSession, base: str, folder: str, name: str) -> str:
    """Where a job over table ``name`` keeps its state and output, below ``base``.

    A stream takes every new file for new rows. That holds for deliveries that are
    added, but not for a table that was rewritten: its rows would count again. So
    if any file seen before was changed or removed, the job starts anew in another
    folder; otherwise it goes on where it stopped.
    """
    now = data_files(spark, _table_pattern(folder, name))
    last = latest_version(spark, f"{base}/source")
    seen = [tuple(r) for r in spark.read.parquet(last).collect()] if last else []
    current = seen[0][0] if seen and {file for _, file in seen} <= set(now) else f"{base}/{uuid.uuid4().hex}"
    if now and {(current, file) for file in now} != set(seen):
        save_parquet(spark.createDataFrame([(current, file) for file in now], "progress string, file string").coalesce(1), f"{base}/source")
    return current


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH_COL}={batch_id:012d}"


def committed_batches(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of each completely written batch."""
    found = committed(spark, f"{table}/{BATCH_COL}=*/attempt=*")
    return {int(path.split(f"{BATCH_COL}=")[1].split("/")[0]): path for path in reversed(found)}


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a folder of its own.

    A batch replayed after a restart is written again: its state must be built anew
    as well. Of several complete attempts one is read; they hold the same rows. An
    attempt that was cut short stays unread.
    """
    df.write.parquet(f"{batch_path(table, batch_id)}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame | None:
    """All rows written by ``write_batch`` with their batch id, optionally only up
    to batch ``upto``; None if nothing has been written."""
    paths = [p for n, p in committed_batches(spark, table).items() if upto is None or n <= upto]
    return spark.read.option("basePath", table).parquet(*paths).drop("attempt") if paths else None


def latest_rows(spark: SparkSession, table: str, keys: Sequence[str], empty: DataFrame) -> DataFrame:
    """Current table: for each key, the row of the last batch that updated it.

    ``empty`` gives the schema to return when no batch has been written yet.
    """
    rows = read_batches(spark, table)
    if rows is None:
        return empty
    values = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    picked = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COL)).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def run_updates(
    updates: DataFrame,
    table: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Run an update-mode streaming query until the available input is consumed.

    Each micro-batch's updated rows go to ``table`` via ``write_batch`` unless
    ``on_batch`` handles them.
    """
    handler = on_batch or (lambda df, batch_id: write_batch(df, table, batch_id))
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def run_appends(
    rows: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Run a stateless streaming query batch by batch until its input is consumed."""
    query = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
