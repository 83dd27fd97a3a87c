"""Streaming upkeep of the curve tables and marts.

Each job reads its table as a stream (Parquet files as they land), keeps
per-key state in the checkpointed state store, and writes every micro-batch's
changed keys to a batch folder. No watermark is set: rows may arrive hundreds
of days late and none may be dropped, and the state is keyed by values that
already bound it (curves, mart groups, load days). Rerunning a job with the
same checkpoint resumes where it stopped; a replayed batch is read once, so
nothing is counted twice. A table that was rewritten since is read anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.operators import history as H
from doseflow.operators import quality as Q
from doseflow.plans import curves as C
from doseflow.plans import ingest as I
from doseflow.plans import layers as L
from doseflow.sources.files import output_dir, source_key, table_path
from doseflow.streaming.sinks import (
    BATCH_COL,
    latest_rows,
    progress_folder,
    read_batches,
    run_appends,
    run_updates,
    stream_table,
    write_batch,
)


def stream_folder(spark: SparkSession, name: str, data_dir: str, table: str = "dose_curves") -> str:
    """Checkpoint and output folder of one streaming job over one source table."""
    return progress_folder(spark, f"{output_dir(spark)}/streams/{name}-{source_key(data_dir)}", data_dir, table)


def _schema(spark: SparkSession, folder: str, table: str):
    return spark.read.parquet(table_path(folder, table)).schema


# Latest curve versions ---------------------------------------------------------

LATEST_COLUMNS = [
    "NLME_CURVE_ID",
    "NLME_RESULT_ID",
    "COSMIC_ID",
    "DRUG_ID",
    "LN_IC50",
    "AUC",
    "RMSE",
    "Z_SCORE",
    "LOADED_AT",
]


def latest_curves_stream(
    spark: SparkSession, source_dir: str, work: str, max_files: int | None = None, schema=None
) -> DataFrame:
    """Keep the latest row per curve from a stream of deliveries; return the table."""
    schema = schema or _schema(spark, source_dir, "dose_curves")
    stream = stream_table(spark, source_dir, "dose_curves", schema, max_files)
    updates = H.latest_per_key(stream, C.CURVE_KEY, C.LATEST_ORDER)
    run_updates(updates, f"{work}/table", f"{work}/checkpoint")
    empty = spark.createDataFrame([], updates.schema)
    return latest_rows(spark, f"{work}/table", [C.CURVE_KEY], empty).select(*LATEST_COLUMNS)


def stream_latest_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_curves_stream(spark, data_dir, stream_folder(spark, "latest_curves", data_dir))


# BI mart -------------------------------------------------------------------------

BI_KEYS = ["cancer_type", "biological_pathway", "drug_id"]


def bi_mart_stream(
    spark: SparkSession, source_dir: str, work: str, max_files: int | None = None, schema=None
) -> DataFrame:
    """Keep the BI mart current: staging rules per row, running group summaries."""
    schema = schema or _schema(spark, source_dir, "dose_curves")
    stream = stream_table(spark, source_dir, "dose_curves", schema, max_files)
    updates = L.bi_mart(L.staging(stream))
    run_updates(updates, f"{work}/table", f"{work}/checkpoint")
    empty = spark.createDataFrame([], updates.schema)
    return latest_rows(spark, f"{work}/table", BI_KEYS, empty).select(*updates.columns)


def stream_bi_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return bi_mart_stream(spark, data_dir, stream_folder(spark, "bi_mart", data_dir))


# Daily load counts -----------------------------------------------------------------


def daily_load_counts_stream(
    spark: SparkSession, source_dir: str, work: str, max_files: int | None = None, schema=None
) -> DataFrame:
    schema = schema or _schema(spark, source_dir, "dose_curves")
    stream = stream_table(spark, source_dir, "dose_curves", schema, max_files)
    updates = stream.groupBy(
        F.to_date("LOADED_AT").alias("load_day"), F.col("TCGA_DESC")
    ).agg(F.count(F.lit(1)).alias("rows"))
    run_updates(updates, f"{work}/table", f"{work}/checkpoint")
    empty = spark.createDataFrame([], updates.schema)
    return latest_rows(spark, f"{work}/table", ["load_day", "TCGA_DESC"], empty)


def stream_daily_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_load_counts_stream(spark, data_dir, stream_folder(spark, "daily_load_counts", data_dir))


# Bronze quality rules -----------------------------------------------------------------


def quality_counts_stream(
    spark: SparkSession, source_dir: str, work: str, max_files: int | None = None, schema=None
) -> DataFrame:
    """Running scores of the ten bronze rules.

    The state is kept per curve id: each id's row count and rule failures.
    Summing over ids gives the totals, and the number of non-NULL ids gives
    the distinct count, so a repeat is caught even when its copies arrive in
    different batches.
    """
    schema = schema or _schema(spark, source_dir, "dose_curves")
    stream = stream_table(spark, source_dir, "dose_curves", schema, max_files)
    rules = L.bronze_rules()
    tallies = {f"_f{i}": r.failed for i, r in enumerate(rules) if r.dimension != L.DIM_UNIQUE}
    updates = stream.groupBy(C.CURVE_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), *[expr.alias(name) for name, expr in tallies.items()]
    )
    run_updates(updates, f"{work}/table", f"{work}/checkpoint")
    empty = spark.createDataFrame([], updates.schema)
    per_id = latest_rows(spark, f"{work}/table", [C.CURVE_KEY], empty)
    totals = per_id.agg(
        F.sum("_rows").alias("_total"),
        F.count(C.CURVE_KEY).alias("_distinct"),
        *[F.sum(name).alias(name) for name in tallies],
    )
    entries = []
    for i, r in enumerate(rules):
        failed = (
            F.col("_total") - F.col("_distinct") if r.dimension == L.DIM_UNIQUE else F.col(f"_f{i}")
        )
        entries.append(
            F.struct(
                F.lit(i).alias("rule_order"),
                F.lit(L.BRONZE).alias("table_name"),
                F.lit(r.dimension).alias("quality_dimension"),
                F.lit(r.column_name).alias("column_name"),
                F.lit(r.text).alias("rule"),
                F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("total_records"),
                failed.cast("bigint").alias("failed_records"),
                F.lit(r.threshold_pct).alias("threshold_pct"),
            )
        )
    counts = totals.select(F.inline(F.array(*entries)))
    return Q.score_rules(counts).orderBy("rule_order").select(*L.QUALITY_COLUMNS)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_counts_stream(spark, data_dir, stream_folder(spark, "quality_counts", data_dir))


# Revisions ------------------------------------------------------------------------------

REVISION_STREAM_COLUMNS = ["NLME_CURVE_ID", "LN_IC50", "AUC", "RMSE", "Z_SCORE", "last_revision_id"]


def revisions_stream(
    spark: SparkSession,
    source_dir: str,
    work: str,
    max_files: int | None = None,
    schema=None,
    curves: DataFrame | None = None,
) -> DataFrame:
    """Fold the revision feed into per-curve state as it streams in, then merge.

    The state per curve is the last revision and the latest non-NULL upserted
    value of each measure, ordered by effective time and revision id, so a
    late-sent revision never overwrites a later-effective one.
    """
    schema = schema or _schema(spark, source_dir, "curve_revisions")
    stream = stream_table(spark, source_dir, "curve_revisions", schema, max_files)
    updates = C.revision_state(stream)
    run_updates(updates, f"{work}/table", f"{work}/checkpoint")
    empty = spark.createDataFrame([], updates.schema)
    state = latest_rows(spark, f"{work}/table", [C.CURVE_KEY], empty)
    if curves is None:
        curves = C.latest_curves(spark.read.parquet(table_path(source_dir, "dose_curves")))
    merged = H.apply_changes(curves, state, C.CURVE_KEY, C.REVISED_FIELDS)
    return merged.select(*REVISION_STREAM_COLUMNS)


def stream_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions_stream(spark, data_dir, stream_folder(spark, "revisions", data_dir, "curve_revisions"))


# Incremental ingestion of landed CSV files ------------------------------------------------


def ingest_stream(
    spark: SparkSession, source_dir: str, work: str, max_files: int | None = None, schema=None
) -> DataFrame:
    """Ingest landed CSV lines batch by batch, each file from its first landing.

    Lines may arrive in any order and spread over batches. Each batch stores its
    lines and then parses the files it touched anew from all lines so far, so a
    line waits for its header, and an earlier landing that arrives late takes
    the place of a later one. A file's rows are those of the last batch that
    touched it.
    """
    schema = schema or _schema(spark, source_dir, I.LINES)
    stream = stream_table(spark, source_dir, I.LINES, schema, max_files)
    lines_table, files_table = f"{work}/lines", f"{work}/files"
    rows_table, bad_table = f"{work}/rows", f"{work}/quarantine"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, lines_table, batch_id)
        so_far = read_batches(batch.sparkSession, lines_table, upto=batch_id)
        touched = so_far.where(F.col(BATCH_COL) == batch_id).select("file_name").distinct()
        rows, bad = I.parse_landed(so_far.drop(BATCH_COL).join(touched, "file_name", "left_semi"))
        write_batch(rows, rows_table, batch_id)
        write_batch(bad, bad_table, batch_id)
        write_batch(touched, files_table, batch_id)

    run_appends(stream, f"{work}/checkpoint", on_batch)
    rows, files = read_batches(spark, rows_table), read_batches(spark, files_table)
    if rows is None or files is None:
        return I.parse_landed(spark.createDataFrame([], schema))[0]
    last = files.groupBy("file_name").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return rows.join(last, ["file_name", BATCH_COL], "left_semi").drop(BATCH_COL)


def incremental_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_stream(spark, data_dir, stream_folder(spark, "ingest", data_dir, I.LINES))
