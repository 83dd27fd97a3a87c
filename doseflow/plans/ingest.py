"""Ingestion of landed curve CSV files into typed raw rows.

Landed files arrive as rows of text lines. Each file is read once, from its
first landing; lines that cannot be parsed are set aside in a quarantine
table with the reason, and parsed rows are written as Parquet.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from doseflow.sources import landed
from doseflow.sources.files import read_table, output_dir, save_parquet

LINES = "curve_csv_lines"

# The nineteen raw columns of a curve CSV file, in their expected order, with
# how each is read: whole-number ids, doubles, or text.
RAW_COLUMNS = [
    ("DATASET", "text"),
    ("NLME_RESULT_ID", "id"),
    ("NLME_CURVE_ID", "id"),
    ("COSMIC_ID", "id"),
    ("CELL_LINE_NAME", "text"),
    ("SANGER_MODEL_ID", "text"),
    ("TCGA_DESC", "text"),
    ("DRUG_ID", "id"),
    ("DRUG_NAME", "text"),
    ("PUTATIVE_TARGET", "text"),
    ("PATHWAY_NAME", "text"),
    ("COMPANY_ID", "text"),
    ("WEBRELEASE", "text"),
    ("MIN_CONC", "double"),
    ("MAX_CONC", "double"),
    ("LN_IC50", "double"),
    ("AUC", "double"),
    ("RMSE", "double"),
    ("Z_SCORE", "double"),
]
EXPECTED_HEADER = [name for name, _ in RAW_COLUMNS]


def parse_landed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) of the landed lines."""
    split = landed.split_lines(landed.first_landings(lines))
    return landed.typed_rows(split, RAW_COLUMNS), landed.quarantine(split)


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)


def ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write parsed rows and quarantined lines under ``out_dir``; return the rows.

    The split lines feed both outputs, so they are kept (memory, then disk)
    while the two are written and each line is split only once.
    """
    split = landed.split_lines(landed.first_landings(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = save_parquet(landed.typed_rows(split, RAW_COLUMNS), f"{out_dir}/raw_curves.parquet")
        save_parquet(landed.quarantine(split), f"{out_dir}/quarantine.parquet")
    finally:
        split.unpersist()
    return rows


def ingest_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(spark, landed_lines(spark, data_dir), f"{output_dir(spark)}/landed")


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_landed(landed_lines(spark, data_dir))[1]


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.header_drift(landed.first_landings(landed_lines(spark, data_dir)), EXPECTED_HEADER)
