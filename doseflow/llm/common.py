"""Helpers shared by the corpus operators: reading tables, stored steps, Arrow texts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from doseflow.sources.files import read_table, shared_dir

__all__ = ["by_group", "read_table", "stored", "text_array", "text_slices"]


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark: SparkSession = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_array(column: pa.Array) -> pa.LargeStringArray:
    """A text column with nulls read as empty texts."""
    return column.cast(pa.large_string()).fill_null("")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text.

    A text longer than that comes alone and whole.
    """
    for batch in batches:
        lengths = pc.binary_length(text_array(batch[column])).to_pylist()
        start = held = 0
        for i, length in enumerate(lengths):
            if held and held + length > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += length
        if start < len(lengths):
            yield batch.slice(start)


def by_group(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of each group as one batch, from batches sorted by integer ``keys``."""
    held: list[pa.RecordBatch] = []
    held_key: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            key = tuple(column[start] for column in columns)
            if held and key != held_key:
                yield _joined(held)
                held = []
            held.append(batch.slice(start, end - start))
            held_key = key
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)
