"""Approximate nearest neighbours by multi-index hashing.

Vectors get binary codes from learned rotations. A code is cut into bytes, and
each byte has a table of its own. If two codes differ in at most r bits, one of
their m bytes differs in at most r/m bits, so probing the tables within that
distance finds every code within r. The true distances then order what was found.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.llm.common import read_table, stored

SAMPLE = 4096  # vectors from which rotations and radius are learned, at most
BITS = 128
INDEX_ROWS = 16_384  # vectors in one task's index
QUERY_ROWS = 4096  # queries sent to it at once
_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


@dataclass
class BinaryCoder:
    """Codes by the side of learned hyperplanes, and the radius to search."""

    mean: np.ndarray
    planes: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.planes > 0, axis=1)


def fit_coder(sample: np.ndarray, k: int, bits: int = BITS, recall: float = 0.98, seed: int = 3) -> BinaryCoder:
    """Learn rotations that keep vectors close to the corners of a cube.

    Each rotation starts from a random one and is refined in turns with the
    codes (iterative quantisation). The radius holds the share ``recall`` of the
    true neighbours within the sample; in the full data neighbours are closer,
    so it holds more of them there.
    """
    random, width = np.random.default_rng(seed), sample.shape[1]
    mean = sample.mean(0)
    centred, planes = sample - mean, []
    while sum(p.shape[1] for p in planes) < bits:
        rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
            rotation = left @ right
        planes.append(rotation)
    coder = BinaryCoder(mean, np.hstack(planes)[:, :bits], bits)
    codes, near = coder.encode(sample), []
    for i in range(min(len(sample), 400)):
        order = np.argsort(((sample - sample[i]) ** 2).sum(1), kind="stable")
        order = order[order != i][:k]
        near.append(np.bitwise_count(codes[order] ^ codes[i]).sum(1))
    coder.radius = int(np.ceil(np.quantile(np.concatenate(near), recall))) if len(sample) > 1 else bits
    return coder


class MultiIndex:
    """One table per byte of the codes: the rows by the byte's value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[rows], np.arange(257)) for column, rows in zip(codes.T, self.rows, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        for byte, rows, starts in zip(code, self.rows, self.starts, strict=True):
            for value in np.flatnonzero(_APART[byte] <= radius // len(code)):
                found[rows[starts[value] : starts[value + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1, dtype=np.int64) <= radius]


def _search(key: tuple, index: pa.Table, queries: pa.Table, coder: BinaryCoder, k: int) -> pa.Table:
    index, queries = index.combine_chunks(), queries.combine_chunks()
    out: list[tuple[np.ndarray, ...]] = []
    if index.num_rows and queries.num_rows:
        ids, vectors = index["vec_id"].to_numpy(), _matrix(index["vector"].combine_chunks())
        tables = MultiIndex(coder.encode(vectors))
        wanted = _matrix(queries["vector"].combine_chunks())
        for query, vector, code in zip(queries["vec_id"].to_numpy(), wanted, coder.encode(wanted), strict=True):
            radius = coder.radius
            while True:
                rows = tables.within(code, radius)
                rows = rows[ids[rows] != query]
                if len(rows) >= k or radius >= 8 * len(code):
                    break
                radius += len(code)  # too few: one more bit in every byte
            distance = np.sqrt(((vectors[rows] - vector) ** 2).sum(1))
            best = np.lexsort((ids[rows], distance))[:k]
            out.append((np.full(len(best), query), ids[rows][best], distance[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest rows found for every row of ``vectors`` that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the Euclidean distance in double
    precision. Ties go to the smaller ``vec_id``. All rows are indexed, in blocks;
    a query with fewer than ``k`` codes in reach of a block widens its radius
    there, so every query gets ``k`` neighbours if there are as many.

    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part. Rows that repeat a ``vec_id`` count as
    one vector with itself and are no neighbours of each other. Other columns
    are ignored; an empty table gives no rows.
    """
    number = F.col("embedding")
    sound = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    usable = vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), number.cast("array<double>").alias("vector"))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = stored(usable.where(F.size("vector") == sizes["size"]))
    drawn = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    coder = fit_coder(_matrix(drawn), k)
    asked = usable.where(queries)
    n_index, n_query = -(-sizes["count"] // INDEX_ROWS), max(1, -(-asked.count() // QUERY_ROWS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    index = usable.withColumn("i", own(n_index)).withColumn("q", every(n_query))
    blocks = asked.withColumn("q", own(n_query)).withColumn("i", every(n_index))
    search = partial(_search, coder=coder, k=k)
    found = index.groupBy("i", "q").cogroup(blocks.groupBy("i", "q")).applyInArrow(
        lambda key, left, right: search(key, left, right), result
    )
    ordered = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
