"""Compressing vectors to short codes with exact integer arithmetic.

A vector becomes integers and is cut into equal parts. Each part position has
a codebook, and a vector's code names the nearest entry for each of its parts.
Codebooks are refined by rounds of k-means.

Distances are compared after a Walsh-Hadamard transform of parts and entries. It
multiplies every squared distance by the padded width and gathers what parts have
in common in few coefficients. Squared differences are added coefficient by
coefficient, slow ones first, and an entry is dropped as soon as its sum exceeds
the distance of an entry already known. All of it is done in 64-bit integers,
so every machine gives the same codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.llm.common import read_table, stored

SCALE = 256  # integer steps per unit
ROWS = 2048  # vectors compared at once


def walsh_hadamard(values: np.ndarray) -> np.ndarray:
    """Transform the last axis, whose length is a power of two; natural order."""
    width, half = values.shape[-1], 1
    while half < width:
        pairs = values.reshape(*values.shape[:-1], width // (2 * half), 2, half)
        first, second = pairs[..., 0, :], pairs[..., 1, :]
        values = np.stack([first + second, first - second], axis=-2).reshape(values.shape)
        half *= 2
    return values


@lru_cache(maxsize=8)
def sequency_order(width: int) -> np.ndarray:
    """Coefficients by how often their wave changes sign, least first."""
    waves = walsh_hadamard(np.eye(width, dtype=np.int64))
    return np.argsort((np.diff(waves, axis=0) != 0).sum(0), kind="stable")


def transformed(parts: np.ndarray) -> np.ndarray:
    """Coefficients of zero-padded parts (last axis) in sequency order."""
    width = 1 << (parts.shape[-1] - 1).bit_length()
    padded = np.zeros((*parts.shape[:-1], width), np.int64)
    padded[..., : parts.shape[-1]] = parts
    return walsh_hadamard(padded)[..., sequency_order(width)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each part, and the squared distance.

    Both arguments are ``transformed``. Ties go to the lower index.
    """
    n, width = parts.shape
    sums = (parts[:, :1] - entries[:, 0]) ** 2
    guess = sums.argmin(1)
    known = ((parts - entries[guess]) ** 2).sum(1)  # no entry beyond this can be nearest
    row, entry = np.nonzero(sums <= known[:, None])
    total = sums[row, entry]
    for i in range(1, width):
        total += (parts[row, i] - entries[entry, i]) ** 2
        if i < width - 1:
            open_ = total <= known[row]
            row, entry, total = row[open_], entry[open_], total[open_]
    starts = np.searchsorted(row, np.arange(n))
    least = np.minimum.reduceat(total, starts)
    hits = np.flatnonzero(total == least[row])  # by part, then by index
    return entry[hits[np.searchsorted(row[hits], np.arange(n))]], least // width


@dataclass
class Codebooks:
    """``entries[part, index]``: integer vectors, one codebook per part position."""

    entries: np.ndarray

    def parts(self, vectors: pa.Array) -> np.ndarray:
        return integer_parts(vectors, len(self.entries))

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance for every vector and part position."""
        books = transformed(self.entries)
        codes, errors = (np.zeros(parts.shape[:2], np.int64) for _ in range(2))
        for start in range(0, len(parts), ROWS):
            rows = slice(start, start + ROWS)
            coefficients = transformed(parts[rows])
            for i, book in enumerate(books):
                codes[rows, i], errors[rows, i] = nearest_entries(coefficients[:, i], book)
        return codes, errors

    def sha256(self) -> str:
        """Digest of all components as decimal text, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def integer_parts(vectors: pa.Array, n_parts: int) -> np.ndarray:
    """Vectors of equal length as integers, cut into ``n_parts`` (the last zero-padded)."""
    numbers = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64)
    numbers = numbers.reshape(len(vectors), -1)
    width = -(-numbers.shape[1] // n_parts)
    padded = np.zeros((len(vectors), n_parts * width), np.int64)
    padded[:, : numbers.shape[1]] = numbers
    return padded.reshape(len(vectors), n_parts, width)


def _sum_batches(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    """Count and component sums of the parts that each entry is nearest to."""
    n_parts, n_entries, width = books.entries.shape
    counts, sums = np.zeros(n_parts * n_entries, np.int64), np.zeros((n_parts * n_entries, width), np.int64)
    for batch in batches:
        if batch.num_rows:
            parts = books.parts(batch["vector"])
            slot = (books.assign(parts)[0] + np.arange(n_parts) * n_entries).ravel()
            order = np.argsort(slot, kind="stable")
            used, starts, held = np.unique(slot[order], return_index=True, return_counts=True)
            counts[used] += held
            sums[used] += np.add.reduceat(parts.reshape(-1, width)[order], starts, axis=0)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))), pa.array(np.repeat(counts[used], width)), pa.array(sums[used].ravel())],
        ["slot", "position", "n", "total"],
    )


def _refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """One round of k-means: each used entry becomes the floored mean of its parts."""
    sums = vectors.select("vector").mapInArrow(partial(_sum_batches, books=books), "slot long, position long, n long, total long")
    # As many rows as the codebooks have components, however many vectors there are.
    means = sums.groupBy("slot", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow()
    entries = books.entries.copy()
    slot, position, n, total = (means[c].to_numpy() for c in ("slot", "position", "n", "total"))
    entries.reshape(-1, entries.shape[2])[slot, position] = total // n
    return Codebooks(entries)


def usable_vectors(vectors: DataFrame, embedding: str = "embedding") -> DataFrame:
    """Rows whose vector can be compressed; see ``compress_vectors``."""
    number = F.col(embedding)
    # Up to here, sums of squares fit 64 bits after the transform.
    most = F.lit(2.0**29 / SCALE) / F.size(number)
    sound = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < most))
    return vectors.where(sound & (F.size(number) > 0))


def fit_codebooks(vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks for ``vec_id`` and ``vector``, refined from the first vectors by id; None without vectors."""
    first = vectors.orderBy("vec_id", "vector").limit(n_entries).toArrow()["vector"].combine_chunks()
    if not len(first):
        return None
    books = Codebooks(integer_parts(first, n_parts).transpose(1, 0, 2).copy())
    for _ in range(rounds):
        books = _refined(vectors, books)
    return books


def _code_batches(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        codes, errors = books.assign(books.parts(batch["vector"]))
        code = codes.astype(np.uint8 if books.entries.shape[1] <= 256 else "<u2")
        names = [c for c in batch.schema.names if c != "vector"]
        columns = [*(batch[c] for c in names), pa.array([row.tobytes() for row in code], pa.binary()), pa.array(errors.sum(1))]
        yield pa.RecordBatch.from_arrays(columns, [*names, "code", "error"])


def compress_vectors(
    vectors: DataFrame, keep: Sequence[str] = (), n_parts: int = 16, n_entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, Codebooks | None]:
    """Codes for ``vectors`` (``vec_id``, ``embedding``) and the codebooks that decode them.

    Each row gives ``vec_id``, the columns in ``keep``, ``code`` (binary: one
    index per part) and ``error``, the squared distance between the integer
    vector and its decoded form. Components are ``floor(256 * x)``.

    Left out are vectors that are null or empty, hold null, NaN or infinite
    components, have another length than most, or hold a component beyond 2^21
    divided by the length, whose squares would not fit 64 bits. Repeated rows are
    coded each. With fewer vectors than ``n_entries``, codebooks are as small. An
    empty table gives no rows and no codebooks. Other columns are ignored.
    """
    number = F.col("embedding").cast("array<double>")
    usable = usable_vectors(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), *keep, number.alias("vector"))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "".join(f"{c} {vectors.schema[c].dataType.simpleString()}, " for c in keep)
    schema = f"vec_id long, {schema}code binary, error long"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    usable = usable.where(F.size("vector") == sizes["size"])
    books = fit_codebooks(usable.select("vec_id", "vector"), n_parts, n_entries, rounds)
    return usable.mapInArrow(partial(_code_batches, books=books), schema), books


def coded_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, summed over equal labels as well."""
    rows, books = compress_vectors(read_table(spark, sf_dir, "embeddings"), keep=("label",))
    coded = stored(rows)
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest: Column = F.lit(books.sha256() if books else None).cast("string")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256")
    )
