"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseflow.llm.common import stored

AT_ONCE = 1 << 20  # links that a task contracts together


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every end of the links, and the smallest end it is connected with."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return ids, ids[root]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contracted() -> pa.RecordBatch:
        ids, roots = local_roots(*(np.concatenate([x[end].to_numpy() for x in held]) for end in ("a", "b")))
        return pa.RecordBatch.from_arrays([pa.array(x[ids != roots]) for x in (ids, roots)], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= AT_ONCE:
            yield contracted()
            held = []
    if held:
        yield contracted()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every end of ``links`` (``a``, ``b``).

    Each task first replaces the links it holds by one from every end to the
    smallest it is connected with there. Then every vertex moves to its lowest
    neighbour, or stays if it is lowest itself, and the links move with their
    ends; links within a vertex vanish. Lowest means the smallest id in one
    round, which ends what the tasks have found, and the smallest random rank in
    the next, which takes a constant share of the vertices whatever the shape.
    """

    def contracted(links: DataFrame) -> DataFrame:
        return stored(links.where("a <> b").mapInArrow(_contract_batches, "a long, b long"))

    links = contracted(links.select("a", "b"))
    moves: list[DataFrame] = []
    while not links.isEmpty():
        seed = len(moves)

        def rank(end: str, seed: int = seed) -> Column:
            return F.struct((F.xxhash64(F.lit(seed), end) if seed % 2 else F.lit(0)).alias("rank"), F.col(end).alias("id"))

        ends = links.union(links.select("b", "a"))
        best = ends.groupBy("a").agg(F.min(rank("b")).alias("best"))
        move = stored(best.select(F.col("a").alias("id"), F.least("best", rank("a"))["id"].alias("to")))
        moves.append(move)
        first, second = move.toDF("a", "new_a"), move.toDF("b", "new_b")
        links = contracted(links.join(first, "a").join(second, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")))
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    place = moves.pop()
    while moves:
        later = place.toDF("to", "later")
        place = stored(moves.pop().join(later, "to", "left").select("id", F.coalesce("later", "to").alias("to")))
    smallest = place.groupBy("to").agg(F.min("id").alias("component"))
    return place.join(smallest, "to").select("id", F.least("component", "to").alias("component"))
