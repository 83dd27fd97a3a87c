"""Packing tokenised documents into fixed-length training sequences.

Each document's ids are cut into full-length pieces and one remainder. The
remainders are packed by their length histogram: lengths are placed longest
first into the pack pattern with the most room, and only the counts of the
patterns change, so the work depends on the number of distinct lengths, not of
documents. Patterns are then joined back to the pieces by rank within length.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.llm.common import read_table, stored, text_array, text_slices
from doseflow.llm.tokens import load_tokenizer

PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary, task long, place long"
SLOTS = "length int, first long, last long, sequence long, offset int"
# Split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters whose classes do not depend on a library's Unicode version. Texts
# with any other go through the tokenizer file's own library.
_OTHER = re.compile("[^\t-\r -~\xa0-\u024f\u0400-\u045f\u2010-\u2027]")


@lru_cache(maxsize=2)
def _fast_encoder(path: str):
    """The same byte-level vocabulary in a faster encoder."""
    import tiktoken

    tokenizer = load_tokenizer(path)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    # Byte-level vocabularies write each byte as one printable character:
    # printable Latin-1 bytes as themselves, the rest from U+0100 upwards.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode_ids(path: str, text: str) -> np.ndarray:
    """Token ids of a text, as the ``tokenizers`` file gives them without added tokens."""
    if _OTHER.search(text) or len(text) > 1_000_000:
        return np.array(load_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)
    encoder = _fast_encoder(path)
    if any(special in text for special in encoder.special_tokens_set):
        return np.array(encoder.encode(text, allowed_special="all"), np.uint32)
    return np.array(encoder.encode_ordinary(text), np.uint32)


def _cut_batches(batches: Iterator[pa.RecordBatch], path: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    task, seen = TaskContext.get().partitionId(), Counter()
    for batch in text_slices(batches):
        rows: list[tuple] = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), text_array(batch["text"]).to_pylist(), strict=True):
            ids = np.append(encode_ids(path, text), np.uint32(end_id)).astype("<u4")
            for start in range(0, len(ids), size):
                piece = ids[start : start + size]
                rows.append((doc_id, start, len(piece), len(ids), piece.tobytes(), task, seen[len(piece)]))
                seen[len(piece)] += 1
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "doc_tokens", "ids", "task", "place"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def pack_histogram(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Pack lengths by their counts; returns the slots of all patterns.

    A slot ``(length, first, last, sequence, offset)`` says that the pieces of
    that length ranked ``first`` to ``last - 1`` lie at ``offset`` of the
    sequences ``sequence``, ``sequence + 1`` and so on. Each length goes to
    the pattern with the most room (the shortest pack); if none has room, new
    packs open. A pattern used for fewer pieces than it has packs is split.
    """
    heap: list[tuple[int, int, int]] = []  # filled length, first sequence, number of sequences
    slots, opened = [], 0
    for length in sorted(histogram, reverse=True):
        done, count = 0, histogram[length]
        grown: list[tuple[int, int, int]] = []
        while done < count:
            if heap and heap[0][0] + length <= size:
                filled, sequence, packs = heapq.heappop(heap)
                used = min(packs, count - done)
                if used < packs:
                    heapq.heappush(heap, (filled, sequence + used, packs - used))
            else:
                for pattern in grown:
                    heapq.heappush(heap, pattern)
                if grown and heap[0][0] + length <= size:
                    grown = []
                    continue
                grown = []
                filled, sequence, used = 0, opened, count - done
                opened += used
                if 2 * length <= size:  # several of a length share a pack
                    used = -(-used // (size // length))
                    opened = sequence + used
            slots.append((length, done, done + used, sequence, filled))
            done += used
            grown.append((filled + length, sequence, used))
        for pattern in grown:
            heapq.heappush(heap, pattern)
    return slots


def pack_documents(
    docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1, content: Column | None = None
) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``doc_tokens`` (with the closing ``end_id``), ``ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``. Pieces lie
    in their sequence without gaps from offset 0; what is left is padding.
    ``content``, an expression over ``ids``, takes their place in the result, so
    that a caller who needs only a figure of the ids does not shuffle them.

    Null and empty texts are packed as their closing id alone. Repeated rows
    are packed each. Other columns are ignored. An empty table gives no rows.
    """
    cut = partial(_cut_batches, path=tokenizer_path, size=size, end_id=end_id)
    pieces = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES))
    # Pieces are numbered within their task and length when they are cut. The
    # pieces that earlier tasks have of a length complete the rank.
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # At most ``size`` rows come to the driver, whatever the number of documents.
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(pack_histogram(histogram, size), SLOTS)
    rank = F.col("place") + F.col("base")
    return (
        pieces.withColumn("ids", F.col("ids") if content is None else content)
        .join(bases, ["length", "task"])
        .withColumn("rank", rank)
        .join(F.broadcast(slots), "length")
        .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
        .select(
            "doc_id",
            "start",
            F.col("length").cast("long").alias("length"),
            "doc_tokens",
            "ids",
            (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
            F.col("offset").cast("long").alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    return packed_digest(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def packed_digest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and replace the ids of each piece by their CRC-32."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(docs, f"{folder}/byte_bpe_50k.json", content=F.crc32("ids"))
    return packed.select(
        "doc_id", "start", "length", F.col("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
