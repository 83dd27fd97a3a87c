"""Near-duplicate documents: a Jaccard join on word n-grams.

Candidates come from MinHash banding: documents that agree in all rows of a
band meet in a bucket, and buckets that overlap are joined into groups. Each group
verifies its pairs on the full n-gram sets, as products of incidence matrices,
and returns sums per document instead of pairs. Groups too large for one task
are split into blocks, each pair of which is a task's work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.llm.common import by_group, read_table, stored, text_slices
from doseflow.llm.components import connected_components
from doseflow.llm.words import RunningHash, Words, find_words, mixed

BLOCK_TEXTS = 1024  # documents in a block
BLOCK_WORDS = 400_000  # and their words


def choose_bands(similarity: float, recall: float, most: int = 128) -> tuple[int, int]:
    """Bands and rows: the longest bands that still reach the recall at ``similarity``.

    A pair shares a band with probability ``similarity ** rows``; at most
    ``most`` hash functions are used. Longer bands mean fewer false candidates.
    """
    best = (most, 1)
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= most:
            best = (bands, rows)
    return best


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``width`` words.

    A text with fewer words has one shingle: all of them. Texts without words
    have none.
    """
    counts, starts = words.counts, words.bounds[:-1]
    sums = RunningHash(words.hashes)
    per_text = np.where(counts >= width, counts - width + 1, (counts > 0).astype(int))
    owner = np.repeat(np.arange(len(counts)), per_text)
    first = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return sums.runs(first, np.minimum(first + width, words.bounds[owner + 1])), owner


def text_keys(words: Words) -> np.ndarray:
    """Hash of all words of each text in order; 0 for texts without words."""
    keys = np.zeros(len(words.counts), np.uint64)
    full = np.flatnonzero(words.counts)
    keys[full] = RunningHash(words.hashes).runs(words.bounds[full], words.bounds[full + 1])
    return keys.view(np.int64)


def _sign_batches(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(7)
    flips = random.integers(0, 1 << 32, bands * rows, np.uint32)
    factors = random.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    for batch in text_slices(batches):
        words = find_words(batch["text"])
        grams, owner = shingles(words, width)
        full = np.flatnonzero(words.counts)
        signature = np.zeros((len(full), bands), np.uint64)
        if len(full):
            low = (grams >> np.uint64(32)).astype(np.uint32)
            starts = np.searchsorted(owner, full)
            for i, (flip, factor) in enumerate(zip(flips, factors, strict=True)):
                least = np.minimum.reduceat((low ^ flip) * factor, starts).astype(np.uint64)
                band = i // rows
                signature[:, band] = mixed(signature[:, band] * np.uint64(31) + least + np.uint64(band + 1))
        lists = np.zeros(batch.num_rows + 1, np.int32)
        lists[full + 1] = bands
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                batch["row"],
                pa.array(text_keys(words), mask=words.counts == 0),
                pa.array(words.counts.astype(np.int64)),
                pa.ListArray.from_arrays(np.cumsum(lists, dtype=np.int32), pa.array(signature.view(np.int64).ravel())),
            ],
            ["doc_id", "row", "key", "n_words", "bands"],
        )


def _shared(owner: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of ``n`` owners share, from distinct pairs."""
    _, column, held = np.unique(value, return_inverse=True, return_counts=True)
    useful = held[column] > 1  # a value of one owner is shared with nobody
    owner, (_, column) = owner[useful], np.unique(column[useful], return_inverse=True)
    out = np.zeros((n, n), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = (column >= start) & (column < start + 4096)
        matrix = np.zeros((n, min(4096, int(column.max()) + 1 - start)), np.float32)
        matrix[owner[part], column[part] - start] = 1
        out += matrix @ matrix.T
    return out


def _compare(block: pa.RecordBatch, width: int, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts of a block pair, their links, and the text of smallest key each hangs together with."""
    words, wanted = find_words(block["text"]), block["key"].to_numpy()
    own = np.flatnonzero(text_keys(words) == wanted)  # hashes of different rows may collide
    ids, first = np.unique(wanted[own], return_index=True)
    n = len(ids)
    place = np.full(block.num_rows, -1)
    place[own[first]] = np.arange(n)
    grams, owner = shingles(words, width)
    grams, owner = grams[place[owner] >= 0], place[owner][place[owner] >= 0]
    block = block.take(pa.array(own[first]))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))
    grams, owner = grams[fresh], owner[fresh]
    sizes = np.bincount(owner, minlength=n)
    shared = _shared(owner, grams, n)
    linked = shared * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-3
    np.fill_diagonal(linked, False)
    low, high = block["low"][0].as_py(), block["high"][0].as_py()
    if low != high:  # pairs within a block are another task's
        part = block["part"].to_numpy()
        linked &= part[:, None] != part[None, :]
    root = np.arange(n)
    while True:
        lowest = np.minimum(root, np.where(linked, root[None, :], n).min(1))
        if (lowest == root).all():
            break
        root = lowest
    # A pair that meets in several groups counts in the one of the least number.
    groups = block["groups"]
    member = np.repeat(np.arange(n), np.diff(groups.offsets.to_numpy()))
    group = groups.flatten().to_numpy()
    earlier = group < block["group"][0].as_py()
    if earlier.any():
        linked &= _shared(member[earlier], group[earlier], n) == 0
    return ids, linked @ block["copies"].to_numpy(), ids[root]


def _compare_batches(batches: Iterator[pa.RecordBatch], width: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for block in by_group(batches, ["group", "low", "high"]):
        ids, links, root = _compare(block, width, similarity)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links.astype(np.int64)), pa.array(root)], ["key", "links", "root"])


def _parts(n: str, size: str) -> Column:
    """Blocks that a group of ``n`` documents with ``size`` words needs."""
    return F.greatest(F.ceil(F.col(n) / BLOCK_TEXTS), F.ceil(F.col(size) / BLOCK_WORDS)).cast("int")


def _groups(texts: DataFrame) -> DataFrame:
    """``key`` and ``in``: the groups in which it is compared, with their blocks.

    Any two documents that share a bucket share a group. Near copies share many
    buckets, each with somewhat other members; comparing by bucket would repeat
    the work. So all that hangs together by buckets is one group if it fits in a
    block. Where it does not, each bucket is a group, except that buckets
    larger than a block are joined if they overlap.
    """
    banded = texts.select("key", "n_words", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("size"), F.min("key").alias("hub"), F.bit_xor(F.xxhash64("key")).alias("members")
    )
    buckets = buckets.where("n > 1").select("band", "hub", F.xxhash64("n", "members").alias("group"), _parts("n", "size").alias("parts"))
    buckets = stored(buckets)  # apart, so that Spark can split the join where a bucket is very large
    shared = stored(banded.join(buckets, "band").select("key", "n_words", "hub", "group", "parts").distinct())

    def joined(buckets: DataFrame) -> DataFrame:
        component = connected_components(buckets.select(F.col("key").alias("a"), F.col("hub").alias("b")))
        member = component.withColumnRenamed("id", "key").join(texts.select("key", "n_words"), "key")
        sizes = member.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_words").alias("size"))
        return member.join(sizes.select("component", _parts("n", "size").alias("parts")), "component")

    near = stored(joined(shared))
    small = near.where("parts = 1").select("key", F.xxhash64(F.lit("near"), "component").alias("group"), "parts")
    rest = stored(shared.join(near.where("parts > 1").select("key"), "key", "left_semi"))
    large = joined(rest.where("parts > 1")).select("key", F.xxhash64(F.lit("large"), "component").alias("group"), "parts")
    every = small.union(large).union(rest.where("parts = 1").select("key", "group", "parts"))
    return every.groupBy("key").agg(F.collect_set(F.struct("group", "parts")).alias("in"))  # at most one per band and one more


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    ``n_links`` counts the other documents whose sets of ``width``-word shingles
    have a Jaccard similarity of at least ``similarity``; documents connected by
    links share ``class_id``, the smallest ``doc_id`` among them. ``recall`` is
    the chance that a pair just at the threshold is found; above it the chance
    is higher. Words are runs of characters other than ASCII white space, taken
    as they are. Texts with the same words in order are compared once.

    Null texts and texts without words link to nothing. Texts under ``width``
    words have one shingle. Repeated rows are copies of each other; rows that
    share a ``doc_id`` but not the text are judged apart. Documents without a
    ``doc_id`` are linked like others; ``class_id`` is null where no document of
    the class has one. Other columns are ignored; an empty table gives no rows.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Ids may be null or stand for several texts; a hash with the text tells those apart.
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    sign = partial(_sign_batches, width=width, bands=bands, rows=rows)
    signed = stored(texts.mapInArrow(sign, "doc_id long, row long, key long, n_words long, bands array<long>"))
    distinct = stored(
        signed.where("key is not null").groupBy("key").agg(
            F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.count("*").alias("copies"),
            F.any_value("n_words").alias("n_words"), F.any_value("bands").alias("bands"),
        )
    )
    member = stored(_groups(distinct).join(distinct.select("key", "row", "copies"), "key"))
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    # ``member`` grows with the corpus, so it is not to be broadcast even where it would fit.
    blocks = (
        texts.select("row", "text").join(member.hint("merge"), "row")
        .dropDuplicates(["row"])  # repeated rows; they lie together after the join
        .select("key", "copies", "text", F.sort_array("in.group").alias("groups"), F.explode("in").alias("g"))
        .select("key", "copies", "text", "groups", "g.group", "g.parts")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("parts", "other")
    )
    compare = partial(_compare_batches, width=width, similarity=similarity)
    keys = ["group", "low", "high"]
    found = stored(blocks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "key long, links long, root long"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    component = stored(component.withColumnRenamed("id", "key").join(distinct.select("key", "doc_id"), "key"))
    smallest = component.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    judged = (
        distinct.select("key", "doc_id", "copies").join(links, "key", "left")
        .join(component.join(smallest, "component").select("key", "class_id"), "key", "left")
        .select("key", F.coalesce("class_id", "doc_id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    return signed.select("doc_id", "key").join(judged, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
