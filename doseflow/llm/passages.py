"""Removal of passages that occur more than once in the corpus.

Every window of ``width`` words is looked up in compressed full-text indexes, one
per shard. A window belongs to the shard of its anchor, the word run of least
hash within it, so all copies of a window meet in one shard, and the windows
around one anchor travel as one stretch of text. Only stretches whose anchor
occurs again are indexed at all, and equal stretches once, with their number.
An anchor with more text around it than a shard is to hold, such as the edge of a
passage that very many documents quote, is split by whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.llm.common import by_group, read_table, stored, text_array, text_slices
from doseflow.llm.fmindex import FmIndex, repeated_windows
from doseflow.llm.words import RunningHash, find_words

SHARD_WORDS = 1_000_000
STRETCH = "anchor long, content long, doc_id long, first int, n int"


def leftmost_least(values: np.ndarray, span: int) -> np.ndarray:
    """Position of the least value, the leftmost if tied, in every run of ``span``."""
    place, size = np.arange(len(values)), 1
    while size < span:
        step = min(size, span - size)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        size += step
    return place


def _stretch_batches(batches: Iterator[pa.RecordBatch], width: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor: its hash, the run's content, place and length."""
    for batch in text_slices(batches):
        words = find_words(batch["text"])
        room = np.maximum(words.counts - width + 1, 0)
        owner = np.repeat(np.arange(len(room)), room)
        if not len(owner):
            continue
        at = words.bounds[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(room) - room, room)
        sums = RunningHash(words.hashes)
        anchors = sums.windows(anchor)
        place = leftmost_least(anchors, width - anchor + 1)[at]
        first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])))
        n = np.diff(np.append(first, len(owner)))
        content = sums.runs(at[first], at[first] + n + width - 1)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchors[place[first]].view(np.int64)),
                pa.array(content.view(np.int64)),
                batch["doc_id"].take(pa.array(owner[first])),
                pa.array((at[first] - words.bounds[owner[first]]).astype(np.int32)),
                pa.array(n.astype(np.int32)),
            ],
            ["anchor", "content", "doc_id", "first", "n"],
        )


def _window_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each window of the wanted stretches as a stretch with an anchor of its own."""
    for batch in text_slices(batches):
        words = find_words(batch["text"])
        rows = batch["wanted"].flatten()
        n = rows.field("n").to_numpy()
        owner = np.repeat(np.repeat(np.arange(batch.num_rows), np.diff(batch["wanted"].offsets.to_numpy())), n)
        first = np.repeat(rows.field("first").to_numpy() - np.cumsum(n) + n, n) + np.arange(len(owner))
        at = words.bounds[owner] + first
        window = pa.array(RunningHash(words.hashes).runs(at, at + width).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [window, window, batch["doc_id"].take(pa.array(owner)), pa.array(first.astype(np.int32)), pa.array(np.ones(len(owner), np.int32))],
            ["anchor", "content", "doc_id", "first", "n"],
        )


def _text_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The words of the stretches that each document is to deliver."""
    for batch in text_slices(batches):
        words = find_words(batch["text"])
        data = words.data.tobytes()
        wanted = batch["wanted"]
        owner = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
        rows = wanted.flatten()
        first = words.bounds[owner] + rows.field("first").to_numpy()
        last = first + rows.field("n").to_numpy() + width - 2
        texts = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [rows.field("shard"), rows.field("content"), rows.field("copies"), pa.array(texts, pa.binary()).cast(pa.string())],
            ["shard", "content", "copies", "text"],
        )


def _search_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Index each shard and search its own stretches in it; bit i stands for window i."""
    for shard in by_group(batches, ["shard"]):
        words = find_words(shard["text"])
        _, numbers = np.unique(words.hashes, return_inverse=True)
        # One closing 0 after each stretch moves every word by its stretch's number.
        starts = words.bounds[:-1] + np.arange(shard.num_rows)
        ends = starts + words.counts
        text = np.zeros(len(numbers) + shard.num_rows, np.int64)
        text[np.arange(len(numbers)) + np.repeat(np.arange(shard.num_rows), words.counts)] = numbers + 1
        index = FmIndex(text, np.repeat(shard["copies"].to_numpy(), words.counts + 1))
        again = np.append(repeated_windows(index, starts, ends, width), np.zeros(width, bool))
        mask = np.zeros(shard.num_rows, np.int64)
        for i in range(int((ends - starts).max()) - width + 1):
            inside = starts + i + width <= ends
            mask |= np.where(inside & again[np.minimum(starts + i, len(text))], 1 << i, 0)
        found = pa.array(np.flatnonzero(mask))
        yield pa.RecordBatch.from_arrays([shard["content"].take(found), pa.array(mask[mask != 0])], ["content", "windows"])


def _cut_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Cut the covered words; texts without any pass as they are."""
    for batch in text_slices(batches):
        column, removed = text_array(batch["text"]), np.zeros(batch.num_rows, np.int64)
        hit = np.flatnonzero(batch["found"].is_valid().to_numpy(zero_copy_only=False))
        texts = column.to_pylist() if len(hit) else []
        if len(hit):
            part = batch.take(pa.array(hit))
            words, found = find_words(part["text"]), part["found"]
            data = words.data.tobytes()
            owner = np.repeat(np.arange(len(hit)), np.diff(found.offsets.to_numpy()))
            rows = found.flatten()
            first, windows = words.bounds[owner] + rows.field("first").to_numpy(), rows.field("windows").to_numpy()
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            for i in range(width):
                start = first[windows >> i & 1 == 1] + i
                np.add.at(cover, start, 1)
                np.add.at(cover, start + width, -1)
            gone = np.cumsum(cover[:-1]) > 0
            for i, row in enumerate(hit.tolist()):
                a, b = words.bounds[i], words.bounds[i + 1]
                kept = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]]).astype(np.int8)))
                # Pairs of borders: where kept words begin, and where they end.
                runs = [data[words.starts[a + s] : words.ends[a + e - 1]] for s, e in kept.reshape(-1, 2).tolist()]
                texts[row], removed[row] = b"\n".join(runs).decode(), int(gone[a:b].sum())
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(texts, pa.string()) if len(hit) else column.cast(pa.string()), pa.array(removed)],
            ["row", "text", "n_removed"],
        )


def _recurring(stretches: DataFrame) -> DataFrame:
    """The stretches whose anchor occurs more than once."""
    # Stored apart, so that Spark can split the join where one anchor is very frequent.
    repeated = stored(stretches.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"))
    return stored(stretches.join(repeated, "anchor"))


def _distinct(found: DataFrame) -> DataFrame:
    """Each different stretch once, with its number and one place where it stands."""
    return stored(
        found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "n")).alias("at"))
    )


def remove_repeats(docs: DataFrame, width: int = 35, anchor: int = 14, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The documents without repeated passages, and ``n_removed``, the words cut from each.

    A word goes if it lies in a window of ``width`` words whose word sequence
    also starts anywhere else, in the same document or another; the first
    occurrence goes too. Windows are judged on the input. Words are runs of
    characters other than ASCII white space, compared as they are. Kept words
    keep the white space between them; a line break stands for each cut.
    ``width`` may be up to 35, ``anchor`` is the length of the word runs that
    assign windows to shards, and ``shard_words`` the size of a shard.

    Null texts are empty. Texts under ``width`` words stay as they are. Repeated
    rows are copies, so both lose what they share; ids may be null or stand for
    several texts. All columns are kept, but for one named ``n_removed``, which
    is replaced; an empty table gives no rows.
    """
    # Both joins take the same columns, so that one shuffle of the texts serves them.
    row = F.struct(*(c for c in docs.columns if c not in ("text", "n_removed")))
    # Ids may be null or stand for several texts; a hash with the text tells those apart.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), F.col("text").cast("string").alias("text"), row.alias("row"))
    stretches = texts.select("doc_id", "text").mapInArrow(partial(_stretch_batches, width=width, anchor=anchor), STRETCH)
    found = _recurring(stretches)
    contents = _distinct(found)
    length = F.col("at.n") + width
    crowded = stored(contents.groupBy("anchor").agg(F.sum(length).alias("size")).where(F.col("size") > shard_words).select("anchor"))
    if not crowded.isEmpty():
        crowd = found.join(crowded, "anchor").groupBy("doc_id").agg(F.collect_set(F.struct("first", "n")).alias("wanted"))
        windows = _recurring(texts.select("doc_id", "text").join(crowd, "doc_id").mapInArrow(partial(_window_batches, width=width), STRETCH))
        found = found.join(crowded, "anchor", "left_anti").union(windows)
        contents = stored(contents.join(crowded, "anchor", "left_anti").union(_distinct(windows)))
    size = contents.agg(F.sum(length)).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(size // shard_words + 1))
    # One list per document, no longer than the document.
    wanted = contents.groupBy("at.doc_id").agg(
        F.collect_list(F.struct("at.first", "at.n", shard.alias("shard"), "content", "copies")).alias("wanted")
    )
    delivered = texts.join(wanted, "doc_id").mapInArrow(
        partial(_text_batches, width=width), "shard long, content long, copies long, text string"
    )
    searched = delivered.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        partial(_search_batches, width=width), "content long, windows long"
    )
    places = stored(found.join(searched, "content").select("doc_id", "first", "windows"))
    covered = places.groupBy("doc_id").agg(F.collect_set(F.struct("first", "windows")).alias("found"))
    row_type = texts.schema["row"].dataType.simpleString()
    cut = texts.join(covered, "doc_id", "left").mapInArrow(
        partial(_cut_batches, width=width), f"row {row_type}, text string, n_removed long"
    )
    return cut.select(*(F.col("text" if c == "text" else f"row.`{c}`") for c in docs.columns if c != "n_removed"), "n_removed")


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest of every document's words after repeated passages are removed."""
    words = F.regexp_replace(F.btrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r")), "[ \t-\r]+", " ")
    kept = F.when(F.col("words") == "", 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
    return remove_repeats(read_table(spark, sf_dir, "documents")).withColumn("words", words).select(
        "doc_id",
        (kept + F.col("n_removed")).cast("long").alias("n_words"),
        "n_removed",
        F.sha2(F.col("words").cast("binary"), 256).alias("kept_sha256"),
    )
