"""Ranked lexical search: texts are scanned for the terms of all items at once.

The terms of the items form one Aho-Corasick automaton that every task holds. Each
term is guarded by a separator on both sides, so it matches whole terms only. One
pass over the documents counts how many hold each term and how long they are; a second
counts the terms again, turns them into scores and keeps each item's best. No index
of the documents is built or stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.llm.common import read_table, stored, text_array, text_slices
from doseflow.operators.topk import top_k_per_group

BLOCK_TERMS = 500_000  # pairs of item and term that one scan serves, about 100 MB a worker
CELLS = 2_000_000  # scores held at once, documents times items
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# ASCII letters in lower case; every ASCII sign that is no letter or digit separates terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct ``item_id`` and ``term``."""
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = F.regexp_extract_all(lower, F.lit(_TERM), F.lit(0))
    return items.select(F.col("item_id").cast("long").alias("item_id"), F.explode(terms).alias("term")).distinct()


@dataclass(frozen=True)
class Wanted:
    """Terms by number, and the items that hold each: ``items[starts[t]:starts[t + 1]]``."""

    name: int  # tells the automata of several searches apart
    terms: tuple[str, ...]
    starts: np.ndarray
    items: np.ndarray
    n_items: int

    def __hash__(self):
        return self.name

    def __eq__(self, other):
        return self.name == other.name and self.terms == other.terms


@lru_cache(maxsize=1)
def _automaton(wanted: Wanted) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(wanted.terms):
        automaton.add_word(f" {term.encode().decode('latin-1')} ", number)
    if wanted.terms:
        automaton.make_automaton()
    return automaton


def _count_terms(texts: list[bytes], wanted: Wanted) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and (text, wanted term, occurrences) of all that occur."""
    automaton, lengths, found = _automaton(wanted), [], []
    for text in texts:
        # One character per byte; guards at both ends and between terms.
        words = text.translate(_FOLD).split()
        lengths.append(len(words))
        line = f" {b' '.join(words).decode('latin-1')} "
        found.append(np.fromiter((number for _, number in automaton.iter(line)), np.int64) if wanted.terms else np.zeros(0, np.int64))
    size = max(1, len(wanted.terms))
    pairs = np.concatenate([hits + i * size for i, hits in enumerate(found)]) if found else np.zeros(0, np.int64)
    pairs, times = np.unique(pairs, return_counts=True)
    return np.array(lengths, np.int64), pairs // size, pairs % size, times


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in text_slices(batches):
        yield batch, text_array(batch["text"]).cast(pa.large_binary()).to_pylist()


def _tally_batches(batches: Iterator[pa.RecordBatch], wanted: Wanted) -> Iterator[pa.RecordBatch]:
    """For a whole task: documents that hold each term; as -1 documents with terms, as -2 all terms."""
    holding, documents, total = np.zeros(len(wanted.terms), np.int64), 0, 0
    for _, texts in _texts(batches):
        lengths, _, term, _ = _count_terms(texts, wanted)
        holding += np.bincount(term, minlength=len(holding))
        documents, total = documents + int((lengths > 0).sum()), total + int(lengths.sum())
    used = np.flatnonzero(holding)
    yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *used]), pa.array([documents, total, *holding[used]])], ["term", "n"])


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each item, ties by document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    first = np.flatnonzero(np.append(True, item[1:] != item[:-1])) if len(item) else np.zeros(0, int)
    place = np.arange(len(item)) - np.repeat(first, np.diff(np.append(first, len(item))))
    return item[place < k], doc[place < k], score[place < k]


def _score_batches(batches: Iterator[pa.RecordBatch], wanted: Wanted, weights: np.ndarray, n_docs: int, total: int, k: int) -> Iterator[pa.RecordBatch]:
    """Each item's best documents among those of a task."""
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    rows = max(1, CELLS // max(1, wanted.n_items))
    held = np.diff(wanted.starts)
    for batch, texts in _texts(batches):
        ids = batch["doc_id"].to_numpy()
        for start in range(0, len(texts), rows):
            lengths, doc, term, times = _count_terms(texts[start : start + rows], wanted)
            share = 10 + 90 * lengths * n_docs // max(1, total)
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * share[doc]))
            # One row for every item that holds the term.
            copies = held[term]
            within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            cell = np.repeat(doc, copies) * wanted.n_items + wanted.items[np.repeat(wanted.starts[term], copies) + within]
            scores = np.zeros(len(lengths) * wanted.n_items, np.int64)
            np.add.at(scores, cell, np.repeat(value, copies))
            scored = np.flatnonzero(scores)
            new = (scored % wanted.n_items, ids[start + scored // wanted.n_items], scores[scored])
            best = _best(*(np.concatenate(pair) for pair in zip(best, new, strict=True)), k)
    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in best], ["item", "doc_id", "score"])


def _search_block(docs: DataFrame, terms: DataFrame, name: int, k: int) -> DataFrame:
    """Best documents of each task for the items of one block."""
    rows = terms.toArrow()
    ids, item = np.unique(rows["item_id"].fill_null(np.iinfo(np.int64).min).to_numpy(), return_inverse=True)
    names = rows["term"].combine_chunks().dictionary_encode()
    order = np.argsort(names.indices.to_numpy(), kind="stable")
    starts = np.searchsorted(names.indices.to_numpy()[order], np.arange(len(names.dictionary) + 1))
    wanted = Wanted(name, tuple(names.dictionary.to_pylist()), starts, item[order], len(ids))
    tallies = docs.select("text").mapInArrow(partial(_tally_batches, wanted=wanted), "term long, n long")
    counts = {r["term"]: r["n"] for r in tallies.groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator()}
    n_docs, total = counts.get(-1, 0), counts.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(wanted.terms))]
    score = partial(_score_batches, wanted=wanted, weights=np.array(weights, np.int64), n_docs=n_docs, total=total, k=k)
    found = docs.where("doc_id is not null").mapInArrow(score, "item long, doc_id long, score long")
    known = docs.sparkSession.createDataFrame(pa.table({"item": np.arange(len(ids)), "item_id": pa.array(ids, mask=ids == np.iinfo(np.int64).min)}))
    return found.join(known, "item").select("item_id", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are
    runs of ASCII letters, digits and all characters beyond ASCII, with A to Z in lower
    case. Rare terms weigh more, repeats less and less, and long documents need more of
    them; scores are whole numbers. Documents that score 0 are left out, and ties go to the
    smaller ``doc_id``.

    Null and empty texts have no terms, on either side. Rows that share an ``item_id`` are
    one item with the terms of all; null counts as an id. Repeated documents are ranked
    each; documents without a ``doc_id`` are counted but not returned. Other columns are
    ignored, and an empty table gives no rows. Items with very many terms in all are
    served in blocks, one pair of scans for each.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    terms = stored(item_terms(items))
    blocks = max(1, math.ceil(terms.count() / BLOCK_TERMS))
    block: Column = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = _search_block(source, terms.where(block == 0), 0, k)
    for i in range(1, blocks):
        found = found.union(_search_block(source, terms.where(block == i), i, k))
    ranked = top_k_per_group(found, ["item_id"], [F.col("score").desc(), F.col("doc_id")], k, spread_cols=["doc_id"])
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def matched_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where it leaked."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
