"""Byte-level BPE over whole documents, as recursive queries in DuckDB.

Each task encodes its own rows. Texts are split into words, and every word not yet
known becomes rows of (word, position, token), one per byte. A recursive query joins
neighbouring tokens with the merge table and contracts each word's leftmost pair
of least rank, until no pair is left that can merge. Decoding joins ids with the
vocabulary and puts the bytes together in order.

Short words keep the rows of every step, which is fastest. Long words would keep
too many, so theirs are updated in place, and a step contracts several
occurrences of the pair where that gives the same result.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from doseflow.llm.common import read_table, text_array, text_slices

# How the public vocabulary's texts are split into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space. Every run of it starts a new word, so texts can be cut there.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

SHORT = 64  # bytes
WORD_BATCH = 20_000  # short words in one query
REMEMBERED = 150 << 20  # bytes of texts and ids in each of a worker's memories, twice over
_ENTRY = 200  # what each of them takes besides its own characters

# Steps are numbered; a word's tokens are its rows of the last step it took part in.
# ``k`` is the word's number and the token's position in one integer.
_SHORT_WORDS = """
WITH RECURSIVE state(step, k, token) AS (
    SELECT 0, k, token FROM bytes_of_words
    UNION ALL
    (WITH line AS (
        SELECT step, k, token, lead(k) OVER o AS next_k, lead(token) OVER o AS next_token, lag(k) OVER o AS last_k
        FROM state WINDOW o AS (ORDER BY k)
    ), least AS (
        SELECT k >> 16 AS word, min(merged::BIGINT << 40 | k) AS pair
        FROM line JOIN merges ON parts = (token::BIGINT << 20 | next_token)
        WHERE k >> 16 = next_k >> 16 GROUP BY ALL
    ), chosen AS (
        SELECT word, pair & ((1::BIGINT << 40) - 1) AS place, (pair >> 40)::INTEGER AS merged FROM least
    )
    SELECT step + 1, k, CASE WHEN k = place THEN merged ELSE token END
    FROM line JOIN chosen ON k >> 16 = word
    WHERE last_k IS DISTINCT FROM place)
)
SELECT k >> 16 AS word, token
FROM (SELECT *, max(step) OVER (PARTITION BY k >> 16) AS last FROM state)
WHERE step = last ORDER BY k
"""

# Pairs of least rank are numbered within runs of touching ones, and every other one
# of a run can merge. Merging one may make a pair of lower rank with a neighbour (it
# ``stirs``), which has to merge first: later ones then wait for the next step.
_LONG_WORD = """
WITH RECURSIVE state(place, token) USING KEY (place) AS (
    SELECT k, token FROM bytes_of_words
    UNION
    (WITH line AS (
        SELECT place, token, row_number() OVER o AS i, lead(place) OVER o AS next_place,
            lag(token) OVER o AS before, lead(token) OVER o AS next_token, lead(token, 2) OVER o AS after
        FROM recurring.state WHERE token IS NOT NULL AND EXISTS (FROM state) WINDOW o AS (ORDER BY place)
    ), pair AS (
        SELECT line.*, merged, min(merged) OVER () AS least
        FROM line JOIN merges ON parts = (token::BIGINT << 20 | next_token)
    ), run AS (
        SELECT *, i - row_number() OVER (ORDER BY i) AS run FROM pair WHERE merged = least
    ), numbered AS (
        SELECT *, i - min(i) OVER (PARTITION BY run) AS nth FROM run
    ), free AS (
        SELECT i, place, next_place, n.merged,
            coalesce(l.merged < n.merged, false) OR coalesce(r.merged < n.merged, false) AS stirs
        FROM numbered n
        LEFT JOIN merges l ON l.parts = ((CASE WHEN nth > 0 THEN n.merged ELSE before END)::BIGINT << 20 | n.merged)
        LEFT JOIN merges r ON r.parts = (n.merged::BIGINT << 20 | after)
        WHERE nth % 2 = 0
    ), ready AS (
        SELECT *, min(CASE WHEN stirs THEN i END) OVER () AS stop FROM free
    )
    SELECT unnest([place, next_place]), unnest([merged, NULL]) FROM ready WHERE i <= coalesce(stop, i))
)
SELECT 0 AS word, token FROM state WHERE token IS NOT NULL ORDER BY place
"""

_DECODE = """
SELECT document, unhex(string_agg(bytes, '' ORDER BY position)) AS decoded
FROM tokens LEFT JOIN vocabulary USING (token) GROUP BY document ORDER BY document
"""


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Memory:
    """Known ids of texts. When full, it forgets those not asked for since it was last full."""

    def __init__(self):
        self.known: dict[str, bytes] = {}
        self._old: dict[str, bytes] = {}
        self._size = 0

    def add(self, texts: Iterable[str], ids: Iterable[bytes]) -> None:
        for text, found in zip(texts, ids, strict=True):
            self.known[text] = found
            self._size += len(text) + len(found) + _ENTRY

    def missing(self, texts: set[str]) -> list[str]:
        """Texts that are not known; the others are then in ``known``."""
        if self._size > REMEMBERED:
            self._old, self.known, self._size = self.known, {}, 0
        unseen = texts.difference(self.known)
        again = unseen.intersection(self._old)
        self.add(again, [self._old[t] for t in again])
        return list(unseen - again)


class ByteBpe:
    """Encodes and decodes with the ranks in a file; one for each worker process."""

    def __init__(self, path: str):
        self.ranks = load_ranks(path)
        self.byte_tokens = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.words, self.chunks = Memory(), Memory()
        self.split = regex.compile(SPLIT)
        self.db = duckdb.connect(config={"threads": 1})
        find = self.ranks.get
        merges = [
            (find(token[:i]) << 20 | find(token[i:]), rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        parts, merged = zip(*merges, strict=True) if merges else ((), ())
        self._table("merges", parts=pa.array(parts, pa.int64()), merged=pa.array(merged, pa.int32()))
        self._table("vocabulary", token=pa.array(self.ranks.values(), pa.int32()), bytes=pa.array([t.hex() for t in self.ranks]))

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS FROM given")
        self.db.unregister("given")

    def _contract(self, words: list[bytes], query: str) -> list[bytes]:
        """Ids of each word after all merges, four little-endian bytes each."""
        sizes = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words)), sizes)
        position = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        tokens = self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        self.db.register("bytes_of_words", pa.table({"k": word << 16 | position if len(words) > 1 else position, "token": tokens}))
        found = self.db.execute(query).fetchnumpy()
        ends = np.searchsorted(found["word"], np.arange(len(words)), side="right").tolist()
        ids = found["token"].astype("<u4").tobytes()
        return [ids[4 * a : 4 * b] for a, b in zip([0, *ends], ends, strict=False)]

    def _learn_words(self, words: list[str]) -> None:
        coded = [(w, w.encode()) for w in words]
        whole = [p for p in coded if p[1] in self.ranks]
        self.words.add([w for w, _ in whole], [self.ranks[b].to_bytes(4, "little") for _, b in whole])
        rest = sorted((p for p in coded if p[1] not in self.ranks), key=lambda p: len(p[1]))
        short = [p for p in rest if len(p[1]) <= SHORT]
        for i in range(0, len(short), WORD_BATCH):
            part = short[i : i + WORD_BATCH]
            self.words.add([w for w, _ in part], self._contract([b for _, b in part], _SHORT_WORDS))
        for word, data in rest[len(short) :]:
            self.words.add([word], self._contract([data], _LONG_WORD))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text, as little-endian unsigned 32-bit integers."""
        split = [_CHUNK.findall(text) for text in texts]
        new = {c: self.split.findall(c) for c in self.chunks.missing(set().union(*split))}
        self._learn_words(self.words.missing(set().union(*new.values())))
        ids = self.words.known
        self.chunks.add(new, [b"".join([ids[w] for w in words]) for words in new.values()])
        ids = self.chunks.known
        return [b"".join([ids[c] for c in chunks]) for chunks in split]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """Bytes that each row of ids stands for; unknown ids stand for none."""
        sizes = np.array([len(i) // 4 for i in ids])
        tokens = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
        document = np.repeat(np.arange(len(ids)), sizes)
        self.db.register("tokens", pa.table({"document": document, "position": np.arange(len(tokens)), "token": tokens}))
        found = dict(self.db.execute(_DECODE).fetchall())
        return [found.get(i) or b"" for i in range(len(ids))]


@lru_cache(maxsize=2)
def _coder(path: str) -> ByteBpe:
    return ByteBpe(path)


def _encode_batches(batches: Iterator[pa.RecordBatch], path: str, text: str) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, text, 2 << 20):
        ids = _coder(path).encode(text_array(batch[text]).to_pylist())
        counts = pa.array([len(i) // 4 for i in ids], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document.

    ``ids`` is binary, four little-endian bytes each. Null texts count as empty and
    have no ids. Strings that look like special tokens are ordinary text. Repeated
    rows are encoded each; other columns are ignored; an empty table gives no rows.
    ``ranks_path`` must be readable on every machine.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(partial(_encode_batches, path=ranks_path, text="text"), "doc_id long, n_tokens long, ids binary")


def _decode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, start = 0, 0
        ids = [i or b"" for i in batch["ids"].to_pylist()]
        for end, row in enumerate(ids, 1):  # about half a million tokens at a time
            size += len(row)
            if size > 2 << 20 or end == len(ids):
                part = batch.slice(start, end - start)
                decoded = pa.array(_coder(path).decode(ids[start:end]), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])
                size, start = 0, end


def decode_documents(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """All columns of ``tokens`` and ``decoded``, the bytes its ``ids`` stand for.

    Null ids decode to no bytes, and ids outside the vocabulary are left out. An
    existing column ``decoded`` is replaced.
    """
    source = tokens.drop("decoded")
    schema = StructType([*source.schema.fields, StructField("decoded", BinaryType())])
    return source.mapInArrow(partial(_decode_batches, path=ranks_path), schema)


def _round_trip(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    return _decode_batches(_encode_batches(batches, path, "text"), path)


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``encode_documents`` and the ``decoded`` bytes, in one pass and one worker process."""
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(partial(_round_trip, path=ranks_path), "doc_id long, n_tokens long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    coded = encode_and_decode(read_table(spark, sf_dir, "documents"), path)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
