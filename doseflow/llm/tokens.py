"""Token counts of whole documents, huge ones included.

Ordinary texts are counted piece by piece: a piece lies between two spaces or
line breaks, which the tokenizer drops before it forms tokens, so the counts
of the pieces add up to that of the text. Each piece is encoded once and
remembered. Huge texts are encoded in overlapping chunks with offsets and
spliced where both encodings have a token boundary beside white space; when an
overlap has no such place, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.llm.common import read_table, text_array, text_slices

HUGE_CHARS = 50_000
REMEMBERED = 400_000  # pieces
PIECE_CHARS = 100  # longer pieces are rare and large, and not remembered


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceCounter:
    """Counts tokens per piece between spaces, remembering a bounded number."""

    def __init__(self, tokenizer):
        self.tokenizer, self.known = tokenizer, {"": 0}

    def count(self, texts: list[str]) -> list[int]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*split).difference(self.known)) if split else []
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {"": 0}
            new = list(set().union(*split) - {""})
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            self.known.update(zip(part, map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)), strict=True))
        counts = [sum(map(self.known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > PIECE_CHARS:
                del self.known[piece]
        return counts


@lru_cache(maxsize=4)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(load_tokenizer(path))


def _stable_ends(text: str, start: int, encoding) -> dict[int, int]:
    """Positions after which a token ends at white space, with the tokens up to there."""
    return {
        start + end: i + 1
        for i, (_, end) in enumerate(encoding.offsets)
        if start + end < len(text) and text[start + end] in " \n"
    }


def spliced_count(tokenizer, text: str, chunk: int = HUGE_CHARS, overlap: int = 200) -> int:
    """Tokens of a huge text from overlapping chunks.

    The left chunk counts up to the first boundary that both chunks share, the
    right chunk from there on. Without a shared boundary the overlap doubles,
    at last up to the whole text.
    """
    encode = partial(tokenizer.encode, add_special_tokens=False)
    total, start, counted = 0, 0, 0  # counted: tokens of the present chunk that the left one has
    end = min(len(text), chunk)
    here = encode(text[:end])
    while end < len(text):
        width = overlap
        while True:
            left = max(start, end - width)
            right_end = min(len(text), left + chunk + width)
            after = encode(text[left:right_end])
            ours, theirs = _stable_ends(text, start, here), _stable_ends(text, left, after)
            # The first token of a chunk may be the tail of a cut word, so a
            # boundary counts only once the right chunk has passed white space.
            safe = next((i for i in range(left, end) if text[i] in " \n"), end)
            shared = [p for p in theirs if safe < p < end and ours.get(p, -1) >= counted]
            if shared:
                break
            if left == start:
                right_end = min(len(text), end + chunk)
                here, end = encode(text[start:right_end]), right_end
                if end == len(text):
                    return total + len(here) - counted
                width = overlap
            width *= 2
        cut = min(shared)
        total += ours[cut] - counted
        start, end, here, counted = left, right_end, after, theirs[cut]
    return total + len(here) - counted


def _count_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        column = text_array(batch["text"])
        texts = column.to_pylist()
        small = iter(_counter(path).count([t for t in texts if len(t) <= HUGE_CHARS]))
        counts = [next(small) if len(t) <= HUGE_CHARS else spliced_count(load_tokenizer(path), t) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pc.binary_length(column).cast(pa.int64()), pa.array(counts, pa.int64())],
            ["doc_id", "n_bytes", "n_tokens"],
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    Null texts count as empty (0 bytes, 0 tokens). Repeated rows are counted
    each; other columns are ignored. An empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_count_batches, path=tokenizer_path), "doc_id long, n_bytes long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Token counts of all documents, and whether each exceeds a context of ``limit``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_table(spark, sf_dir, "documents"), f"{folder}/word_bpe_49k.json")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
