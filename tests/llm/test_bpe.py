"""Byte-level BPE against the public library that reads the same rank files."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from doseflow.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.load_ranks(PATH), special_tokens={})


def odd_texts():
    """Made-up texts with every kind of white space, scripts, long words and marks."""
    rng = random.Random(4)
    spaces = " \t\n\r\x0b\x0c\x1c\x85\xa0\u2009\u2028\u3000"
    signs = "abcxyzEATéßñ漢字仮名́\U0001f600١٢9075'\"#|<>._-" + spaces + "    "
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 300))) for _ in range(400)]
    texts += ["".join(rng.choices("acgt", k=700)), "漢字仮名交じり文" * 60, "x" * 40_000, "the" * 3000, " " * 5000, "\n" * 999 + "a"]
    texts += ["".join(rng.choices("etaoinshr", k=n)) for n in range(55, 75)]
    return [*texts, None, "", "<|endoftext|> I'll it's", "a  b \n\n c ", "word " * 2000, "\x00"]


def test_ids_are_those_of_the_library(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, decoded binary")
    got = {r["doc_id"]: r for r in bpe.decode_documents(bpe.encode_documents(docs, PATH), PATH).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode_ordinary(text or "")
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == want and got[i]["n_tokens"] == len(want)
        assert bytes(got[i]["decoded"]) == (text or "").encode()


def test_both_contractions_agree(library):
    coder, words = bpe.ByteBpe(PATH), [t.encode()[:60] for t in odd_texts()[::5] if t]
    together = coder._contract(words, bpe._SHORT_WORDS)
    for word, ids in zip(words, together, strict=True):
        assert coder._contract([word], bpe._LONG_WORD) == [ids]


def test_forgetting_changes_nothing(monkeypatch, library):
    monkeypatch.setattr(bpe, "REMEMBERED", 100)
    coder = bpe.ByteBpe(PATH)
    for text in odd_texts()[:30]:
        assert np.frombuffer(coder.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_digests(spark, tmp_path, library):
    rows = [(1, "some words"), (2, None), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = np.array(library.encode_ordinary("some words"), "<u4").tobytes()
    none = hashlib.sha256(b"").hexdigest()
    want = [(1, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(b"some words").hexdigest()), (2, 0, none, none), (2, 0, none, none)]
    got = bpe.encoded_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(tuple, got.collect())) == want
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_documents(bpe.encode_documents(empty, PATH), PATH).count() == 0
