"""Compressed vectors against a plain integer k-means."""

import hashlib
import math

import numpy as np
import pytest

from doseflow.llm import vectorcodes


def plain_codes(vectors, n_parts=16, n_entries=64, rounds=2):
    """Codes, errors and codebooks worked out one number at a time."""
    width = -(-len(next(iter(vectors.values()))) // n_parts)
    whole = {i: [math.floor(256 * x) for x in v] + [0] * (n_parts * width - len(v)) for i, v in sorted(vectors.items())}
    parts = {i: [v[p * width : (p + 1) * width] for p in range(n_parts)] for i, v in whole.items()}
    books = [[parts[i][p] for i in list(parts)[:n_entries]] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for part in parts.values():
                held[nearest(part[p], book)[1]].append(part[p])
            books[p] = [[sum(c) // len(h) for c in zip(*h, strict=True)] if h else e for h, e in zip(held, book, strict=True)]
    best = {i: [nearest(part[p], books[p]) for p in range(n_parts)] for i, part in parts.items()}
    return {i: (bytes(k for _, k in b), sum(d for d, _ in b)) for i, b in best.items()}, books


@pytest.mark.parametrize(("width", "count"), [(64, 300), (40, 90), (5, 30)])
def test_codes_are_those_of_plain_arithmetic(spark, width, count):
    rng = np.random.default_rng(width)
    vectors = {i * 3: v for i, v in enumerate(rng.normal(size=(count, width)).round(2).tolist())}
    vectors[1] = vectors[0]  # a tie in the codebooks
    odd = [(-5, None), (-4, []), (-3, [float("nan")] * width), (-2, [None] * width), (-1, [1.0]), (-6, [float("inf")] * width), (-7, [1e30] * width)]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").repartition(3)
    got, books = vectorcodes.compress_vectors(df)
    want, want_books = plain_codes(vectors)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in got.collect()} == want
    assert books.entries.tolist() == want_books
    text = ",".join(str(x) for book in want_books for entry in book for x in entry)
    assert books.sha256() == hashlib.sha256(text.encode()).hexdigest()


def test_transform_keeps_distances_and_orders_waves():
    rng = np.random.default_rng(2)
    one, two = rng.integers(-500, 500, (2, 7, 6))
    gap = vectorcodes.transformed(one) - vectorcodes.transformed(two)
    assert ((gap**2).sum(1) == 8 * ((one - two) ** 2).sum(1)).all()
    waves = vectorcodes.walsh_hadamard(np.eye(8, dtype=np.int64))[:, vectorcodes.sequency_order(8)]
    assert (np.diff(waves, axis=0) != 0).sum(0).tolist() == list(range(8))


def test_errors_by_label(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=32).tolist(), None if i % 4 == 0 else i % 3, "x") for i in range(100)]
    schema = "vec_id long, embedding array<double>, label int, code string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vectorcodes.coded_vectors(spark, str(tmp_path)).collect()
    label = {r[0]: r[2] for r in rows}
    assert len(got) == 100 and {len(r["code"]) for r in got} == {32}
    for r in got:
        assert r["label_error"] == sum(o["error"] for o in got if label[o["vec_id"]] == label[r["vec_id"]])


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vectorcodes.coded_vectors(spark, str(tmp_path))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and got.count() == 0
