"""The stages from raw documents to packed sequences, on made-up documents."""

import os
import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from doseflow.llm.common import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "src1", len(t or "")) for i, t in rows], SCHEMA)


def kept(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    return lambda words, n=60: " ".join(rng.choices(words.split(), k=n))


def test_good_documents_are_kept_row_by_row(spark, tmp_path, prose):
    good, bad = "river stone meadow bridge morning harbour", "CASINO!!! $$$ WIN!!! jackpot### CLICK!!! bonus%%%"
    known = [(i, prose(bad if i % 2 else good)) for i in range(100, 200)]
    spark.createDataFrame([(i, 1 - i % 2, 0) for i, _ in known], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    right = [(1, prose(good)), (None, prose(good))]
    wrong = [(1, prose(bad)), (None, prose(bad))]
    got = kept(corpus_pipeline.keep_good(spark, table(spark, known + right + wrong), str(tmp_path)))
    assert got == sorted(right + [x for x in known if x[0] % 2 == 0], key=str)


def test_each_group_of_near_copies_keeps_one_row(spark, prose):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(5, a), (5, b), (3, f"{a} x"), (9, f"{b} x"), (None, c), (None, f"{c} x"), (None, c), (7, None), (None, "y")]
    got = kept(corpus_pipeline.keep_one_of_each_group(spark, table(spark, rows), ""))
    assert [x for x in got if not (x[1] or "").startswith("c")] == sorted([(3, f"{a} x"), (5, b), (7, None), (None, "y")], key=str)
    assert [x for x in got if (x[1] or "").startswith("c")] in ([(None, c)], [(None, f"{c} x")])


def test_mixing_leaves_no_document_out(spark):
    # Sources short of their weight: src0, the crawl, holds a tenth of the text but is to give 0.3 of it.
    rows = [(i, "word " * 40, "en" if i % 4 else None, "src0" if i % 10 == 0 else "src1", 200) for i in range(200)] + [(None, None, "xx", "src2", 0)]
    uses = Counter(r["doc_id"] for r in corpus_pipeline.mix(spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    assert set(uses) == {r[0] for r in rows} and max(uses.values()) <= 4
    crawl = sum(n for i, n in uses.items() if i is not None and i % 10 == 0)
    assert crawl / sum(uses.values()) > 0.2


def test_all_stages_in_a_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts, tokens = docs.columns, [docs.count()], {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
        assert docs.columns == columns, name
        counts.append(docs.count())
    raw, good, single, cut, mixed = counts
    assert raw > good > single == cut <= mixed
    uses = Counter(r["doc_id"] for r in docs.select("doc_id").collect())
    sequences = defaultdict(dict)
    for r in corpus_pipeline.run(spark, folder).collect():
        tokens.setdefault(r["doc_id"], []).append((r["length"], r["doc_tokens"]))
        sequences[r["sequence_id"]][r["offset"]] = r["length"]
    # Every document is packed whole, as often as the mixture uses it.
    assert tokens.keys() == uses.keys()
    for doc, pieces in tokens.items():
        assert sum(length for length, _ in pieces) == uses[doc] * pieces[0][1]
    for slots in sequences.values():
        ends = [offset + length for offset, length in sorted(slots.items())]
        assert [0, *ends[:-1]] == sorted(slots) and ends[-1] <= 2048


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0])
def test_stages_without_documents(spark, stage):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert stage[1](spark, docs, folder).count() == 0
