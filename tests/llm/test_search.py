"""Ranked search against scores worked out document by document."""

import math
import random
import re

import pytest

from doseflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k=10):
    split = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(w) for _, w in split), sum(len(w) for _, w in split)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    holding = {t: sum(t in w for _, w in split) for t in set().union(*wanted.values())}
    out = []
    for item, own in wanted.items():
        scores = []
        for doc, words in split:
            m = 10 + 90 * len(words) * n_docs // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * words.count(t) // (1000 * words.count(t) + 8 * m))
                for t in own.intersection(words)
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    words = ["".join(rng.choices("abÉéZ漢9", k=rng.randint(1, 4))) for _ in range(150)]

    def prose(n):
        return "".join(w + rng.choice([" ", "-", "\n", ". ", "  ", "_"]) for w in rng.choices(words, k=n))

    docs = [(i, prose(rng.randint(1, 80))) for i in range(200)]
    docs += [(900, docs[3][1]), (901, docs[3][1]), (902, None), (903, ""), (904, "--- !"), (905, prose(20_000)), (None, prose(30)), (906, "xa ab"), (906, "xa ab")]
    items = [(i, prose(rng.randint(1, 40))) for i in range(25)] + [(3, "more xa"), (30, None), (31, ""), (32, "nowhere"), (None, "xa"), (3, "more xa")]
    return docs, items


def frames(spark, corpus):
    docs, items = corpus
    return (
        spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, item_id int, rank int").repartition(5),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"),
    )


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_best_documents_of_each_item(spark, corpus):
    got = search.search(*frames(spark, corpus))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert in_order(got.collect()) == in_order(plain_ranking(*corpus))


def test_items_in_blocks_and_few_scores_at_once(spark, corpus, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_TERMS", 150)
    monkeypatch.setattr(search, "CELLS", 100)
    assert in_order(search.search(*frames(spark, corpus), k=3).collect()) == in_order(plain_ranking(*corpus, k=3))


def test_nothing_to_search(spark, corpus):
    docs, items = frames(spark, corpus)
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
