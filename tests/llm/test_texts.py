"""Corpus operators on small made-up documents, odd rows included, against brute force."""

import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from doseflow.llm import classifier, licences, mixing, packing, passages, quality, similarity, tokens
from doseflow.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, found int, n_removed int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    shared, base = prose(60), prose(120)
    docs = [prose(rng.randint(1, 200)) for _ in range(30)]
    docs += [f"{prose(20)}\n{shared}\t{prose(20)}" for _ in range(4)] + [base] * 3
    docs += [base.replace(" ", "  ", 3) + f" {w}" for w in words[:6]]  # near copies
    docs += [None, "", " \n\t", "a", "a b c d", "a b c d", "same " * 90, prose(9000), "x" * 5000, "<|endoftext|> # $$ !!"]
    return docs


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", f"src{i % 3}", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def test_links_and_classes(docs, texts):
    sets = []
    for t in texts:
        w = WORD.findall(t or "")
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    near = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(texts))]
    want = sorted((i, root[i], len(near[i])) for i in range(len(texts)))
    assert sorted(map(tuple, similarity.near_duplicates(docs).collect())) == want


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    want = sorted(map(tuple, similarity.near_duplicates(docs).collect()))
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 2)
    assert sorted(map(tuple, similarity.near_duplicates(docs).collect())) == want


def test_rows_that_share_an_id_are_compared_by_their_own_text(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(5, one), (5, two), (3, f"{one} x"), (9, f"{two} x"), (None, "y"), (None, "y")]
    got = similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([(5, 3, 1), (5, 5, 1), (3, 3, 1), (9, 5, 1), (None, None, 1), (None, None, 1)])


def test_near_copies_without_ids_are_linked(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    rows = [(None, one), (None, one), (None, f"{one} x"), (4, f"{one} y"), (None, two), (None, f"{two} x")]
    got = similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([(None, 4, 3)] * 3 + [(4, 4, 3)] + [(None, None, 1)] * 2)


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(50)] + [(2000 + i, 2000 + (i + 1) % 9) for i in range(9)] + [(7000, 7000)]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long").repartition(40)).collect()
    want = {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(50)} | {2000 + i: 2000 for i in range(9)}
    assert {r["id"]: r["component"] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("shard_words", [1_000_000, 100])
def test_repeated_passages_go(docs, texts, shard_words):
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    got = {r["doc_id"]: r for r in passages.remove_repeats(docs, shard_words=shard_words).collect()}
    for i, w in enumerate(split):
        gone = {k for s in range(len(w) - 34) if seen[tuple(w[s : s + 35])] > 1 for k in range(s, s + 35)}
        assert WORD.findall(got[i]["text"]) == [x for k, x in enumerate(w) if k not in gone]
        assert (got[i]["n_removed"], got[i]["found"]) == (len(gone), 1)


def test_passages_of_rows_without_ids_of_their_own(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(1, f"one {passage}"), (1, "short"), (1, f"{passage} two"), (None, f"three {passage}"), (None, None), (4, passage), (4, passage)]
    got = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), shard_words=50).collect()
    assert sorted((r["text"].strip(), r["n_removed"]) for r in got) == [("", 0), ("", 40), ("", 40), ("one", 40), ("short", 0), ("three", 40), ("two", 40)]


def test_token_counts_are_the_tokenizers_own(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokens.load_tokenizer(path)
    want = {i: len(tokenizer.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["n_tokens"] for r in tokens.count_tokens(docs, path).collect()} == want
    for i, text in enumerate(texts):  # chunks far smaller than texts
        assert tokens.spliced_count(tokenizer, text or "", 300, 20) == want[i]


def test_packed_ids_are_whole_and_gapless(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, pieces, sequences = tokens.load_tokenizer(path), defaultdict(dict), defaultdict(dict)
    for r in packing.pack_documents(docs, path, size=256).collect():
        pieces[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["offset"] not in sequences[r["sequence_id"]]
        sequences[r["sequence_id"]][r["offset"]] = r["length"]
    for i, t in enumerate(texts):
        ids = [x for _, piece in sorted(pieces[i].items()) for x in piece]
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    for slots in sequences.values():
        end = 0
        for offset, length in sorted(slots.items()):
            assert offset == end
            end += length
        assert end <= 256


def test_packed_digest_is_that_of_the_ids(docs):
    folder = os.environ["TOKENIZER_DIR"]
    keys = ("doc_id", "start", "length", "doc_tokens")
    whole = packing.pack_documents(docs, f"{folder}/byte_bpe_50k.json").collect()
    digest = packing.packed_digest(docs, folder)
    assert digest.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    want = sorted((*(r[k] for k in keys), zlib.crc32(r["ids"])) for r in whole)
    assert sorted((*(r[k] for k in keys), r["ids_crc32"]) for r in digest.collect()) == want


def test_text_figures(docs, texts):
    got = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        seen = Counter(zip(w, w[1:], w[2:], strict=False))
        repeated = {k for s, x in enumerate(zip(w, w[1:], w[2:], strict=False)) if seen[x] > 1 for k in (s, s + 1, s + 2)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert not (got[i]["base_failed"] and got[i]["kept"])


def test_shortages_go_to_siblings_first(spark):
    # a's languages want 40 each but x holds 10: its 30 go to y before b gets any.
    rows = [("a", "x", 10), ("a", "y", 200), ("b", "x", 200)]
    leaves = spark.createDataFrame(rows, "domain string, lang string, supply long")
    got = mixing.leaf_budgets(leaves, ["domain", "lang"], {"domain": {"a": 0.8, "b": 0.2}}, 100 / 410, 1).collect()
    assert {(r["domain"], r["lang"]): round(r["budget"], 6) for r in got} == {("a", "x"): 10, ("a", "y"): 70, ("b", "x"): 20}


def test_unnamed_languages_share_a_small_weight(spark):
    # Unlisted languages hold half of all tokens; named ones still get what their weights say.
    rows = [("en", 300), ("de", 200), ("xx", 300), (None, 100), ("yy", 100)]
    leaves = spark.createDataFrame(rows, "lang string, supply long")
    got = mixing.leaf_budgets(leaves, ["lang"], {"lang": {"en": 0.6, "de": 0.4}}, 0.21, 1).collect()
    assert {r["lang"]: round(r["budget"], 6) for r in got} == {"en": 120, "de": 80, "xx": 6, None: 2, "yy": 2}


def test_whole_epochs_take_every_document(docs):
    levels = ("lang", "source")
    whole = mixing.mix_sources(docs, {}, share=2.0, levels=levels, max_epochs=2).collect()
    assert len(whole) == docs.count() and {r["epochs"] for r in whole} == {2}
    assert mixing.mix_sources(docs.limit(0), {}, share=0.5, levels=levels).count() == 0


def test_chosen_documents_are_the_prefix_of_each_source(docs):
    """The mixture against a plain walk through every source's documents in seeded order."""
    order = F.xxhash64(F.lit(42), F.lit(0), "doc_id", "text")
    sources = defaultdict(list)
    for r in docs.select("doc_id", "text", "source", order.alias("order")).collect():
        sources[r["source"]].append((r["order"] % 2**64, r["doc_id"], -(-len((r["text"] or "").encode()) // 4)))
    supply = {s: sum(n for _, _, n in held) for s, held in sources.items()}
    budget, left, open_ = {}, 0.2 * sum(supply.values()), set(supply)
    while full := {s for s in open_ if supply[s] <= left / len(open_)}:
        budget |= {s: supply[s] for s in full}
        left, open_ = left - sum(supply[s] for s in full), open_ - full
    budget |= {s: left / len(open_) for s in open_}
    want = set()
    for s, held in sources.items():
        used = 0
        for _, doc_id, n in sorted(held):
            if used < budget[s] or budget[s] == supply[s]:
                want.add(doc_id)
            used += n
    named = docs.withColumn("epochs", F.lit("x"))  # a name that the result needs
    got = mixing.mix_sources(named, {}, share=0.2, levels=("source",), max_epochs=1)
    assert got.columns.count("epochs") == 1
    assert {r["doc_id"]: r["epochs"] for r in got.collect()} == dict.fromkeys(want, 1) and len(want) < docs.count()


def test_licences(spark):
    # Made-up files that state public licences, in running text and in lines.
    said = licences.SENTENCES
    bsd = "\n * ".join(said[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    rows = [(1, said["mit-grant"].replace(" and ", "\n AND ") + " " + said["mit-condition"]), (2, bsd), (3, None), (4, "x\nReleased under the MIT license\ny"), (5, said["mit-condition"])]
    got = {r["doc_id"]: r["licences"] for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["BSD-2-Clause"], 3: [], 4: ["MIT"], 5: []}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, AND/OR sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
NAMES = """
3. Neither the name of Example Works, Inc. nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""


def stated_licences(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["licences"] for r in licences.scan_licences(rows).orderBy("doc_id").collect()]


def test_licences_in_wrapped_headers(spark):
    # Made-up files with the usual headers of public licences, wrapped to several widths as comments.
    headers = {MIT: "MIT", BSD: "BSD-2-Clause", BSD + NAMES: "BSD-3-Clause", ISC: "ISC", APACHE: "Apache-2.0", GPL: "GPL-3.0-or-later"}
    texts = [
        "\n".join(f"{mark}{line}".rstrip() for part in header.split("\n\n") for line in [*textwrap.wrap(part, width), ""]) + "\nx = 1"
        for header in headers for mark, width in (("", 70), (" * ", 76), ("# ", 40), ("// ", 500))
    ]
    assert stated_licences(spark, texts) == [[name] for name in headers.values() for _ in range(4)]


def test_licences_in_notices(spark):
    # Made-up texts with short notices, and some that state no licence.
    said = {
        "x\nReleased under the MIT license\ny": ["MIT"],
        "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "It is not licensed under the MIT License.": [],
        MIT.split("\n\n")[1]: [],
        "A licence is wanted.": [],
        "": [],
        None: [],
    }
    assert stated_licences(spark, said) == list(said.values())


@pytest.mark.parametrize("before", ["", "This project is ", "x = 1  # "])
def test_licences_by_name(spark, before):
    # Made-up notices in the usual wordings.
    said = {
        "licensed under the MIT License.": ["MIT"],
        "released under the terms of the [MIT license](LICENSE).": ["MIT"],
        "distributed under the GPLv3.": ["GPL-3.0-only"],
        "licensed under the GNU General Public License v2.0 or later.": ["GPL-2.0-or-later"],
        "licensed under the GNU General Public License (GPL), version 2 only": ["GPL-2.0-only"],
        "licensed under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1-only"],
        "available under the LGPL-3.0+ and sold": ["LGPL-3.0-or-later"],
        "licensed under the GNU Affero General Public License v3.0": ["AGPL-3.0-only"],
        "subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy": ["MPL-2.0"],
        "made available under the terms of the Eclipse Public License 2.0": ["EPL-2.0"],
        "licensed under the BSD 3-Clause License": ["BSD-3-Clause"],
        "released under CC0 1.0 Universal": ["CC0-1.0"],
        "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
        "shared under CC-BY-NC-ND 4.0": ["CC-BY-NC-ND-4.0"],
        "see https://creativecommons.org/licenses/by/4.0/": ["CC-BY-4.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        'license = "ISC"': ["ISC"],
        "licensed under either of\n * Apache License, Version 2.0 (LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0)\n * MIT license": ["Apache-2.0", "MIT"],
        "not released under the MIT License": [],
        "released under the moon, mit Musik, with a licence to sing": [],
    }
    assert dict(zip(said, stated_licences(spark, [before + x for x in said]), strict=True)) == said


def test_licences_of_other_texts(spark):
    # Made-up files with the central sentences of further licence texts.
    credit = "\n3. All advertising materials mentioning features or use of this software must display the following acknowledgement: x"
    said = {
        GPL.replace("General", "Lesser General").replace("version 3", "version 2.1"): ["LGPL-2.1-or-later"],
        GPL.replace("General", "Affero General"): ["AGPL-3.0-or-later"],
        GPL.replace("version 3", "version 2").replace("software:", "software;"): ["GPL-2.0-or-later"],
        BSD + credit + NAMES: ["BSD-4-Clause"],
        ISC.split(", provided")[0] + ".": ["0BSD"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "To the extent possible under law, A. Writer has waived all copyright and related or neighboring rights to This.": ["CC0-1.0"],
    }
    assert dict(zip(said, stated_licences(spark, said), strict=True)) == said


def test_classifier_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = classifier.fit_evidence(classifier.labelled_sample(docs, labels, sample=2500))
    judged = classifier.classify(docs, model).join(labels, "doc_id").collect()
    right = [r["kept"] == (r["quality"] == 1 and r["toxic"] == 0) for r in judged]
    assert len(right) > 3000 and sum(right) / len(right) > 0.95
    assert classifier.classify(docs.limit(0), model).count() == 0


def test_no_documents(spark, docs):
    none, folder = docs.limit(0), os.environ["TOKENIZER_DIR"]
    assert similarity.near_duplicates(none).count() == 0
    assert passages.remove_repeats(none).count() == 0
    assert tokens.count_tokens(none, f"{folder}/word_bpe_49k.json").count() == 0
    assert packing.pack_documents(none, f"{folder}/byte_bpe_50k.json").count() == 0
    assert quality.judge_quality(none).count() == 0
    assert licences.scan_licences(none).count() == 0
