"""Licence recognition from known sentences and short notices.

Texts are normalised (lower case, letters and digits only), so line breaks,
comment marks and punctuation inside a sentence do not matter. The sentences of
licence texts are mapped to identifiers; a licence is recognised where its
sentences follow one another in the rule's order. Notices are statements such
as "licensed under" followed by the names of one or more licences. All of it is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.llm.common import read_table

# Sentences of public licence texts by identifier, as patterns on normalised text.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-free": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-credit": "all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
    "bsd-names": "neither the name of(?: [a-z0-9]+){1,12} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "cc0-waiver": "to the extent possible under law(?: [a-z0-9]+){1,12} waived all copyright and related or neighbou?ring rights to",
}
# Rules: a licence and the sentences that state it, in order. Longer rules come
# before those that they contain.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-credit", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["isc-free"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("CC0-1.0", ["cc0-waiver"]),
]

_LICENCE = "(?: licen[cs]e)?"
_VERSION = " ?(?:version |v ?)?"
_PUBLISHED = "(?: as published by the free software foundation(?: inc)?)?+"
_LATER = " or (?:at your option )?(?:any )?(?:later|newer)"


def _gnu(name: str, version: str, later: bool) -> str:
    """A GNU licence of one version, alone or with all later ones."""
    number = f"{_PUBLISHED}(?: either)?{_VERSION}{version}(?: of the licen[cs]e)?+(?: only)?+{_PUBLISHED}"
    return f"{name}{number}" + (f"{_LATER}(?: version)?" if later else f"(?!{_LATER})")


def _creative_commons() -> list[tuple[str, str, str]]:
    """All kinds and versions of the attribution licences."""
    words = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s(?: works)?"}
    names = []
    for kind in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"):
        long = " ".join(words[k] for k in kind.split())
        for version in ("4 0", "3 0", "2 5", "2 0", "1 0"):
            name = f"cc-{kind}".replace(" ", "-")
            licence = f"{name.upper()}-{version.replace(' ', '.')}"
            names.append((
                name if version == "4 0" else licence.lower(), licence,
                f"(?:(?:cc )?{kind}|(?:creative commons|cc) {long}){_LICENCE}{_VERSION}{version}(?: international| unported| generic)?(?: public)?{_LICENCE}",
            ))
    return names


_GPL = "(?<!lesser |library |affero )(?:general public licen[cs]e(?: gnu)?(?: gpl)?|gpl)"
_LGPL = "(?:(?:lesser|library) general public licen[cs]e(?: gnu)?(?: lgpl)?|lgpl)"
_AGPL = "(?:affero general public licen[cs]e(?: gnu)?(?: agpl)?|agpl)"
_GNU = [
    ("gpl3", "GPL-3.0", _GPL, "3(?: 0)?+"),
    ("gpl2", "GPL-2.0", _GPL, "2(?: 0)?+"),
    ("lgpl3", "LGPL-3.0", _LGPL, "3(?: 0)?+"),
    ("lgpl21", "LGPL-2.1", _LGPL, "2 1"),
    ("lgpl2", "LGPL-2.0", _LGPL, "2(?: 0)?+(?! 1)"),
    ("agpl3", "AGPL-3.0", _AGPL, "3(?: 0)?+"),
]
# Names of licences in notices: identifier, licence, and a pattern on normalised text.
NAMES = [
    ("apache-notice", "Apache-2.0", f"(?:apache(?: software)?(?: public)?{_LICENCE}|asl){_VERSION}2(?: 0)?{_LICENCE}"),
    ("mit-notice", "MIT", f"(?:mit|expat)(?! style| 0)(?: x11)?{_LICENCE}"),
    *((f"{i}-later", f"{licence}-or-later", _gnu(name, version, True)) for i, licence, name, version in _GNU),
    *((f"{i}-notice", f"{licence}-only", _gnu(name, version, False)) for i, licence, name, version in _GNU),
    ("bsd4-notice", "BSD-4-Clause", f"(?:bsd 4 clause|4 clause bsd|original bsd){_LICENCE}"),
    ("bsd3-notice", "BSD-3-Clause", f"(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd){_LICENCE}"),
    ("bsd2-notice", "BSD-2-Clause", f"(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd){_LICENCE}"),
    ("bsd0-notice", "0BSD", f"(?:0bsd|bsd zero clause|zero clause bsd){_LICENCE}"),
    ("isc-notice", "ISC", f"isc{_LICENCE}"),
    ("zlib-notice", "Zlib", f"zlib{_LICENCE}"),
    ("boost-notice", "BSL-1.0", f"(?:boost software licen[cs]e|bsl){_VERSION}1 0"),
    ("unlicense-notice", "Unlicense", "unlicense"),
    ("mpl2-notice", "MPL-2.0", f"(?:mozilla public licen[cs]e(?: mpl)?|mpl){_VERSION}2(?: 0)?"),
    ("mpl11-notice", "MPL-1.1", f"(?:mozilla public licen[cs]e(?: mpl)?|mpl){_VERSION}1 1"),
    ("epl2-notice", "EPL-2.0", f"(?:eclipse public licen[cs]e(?: epl)?|epl){_VERSION}2(?: 0)?"),
    ("epl1-notice", "EPL-1.0", f"(?:eclipse public licen[cs]e(?: epl)?|epl){_VERSION}1(?: 0)?"),
    ("cc0-notice", "CC0-1.0", f"(?:(?:creative commons )?cc0|creative commons zero|zero)(?: {_VERSION.strip()}1 0)?(?: universal)?{_LICENCE}"),
    *_creative_commons(),
]
# What comes before the names: a statement, a field of file headers and package descriptions, or an address.
_VERB = "(?:(?:dual |multi )?licen[cs]ed|released|distributed|published|provided|available|shared|covered|modify it)"
_UNDER = f"{_VERB}(?: to you)? (?:under|by)(?: either| both)?(?: of)?(?: the| an?)?(?: terms(?: and conditions)? of)?(?: either)?(?: the| an?)?"
_STATED = f"(?<!not |not be |never )(?:{_UNDER}|subject to the terms of the|spdx licen[cs]e identifier|licencefield|creativecommons org (?:licenses|publicdomain))"
_ADDRESS = "(?:(?: licen[cs]e)? (?:apache|mit))?(?:(?: or)? https? (?:www )?(?:apache|opensource) org licenses [a-z]+(?: 2 0)?)?"
_NAME = rf"(?: gnu)? (?:{'|'.join(name for *_, name in NAMES)})\b"
NOTICE = f"{_STATED}{_NAME}(?:{_ADDRESS}(?: and or| and| or)?(?: the)?{_NAME})*"
# Every known statement holds one of these; other texts are not taken apart.
ANCHOR = (
    "[Ll][Ii][Cc][Ee][Nn]|[Pp][Ee][Rr][Mm][Ii]|[Rr][Ee][Dd][Ii][Ss][Tt]|[Uu]nencumbered|[Ww]aived|[Cc]ommons|CC|[Gg][Pp][Ll]|MPL|EPL|BSD|BSL|ASL|ISC|MIT|"
    "[Aa]pache|[Zz]lib|[Ee]xpat"
)


def _statement_ids(text: Column) -> Column:
    """Identifiers of the known sentences and the names in notices, in text order."""
    # Marks that carry meaning become words: "GPL-2.0+" and "license: MIT".
    marked = F.regexp_replace(F.lower(text), r"(?<=gpl.{0,9}\d)\+", " or later ")
    marked = F.regexp_replace(marked, r"(?<!-)\blicen[cs]e[\"']?\s*[:=]", " licencefield ")
    plain = F.regexp_replace(marked, "[^a-z0-9]+", " ")
    said = F.regexp_extract_all(plain, F.lit(rf"\b(?:{'|'.join(SENTENCES.values())}|{NOTICE})\b"), F.lit(0))
    known = [(f"^(?:{sentence})$", i) for i, sentence in SENTENCES.items()] + [(rf"\b(?:{name})\b", i) for i, _, name in NAMES]
    return F.flatten(F.transform(said, lambda s: F.array_compact(F.array(*(F.when(s.rlike(p), F.lit(i)) for p, i in known)))))


def _matched(ids: Column) -> Column:
    """Licences that a notice names or whose sentence sequence occurs in ``ids``, each used sentence once."""
    named = F.create_map(*(F.lit(x) for i, licence, _ in NAMES for x in (i, licence)))
    found, rest = [], F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    for licence, sentences in RULES:
        sequence = F.lit(" " + "  ".join(sentences) + " ")
        found.append(F.when(F.contains(rest, sequence), F.lit(licence)))
        rest = F.replace(rest, sequence, F.lit(" | "))
    return F.array_union(F.array_compact(F.array(*found)), F.array_compact(F.transform(ids, lambda i: F.try_element_at(named, i))))


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentences`` (identifiers in order) and ``licences`` of each document.

    Statements may be wrapped over lines, stand in comments or lists, or lie
    within a longer sentence. Null and empty texts have no licence (empty
    arrays). Repeated rows are scanned each; other columns are ignored; an empty
    table gives no rows.
    """
    text = F.when(F.col("text").rlike(ANCHOR), F.col("text"))
    return (
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", F.coalesce(_statement_ids(F.col("text")), F.array().cast("array<string>")).alias("sentences"))
        .select("doc_id", "sentences", F.array_sort(_matched(F.col("sentences"))).alias("licences"))
    )


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return scan_licences(read_table(spark, sf_dir, "documents"))
